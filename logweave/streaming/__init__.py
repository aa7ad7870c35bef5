"""Structured Streaming jobs: per-interval, running and sliding word counts, exactly-once
ingestion into tables, and database upserts of live counts. Every job runs with a checkpoint so a
restart resumes from saved progress and state."""
