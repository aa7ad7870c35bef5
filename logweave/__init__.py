"""logweave: log and stream analytics on Spark DataFrames, Spark SQL and Structured Streaming.

Sub-packages:

* ``functions``  - Column expressions (tokenizing, URL hosts, IPv4 numbers, packed times).
* ``operators``  - DataFrame -> DataFrame building blocks (top-k per group, global rank,
  interval lookup, quarantine, sampling, summaries, heavy hitters, ordered neighbours).
* ``sources``    - readers and writers (text logs, CSV, JDBC, search-index exports, streams).
* ``plans``      - the batch jobs over station, click, access, search and person tables.
* ``streaming``  - Structured Streaming jobs: per-batch, running and sliding word counts,
  exactly-once ingestion and database upserts.
"""

__version__ = "0.1.0"
