"""Readers and writers: text logs, parquet tables, CSV, JDBC, search-index exports, streams."""
