"""Batch jobs. Each module has DataFrame -> DataFrame functions that compose with each other and
with streams, and ``run_*`` functions taking (spark, folder) that read the folder's tables
(``<folder>/<table>.parquet``) and run one job over them.

Module-level ``*_SQL`` constants state the same results in plain SQL over tables registered under
their own names; the test suite checks the jobs against them with an independent engine.
"""
