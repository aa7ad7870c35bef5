"""Queries over access records exported from (or read live from) a search index."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sources.search_index import access_filter, read_documents

log = logging.getLogger(__name__)

# the access type and inclusive epoch-second window the original query searched for
SEARCH_TYPE, SEARCH_START, SEARCH_END = 1, 1463998397, 1463998399


def search_access_log(docs: DataFrame, type_value: int = SEARCH_TYPE, start: int = SEARCH_START,
                      end: int = SEARCH_END) -> DataFrame:
    """Records of one access type with a time in [start, end]; nulls never match."""
    return docs.where(access_filter(type_value, start, end)).select(
        "id", F.col("access.type").alias("type"), F.col("access.time").alias("time"),
        "client_ip", "path")


def access_type_counts(docs: DataFrame) -> DataFrame:
    """Records per access type and UTC day of the access time (nulls form their own groups)."""
    day = F.date_from_unix_date(F.floor(F.col("access.time") / 86400).cast("int"))
    return (docs.groupBy(F.col("access.type").alias("type"), day.alias("day"))
            .agg(F.count(F.lit(1)).alias("records")))


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_documents(spark, f"{folder.rstrip('/')}/access_docs.parquet")


def run_search_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Matching records, kept in memory for the caller, and their number reported in the log."""
    matches = search_access_log(_docs(spark, folder)).persist()
    log.info("%d access records match", matches.count())
    return matches


def run_access_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return access_type_counts(_docs(spark, folder))


SEARCH_ACCESS_LOG_SQL = """
SELECT id, access.type AS type, access.time AS time, client_ip, path FROM access_docs
WHERE access.type = 1 AND access.time BETWEEN 1463998397 AND 1463998399
"""

ACCESS_TYPE_COUNTS_SQL = """
SELECT access.type AS type, DATE '1970-01-01' + CAST(floor(access.time / 86400) AS INTEGER) AS day,
       CAST(count(*) AS BIGINT) AS records
FROM access_docs GROUP BY 1, 2
"""
