"""Access records kept in a search index (id plus a nested ``access`` document).

A live index is read through its Spark connector; an export of the index (parquet or JSON) is
read with the same declared schema. Either way the filter is expressed on nested columns, so the
connector turns it into an index query and parquet scans push it into row-group skipping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ACCESS_SCHEMA = ("id string, access struct<type: int, time: bigint>, client_ip string, "
                 "path string")


def read_documents(spark: SparkSession, resource: str, fmt: str = "parquet",
                   schema: str = ACCESS_SCHEMA, options: dict | None = None) -> DataFrame:
    """Index documents with a declared schema. ``fmt`` is ``parquet`` or ``json`` for an export,
    or a connector's format name (for example the Elasticsearch one) for a live index."""
    reader = spark.read.format(fmt).schema(schema).options(**(options or {}))
    return reader.load(resource)


def access_filter(type_value: int, start: int, end: int) -> Column:
    """Records of one access type whose time lies in [start, end]; a null never matches."""
    return ((F.col("access.type") == F.lit(type_value))
            & F.col("access.time").between(F.lit(start), F.lit(end)))
