"""Ranking: top k rows per group, and a dense 1-based position over a global order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.materialize import checkpointed

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """At most ``k`` rows per group of ``keys``, numbered 1..k in ``order``.

    ``order`` should end with a unique column so that ties are cut the same way every run.
    Filtering ``row_number() <= k`` lets Spark insert a group limit before the shuffle, so each
    task sends at most k rows per group however large the group is.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Adds ``rank_col``: 1, 2, 3, ... over the whole table in ``order``, computed in parallel.

    A window without partitioning would pull every row into one task. Instead the table is range
    partitioned and sorted, each row keeps its partition index and position (from
    ``monotonically_increasing_id``), the sorted table is checkpointed so both passes see the same
    partitions, and a small table of per-partition row counts turns local positions into global
    ranks through a broadcast join (it has one row per partition).
    """
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = checkpointed(ordered)
    ordered = (ordered.withColumn("_part", F.shiftright("_mid", _ROW_BITS))
               .withColumn("_local", F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1)))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, F.col("_offset") + F.col("_local") + 1)
            .drop("_mid", "_part", "_local", "_offset"))
