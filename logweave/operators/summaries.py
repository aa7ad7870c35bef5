"""Column profiles and labelled total rows, computed as one aggregation pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: count, mean, sample stddev (null below two values), min and max of its
    non-null values. All columns are summarized in a single aggregation, then unpivoted."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c)
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x.cast("double")).alias(f"m{i}"),
                 F.stddev_samp(x.cast("double")).alias(f"s{i}"), F.min(x).alias(f"lo{i}"),
                 F.max(x).alias(f"hi{i}")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
                     F.col(f"m{i}").alias("mean"),
                     F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("stddev"),
                     F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
            for i, c in enumerate(cols)]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def total_row(df: DataFrame, label: str, cols: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Exactly one row: ``label`` and the sum of each column (null when it has no values), also
    for an empty table."""
    return df.agg(F.lit(label).alias("label"),
                  *[F.sum(F.col(c)).cast("bigint").alias(n) for c, n in zip(cols, names)])
