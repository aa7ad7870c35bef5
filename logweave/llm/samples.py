"""Bounded, repeatable samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if it has fewer.

    Rows are chosen by a hash of ``key``, so the choice does not depend on how the table is
    partitioned.
    """
    total = df.count()
    if total <= rows:
        return df
    steps = 1 << 30
    return df.where(F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(steps))
                    < int(steps * rows / total))
