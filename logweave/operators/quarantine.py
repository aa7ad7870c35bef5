"""Validation with a side output: valid rows continue, invalid rows are set aside with a reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON = "reason"


def first_failure(checks: Sequence[tuple[Column, str]]) -> Column:
    """The message of the first failed check, or null when every check passes.

    ``checks`` are (condition that must hold, message) pairs, tested in order; a null condition
    counts as failed.
    """
    out = None
    for ok, message in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        out = F.when(failed, F.lit(message)) if out is None else out.when(failed, F.lit(message))
    return out


def with_reason(df: DataFrame, checks: Sequence[tuple[Column, str]]) -> DataFrame:
    """Adds a ``reason`` column: null for valid rows, else the first failed check."""
    return df.withColumn(REASON, first_failure(checks))


def valid_rows(df: DataFrame) -> DataFrame:
    """Rows whose ``reason`` is null, without the ``reason`` column."""
    return df.where(F.col(REASON).isNull()).drop(REASON)


def rejected_rows(df: DataFrame, *cols: str) -> DataFrame:
    """Rows with a ``reason``, keeping ``cols`` and the reason."""
    return df.where(F.col(REASON).isNotNull()).select(*cols, REASON)


def write_quarantine(rejects: DataFrame, path: str) -> DataFrame:
    """Writes rejected rows to a quarantine folder (overwriting an earlier run) and returns the
    rows as read back from it, so the caller sees exactly what was set aside."""
    rejects.write.mode("overwrite").parquet(path)
    return rejects.sparkSession.read.schema(rejects.schema).parquet(path)
