"""Materializing intermediate tables: caching for reuse, checkpoints to cut lineage."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from logweave.session import shared_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder and returns a table reading it back.

    The result no longer depends on its lineage, so a lost executor is recovered by rereading the
    files instead of recomputing upstream stages, and repeated use sees identical partitions.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Keeps ``df`` for several actions inside the ``with`` block, then releases it."""
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist(blocking=True)
