"""Random splits and samples, repeatable for a given seed.

A row of a stored table is drawn by its file and its position there, so nothing has to be moved or counted,
and the draw does not depend on how the table is partitioned. With a ``key``, rows are drawn by a hash of their
key and of the number of the copy among rows with that key, which also holds after the table is written anew. Rows
that come neither from files nor with a key are drawn by ``F.rand(seed)``, which only repeats for the same
partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNIT_STEPS = 1 << 30


def _place(df: DataFrame) -> list[Column] | None:
    """What tells the rows of ``df`` apart by where they are stored."""
    place = [F.col("_metadata.file_path"), F.col("_metadata.row_index")]
    try:
        df.select(*place)
    except AnalysisException:
        return None
    return place


def _with_unit(df: DataFrame, seed: int, key: str | None) -> DataFrame:
    """Adds ``_unit``, a random number from 0 up to 1."""
    if key is not None:
        copies = Window.partitionBy(key).orderBy(F.xxhash64(*df.columns))
        drawn_by = [F.col(key), F.row_number().over(copies)]
    else:
        drawn_by = _place(df)
    if drawn_by is None:
        return df.withColumn("_unit", F.rand(seed))
    hashed = F.xxhash64(F.lit(seed), *drawn_by)
    return df.withColumn("_unit", F.pmod(hashed, F.lit(UNIT_STEPS)) / float(UNIT_STEPS))


def with_split_part(df: DataFrame, weights: Sequence[float], seed: int, part_col: str = "part",
                    key: str | None = None) -> DataFrame:
    """Every row exactly once with ``part_col`` = index of the weight it fell into."""
    total = float(sum(weights))
    u = F.col("_unit")
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    part = F.lit(len(weights) - 1)
    for i in reversed(range(len(bounds))):
        part = F.when(u < bounds[i], F.lit(i)).otherwise(part)
    return _with_unit(df, seed, key).withColumn(part_col, part.cast("int")).drop("_unit")


def split(df: DataFrame, weights: Sequence[float], seed: int, key: str | None = None) -> list[DataFrame]:
    """Disjoint, complete random split into one table per weight."""
    tagged = with_split_part(df, weights, seed, "_part", key)
    return [tagged.where(F.col("_part") == i).drop("_part") for i in range(len(weights))]


def sample(df: DataFrame, fraction: float, seed: int, key: str | None = None) -> DataFrame:
    """Each row kept independently with probability ``fraction``, without replacement."""
    return _with_unit(df, seed, key).where(F.col("_unit") < fraction).drop("_unit")
