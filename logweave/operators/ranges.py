"""Interval lookup: give each row the closed interval [lo, hi] of a dictionary that contains it.

Overlapping intervals are resolved once, on the dictionary's side: a sweep over their starts cuts the numbers
into runs, each with the interval that wins there (largest ``lo``, then largest ``hi``). The intervals are swept
in range partitions. What a partition has to know about those before it is which of their intervals go on and
aren't hidden by later ones, so no interval is copied, however wide it is.

Rows find their run by a join on buckets of numbers. The buckets are as wide as the dictionary needs: there are at
most four times as many as runs, so a wide run adds few rows. Where the runs crowd into few buckets, the numbers to
look up are instead sorted together with the starts of the runs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.operators.materialize import checkpointed

# The code of the tasks travels with them, so the package only has to be installed where a job starts.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_BITS = 16          # 65,536 values per bucket, where pairs of intervals are looked for

# A dictionary of at most this many runs, up to five times as many rows by bucket, is sent to all tasks.
BROADCAST_RUNS = 50_000
# Rows are compared with all runs of their bucket, if no bucket has more than this many.
BUCKET_RUNS = 1_000


def _still_open(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of intervals in the order of their starts, those that last longer than all later ones."""
    later = np.maximum.accumulate(ends[::-1])[::-1]
    lasting = np.append(ends[:-1] > later[1:], True)[:len(ends)]
    return ids[lasting], ends[lasting]


def disjoint_runs(ranges: DataFrame, lo: str, hi: str, payload: Sequence[str] = (),
                  tiebreak: Sequence[Column] = ()) -> DataFrame:
    """The longest runs of numbers that belong to the same interval: ``run_lo``, ``run_hi``, and the interval's
    ``lo``, ``hi`` and ``payload`` columns. No number is in two runs.

    Of several intervals that hold a number, the one with the largest ``lo`` gets it, then the one with the
    largest ``hi``, then the last by ``tiebreak``. Inverted intervals and null bounds are ignored.
    """
    order = [F.col(lo), F.col(hi), *tiebreak]
    kept = checkpointed(ranges.where(F.col(lo) <= F.col(hi)).select(lo, hi, *payload)
                        .repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumn("_id", F.monotonically_increasing_id()))
    bounds = kept.select(F.col(lo).cast("long").alias("lo"), F.col(hi).cast("long").alias("hi"), "_id")

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, ids, ends = None, np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                first = batch["lo"][0].as_py() if first is None else first
                ids, ends = _still_open(np.append(ids, batch["_id"]), np.append(ends, batch["hi"]))
        if first is not None:
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), part)), pa.array(np.full(len(ids), first)),
                                              pa.array(ids), pa.array(ends)], ["part", "first", "id", "hi"])

    # Of each partition, its first number and the intervals still open at its end: as many as lie within
    # each other there.
    left = bounds.mapInArrow(edges, "part long, first long, id long, hi long").toPandas().sort_values(["part", "id"])
    shared = ranges.sparkSession.sparkContext.broadcast(left)

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, left = TaskContext.get().partitionId(), shared.value
        before, after = left[left["part"] < part], left[left["part"] > part]
        open_ids, open_ends = (a.tolist() for a in _still_open(before["id"].to_numpy(), before["hi"].to_numpy()))
        start, runs = None, []

        def close_until(end: int | None) -> None:
            """Deals out the numbers from ``start`` up to the next interval's start."""
            nonlocal start
            while open_ends and (end is None or start < end):
                if open_ends[-1] >= start:
                    last = open_ends[-1] if end is None else min(open_ends[-1], end - 1)
                    runs.append((start, last, open_ids[-1]))
                    start = last + 1
                if end is None or open_ends[-1] < end:
                    open_ends.pop()
                    open_ids.pop()

        def found() -> pa.RecordBatch:
            table = np.array(runs, np.int64).reshape(-1, 3)
            runs.clear()
            return pa.RecordBatch.from_arrays([pa.array(c) for c in table.T], ["run_lo", "run_hi", "_id"])

        for batch in batches:
            for low, high, number in zip(*(batch[c].to_pylist() for c in ("lo", "hi", "_id"))):
                if start is not None:
                    close_until(low)
                start = low
                while open_ends and open_ends[-1] <= high:  # hidden from here on
                    open_ends.pop()
                    open_ids.pop()
                open_ends.append(high)
                open_ids.append(number)
            yield found()
        if start is not None:
            close_until(int(after["first"].iloc[0]) if len(after) else None)
            yield found()

    return bounds.mapInArrow(sweep, "run_lo long, run_hi long, _id long").join(kept, "_id").drop("_id")


def interval_index(ranges: DataFrame, lo: str, hi: str, payload: Sequence[str]) -> DataFrame:
    """The dictionary as ``disjoint_runs``, stored and ready for ``range_lookup``."""
    runs = disjoint_runs(ranges, lo, hi, payload)
    return checkpointed(runs)


def range_lookup(df: DataFrame, point: str, index: DataFrame) -> DataFrame:
    """Left join of ``df`` to an ``interval_index``: every row of ``df`` exactly once, with the
    index's interval columns, null when no interval contains ``point`` or the point is null."""
    size, low, high = index.agg(F.count("*"), F.min("run_lo"), F.max("run_hi")).first()
    bits = ((high - low) // (4 * size)).bit_length() if size else 0
    spread = index.withColumn("_bucket", F.explode(F.sequence(F.shiftright("run_lo", bits), F.shiftright("run_hi", bits))))
    fullest = spread.groupBy("_bucket").count().agg(F.max("count")).first()[0] or 0
    if fullest <= BUCKET_RUNS:
        # Rows without a number are spread over many buckets and match nothing.
        nowhere = -F.pmod(F.xxhash64(*df.columns), F.lit(1009))
        keyed = df.withColumn("_at", F.coalesce(F.shiftright(F.col(point).cast("long"), bits), nowhere))
        found = F.broadcast(spread) if size <= BROADCAST_RUNS else spread
        inside = keyed[point].between(found["run_lo"], found["run_hi"])
        return keyed.join(found, (keyed["_at"] == found["_bucket"]) & inside, "left").drop(
            "_at", "_bucket", "run_lo", "run_hi")
    keyed = df.join(_runs_of(df.select(F.col(point).cast("long").alias("at")), index)
                    .select(F.col("at").alias(point), "_run"), point, "left").select(*df.columns, "_run")
    return keyed.join(index, keyed["_run"] == index["run_lo"], "left").drop("_run", "run_lo", "run_hi")


def _runs_of(points: DataFrame, index: DataFrame) -> DataFrame:
    """The start of the run (``_run``) that holds each number ``at``; numbers in no run are left out.

    Numbers and starts are sorted together, and each start is carried forward to the numbers behind it. The
    last start of each partition is handed over to the next ones."""
    both = (index.select(F.col("run_lo").alias("at"), F.col("run_hi").alias("end"))
            .unionByName(points.where("at is not null").distinct().withColumn("end", F.lit(None).cast("long"))))
    order = [F.col("at"), F.col("end").isNull()]
    placed = checkpointed(both.repartitionByRange(*order).sortWithinPartitions(*order))
    last = (placed.where("end is not null").groupBy(F.spark_partition_id().alias("part"))
            .agg(F.max(F.struct("at", "end")).alias("run")).select("part", "run.*").toPandas())
    shared = index.sparkSession.sparkContext.broadcast(last)

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = shared.value[shared.value["part"] < TaskContext.get().partitionId()].sort_values("part")
        start, end = before[["at", "end"]].iloc[-1] if len(before) else (0, -1)
        for batch in batches:
            at, is_run = batch["at"].to_numpy(), batch["end"].is_valid().to_numpy(zero_copy_only=False)
            starts, ends = np.append(start, at), np.append(end, batch["end"].fill_null(0))
            source = np.maximum.accumulate(np.where(is_run, np.arange(1, len(at) + 1), 0))
            found = ~is_run & (at >= starts[source]) & (at <= ends[source])
            yield pa.RecordBatch.from_arrays([pa.array(at[found]), pa.array(starts[source][found])], ["at", "_run"])
            if len(at):
                start, end = starts[source[-1]], ends[source[-1]]

    return placed.mapInArrow(carry, "at long, _run long")


def range_overlaps(ranges: DataFrame, key: str, lo: str, hi: str,
                   bits: int = DEFAULT_BITS) -> DataFrame:
    """Pairs of intervals that share values, plus intervals with inverted bounds.

    One row per unordered pair (a, b) with (a.lo, a.key) before (b.lo, b.key) and b.lo <= a.hi;
    ``shared`` = min(a.hi, b.hi) - b.lo + 1. Each interval a is copied to the buckets it spans and
    b is keyed by the bucket of b.lo alone, so every pair is found exactly once without a cross
    join. Inverted intervals (lo > hi) are reported with null b columns.
    """
    base = ranges.select(F.col(key).alias("k"), F.col(lo).alias("lo"), F.col(hi).alias("hi"))
    a = (base.where(F.col("lo") <= F.col("hi"))
         .withColumn("bucket", F.explode(F.sequence(F.shiftright("lo", bits), F.shiftright("hi", bits))))
         .select("bucket", *[F.col(c).alias(f"a_{c}") for c in ("k", "lo", "hi")]))
    b = base.select(F.shiftright("lo", bits).alias("bucket"),
                    *[F.col(c).alias(f"b_{c}") for c in ("k", "lo", "hi")]).where("b_lo <= b_hi")
    before = ((F.col("a_lo") < F.col("b_lo"))
              | ((F.col("a_lo") == F.col("b_lo")) & (F.col("a_k") < F.col("b_k"))))
    pairs = (a.join(b, "bucket").where(before & (F.col("b_lo") <= F.col("a_hi")))
             .select("a_k", "a_lo", "a_hi", "b_k", "b_lo", "b_hi",
                     (F.least("a_hi", "b_hi") - F.col("b_lo") + 1).alias("shared")))
    inverted = base.where(F.col("lo") > F.col("hi")).select(
        F.col("k").alias("a_k"), F.col("lo").alias("a_lo"), F.col("hi").alias("a_hi"),
        F.lit(None).cast(ranges.schema[key].dataType).alias("b_k"),
        F.lit(None).cast("bigint").alias("b_lo"), F.lit(None).cast("bigint").alias("b_hi"),
        F.lit(None).cast("bigint").alias("shared"))
    return pairs.unionByName(inverted)
