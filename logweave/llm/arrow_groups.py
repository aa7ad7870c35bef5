"""Going through the rows of a task in small parts: short slices, or groups of sorted rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def arrow_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Splits rows that are sorted by the non-null integer column ``key`` into one table per value.

    Only the current group is held, also when it spans several batches.
    """
    held: list[pa.RecordBatch] = []
    value = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(bounds, bounds[1:]):
            if held and keys[start] != value:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            value = keys[start]
    if held:
        yield pa.Table.from_batches(held)


def small_slices(batches: Iterable[pa.Array], rows: int = 256) -> Iterator[pa.Array]:
    """Cuts batches into short ones, so that little is held besides the input."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
