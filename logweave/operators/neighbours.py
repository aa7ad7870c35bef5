"""Previous and next rows within ordered groups, computed without pulling a group into one task.

A window ``partitionBy(keys)`` sends every row of a group to one task; a user or station that
holds a large share of a log would then be processed serially. Here each group is cut into time
buckets: neighbours are found inside each (group, bucket) piece first. Only the first and last row of
a piece then lack one, and find it in a second window over these edge rows of their group. There are
at most two of them per piece, so that window is bounded by the time span, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def ordered_neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       bucket: Column, carry: Sequence[str]) -> DataFrame:
    """Adds ``prev`` and ``next`` struct columns holding the ``carry`` columns of the row before
    and after each row, within its group of ``keys`` ordered by the ascending ``order`` columns.

    ``bucket`` must be non-decreasing along ``order`` within a group (for example the hour of the
    first order column); ``order`` must give a total order inside a group. Rows with a null key are
    left out, and so are those with a null bucket, which still count as neighbours.
    """
    t = df.withColumn("_bucket", bucket)
    for key in keys:
        t = t.where(F.col(key).isNotNull())

    def beside(side: Callable[..., Column], window: WindowSpec) -> Column:
        # Column by column: a struct made before the window would be shuffled besides its columns.
        return F.when(side(F.lit(True)).over(window), F.struct(*[side(c).over(window).alias(c) for c in carry]))

    piece = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    t = t.withColumns({"_prev": beside(F.lag, piece), "_next": beside(F.lead, piece)})
    inner = F.col("_prev").isNotNull() & F.col("_next").isNotNull()
    # Inner rows need no more neighbours and stay spread by bucket; the edge rows of a group meet.
    edges = Window.partitionBy(*keys, "_inner_bucket").orderBy(*order)
    return (t.withColumn("_inner_bucket", F.when(inner, F.col("_bucket")))
            .withColumns({"prev": F.coalesce("_prev", beside(F.lag, edges)),
                          "next": F.coalesce("_next", beside(F.lead, edges))})
            .where(bucket.isNotNull())
            .drop("_bucket", "_inner_bucket", "_prev", "_next"))
