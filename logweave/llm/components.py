"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.materialize import checkpointed


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links the neighbours of each node to the smallest node of its neighbourhood.

    Large star (``larger_only``) moves the neighbours above the node, small star the node itself and
    the neighbours below it. Only the minimum is gathered per node, so no neighbourhood is ever
    collected.
    """
    if larger_only:
        around = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        moved = around.join(least, "a").where("b > a")
        return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), "least")
    return moved.unionAll(least).toDF("a", "b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` the smallest node it can reach (``node``, ``component``).

    ``links`` has two columns of node numbers in any direction; nulls and self links are ignored.
    Large-star and small-star steps alternate until the links no longer change; their number grows
    with the logarithm of the longest chain. Each round is checkpointed, so lineage stays short and
    a lost executor costs one round at most.
    """
    a, b = links.columns
    links = checkpointed(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = None
    while True:
        links = checkpointed(_star(_star(links, larger_only=True), larger_only=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("component")))
            .distinct())
