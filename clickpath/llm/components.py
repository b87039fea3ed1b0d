"""Connected components of a link table, found by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.runtime import materialize


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links every neighbour of a node (or only the larger ones) to the node's smallest neighbour or itself."""
    lowest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = links.join(lowest, "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(moved.select("a", F.col("low").alias("b")))


def connected_components(pairs: DataFrame) -> DataFrame:
    """``(class, component)`` for every number in ``pairs`` (``left``, ``right``); the component is its smallest.

    Alternates large-star and small-star steps, each of which keeps connectivity, until every node
    points at its component's smallest; the number of steps grows with the logarithm of the
    longest path. Each step is written to the shared folder, so a lost executor costs one step.
    """
    links = materialize(pairs.select(F.greatest("left", "right").alias("a"), F.least("left", "right").alias("b"))
                        .where("a <> b").distinct())
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = materialize(_to_smallest(both, larger_only=True).where("a <> b").distinct())
        links = materialize(_to_smallest(large, larger_only=False).where("a <> b").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("class"), F.col("b").alias("component")).union(
        links.select(F.col("b"), F.col("b")).distinct())
