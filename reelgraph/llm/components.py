"""Connected components of a graph whose links never leave the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.common import staged


def _towards_smallest(pairs: DataFrame, keep_own: bool) -> DataFrame:
    """Links from the neighbours of each ``a`` to the smallest node near it."""
    nearest = pairs.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    moved = pairs.join(nearest, "a")
    if keep_own:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            nearest.select("a", F.col("low").alias("b")))
    else:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node that ``links`` (a, b) names.

    Each turn hangs every node's larger neighbours, then its smaller ones, on
    the smallest node near it, until only stars are left.  The number of links
    never grows, and the number of turns grows with the logarithm of the
    longest path.  A link from a node to itself names no component.
    """
    current = staged(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                     .where(F.col("a") != F.col("b")).distinct(), "links")
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64(F.greatest("a", "b"), F.least("a", "b")).cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        both = current.select("a", "b").union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outer = _towards_smallest(both, keep_own=False)
        current = staged(_towards_smallest(outer, keep_own=True), "links")
    stars = current.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
