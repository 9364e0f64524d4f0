"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.sources.tables import materialize


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours on one side (and itself) to its least neighbour."""
    both = edges.select("a", "b").union(edges.select("b", "a")) if larger else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    if larger:
        moved = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = (both.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least.select("a", "low")))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of links ``(a, b)``; a component is named by its least node.

    Links are moved toward the least node in turn from larger and smaller
    neighbours until every component is a star; the number of passes grows with
    the logarithm of the longest chain.  Each pass is stored, so a lost executor
    costs one pass at most, and no node's links are ever gathered in one place.
    """
    now = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .where("a > b").distinct())
    state = None
    while True:
        seen = now.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if seen == state:
            break
        state = seen
        now = materialize(_star(_star(now, larger=True), larger=False))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
