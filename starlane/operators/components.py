"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.session import stored


def _hook(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("low").alias("a"), "b").distinct()


def _shortcut(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("low"))
    moved = edges.join(least, "b").where("a <> low").select(F.col("low").alias("a"), F.col("a").alias("b"))
    return moved.unionByName(least.select(F.col("low").alias("a"), "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every id that has a link.

    ``links`` holds pairs of longs (a, b), in any order, repeated or not; pairs with a NULL
    and loops are ignored. Returns (id, component_id). Each pass re-ties neighbours to smaller
    ids, so chains halve and stars stand still; the edges never leave the executors, and minima
    are combined before the shuffle, so a node with very many links costs one row per task.
    """
    ordered = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    edges = stored(ordered.where("a < b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        edges = stored(_shortcut(_hook(edges)), "links")
    roots = edges.select(F.col("a").alias("id"), F.col("a").alias("component_id")).distinct()
    return edges.select(F.col("b").alias("id"), F.col("a").alias("component_id")).unionByName(roots)
