"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ingestline.plans.workspace import shared_folder


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``root``: the smallest node of each linked node's component, itself excepted.

    ``edges`` has columns ``a`` and ``b``.  Nodes are numbers; loops, nulls, repeated and reversed
    edges are fine.  Components are found by alternating stars: a few joins a pass, each pass
    checkpointed to the shared folder, and a hub's edges are reduced before they are shuffled.
    """
    shared_folder(edges.sparkSession)  # checkpoints need it
    edges = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), F.expr("a <> b").alias("_apart"))
             .where("_apart").drop("_apart").distinct().checkpoint())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(now) == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = tuple(now)
        edges = _small_star(_large_star(edges)).checkpoint()
