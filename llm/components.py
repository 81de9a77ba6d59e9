"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame, hub: str, leaf: str) -> DataFrame:
    """Each edge with the least neighbour of its ``hub``, the hub itself included.

    The least neighbours are written before the join: both sides are then plain
    shuffles, so that adaptive execution can split a hub with very many edges.
    """
    least = edges.groupBy(hub).agg(F.least(F.min(leaf), F.first(hub)).alias("least")).checkpoint()
    return edges.join(least, hub)


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (a, b) to the least node that it is connected to: (node, root).

    Large stars link the greater neighbours of every node to its least one, small
    stars link the lesser ones; after a number of rounds that grows with the
    logarithm of the nodes only stars around the roots are left.
    """
    edges = (edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
             .distinct().checkpoint())
    state = None
    while True:
        both = edges.union(edges.select("low", "high")).toDF("hub", "leaf")
        large = _stars(both, "hub", "leaf").where("leaf > hub").select(
            F.col("leaf").alias("high"), F.col("least").alias("low")).distinct().checkpoint()
        small = _stars(large, "high", "low")
        edges = (small.select("high", F.col("least").alias("low"))
                 .union(small.select("low", "least")).where("high <> low").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = now
