"""Connected components of an edge table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlake.sources.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of `edges` (a, b: long) with the smallest node it is connected to.

    Alternates two steps until every component is a star around its smallest node: each node links
    its larger neighbours to its smallest neighbour, then each node links its smaller neighbours to
    the smallest of them. Both keep the components and shorten the paths, so long chains and hubs
    take few steps. Only edges move between tasks. Returns (node, component), without nodes that
    have no edge.
    """
    def both_ways(e: DataFrame) -> DataFrame:
        return e.union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def downwards(e: DataFrame) -> DataFrame:
        return e.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))

    def linked_to_least(neighbours: DataFrame, larger: bool) -> DataFrame:
        least = neighbours.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        joined = neighbours.join(least, "a")
        moved = joined.where("b > a" if larger else "b < a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.where("least < a").select("a", F.col("least").alias("b"))
        return (moved if larger else moved.union(own)).where("a != b").distinct()

    def only_stars(e: DataFrame) -> bool:
        """Whether each node has either one smaller neighbour or larger ones only."""
        ends = e.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            e.select("b", F.lit(0), F.lit(1)))
        nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        return nodes.agg(F.count_if((F.col("up") > 0) & (F.col("up") + F.col("down") > 1))).first()[0] == 0

    edges = staged(downwards(edges).where("a != b").distinct(), "edges")
    while not only_stars(edges):
        stars = linked_to_least(both_ways(edges), larger=True)
        edges = staged(linked_to_least(downwards(stars), larger=False), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
