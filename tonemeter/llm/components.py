"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemeter.llm.shared import Workspace


def component_roots(links: DataFrame, space: Workspace, name: str) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``) that is not the smallest of its component.

    Each pass hangs the larger neighbours of every node, then the smaller ones, on the smallest
    neighbour, until all links are stars around their component's smallest node. The number of passes
    grows with the logarithm of a component's size. Nodes with very many links are reduced by partial
    aggregation, and the joins can be split by Spark.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    edges, turn = space.save(edges, f"{name}-0"), 0
    while not _only_stars(edges):
        turn += 1
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = space.save(large, f"{name}-{turn}-large")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = space.save(small.union(least.select("u", "m")).distinct(), f"{name}-{turn}")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node has one link to a smaller node, and that node has none."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up")).union(edges.select("v", F.lit(0)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least")).where("up > 1 OR (up = 1 AND least = 0)").isEmpty()
