"""Connected components of a graph of any size, by alternating star steps.

A large-star step links every larger neighbour of a node to the smallest one; a
small-star step does the same for the smaller neighbours and the node itself.
Repeated until nothing changes, every component is a star around its smallest
node, after a number of steps that grows with the logarithm of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.session import as_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node that ``links`` (a, b) joins to another.

    Links may repeat and run either way; a link with a null end is no link.
    A node with many links is summed up by partial aggregates and met by a
    shuffled join, never gathered into one task.
    """
    a, b = F.col("a"), F.col("b")
    ends = links.where(a.isNotNull() & b.isNotNull()).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges, seen = as_table(ends.where(a != b).distinct(), "links"), None
    while True:
        edges = as_table(_small_star(_large_star(edges)), "links")
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if found == seen:
            break
        seen = found
    stars = edges.select(a.alias("node"), b.alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
