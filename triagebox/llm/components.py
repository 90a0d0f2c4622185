"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagebox.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """node, component: for each node of ``links`` (columns a and b, whole numbers) that is not the
    smallest of its component, the smallest.

    Each round ties the larger neighbours of every node, then the smaller ones, to the smallest
    neighbour. The number of rounds grows with the logarithm of the graph's size; nothing but a
    count and a checksum of the links comes to the driver.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    edges = saved(links.where("a <> b").select(larger.alias("u"), smaller.alias("v")).distinct())
    state = checksum(edges)
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        upward = saved(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = upward.groupBy("u").agg(F.min("v").alias("m"))
        inward = upward.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(inward.union(least).distinct())
        previous, state = state, checksum(edges)
        if state == previous:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
