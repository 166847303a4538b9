"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.tables import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for the nodes of ``links`` (columns a, b); a component is its least node.

    Two steps alternate until the links no longer change: each node tells its
    greater neighbours of the least one it knows, then its smaller ones. The
    links left then join every node to the least of its component. The number of
    rounds grows with the logarithm of the longest chain. Links of a node with
    itself and repeated links count for nothing.
    """
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"),
                                          F.least("a", "b").alias("b")).distinct()
    links = scratch.stage(links)
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        greater = both.join(least, "a").filter("b > a").select(
            F.col("b").alias("a"), F.least("a", "m").alias("b"))
        links = scratch.stage(greater.distinct())
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        smaller = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = scratch.stage(
            smaller.filter("a != b").union(least.select("a", "m")).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b"), F.col("b")).distinct())
