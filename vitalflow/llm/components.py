"""Connected components of a link table, found by joins and grouping only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.staging import Staging


def connected_components(links: DataFrame, staging: Staging) -> DataFrame:
    """(node, component) for every node of `links` (columns a, b); component is its smallest node.

    Every pass points each node's larger neighbours, then its smaller ones, at the
    smallest node it knows of.  A hub's links are reduced before the shuffle, and
    the number of passes grows with the logarithm of the longest chain.
    """
    def state(e):
        return e.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()

    edges = staging.write(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .where("a != b").distinct())
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        large = staging.write(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        new = staging.write(small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
                            .union(least.select("a", F.col("m").alias("b"))).distinct())
        staging.drop(edges, large)
        edges = new
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b"), F.col("b")).distinct())
