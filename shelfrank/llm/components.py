"""Connected components of an edge table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label every node of ``edges (a, b)`` with the smallest node it can reach.

    Returns ``node, component`` without the smallest nodes themselves.  Each
    round hangs a node's neighbours on its smallest neighbour, first the larger
    ones and then the smaller ones, until every component is a star.  Rounds
    grow with the logarithm of the longest chain.  Minima are combined before
    they are shuffled, and written before they are joined, so that Spark can split
    the join at a hub.
    """
    current = scratch.table(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(), "edges")
    last = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = scratch.table(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "lowest")
        hung = (both.where("b > a").join(lowest, "a")
                .select(F.col("b").alias("a"), F.col("low").alias("b")))
        # Nodes that are their own minimum keep their star through their neighbours' edges.
        large = scratch.table(hung.distinct(), "stars")
        scratch.drop("lowest")
        lowest = scratch.table(large.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        joined = large.join(lowest, "a")
        small = (joined.select("a", F.col("low").alias("b"))
                 .unionByName(joined.where("b != low").select(F.col("b").alias("a"),
                                                              F.col("low").alias("b"))))
        scratch.drop("edges")
        current = scratch.table(small.distinct(), "edges")
        scratch.drop("stars")
        scratch.drop("lowest")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not state[0] or state == last:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        last = state
