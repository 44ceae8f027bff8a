"""Groups of rows that any chain of links joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.sources.tables import written


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, first`` for every node of the links ``a, b``: the smallest node that its links lead to.

    Every round hangs each node's larger neighbours, then its smaller ones, on the smallest of them.  That leaves
    one star per group after few rounds, also for long chains.  Minima are taken in each task before the shuffle.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges, before = written(links.where("a != b").select(larger, smaller).distinct(), "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        hung = edges.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = written(hung.union(lowest).distinct(), "links")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("first"))
    return stars.union(edges.select("b", "b").distinct())
