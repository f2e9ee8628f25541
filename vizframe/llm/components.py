"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vizframe.llm.tables import saved


def _to_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest one (or to the node itself, if that is smaller)."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (both.join(least, "a").where((F.col("b") > F.col("a")) & (F.col("b") != F.col("least")))
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _to_smallest_of_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; links lead from a to a smaller b."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(least, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), "least")
    return least.unionByName(others).select("a", F.col("least").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node it reaches, through any number of links) for links a, b of numbers.

    Two steps repeat until nothing changes; they turn every component into a
    star around its smallest node, in about as many rounds as the logarithm of
    the longest path.  Each round is written to the shared work folder.  Nodes
    that are the smallest of their component have no row.  A link of a node to
    itself has no effect.
    """
    larger_first = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, before = saved(larger_first.where("a > b").distinct(), "links"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        current = saved(_to_smallest_of_smaller(_to_smallest_neighbour(current)), "links")
