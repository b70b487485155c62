"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.frames import saved


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has integer columns ``a`` and ``b``; direction, repeats and self-links don't matter.
    Returns ``node`` and ``component`` for every node with a link to another one.  Each round hooks
    the larger neighbours of a node, then the node itself, to its smallest neighbour; the number of
    rounds grows with the logarithm of the longest path.  Nothing but a count and a checksum comes to
    the driver, and every round is checkpointed.
    """
    edges = saved(links.where("a <> b").select("a", "b").distinct())
    before = None
    while (state := _state(edges)) != before:
        before = state
        around = _both_ways(edges)
        least = around.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        edges = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        hooked = down.join(least, "a")
        edges = hooked.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")).select("e.*")
        edges = saved(edges.where("a <> b").distinct())
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
