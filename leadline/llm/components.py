"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.llm.shared import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one."""
    near = _both_ways(edges)
    least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest one."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    linked = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked.unionByName(least.select("a", F.col("least").alias("b"))).where("a != b")


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: node, root.

    ``edges`` has two columns of comparable ids, a and b.  Nodes that are their
    own root and nodes without edges are left out.  Star contraction takes a
    number of steps that grows with the logarithm of the longest path; each
    step is written to the shared folder.
    """
    edges = stored(edges.where("a != b").distinct(), "links")
    mark = lambda e: e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before, now = None, mark(edges)
    while now != before:
        edges = stored(_small_star(_large_star(edges)).distinct(), "stars")
        before, now = now, mark(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
