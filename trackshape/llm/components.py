"""Connected components of a table of links, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackshape.llm.lineage import saved


def _to_smallest(links: DataFrame) -> DataFrame:
    """For every node, link its larger neighbours and itself to the smallest of them all."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """For every node, link its smaller neighbours and itself to the smallest of them all.

    ``links`` holds each link once, from the larger node ``a`` to ``b``.
    """
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Each pass links nodes to smaller ones until every node hangs directly on
    the smallest of its component.  That takes a number of passes that grows
    with the logarithm of the longest chain, and no step gathers the
    neighbours of a node in one row.  Links of a node to itself are ignored;
    an empty table gives an empty result.
    """
    links = saved(links.select("a", "b").filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        links = saved(_smaller_to_smallest(_to_smallest(links)))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
