"""Connected components of a link table, found by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes of ``links`` (a, b) with the smallest node each can reach: node, component.

    Every round points each node at the least node among its neighbours and
    itself, first from the side of the greater nodes, then from the lesser
    ones, until the links form stars. The number of rounds grows with the
    logarithm of a component's size. A node with many links is aggregated
    before the shuffle. Links of a node to itself keep it in the result.
    """
    stars = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        # Greater neighbours of a node move to the least node around it.
        both = stars.union(stars.select("b", "a")).where("a <> b")
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # So do the lesser neighbours, and the node itself.
        edges = large.distinct()
        low = edges.groupBy("a").agg(F.min("b").alias("least"))
        small = edges.join(low, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(low).where("a <> b")
        stars = saved(small.distinct().union(stars.where("a = b")).distinct(), "stars")
        before, state = state, tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(stars.select("b", "b")).groupBy("node").agg(F.min("component").alias("component")))
