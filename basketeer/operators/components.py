"""Connected components of links that are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketeer.session import checkpointed


def _towards_smallest(links: DataFrame, keep_smaller: bool) -> DataFrame:
    """One star step: neighbours of a node are linked to the smallest among them instead."""
    both = links if keep_smaller else links.union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")) \
        .withColumn("low", F.least("a", "low"))
    joined = both.join(lowest, "a")
    if keep_smaller:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .union(lowest.select("a", F.col("low").alias("b")))
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node that has a link; component is its smallest node.

    Alternates large-star and small-star steps until the links form stars, which
    takes few rounds however large or long a component is. Links are never
    gathered: each round is a grouped minimum and a join, and is checkpointed.
    Links with a null end, of a node to itself and repeated links change nothing.
    """
    current = checkpointed(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("a > b").distinct())
    state = None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or seen[0] == 0:
            break
        state = seen
        current = checkpointed(_towards_smallest(_towards_smallest(current, False), True))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(current.select("b", "b").distinct())
