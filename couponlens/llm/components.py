"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponlens.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest node it knows."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of these; links run from larger to smaller."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    neighbours = links.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return neighbours.union(least.select("a", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of the links ``a``-``b``, the smallest node it is connected to: node, component.

    A component's smallest node itself has no row. Links of a node to itself
    are ignored. The links stay distributed and are stored after each round.
    """
    current = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    mark = None
    while True:
        now = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = now
        current = stored(_small_star(_large_star(current)), "links")
