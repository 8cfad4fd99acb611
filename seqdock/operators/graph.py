"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqdock.session import stored


def _least_neighbours(links: DataFrame) -> DataFrame:
    """For each node ``u``, the smallest of itself and the nodes it points to."""
    least = links.groupBy("u").agg(F.min("v").alias("v"))
    return stored(least.select("u", F.least("u", "v").alias("m")), "least-neighbours")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has integer columns ``u`` and ``v``; direction, repeats and links
    to itself don't matter, and rows with a null are ignored. Returns ``node``
    and ``root`` for every node with a link to another one. Each step joins
    links only with one row per node and halves the depth of what is left, so
    chains need a logarithmic number of steps. Every step is stored, so a lost
    executor costs one step at most.
    """
    links = links.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    links = stored(links.distinct(), "links")
    before, now = None, _state(links)
    while now != before:
        # Large star: every larger neighbour moves to the node's smallest neighbour.
        both = links.union(links.select("v", "u"))
        larger = both.join(_least_neighbours(both), "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = stored(larger.distinct(), "large-star")
        # Small star: every smaller neighbour, and the node itself, moves likewise.
        least = _least_neighbours(large)
        smaller = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = smaller.union(least.select("u", F.col("m").alias("v"))).filter("u != v").distinct()
        links = stored(links, "small-star")
        before, now = now, _state(links)
    return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
