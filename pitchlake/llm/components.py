"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.tables import stored


def _mark(edges: DataFrame) -> tuple:
    """A checksum of a set of edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node`` and ``component``.

    ``edges`` has columns ``u`` and ``v`` with node numbers. Every round moves
    each node's links to the smallest neighbour, first the links to larger nodes
    and then those to smaller ones, until the links stay the same. Smallest
    neighbours are combined before the shuffle, so a node may have any number
    of links.
    """
    links = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u <> v").distinct()
    links = stored(links, "component-links")
    before, now = None, _mark(links)
    while before != now:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        larger = stored(larger.filter("u <> v"), "component-links")
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(smaller.union(least.select("u", F.col("m").alias("v"))).distinct(), "component-links")
        before, now = now, _mark(links)
    own = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(own)
