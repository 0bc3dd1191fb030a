"""Connected components of a table of links, without gathering links or members anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); ``component`` is the smallest node that can be reached.

    Alternates two steps until nothing changes: every node's larger neighbours are
    linked to its smallest neighbour, then its smaller ones are. This ends with one star per component.
    """
    pairs = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        joined = larger.join(low, "a")
        smaller = joined.select("a", F.col("low").alias("b")).union(joined.select(F.col("b").alias("a"), F.col("low").alias("b")))
        pairs = saved(smaller.filter("a > b").distinct(), "links")
        now = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())
