"""Connected components of graphs that fit neither one task nor the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelkit.llm.tables import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``edges``
    (columns ``a`` and ``b``).

    Each round points every node and its neighbours at the smallest of them, first on the
    side of the larger nodes, then on that of the smaller, until only stars are left. Rounds
    grow with the logarithm of the graph. Each is written to shared storage, so lost
    executors cost one round."""
    pairs = settle(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        after = settle(smaller.where("a <> b").distinct())
        state = [df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first() for df in (pairs, after)]
        if state[0] == state[1]:
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(after.select("b", "b").distinct())
        pairs = after
