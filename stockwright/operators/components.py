"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``edges`` (src, dst).

    The component is its smallest node.  Each round hangs every node's greater
    neighbours, then the node itself and its lesser ones, from the least of
    them, until only stars are left; rounds grow with the logarithm of the
    longest path.  Sums over a node's neighbours are combined before the
    shuffle, and each round's edges are checkpointed.  An empty graph has no
    rows.
    """
    def least(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("u").agg(F.min("v").alias("m"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())

    # u > v throughout
    pairs = (edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
             .where("u > v").distinct().checkpoint())
    before = state(pairs)
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(least(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")))
        low = large.join(least(large), "u")
        pairs = (low.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(low.select("u", F.col("m").alias("v")))
                 .where("u > v").distinct().checkpoint())
        after = state(pairs)
        if after == before:
            break
        before = after
    roots = pairs.select(F.col("v").alias("node")).distinct()
    return (pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))
