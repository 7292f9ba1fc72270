"""Mixing sources to target weights along a curriculum that changes over time.

Every source has a weight in each phase of the training run.  The integral of
its weight gives its share of all words, limited to a few passes over the
source; what a limited source leaves is shared among the others.  A source's
documents stand in a fixed random order, and inverting its cumulative demand
turns each document's place in that order into a position in the run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

# Share of the run and factor on the source's weight, by phase; one row for each class of
# sources in turn.  Each row's factors average 1, so the integral is the weight itself.
LENGTHS = (0.5, 0.3, 0.2)
FACTORS = ((1.0, 1.0, 1.0), (1.2, 1.0, 0.5), (0.8, 1.0, 1.5))

# Rows of a source are summed in so many buckets of their random order, so that no source,
# however large, has to be summed up by one task.
BUCKETS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], passes: int) -> DataFrame:
    """Add ``target`` to (source, source_size): the words that the mix takes from it.

    ``weights`` go round the sources in order of code points, null last.  The
    targets sum to all sizes; none exceeds ``passes`` times its source.  With
    sources ordered by limit per weight, the common level of the others is the
    greatest of (total - limits so far) / (weights left).
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    table = F.array(*(F.lit(float(w)) for w in weights))
    ranked = (sources.withColumn("_rank", F.row_number().over(by_name) - 1)
              .withColumn("_weight", F.get(table, F.col("_rank") % len(weights)))
              .withColumn("_limit", F.col("source_size") * F.lit(float(passes))))
    everything = Window.partitionBy(F.lit(0))
    before = (Window.partitionBy(F.lit(0)).orderBy(F.col("_limit") / F.col("_weight"), "_rank")
              .rowsBetween(Window.unboundedPreceding, -1))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
             / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))))
    return (ranked.withColumn("_level", level)
            .withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least("_limit", F.col("_level") * F.col("_weight")))
            .select("source", "source_size", "target", "_rank"))


def position_of(demand: Column, rank: Column) -> Column:
    """The time in [0, 1] by which a source's share ``demand`` of its words is used up.

    A phase of length l and factor f uses up l * f of them, evenly.
    """
    def inverse(factors: Sequence[float]) -> Column:
        at, used, out = 0.0, 0.0, None
        for length, factor in zip(LENGTHS, factors):
            here = F.lit(at) + (demand - used) / factor
            out = here if out is None else F.when(demand > used, here).otherwise(out)
            at, used = at + length, used + length * factor
        return out

    out = inverse(FACTORS[0])
    for k, factors in enumerate(FACTORS[1:], 1):
        out = F.when(rank % len(FACTORS) == k, inverse(factors)).otherwise(out)
    return out


def mix_sources(df: DataFrame, key: str, text: str, source: str,
                weights: Sequence[float] = (1, 2, 3), passes: int = 3, seed: int = 0) -> DataFrame:
    """Say how often, and when in the run, each document is used.

    Returns the key column, ``source``, ``size`` (words; null text: 0),
    ``source_size``, ``target`` (its source's words in the mix), ``taken``
    (words taken from the row, repeats counted) and ``positions``, the times in
    [0, 1] at which it is used.  A pass over a source takes its rows in an
    order fixed by ``seed`` and the key, and a use counts when its middle lies
    within the target, so a source misses its target by half a document at
    most.  A null source is a source; rows with one key may change places but
    have the same size only if they are copies.  Rows come in the order of their
    first use, unused ones last.  An empty table gives an empty result, and other
    columns are ignored.
    """
    rows = df.select(F.col(key).alias("_key"), F.col(source).cast("string").alias("source"),
                     word_count(F.col(text).cast("string")).alias("size"))
    rows = (rows.withColumn("_order", F.xxhash64(F.lit(seed), F.col("_key").cast("string")))
            .withColumn("_bucket", F.pmod("_order", F.lit(BUCKETS)).cast("int"))
            .checkpoint())
    buckets = rows.groupBy("source", "_bucket").agg(F.sum("size").alias("_words"))
    sizes = buckets.groupBy("source").agg(F.sum("_words").alias("source_size"))
    earlier = (Window.partitionBy("source").orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = buckets.withColumn("_start", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    plan = source_targets(sizes, weights, passes)
    starts = (starts.withColumnRenamed("source", "_s")
              .join(plan, F.col("_s").eqNullSafe(F.col("source")))
              .select("_s", F.col("_bucket").alias("_b"), "_start", "source_size", "target", "_rank"))
    inside = (Window.partitionBy("source", "_bucket").orderBy("_order", "_key", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (rows.withColumn("_before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(starts, (F.col("_bucket") == F.col("_b")) & F.col("source").eqNullSafe(F.col("_s")))
              .withColumn("_middle", F.col("_start") + F.col("_before") + F.col("size") / 2))
    uses = F.filter(F.transform(F.sequence(F.lit(0), F.lit(passes - 1)),
                                lambda k: F.col("_middle") + k * F.col("source_size")),
                    lambda at: at < F.col("target"))
    positions = F.transform(uses, lambda at: position_of(at / F.col("target"), F.col("_rank")))
    return placed.select(
        F.col("_key").alias(key), "source", "size", "source_size", "target",
        (F.size(uses) * F.col("size")).cast("long").alias("taken"), positions.alias("positions")
    ).sort(F.get("positions", F.lit(0)).asc_nulls_last(), key)
