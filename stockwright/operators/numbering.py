"""Dense numbering of a whole table in key order, without a one-task window.

``row_number() over (order by key)`` without a partition clause runs in a
single task.  Here the rows are range-partitioned and sorted by the key, the
sorted result is checkpointed so that its partitions are fixed, each row
takes its index within its partition, and each partition takes the count of
all partitions before it as offset.  The per-partition counts are one row
per partition, so they are the only thing gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from stockwright.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, order: list[Column | str], name: str = "rank",
                start: int | Column = 1) -> DataFrame:
    """Add ``name``: start, start+1, ... in the order of ``order`` (which must be total)."""
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.sort(*order).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    tagged = ordered.select("*", F.shiftright(mid, _LOCAL_BITS).alias("_part"),
                            mid.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (tagged.join(F.broadcast(offsets), "_part", "inner")
            .withColumn(name, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local")
                               + start_col).cast("long"))
            .drop("_part", "_local", "_before"))


def batch_rows(df: DataFrame, key: str, size: int) -> DataFrame:
    """Cut rows into batches of exactly ``size`` in key order; the last may be short.

    Adds batch_no = ceil(rank / size) and position = rank - (batch_no - 1) * size.
    """
    if size < 1:
        raise ValueError("batch size must be positive")
    ranked = number_rows(df, [F.col(key)], "_rank")
    batch_no = F.ceil(F.col("_rank") / F.lit(size)).cast("int")
    return (ranked.withColumn("batch_no", batch_no)
            .withColumn("position", (F.col("_rank") - (batch_no - 1) * F.lit(size)).cast("int"))
            .drop("_rank"))
