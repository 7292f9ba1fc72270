"""Shortages passed from assemblies to their components, level by level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.session import ensure_checkpoint_dir


def cascade_shortages(items: DataFrame, bom: DataFrame) -> DataFrame:
    """What each item lacks once the assemblies it is built into have taken their share.

    ``items`` has list_id, ordered and available; ``bom`` has list_id (the
    component), reference_list_id (the assembly) and quantity.  Equal BOM rows
    count once, and rows that name an unknown item are left out.  An item is
    settled once all its assemblies are, so each pass settles one level of the
    bill of materials and the passes grow with its depth, not with its size.
    Items that contain themselves, and all they contain, never settle: their
    built_in and shortage are null.

    Output: list_id, ordered, built_in, shortage.
    """
    ensure_checkpoint_dir(items.sparkSession)
    known = items.select("list_id")
    bom = (bom.select("list_id", "reference_list_id", "quantity").distinct()
           .join(known, "list_id", "left_semi")
           .join(known.withColumnRenamed("list_id", "reference_list_id"), "reference_list_id",
                 "left_semi").checkpoint())
    waits = bom.groupBy("list_id").agg(F.count(F.lit(1)).alias("waits"))
    state = items.join(waits, "list_id", "left").select(
        "list_id", "ordered", "available", F.lit(0.0).alias("built_in"),
        F.coalesce("waits", F.lit(0)).alias("waits")).checkpoint()
    lacking = F.col("ordered") + F.col("built_in") - F.col("available")
    settled = None
    while True:
        level = state.filter(F.col("waits") == 0).select(
            "list_id", "ordered", "built_in",
            F.when(lacking > 0, lacking).otherwise(0.0).alias("shortage"))
        waiting = state.filter(F.col("waits") > 0)
        settled = level if settled is None else settled.unionByName(level)
        if level.isEmpty() or waiting.isEmpty():
            break
        passed = (bom.join(level.select(F.col("list_id").alias("reference_list_id"), "shortage"),
                           "reference_list_id")
                  .groupBy("list_id").agg(F.sum(F.col("quantity") * F.col("shortage")).alias("_more"),
                                          F.count(F.lit(1)).alias("_done")))
        state = waiting.join(passed, "list_id", "left").select(
            "list_id", "ordered", "available",
            (F.col("built_in") + F.coalesce("_more", F.lit(0.0))).alias("built_in"),
            (F.col("waits") - F.coalesce("_done", F.lit(0))).alias("waits")).checkpoint()
    nothing = F.lit(None).cast("double")
    return settled.unionByName(waiting.select("list_id", "ordered", nothing.alias("built_in"),
                                              nothing.alias("shortage")))
