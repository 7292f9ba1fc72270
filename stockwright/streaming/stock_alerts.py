"""Stock alerts: item pages read as a stream, and the times at which items ran low."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.operators import entities as ent
from stockwright.sources import pages as pg
from stockwright.sources.tables import read_table
from stockwright.streaming.page_stream import default_state_dir, merge_batches, page_states, store_batches

LEVELS = ["in_stock", "on_order", "reorder_point", "product_type"]


def latest_levels(levels: DataFrame) -> DataFrame:
    """One row for each item and time: the version that landed last."""
    return (levels.groupBy("list_id", "valid_from")
            .agg(F.max_by(F.struct(*LEVELS, "arrival"), F.struct("arrival")).alias("v"))
            .select("list_id", "valid_from", "v.*"))


def stock_levels(parsed: DataFrame, batch: int) -> DataFrame:
    """The stock of each item version in a batch."""
    rows = pg.explode_records(parsed).select("landed_at", "page_id", "record_pos", *ent.inventory_columns())
    arrival = F.struct("landed_at", "page_id", F.lit(batch).alias("batch"), "record_pos").alias("arrival")
    return latest_levels(rows.where("time_modified is not null").select(
        "list_id", F.col("time_modified").alias("valid_from"), *LEVELS, arrival))


def alerts(levels: DataFrame) -> DataFrame:
    """Unbroken runs of versions below the reorder point; services have no stock."""
    low = (F.col("product_type") != "ItemServiceRet") & (F.col("in_stock") + F.col("on_order") < F.col("reorder_point"))
    in_time = Window.partitionBy("list_id").orderBy("valid_from")
    after = in_time.rowsBetween(1, Window.unboundedFollowing)
    return (levels.withColumn("low", F.coalesce(low, F.lit(False)))
            .withColumn("before", F.coalesce(F.lag("low").over(in_time), F.lit(False)))
            .withColumn("low_until", F.min(F.when(~F.col("low"), F.col("valid_from"))).over(after))
            .where("low and not before")
            .select("list_id", F.col("valid_from").alias("low_from"), "low_until", "in_stock", "on_order",
                    "reorder_point"))


def stock_alerts(spark: SparkSession, folder: str, state_dir: str | None = None, per_batch: int = 0) -> DataFrame:
    """When each item fell below its reorder point, with its stock then, and when it recovered.

    Each run reads the item pages that have arrived since the last one and keeps a
    few numbers for each version of an item.  A version that lands late takes its place in
    time, so it can start, end, split or join alerts.  Output: list_id, low_from,
    low_until (null while the item is low), in_stock, on_order, reorder_point.
    """
    place = f"{state_dir or default_state_dir(spark, folder)}/stock-alerts"
    place = store_batches(spark, f"{folder.rstrip('/')}/{pg.ITEM_PAGES.name}.parquet", pg.ITEM_PAGES, place,
                  {"pages": page_states, "levels": stock_levels}, per_batch)
    landed = merge_batches(spark, f"{place}/levels", latest_levels)
    stored = read_table(spark, folder, "inventory_state").select(
        "list_id", F.col("time_modified").alias("valid_from"), *LEVELS,
        F.lit(None).cast(landed.schema["arrival"].dataType).alias("arrival"))
    return alerts(latest_levels(landed.unionByName(stored)))
