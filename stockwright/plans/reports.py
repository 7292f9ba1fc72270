"""Jobs that join landed pages with stored tables for people to read.

Published orders, what customers owe, how items changed over time, what
must be bought for open orders, and which transactions belong together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from stockwright.functions.columns import normalize_timestamp
from stockwright.operators import entities as ent
from stockwright.operators.components import connected_components
from stockwright.operators.shortages import cascade_shortages
from stockwright.plans.feeds import records_of, txn_winners
from stockwright.session import ensure_checkpoint_dir
from stockwright.sources import pages as pg
from stockwright.sources.tables import read_table, write_run

NO_DATE = "1970-01-01"  # stored in place of a date that the source does not give
ADDRESS_LINES = ("address1", "address2", "address3", "address4", "address5", "city", "state",
                 "postal_code", "country")


def order_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored sales order and estimate as customers see it online.

    Terms and sales rep are names, the ship-to address is a list of its
    filled lines, and ``lines`` lists the order's lines by id.  The published
    orders are written as a table and returned from there.
    """
    ensure_checkpoint_dir(spark)
    orders = read_table(spark, folder, "order_state").filter(F.col("order_type").isin("SO", "ES"))
    lookups = pg.explode_records(pg.staged_pages(spark, folder, pg.LIST_PAGES))
    terms = ent.sales_terms(lookups).select(F.col("list_id").alias("terms_id"),
                                            F.col("name").alias("_terms"))
    reps = ent.sales_reps(lookups).select(F.col("list_id").alias("sales_rep_id"),
                                          F.col("name").alias("_rep"))
    addresses = read_table(spark, folder, "address_state").select(
        F.col("id").alias("ship_address_id"),
        F.filter(F.array(*ADDRESS_LINES), lambda x: x.isNotNull() & (x != "")).alias("_ship_to"))
    items = read_table(spark, folder, "inventory_state").select(
        F.col("list_id").alias("item_list_id"), "sku")
    # copies of a line share its order, so the semi join's partitioning also serves the de-duplication
    lines = (read_table(spark, folder, "order_line_state")
             .select("txn_id", "line_id", "item_list_id", "description", "quantity", "invoiced")
             .join(orders.select("txn_id"), "txn_id", "left_semi")
             .dropDuplicates(["txn_id", "line_id"])
             .join(items, "item_list_id", "left"))
    entry = F.struct("line_id", ent.text_or_empty("sku").alias("sku"),
                     ent.text_or_empty("description").alias("description"), "quantity", "invoiced")
    listed = lines.groupBy("txn_id").agg(F.sort_array(F.collect_list(entry)).alias("_lines"))
    tracked = (orders.join(listed, "txn_id", "left").join(terms, "terms_id", "left")
               .join(reps, "sales_rep_id", "left").join(addresses, "ship_address_id", "left"))
    no_lines = F.array().cast("array<struct<line_id:string,sku:string,description:string,"
                              "quantity:double,invoiced:int>>")
    published = tracked.select(
        "txn_id", "order_type", "customer_list_id", "customer_full_name", "ref_number", "po_number",
        "txn_date", F.when(F.col("ship_date") != F.lit(NO_DATE).cast("date"), F.col("ship_date"))
        .alias("ship_date"),
        "status", "is_invoiced", "sale_total", ent.text_or_empty("_terms").alias("terms"),
        ent.text_or_empty("_rep").alias("sales_rep"),
        F.coalesce("_ship_to", F.array().cast("array<string>")).alias("ship_to"),
        F.coalesce("_lines", no_lines).alias("lines"))
    return write_run(spark, published, "order-tracking", "published_orders")


def receivables_statement(spark: SparkSession, folder: str,
                          as_of: dt.date = dt.date(2026, 6, 1)) -> DataFrame:
    """Each customer's open invoices by days overdue, against the balance the source reports.

    An invoice without a due date is not due.  A customer without a landed
    record has no source balance, and so no difference.
    """
    invoices = read_table(spark, folder, "order_state").filter(
        (F.col("order_type") == "IN") & (F.col("balance") != 0))
    due = F.col("due_date")
    days = F.when(due == F.lit(NO_DATE).cast("date"), 0).otherwise(
        F.datediff(F.lit(as_of.isoformat()).cast("date"), due))
    ages = {"not_due": days <= 0, "days_1_30": days.between(1, 30),
            "days_31_60": days.between(31, 60), "days_61_90": days.between(61, 90),
            "over_90": days > 90}
    owed = invoices.groupBy("customer_list_id").agg(
        *[F.sum(F.when(age, F.col("balance")).otherwise(0.0)).alias(name)
          for name, age in ages.items()],
        F.sum("balance").alias("open_total"))
    rows = (records_of(spark, folder, pg.CUSTOMER_PAGES)
            .select(*ent.LATEST, *ent.customer_columns())
            .select(*ent.LATEST, "time_modified", F.col("list_id").alias("customer_list_id"),
                    F.col("balance").alias("source_balance")))
    reported = ent.latest(rows, "customer_list_id", ["time_modified", *ent.LATEST]).select(
        "customer_list_id", "source_balance")
    both = owed.join(reported, "customer_list_id", "full_outer")

    def amount(name: str) -> Column:
        return F.round(F.coalesce(F.col(name), F.lit(0.0)), 6).alias(name)

    return both.select(
        "customer_list_id", *[amount(name) for name in ages], amount("open_total"),
        F.round("source_balance", 6).alias("source_balance"),
        F.round(F.col("source_balance") - F.coalesce("open_total", F.lit(0.0)), 6)
        .alias("difference"))


def item_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every item with the time span in which it held.

    Versions are the landed records and the stored row.  Of versions with one
    modification time, a landed one wins over the stored one, then the later
    landed.  Late versions take their place in time.
    """
    values = ["name", "price", "cost", "in_stock", "reorder_point", "max_inv", "is_active"]
    landed = (records_of(spark, folder, pg.ITEM_PAGES)
              .select(*ent.LATEST, *ent.inventory_columns())
              .select("list_id", F.col("time_modified").alias("valid_from"), *values,
                      F.struct(*ent.LATEST).alias("_arrival")))
    stored = read_table(spark, folder, "inventory_state").select(
        "list_id", F.col("time_modified").alias("valid_from"), *values,
        F.lit(None).cast(landed.schema["_arrival"].dataType).alias("_arrival"))
    # a stored row's null arrival, wrapped in a struct, orders before every landed one
    versions = (landed.unionByName(stored).filter(F.col("valid_from").isNotNull())
                .groupBy("list_id", "valid_from")
                .agg(F.max_by(F.struct(*values), F.struct("_arrival")).alias("v")))
    in_time = Window.partitionBy("list_id").orderBy("valid_from")
    return versions.select("list_id", "valid_from",
                           F.lead("valid_from").over(in_time).alias("valid_to"),
                           *[F.col(f"v.{c}").alias(c) for c in values])


def material_shortages(spark: SparkSession, folder: str) -> DataFrame:
    """What must be bought or built to fill all open sales orders, through every BOM level."""
    stocked = read_table(spark, folder, "inventory_state").filter(
        F.col("product_type") != "ItemServiceRet")
    open_orders = read_table(spark, folder, "order_state").filter(
        (F.col("order_type") == "SO") & (F.col("status") == 1) & (F.col("is_invoiced") == 0))
    missing = F.col("quantity") - F.col("invoiced")
    ordered = (read_table(spark, folder, "order_line_state")
               .select("txn_id", "line_id", "item_list_id", "quantity", "invoiced")
               .join(open_orders.select("txn_id"), "txn_id", "left_semi")
               .dropDuplicates(["txn_id", "line_id"])
               .groupBy(F.col("item_list_id").alias("list_id"))
               .agg(F.sum(F.when(missing > 0, missing).otherwise(0.0)).alias("ordered")))
    items = stocked.join(ordered, "list_id", "left").select(
        "list_id", F.coalesce("ordered", F.lit(0.0)).alias("ordered"),
        (F.col("in_stock") + F.col("on_order")).alias("available"))
    return cascade_shortages(items, read_table(spark, folder, "bom_state")).select(
        "list_id", *[F.round(c, 6).alias(c) for c in ("ordered", "built_in", "shortage")])


def order_chains(spark: SparkSession, folder: str, stored_links: DataFrame) -> DataFrame:
    """Transactions grouped into chains: estimate, sales orders and invoices that links connect.

    ``stored_links`` (base_id, link_id) are links known beside those of the
    landed transactions.  Output: txn_id, chain_id (the chain's smallest id),
    transactions (the chain's size) and order_type ('' for an unknown id).
    """
    ensure_checkpoint_dir(spark)
    winners = txn_winners(spark, folder, "LinkedTxn").checkpoint()
    links = (ent.order_links(winners).select("base_id", "link_id")
             .unionByName(stored_links.select("base_id", "link_id"))
             .filter((F.col("base_id") != "") & (F.col("link_id") != "")).distinct().checkpoint())
    ids = links.select(F.explode(F.array("base_id", "link_id")).alias("txn_id")).distinct()
    found = connected_components(links.toDF("src", "dst")).toDF("txn_id", "chain_id")
    # an id that is linked only with itself is a chain of its own
    chains = ids.join(found, "txn_id", "left").select(
        "txn_id", F.coalesce("chain_id", "txn_id").alias("chain_id"))
    sizes = chains.groupBy("chain_id").agg(F.count(F.lit(1)).alias("transactions"))
    tag, landed_type = F.col("record_tag"), None
    for kind, name in ent.ORDER_TAGS.items():
        landed_type = (F.when(tag == name, kind) if landed_type is None
                       else landed_type.when(tag == name, kind))
    landed = winners.select(F.col("record_key").alias("txn_id"), landed_type.alias("_landed"))
    stored = read_table(spark, folder, "order_state").select(
        "txn_id", F.col("order_type").alias("_stored"))
    return (chains.join(sizes, "chain_id").join(landed, "txn_id", "left")
            .join(stored, "txn_id", "left")
            .select("txn_id", "chain_id", "transactions",
                    F.coalesce("_landed", "_stored", F.lit("")).alias("order_type")))


def item_catalogue(item_pages: DataFrame) -> DataFrame:
    """The newest version of every item, whatever kinds of record the pages hold.

    ``item_pages`` are landed item pages.  Each element directly under an
    accepted response is a record, and its name is the item's product type.
    """
    records = pg.explode_records(pg.parse_pages(pg.unify_records(item_pages), pg.OPEN_ITEM_PAGES))
    kinds = records.withColumn("record_tag", ent.r(pg.KIND_ATTRIBUTE))
    winners = pg.winning_versions(
        pg.with_fields(kinds, "ListID", "TimeModified", "Name", "FullName", "IsActive", "EditSequence"),
        ent.text("ListID"), normalize_timestamp(ent.r("TimeModified")))
    return winners.select(
        F.col("record_key").alias("list_id"), F.col("record_tag").alias("product_type"),
        ent.text("Name").alias("name"), ent.text("FullName").alias("sku"),
        ent.flag(ent.r("IsActive")).alias("is_active"),
        ent.text("EditSequence").alias("edit_sequence"),
        normalize_timestamp(ent.r("TimeModified")).alias("time_modified"))
