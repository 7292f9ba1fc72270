"""Jobs over the stored tables: replenishment, keyed changes, search and paging.

Each job takes a session and a folder of tables.  Jobs that the business
runs for their side effect (the replenishment plan writes the updated
inventory table) write into a fresh run folder under the shared checkpoint
folder and return the written table read back, so the returned DataFrame has
a short lineage and the caller never recomputes the plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.columns import constant
from stockwright.operators import merge, query, search
from stockwright.operators import replenishment as rp
from stockwright.operators import writeback as wb
from stockwright.operators.numbering import batch_rows
from stockwright.session import ensure_checkpoint_dir, new_run_dir
from stockwright.sources import pages as pg
from stockwright.sources.outputs import derived_table
from stockwright.sources.replies import (batch_outcomes, confirmed_renames, failed_requests,
                                         parse_replies, refreshed_tokens)
from stockwright.sources.tables import read_table, table_path, write_run

PLAN_INPUTS = ("inventory_state", "order_state", "order_line_state", "bom_state")


def _inputs(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [read_table(spark, folder, t) for t in PLAN_INPUTS]


# ---------------------------------------------------------------- replenishment

def planned_inventory(spark: SparkSession, folder: str, as_of: dt.datetime = rp.DEFAULT_AS_OF
                      ) -> DataFrame:
    """The inventory table after the replenishment plan, written to a run folder."""
    inventory, orders, lines, bom = _inputs(spark, folder)
    updated = rp.replenish(inventory, orders, lines, bom, as_of)
    return write_run(spark, updated, "replenishment", "inventory_state")


def replenishment_plan(spark: SparkSession, folder: str,
                       as_of: dt.datetime = rp.DEFAULT_AS_OF) -> DataFrame:
    """Per item: trailing-year tally, reorder point, maximum and changed flag."""
    return rp.replenishment_result(planned_inventory(spark, folder, as_of))


def trailing_year_demand(spark: SparkSession, folder: str,
                         as_of: dt.datetime = rp.DEFAULT_AS_OF) -> DataFrame:
    """Each known item's sales-order quantity over the year before ``as_of``.

    It comes from a derived table of daily sums, so another ``as_of`` does not
    read the order lines again.
    """
    inventory, orders, lines, _ = _inputs(spark, folder)
    days = derived_table(spark, folder, ["order_state", "order_line_state"], "daily-demand",
                         lambda: rp.daily_demand(orders, lines))
    return rp.demand_from_days(inventory, days, as_of).select(
        "item_list_id", F.col("t_dec").cast("double").alias("demand"))


def reorder_point_direct(spark: SparkSession, folder: str,
                         as_of: dt.datetime = rp.DEFAULT_AS_OF) -> DataFrame:
    inventory, orders, lines, _ = _inputs(spark, folder)
    return rp.direct_result(inventory, orders, lines, as_of)


def max_stock_raise(spark: SparkSession, folder: str,
                    as_of: dt.datetime = rp.DEFAULT_AS_OF) -> DataFrame:
    inventory, orders, lines, _ = _inputs(spark, folder)
    return rp.max_raise_result(inventory, orders, lines, as_of)


def component_demand(spark: SparkSession, folder: str,
                     as_of: dt.datetime = rp.DEFAULT_AS_OF) -> DataFrame:
    return rp.component_demand_result(*_inputs(spark, folder), as_of=as_of)


def reorder_point_rollup(spark: SparkSession, folder: str,
                         as_of: dt.datetime = rp.DEFAULT_AS_OF) -> DataFrame:
    return rp.rollup_result(*_inputs(spark, folder), as_of=as_of)


def max_stock_repair(spark: SparkSession, folder: str,
                     as_of: dt.datetime = rp.DEFAULT_AS_OF) -> DataFrame:
    return rp.max_repair_result(*_inputs(spark, folder), as_of=as_of)


def replenishment_simple(spark: SparkSession, folder: str,
                         as_of: dt.datetime = rp.DEFAULT_AS_OF) -> DataFrame:
    """The older policy: write tallies and reorder points, then list the parts to send."""
    updated = write_run(spark, rp.replenish_simple(*_inputs(spark, folder), as_of=as_of),
                       "replenishment-simple", "inventory_state")
    parts = updated.filter(F.col("product_type") == wb.PART)
    return (wb.prefixed(parts, read_table(spark, folder, "reorder_prefixes"))
            .select("list_id", "name", "reorder_point", "edit_sequence",
                    (F.col("max_inv") > 0).alias("clear_max")))


# ---------------------------------------------------------------- write-back change sets

def reorder_change_set(spark: SparkSession, folder: str, as_of: dt.datetime = rp.DEFAULT_AS_OF
                       ) -> DataFrame:
    """Flagged, prefix-matched parts after the plan, with reorder point and maximum.

    A selection: the plan is computed, but no inventory table is written.
    """
    return wb.reorder_changes(rp.replenish(*_inputs(spark, folder), as_of),
                              read_table(spark, folder, "reorder_prefixes"))


def reorder_changes(spark: SparkSession, folder: str) -> DataFrame:
    return reorder_change_set(spark, folder).select("list_id", "name", "edit_sequence",
                                                    "reorder_point")


def max_clear_changes(spark: SparkSession, folder: str) -> DataFrame:
    return wb.max_clear_changes(reorder_change_set(spark, folder)).select(
        "list_id", "edit_sequence", "max_inv")


def change_batches(spark: SparkSession, folder: str, size: int = 100) -> DataFrame:
    return batch_rows(reorder_change_set(spark, folder), "list_id", size).select(
        "list_id", "batch_no", "position")


def mod_requests(spark: SparkSession, folder: str, size: int = 100) -> DataFrame:
    """One reorder-point modification document per batch."""
    return wb.mod_documents(wb.reorder_rows(reorder_change_set(spark, folder), size)).select(
        F.col("batch_no").cast("int"), "items", "payload")


def refetch_requests(spark: SparkSession, folder: str, size: int = 100) -> DataFrame:
    """One item query per batch to fetch fresh version tokens after the change."""
    return wb.refetch_documents(wb.reorder_rows(reorder_change_set(spark, folder), size)).select(
        F.col("batch_no").cast("int"), "payload")


def reorder_writeback(spark: SparkSession, folder: str, size: int = 100) -> DataFrame:
    """Both outbound rounds; the round documents go to an outbox in a run folder.

    The max_clear documents (and their refetch queries) are written to the
    outbox now.  The reorder round needs the tokens that the max_clear replies
    return: ``reorder_second_round`` writes its documents once they are in.
    """
    changes = write_run(spark, reorder_change_set(spark, folder), "reorder-changes", "changes")
    rounds = wb.round_rows(changes, size)
    rounds = write_run(spark, rounds, "reorder-writeback", "rounds")
    clear = rounds.filter(F.col("write_round") == "max_clear")
    outbox = new_run_dir(spark, "outbox")
    (wb.mod_documents(clear, field="Max", keys=["write_round", "batch_no"])
     .write.parquet(table_path(outbox, "max_clear_requests")))
    (wb.refetch_documents(clear, keys=["write_round", "batch_no"])
     .write.parquet(table_path(outbox, "max_clear_refetch")))
    return rounds


def send_reorder_round(spark: SparkSession, changes: DataFrame, mod_replies: DataFrame,
                       size: int = 100) -> DataFrame:
    """Write the reorder round's documents after the replies to the max_clear round.

    ``changes`` are the reorder changes and ``mod_replies`` the landed replies.
    Items whose maximum had to be cleared take part with the fresh token of
    their refetch, or are left out if their batch failed or has no reply.  The
    outbox holds one request document per batch, the failed batches and the
    changes left out.  Returns the rows sent.
    """
    ensure_checkpoint_dir(spark)
    parsed = parse_replies(mod_replies.filter(F.col("write_round") == "max_clear")).checkpoint()
    changes = write_run(spark, wb.cleared_changes(changes, parsed), "reorder-round", "changes")
    rows = write_run(spark, batch_rows(changes.filter("ready"), "list_id", size), "reorder-round", "rows")
    outbox = new_run_dir(spark, "outbox")
    wb.mod_documents(rows, value="reorder_point").write.parquet(table_path(outbox, "reorder_requests"))
    wb.refetch_documents(rows).write.parquet(table_path(outbox, "reorder_refetch"))
    changes.filter("not ready").drop("ready").write.parquet(table_path(outbox, "left_out"))
    batch_outcomes(parsed).filter("not passed").write.parquet(table_path(outbox, "failed_batches"))
    return rows.select("list_id", "batch_no", "position", "edit_sequence", "reorder_point")


def reorder_second_round(spark: SparkSession, folder: str, size: int = 100) -> DataFrame:
    """Send the new reorder points once the replies to the max_clear round have landed."""
    return send_reorder_round(spark, reorder_change_set(spark, folder),
                              read_table(spark, folder, "mod_replies"), size)


def part_renames(spark: SparkSession, folder: str, item_type: str = wb.PART) -> DataFrame:
    return wb.part_renames(read_table(spark, folder, "inventory_state"), item_type)


def part_rename_writeback(spark: SparkSession, folder: str, item_type: str = wb.PART,
                          size: int = 100) -> DataFrame:
    """Rename candidates in batches; rename and refetch documents go to an outbox."""
    rows = write_run(spark, wb.rename_rows(read_table(spark, folder, "inventory_state"),
                                          item_type, size), "rename-writeback", "renames")
    outbox = new_run_dir(spark, "outbox")
    (wb.mod_documents(rows, field="Name", value="new_name",
                      request=F.lit(wb.MOD_REQUEST[item_type]))
     .write.parquet(table_path(outbox, "rename_requests")))
    wb.refetch_documents(rows).write.parquet(table_path(outbox, "rename_refetch"))
    return rows


# ---------------------------------------------------------------- reply reconciliation

def replies(spark: SparkSession, folder: str) -> DataFrame:
    """The landed replies, parsed once and checkpointed, as most jobs read them twice."""
    ensure_checkpoint_dir(spark)
    return parse_replies(read_table(spark, folder, "mod_replies")).checkpoint(eager=True)


def mod_response_check(spark: SparkSession, folder: str) -> DataFrame:
    return batch_outcomes(replies(spark, folder)).select("batch_id", "write_round", "requests",
                                                         "failed", "passed")


def edit_sequence_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refreshed_tokens(replies(spark, folder))


def rename_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return confirmed_renames(replies(spark, folder))


def partial_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The inventory table with refreshed tokens written in, unknown items added."""
    return merge.partial_upsert(read_table(spark, folder, "inventory_state"),
                                edit_sequence_refresh(spark, folder), "list_id", "inventory_state")


def writeback_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Record batch outcomes and failed requests, then store the refreshed tokens."""
    parsed = replies(spark, folder).filter(F.col("write_round").isin("max_clear", "reorder"))
    out = new_run_dir(spark, "writeback-reconcile")
    batch_outcomes(parsed).write.parquet(table_path(out, "batch_outcomes"))
    failed_requests(parsed).write.parquet(table_path(out, "failed_requests"))
    updated = merge.partial_upsert(read_table(spark, folder, "inventory_state"),
                                   refreshed_tokens(parsed), "list_id", "inventory_state")
    updated.write.parquet(table_path(out, "inventory_state"))
    return spark.read.parquet(table_path(out, "inventory_state")).select("list_id",
                                                                         "edit_sequence")


def rename_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Write confirmed names and tokens into the stored items that have them."""
    inventory = read_table(spark, folder, "inventory_state")
    confirmed = rename_refresh(spark, folder)
    stored = inventory.select("list_id").join(confirmed, "list_id", "inner")
    updated = merge.partial_upsert(inventory, stored, "list_id", "inventory_state")
    written = write_run(spark, updated, "rename-reconcile", "inventory_state")
    return written.join(stored.select("list_id"), "list_id", "left_semi").select(
        "list_id", "name", "edit_sequence")


# ---------------------------------------------------------------- table operations

def bulk_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stored lines with the landed lines upserted by line id, the last arrival winning."""
    from stockwright.operators.entities import order_lines
    from stockwright.plans.feeds import records_of
    source = order_lines(records_of(spark, folder, pg.TXN_PAGES))
    return merge.bulk_upsert(read_table(spark, folder, "order_line_state"), source, "line_id",
                             ["landed_at", "page_id", "record_pos", "line_pos"])


def update_or_insert(spark: SparkSession, folder: str, config_key: str = "inventory",
                     mark_time: dt.datetime = dt.datetime(2026, 6, 30)) -> DataFrame:
    """Set one sync mark: update matching rows or add one row with a fresh id."""
    marks = read_table(spark, folder, "sync_marks")
    fresh = marks.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("id")).select(
        "id", constant(mark_time).alias("mark_time"),
        F.lit(config_key).alias("config_key"))
    return merge.update_or_insert(marks, [("config_key", "=", config_key)],
                                  {"mark_time": mark_time}, fresh).select(
        "id", "config_key", "mark_time")


def update_where(spark: SparkSession, folder: str,
                 tests=(("order_type", "=", "ES"), ("status", "!=", 0)),
                 assignments=None) -> DataFrame:
    return merge.update_where(read_table(spark, folder, "order_state"), list(tests),
                              assignments or {"status": 0})


def delete_where(spark: SparkSession, folder: str) -> DataFrame:
    """Stored BOM lines minus those of assemblies arriving in accepted item pages."""
    from stockwright.plans.feeds import records_of
    arriving = (records_of(spark, folder, pg.ITEM_PAGES)
                .filter(F.col("record_tag") == "ItemInventoryAssemblyRet")
                .select(F.coalesce(F.col("rec.ListID"), F.lit("")).alias("reference_list_id")))
    bom = read_table(spark, folder, "bom_state")
    return merge.delete_matching(bom, "reference_list_id", arriving,
                                 "reference_list_id").select(*bom.columns)


def select_where(spark: SparkSession, folder: str,
                 columns=("txn_id", "customer_list_id", "balance"),
                 tests=(("order_type", "=", "IN"), ("balance", "!=", 0))) -> DataFrame:
    return query.select_where(read_table(spark, folder, "order_state"), list(columns), list(tests))


def like_search(spark: SparkSession, folder: str, term: str = "valve",
                search_columns=("name", "sku", "details"), limit: int = 50,
                offset: int = 0) -> DataFrame:
    """Active items with the term in any of several columns, newest first.

    A derived table of three-letter pieces names the candidates, and only these
    are compared with the term; a term without a piece is compared with all rows.
    """
    inventory = read_table(spark, folder, "inventory_state")
    if search.pieces_of(term):
        columns = sorted(search_columns)
        pieces = derived_table(spark, folder, ["inventory_state"], f"text-pieces-{'-'.join(columns)}",
                               lambda: search.text_pieces(inventory, "list_id", columns))
        inventory = search.candidates(inventory, "list_id", pieces, term)
    return query.like_search(inventory, term, list(search_columns), [("is_active", "=", 1)], "list_id",
                             True, limit, offset, ["list_id", "name"])


def newest_first_page(spark: SparkSession, folder: str, limit: int = 50,
                      offset: int = 0) -> DataFrame:
    """One page of the address table.

    The first page is a top-k; a later one is found by the row counts of key
    ranges, so the rows before it are neither read nor sorted.
    """
    addresses = read_table(spark, folder, "address_state")
    if offset > 0:
        ranges = derived_table(spark, folder, ["address_state"], "ranges-id",
                               lambda: search.key_ranges(addresses, "id"))
        addresses, offset = search.page_within(addresses, "id", ranges, limit, offset)
    return query.page(addresses, "id", limit, offset, True)


DEMAND_BY_CUSTOMER_SQL = """
SELECT o.customer_list_id, l.item_list_id, SUM(l.quantity) AS quantity, COUNT(*) AS lines
FROM order_state o JOIN order_line_state l ON l.txn_id = o.txn_id
JOIN inventory_state i ON i.list_id = l.item_list_id
WHERE o.order_type = ? AND o.time_created >= ? AND i.is_active = ?
GROUP BY o.customer_list_id, l.item_list_id
"""


def parameterized_sql(spark: SparkSession, folder: str, sql: str = DEMAND_BY_CUSTOMER_SQL,
                      args=("SO", dt.datetime(2025, 6, 1), 1)) -> DataFrame:
    """Caller-written SQL with positional parameters over the stored tables."""
    views = {t: read_table(spark, folder, t)
             for t in ("order_state", "order_line_state", "inventory_state")}
    return query.parameterized_sql(spark, sql, list(args), views)


def parent_gated_children(spark: SparkSession, folder: str) -> DataFrame:
    """The BOM table after an item sync: accepted assemblies' lines replaced by their
    winning version's lines, every other stored line kept."""
    from stockwright.functions.columns import normalize_timestamp
    from stockwright.operators.entities import ITEM_TAGS, r, text
    from stockwright.plans.feeds import records_of
    from stockwright.plans.sync import gated_bom
    recs = records_of(spark, folder, pg.ITEM_PAGES).filter(F.col("record_tag").isin(*ITEM_TAGS))
    winners = pg.winning_versions(recs, text("ListID"), normalize_timestamp(r("TimeModified")))
    return gated_bom(read_table(spark, folder, "bom_state"), winners).select(
        "list_id", "reference_list_id", "quantity")


# ---------------------------------------------------------------- integrity

def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Every reference of a stored table that points at no row of the table it names.

    Checks lines to items (lines without an item, such as freight, are
    skipped) and to order headers, order headers to their ship and bill
    addresses (-1 means none), and BOM lines to their component and assembly
    items.  Output: reference, from_key, missing_key; each dangling pair once.

    Each check is an anti join on the referenced key, so the referenced
    table is shuffled (or, when small, broadcast) once and an item that holds
    a large share of all lines is split by adaptive skew handling.
    """
    inventory = read_table(spark, folder, "inventory_state").select(
        F.col("list_id").alias("_to"))
    orders = read_table(spark, folder, "order_state")
    lines = read_table(spark, folder, "order_line_state")
    addresses = read_table(spark, folder, "address_state").select(F.col("id").alias("_to"))
    bom = read_table(spark, folder, "bom_state")
    checks = [
        ("line_item", lines.filter(F.col("item_list_id") != ""), "line_id", "item_list_id",
         inventory),
        ("line_order", lines, "line_id", "txn_id",
         orders.select(F.col("txn_id").alias("_to"))),
        ("order_ship_address", orders.filter(F.col("ship_address_id") != -1), "txn_id",
         "ship_address_id", addresses),
        ("order_bill_address", orders.filter(F.col("bill_address_id") != -1), "txn_id",
         "bill_address_id", addresses),
        ("bom_component", bom, "id", "list_id", inventory),
        ("bom_assembly", bom, "id", "reference_list_id", inventory),
    ]
    out = None
    for name, source, key, ref, target in checks:
        missing = (source.select(F.col(key).cast("string").alias("from_key"),
                                 F.col(ref).alias("_to"))
                   .join(target, "_to", "left_anti")
                   .select(F.lit(name).alias("reference"), "from_key",
                           F.col("_to").cast("string").alias("missing_key"))
                   .distinct())
        out = missing if out is None else out.unionByName(missing)
    return out
