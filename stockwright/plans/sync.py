"""Entity syncs: landed pages into the stored tables, with quarantine, error log and marks.

A sync of one entity reads the pages of its feed, sets aside ill-formed
pages, logs pages whose status reports an error, picks per key the winning
version among the accepted records modified at or after the entity's mark,
upserts the winners into the stored table (a stored row that is newer is
kept), and computes the entity's next mark: the newest written modification
time, held at the old mark when any page of the entity failed.

Every sync is a pure function of its inputs, so a rerun over the same
inputs writes the same tables, and running it again over its own output
changes nothing.  Outputs go to a fresh run folder; marks are written last,
so a run that dies before the end leaves the previous marks in force and the
next run replays the same records.

The parsed pages of a table are checkpointed once (``staged_pages``) and
shared by every table a sync derives from them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.functions.columns import constant, normalize_timestamp
from stockwright.operators import addresses as addr
from stockwright.operators import entities as ent
from stockwright.operators import merge
from stockwright.session import ensure_checkpoint_dir, new_run_dir
from stockwright.sources import pages as pg
from stockwright.sources.outputs import finished, state_of, write_once
from stockwright.sources.tables import (LAYOUTS, NEVER, empty_table, read_table, table_path,
                                        with_defaults)

ERROR, WARNING = 2, 1
LOOKUP_ENTITIES = ("price_level", "salesterms", "taxcodes", "salesreps")
ORDER_KINDS = {"SO": pg.SALES_ORDER_FEED, "ES": pg.ESTIMATE_FEED, "IN": pg.INVOICE_FEED}


@dataclass
class SyncOutcome:
    """What one entity sync produced: its tables, error rows and next mark."""
    entity: str
    tables: dict[str, DataFrame]
    errors: DataFrame
    quarantine: DataFrame
    summary: DataFrame  # entity, status, records, mark (one row)
    extra: dict[str, DataFrame] = field(default_factory=dict)


# ---------------------------------------------------------------- shared pieces

def stored_mark(marks: DataFrame, config_key: str):
    """The stored mark of one key (None when the key has no row)."""
    row = marks.filter(F.col("config_key") == config_key).agg(F.max("mark_time")).first()
    return row[0] if row else None


def page_errors(parsed: DataFrame, source: str) -> DataFrame:
    """Error-log rows of a table of parsed pages: ill-formed pages at level 2,
    well-formed pages with a status other than 0 or 1 at level 1 (one pass)."""
    bad = ~F.col("well_formed")
    status_note = F.concat(F.lit("page of "), F.col("feed"), F.lit(" failed with statusCode "),
                           F.coalesce(F.col("status_code").cast("string"), F.lit("(none)")),
                           F.lit(": "), F.coalesce(F.col("status_message"), F.lit("")))
    return parsed.filter(bad | F.col("failed")).select(
        F.when(bad, F.lit(ERROR)).otherwise(F.lit(WARNING)).alias("level"),
        F.lit(source).alias("source"), F.col("page_id").alias("ref_id"),
        F.when(bad, F.concat(F.lit("ill-formed page of "), F.col("feed"), F.lit(" quarantined")))
        .otherwise(status_note).alias("note"))


def quarantine_rows(pages: DataFrame, parsed: DataFrame, source: str) -> DataFrame:
    """Raw text of the ill-formed pages, for the error log's quarantine table."""
    ids = parsed.filter(~F.col("well_formed")).select("page_id")
    return (pages.join(ids, "page_id", "left_semi")
            .select(F.lit(source).alias("source"), "page_id", "feed", "landed_at", "payload"))


def since_mark(records: DataFrame, time_modified: Column, mark) -> DataFrame:
    """Records whose modification time is at or after the mark (null times are dropped)."""
    kept = records.withColumn("_tm", time_modified).filter(F.col("_tm").isNotNull())
    if mark is not None:
        kept = kept.filter(F.col("_tm") >= constant(mark))
    return kept.drop("_tm")


def next_mark(parsed: DataFrame, written_times: DataFrame, old_mark, held_feeds=None) -> DataFrame:
    """One row: status ('held' or 'ok'), records written and the next mark.

    ``written_times`` has the ``time_modified`` of every written record.  The
    failed-page count and the newest written time are computed in one
    aggregate over the union of both inputs.
    """
    pages = parsed if held_feeds is None else parsed.filter(F.col("feed").isin(*held_feeds))
    failed = pages.select(F.col("failed").cast("long").alias("_failed"),
                          F.lit(None).cast("timestamp_ntz").alias("_tm"),
                          F.lit(0).cast("long").alias("_written"))
    written = written_times.select(F.lit(0).cast("long").alias("_failed"),
                                   F.col("time_modified").cast("timestamp_ntz").alias("_tm"),
                                   F.lit(1).cast("long").alias("_written"))
    totals = failed.unionByName(written).agg(
        F.coalesce(F.sum("_failed"), F.lit(0)).alias("n_failed"),
        F.max("_tm").alias("newest"),
        F.coalesce(F.sum("_written"), F.lit(0)).alias("records"))
    old = constant(old_mark).cast("timestamp_ntz")
    held = F.col("n_failed") > 0
    mark = F.when(held, old).otherwise(
        F.greatest(old, F.col("newest")) if old_mark is not None else F.col("newest"))
    return totals.select(
        F.when(held, F.lit("held")).otherwise(F.lit("ok")).alias("status"),
        F.col("records").cast("long").alias("records"), mark.alias("mark"))


def upsert_winners(stored: DataFrame, winners: DataFrame, key: str, keep: list[str]
                   ) -> tuple[DataFrame, DataFrame]:
    """Winners replace stored rows unless the stored row is newer.

    ``keep`` names columns whose stored value survives a replacement.
    Returns the new table and the written winners (key, time_modified).
    """
    cols = stored.columns
    s, w = stored.dropDuplicates([key]).alias("s"), winners.alias("w")
    joined = s.join(w, F.col(f"s.{key}") == F.col(f"w.{key}"), "full_outer")
    take = F.col(f"w.{key}").isNotNull() & (
        F.col(f"s.{key}").isNull() | F.col("s.time_modified").isNull()
        | F.col("w.time_modified").isNull()
        | (F.col("w.time_modified") >= F.col("s.time_modified")))
    out = []
    for c in cols:
        if c in keep:
            out.append(F.coalesce(F.col(f"s.{c}"), F.col(f"w.{c}")).alias(c))
        else:
            out.append(F.when(take, F.col(f"w.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    marked = joined.select(*out, take.alias("_written"))
    return marked.drop("_written"), marked.filter("_written").select(key, "time_modified")


def with_ids(df: DataFrame, start: DataFrame | int = 1) -> DataFrame:
    """Add a fresh distinct positive ``id`` without a single-task window.

    ``start`` is the first id, or a table whose greatest ``id`` the new ids
    must stay above (that one number is read on the driver).  The partition
    index sits in the high bits of the generated number, so the ids are
    distinct across partitions; they are not dense.
    """
    if isinstance(start, int):
        base = start
    else:
        top = start.agg(F.max("id")).first()[0]
        base = (top or 0) + 1
    return df.select((F.monotonically_increasing_id() + F.lit(base)).alias("id"),
                     *[c for c in df.columns if c != "id"])


def with_lasting_ids(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """BOM lines with the id of the equal stored line, or a fresh one.

    The n-th of several equal lines takes the n-th stored id, so lines that
    arrive unchanged keep their ids.
    """
    same = ["reference_list_id", "list_id", "quantity"]
    equal = Window.partitionBy(*same)
    old = stored.dropDuplicates(["id"]).select(
        F.col("id").alias("_old"), *same, F.row_number().over(equal.orderBy("id")).alias("_nth"))
    arrived = lines.withColumn("_nth", F.row_number().over(equal.orderBy("quantity")))
    fresh = with_ids(arrived.join(old, [*same, "_nth"], "left"), stored)
    return fresh.select(F.coalesce("_old", "id").alias("id"), *lines.columns)


Staged = dict[str, tuple[DataFrame, DataFrame]]


def staged(spark: SparkSession, folder: str, table: pg.PageTable,
           given: Staged | None = None) -> tuple[DataFrame, DataFrame]:
    """The raw pages and their checkpointed parse.

    ``given`` maps a page table's name to an already staged (raw, parsed)
    pair, as the page stream produces; other tables are read and parsed.
    """
    if given and table.name in given:
        return given[table.name]
    return pg.read_pages(spark, folder, table), pg.staged_pages(spark, folder, table)


# ---------------------------------------------------------------- items

def _item_winners(parsed: DataFrame, mark) -> DataFrame:
    recs = pg.explode_records(parsed)
    recs = since_mark(recs, normalize_timestamp(ent.r("TimeModified")), mark)
    return pg.winning_versions(recs, ent.text("ListID"), normalize_timestamp(ent.r("TimeModified")))


def gated_bom(bom: DataFrame, winners: DataFrame) -> DataFrame:
    """BOM lines of assemblies with a winner replaced by that winner's lines.

    Output: list_id, reference_list_id, quantity, plus ``id`` for kept rows
    (null for new lines).
    """
    assemblies = winners.filter(F.col("record_tag") == ent.ASSEMBLY_TAG)
    replaced = assemblies.select(ent.text("ListID").alias("reference_list_id"))
    kept = bom.join(replaced, "reference_list_id", "left_anti")
    new = ent.assembly_lines(assemblies).select(F.lit(None).cast("long").alias("id"), "list_id",
                                                "reference_list_id", "quantity")
    return kept.select("id", "list_id", "reference_list_id", "quantity").unionByName(new)


def item_sync_outcome(spark: SparkSession, folder: str, marks: DataFrame | None = None,
                      given: Staged | None = None) -> SyncOutcome:
    marks = marks if marks is not None else read_table(spark, folder, "sync_marks")
    mark = stored_mark(marks, "inventory")
    pages, parsed = staged(spark, folder, pg.ITEM_PAGES, given)
    ensure_checkpoint_dir(spark)
    winners = _item_winners(parsed, mark).checkpoint(eager=True)
    stored = read_table(spark, folder, "inventory_state")
    incoming = winners.select(*ent.inventory_columns()).select(*stored.columns)
    inventory, written = upsert_winners(stored, incoming, "list_id", keep=["is_edited"])
    written_keys = written.select(F.col("list_id").alias("_k"))
    written_winners = winners.join(written_keys, winners["record_key"] == written_keys["_k"],
                                   "left_semi")
    bom = read_table(spark, folder, "bom_state")
    new_bom = gated_bom(bom, written_winners)
    bom_out = new_bom.filter(F.col("id").isNotNull()).unionByName(
        with_lasting_ids(new_bom.filter(F.col("id").isNull()).drop("id"), bom))
    summary = next_mark(parsed, written, mark).select(F.lit("inventory").alias("entity"), "*")
    return SyncOutcome("inventory", {"inventory_state": inventory, "bom_state": bom_out},
                       page_errors(parsed, "item_pages"),
                       quarantine_rows(pages, parsed, "item_pages"), summary)


# ---------------------------------------------------------------- orders

ORDER_ENTITY = {"SO": "salesorders", "ES": "estimates", "IN": "invoices"}


def written_in_sequence(kind_winners: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Flag the kind winners that a kind-by-kind sync would write.

    Kinds are synced in ``_seq`` order and a winner replaces the current row
    unless that row is newer, so a kind's winner is written when its time is
    at least the stored time and the time of every earlier kind's winner.
    The window holds one row per kind of a key, so no key grows large.
    """
    current = stored.select(F.col(key).alias("record_key"),
                            F.col("time_modified").alias("_stored_tm")).dropDuplicates(["record_key"])
    earlier = Window.partitionBy("record_key").orderBy("_seq").rowsBetween(
        Window.unboundedPreceding, -1)
    flagged = (kind_winners.join(current, "record_key", "left")
               .withColumn("_before", F.max("_tm").over(earlier)))
    written = ((F.col("_stored_tm").isNull() | (F.col("_tm") >= F.col("_stored_tm")))
               & (F.col("_before").isNull() | (F.col("_tm") >= F.col("_before"))))
    return flagged.withColumn("_written", written).drop("_stored_tm", "_before")


def orders_sync_outcomes(spark: SparkSession, folder: str, kinds: tuple[str, ...],
                         marks: DataFrame | None = None, dimension: DataFrame | None = None,
                         orders: DataFrame | None = None, lines: DataFrame | None = None,
                         given: Staged | None = None) -> list[SyncOutcome]:
    """Sync several order kinds in one pass; one outcome per kind, sharing the tables.

    The result equals syncing the kinds one after another in the given order
    (an id that occurs under several kinds is written by each kind whose
    version is at least as new as the current row; its lines accumulate in
    that order), but the order, line and address tables are joined and
    rewritten once instead of once per kind.
    """
    marks = marks if marks is not None else read_table(spark, folder, "sync_marks")
    pages, parsed_all = staged(spark, folder, pg.TXN_PAGES, given)
    tm = normalize_timestamp(ent.r("TimeModified"))
    per_kind, recs_all = [], None
    for seq, kind in enumerate(kinds, start=1):
        entity, feed = ORDER_ENTITY[kind], ORDER_KINDS[kind].request
        mark = stored_mark(marks, entity)
        parsed = parsed_all.filter(F.col("feed") == feed)
        recs = pg.explode_records(parsed).filter(F.col("record_tag") == ent.ORDER_TAGS[kind])
        recs = since_mark(recs, tm, mark).withColumn("_seq", F.lit(seq))
        recs_all = recs if recs_all is None else recs_all.unionByName(recs)
        per_kind.append((seq, kind, entity, mark, parsed, pages.filter(F.col("feed") == feed)))
    kind_winners = pg.winning_versions(
        recs_all, F.struct(F.col("_seq").alias("seq"), ent.text("TxnID").alias("id")), tm)
    kind_winners = (kind_winners.withColumn("record_key", F.col("record_key.id"))
                    .withColumn("_tm", tm))
    stored = orders if orders is not None else read_table(spark, folder, "order_state")
    flagged = written_in_sequence(kind_winners, stored, "txn_id").checkpoint(eager=True)
    written_kinds = flagged.filter("_written").drop("_written")
    # the row each written key ends with: its last written kind
    cols = [c for c in written_kinds.columns if c != "record_key"]
    final = (written_kinds.groupBy("record_key")
             .agg(F.max_by(F.struct(*cols), F.col("_seq")).alias("w"))
             .select("record_key", *[F.col("w").getField(c).alias(c) for c in cols]))
    dimension = dimension if dimension is not None else read_table(spark, folder, "address_state")
    dimension = addr.get_or_create(dimension, addr.record_addresses(flagged, None))
    ids = addr.resolve(addr.txn_address_refs(final), dimension)
    headers = (final.select(F.col("record_key"), *ent.order_header_columns())
               .join(ids, "record_key", "left").drop("record_key").select(*stored.columns))
    new_orders = (stored.dropDuplicates(["txn_id"]).join(headers.select("txn_id"), "txn_id",
                                                         "left_anti")
                  .unionByName(headers))
    line_rows = ent.order_lines(written_kinds, carry=("_seq",))
    stored_lines = lines if lines is not None else read_table(spark, folder, "order_line_state")
    new_lines = merge.bulk_upsert(stored_lines, line_rows, "line_id",
                                  ["_seq", "landed_at", "page_id", "record_pos", "line_pos"])
    links = ent.order_links(written_kinds).drop("link_pos")
    if _exists(spark, table_path(folder, "order_link_state")):
        # links of orders that did not arrive again stay
        others = read_table(spark, folder, "order_link_state").join(
            final.select(F.col("record_key").alias("base_id")), "base_id", "left_anti")
        links = others.unionByName(with_ids(links, others).select(*others.columns))
    else:
        links = with_ids(links, 1)
    tables = {"order_state": new_orders, "order_line_state": new_lines,
              "address_state": dimension}
    out = []
    for seq, kind, entity, mark, parsed, kind_pages in per_kind:
        mine = written_kinds.filter(F.col("_seq") == seq).select(F.col("_tm").alias("time_modified"))
        summary = next_mark(parsed, mine, mark).select(F.lit(entity).alias("entity"), "*")
        out.append(SyncOutcome(entity, tables, page_errors(parsed, "txn_pages"),
                               quarantine_rows(kind_pages, parsed, "txn_pages"), summary,
                               extra={"order_link_state": links}))
    return out


def order_sync_outcome(spark: SparkSession, folder: str, kind: str,
                       marks: DataFrame | None = None, given: Staged | None = None
                       ) -> SyncOutcome:
    """One order kind's sync."""
    return orders_sync_outcomes(spark, folder, (kind,), marks, given=given)[0]


# ---------------------------------------------------------------- customers

def customer_sync_outcome(spark: SparkSession, folder: str, marks: DataFrame | None = None,
                          dimension: DataFrame | None = None, given: Staged | None = None
                          ) -> SyncOutcome:
    marks = marks if marks is not None else read_table(spark, folder, "sync_marks")
    mark = stored_mark(marks, "customers")
    pages, parsed = staged(spark, folder, pg.CUSTOMER_PAGES, given)
    recs = pg.explode_records(parsed).filter(F.col("record_tag") == "CustomerRet")
    recs = since_mark(recs, normalize_timestamp(ent.r("TimeModified")), mark)
    winners = pg.winning_versions(recs, ent.text("ListID"),
                                  normalize_timestamp(ent.r("TimeModified")))
    dimension = dimension if dimension is not None else read_table(spark, folder, "address_state")
    dimension = addr.get_or_create(dimension, addr.record_addresses(None, winners))
    ids = addr.resolve(addr.customer_address_refs(winners), dimension)
    rows = (winners.select("record_key", *ent.customer_columns())
            .join(ids, "record_key", "left").drop("record_key"))
    table = with_defaults(rows, "customer_state")
    summary = next_mark(parsed, table.select("list_id", "time_modified"), mark).select(
        F.lit("customers").alias("entity"), "*")
    if _exists(spark, table_path(folder, "customer_state")):
        # customers that did not arrive again stay
        table = merge.replace_rows(read_table(spark, folder, "customer_state"), table, "list_id",
                                   keep_newer="time_modified")
    return SyncOutcome("customers", {"customer_state": table, "address_state": dimension},
                       page_errors(parsed, "customer_pages"),
                       quarantine_rows(pages, parsed, "customer_pages"), summary)


# ---------------------------------------------------------------- lookups

LOOKUP_FEEDS = {"price_level": ("CustomerTypeQueryRq",), "salesterms": ("TermsQueryRq",),
                "taxcodes": ("SalesTaxCodeQueryRq", "ItemSalesTaxQueryRq"),
                "salesreps": ("SalesRepQueryRq",)}
LOOKUP_TABLES = {"price_level": "price_level_state", "salesterms": "sales_terms_state",
                 "taxcodes": "tax_code_state", "salesreps": "sales_rep_state"}


def lookup_outcomes(spark: SparkSession, folder: str) -> list[SyncOutcome]:
    """The lookup tables with the accepted records upserted.

    Stored entries that do not arrive stay, so a failed response leaves its
    table as it was.
    """
    pages, parsed = staged(spark, folder, pg.LIST_PAGES)
    recs = pg.explode_records(parsed)
    tables = {"price_level": ent.price_levels(recs), "salesterms": ent.sales_terms(recs),
              "taxcodes": ent.tax_codes_union(recs), "salesreps": ent.sales_reps(recs)}
    out = []
    for entity, df in tables.items():
        feeds = LOOKUP_FEEDS[entity]
        mine = parsed.filter(F.col("feed").isin(*feeds))
        status = next_mark(mine, df.select("time_modified"), None).select(
            F.lit(entity).alias("entity"), "status", "records",
            F.lit(None).cast("timestamp_ntz").alias("mark"))
        name = LOOKUP_TABLES[entity]
        table = with_defaults(df, name)
        if _exists(spark, table_path(folder, name)):
            table = merge.replace_rows(read_table(spark, folder, name), table, "list_id")
        out.append(SyncOutcome(entity, {name: table},
                               page_errors(mine, "list_pages"),
                               quarantine_rows(pages.filter(F.col("feed").isin(*feeds)), mine,
                                               "list_pages"), status))
    return out


def lookup_rows(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per (list_table, list_id) with its display name and active flag."""
    parts = []
    for entity, name in LOOKUP_TABLES.items():
        df = spark.read.parquet(paths[name])
        parts.append(df.select(F.lit(entity).alias("list_table"), "list_id", "name",
                               "is_active"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- writing a run

def write_outcomes(spark: SparkSession, outcomes: list[SyncOutcome], marks: DataFrame,
                   run: str, next_marks: DataFrame | None = None) -> dict[str, str]:
    """Write every table of the outcomes, the error log and quarantine, then the marks.

    Later outcomes of a table supersede earlier ones (the syncs pass their
    results along), so each table is written once.  The tables are
    independent, so their writes run as concurrent jobs; the marks (each
    synced entity's next mark, or ``next_marks`` when given) are written only
    after every other write has succeeded.
    """
    out = new_run_dir(spark, run)
    final: dict[str, DataFrame] = {}
    for o in outcomes:
        final.update(o.tables)
        final.update(o.extra)
    errors = outcomes[0].errors
    quarantine = outcomes[0].quarantine
    summaries = outcomes[0].summary
    for o in outcomes[1:]:
        errors = errors.unionByName(o.errors)
        quarantine = quarantine.unionByName(o.quarantine)
        summaries = summaries.unionByName(o.summary)
    final.update({"error_log": errors, "quarantine": quarantine, "sync_summary": summaries})
    paths = {name: table_path(out, name) for name in final}
    with ThreadPoolExecutor(max_workers=min(8, len(final))) as pool:
        jobs = [pool.submit(df.write.mode("errorifexists").parquet, paths[name])
                for name, df in final.items()]
        for job in jobs:
            job.result()
    advanced = (next_marks if next_marks is not None
                else advance_marks(marks, spark.read.parquet(paths["sync_summary"])))
    advanced.write.mode("errorifexists").parquet(table_path(out, "sync_marks"))
    paths["sync_marks"] = table_path(out, "sync_marks")
    return paths


def advance_marks(marks: DataFrame, summaries: DataFrame) -> DataFrame:
    """sync_marks with each synced entity's mark replaced by its next mark."""
    nxt = summaries.filter(F.col("mark").isNotNull()).select(
        F.col("entity").alias("config_key"), F.col("mark").alias("_next"))
    return (marks.join(nxt, "config_key", "left")
            .select("id", F.coalesce("_next", "mark_time").alias("mark_time"), "config_key"))


def _run(spark: SparkSession, outcomes: list[SyncOutcome], marks: DataFrame, run: str,
         result: str) -> DataFrame:
    paths = write_outcomes(spark, outcomes, marks, run)
    return spark.read.parquet(paths[result])


# ---------------------------------------------------------------- jobs

def item_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The inventory table after syncing the landed item pages."""
    marks = read_table(spark, folder, "sync_marks")
    return _run(spark, [item_sync_outcome(spark, folder, marks)], marks, "item-sync",
                "inventory_state")


def _order_job(kind: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        marks = read_table(spark, folder, "sync_marks")
        return _run(spark, [order_sync_outcome(spark, folder, kind, marks)], marks,
                    f"{ORDER_ENTITY[kind]}-sync", "order_state")
    job.__name__ = f"{ORDER_ENTITY[kind]}_sync"
    job.__doc__ = f"The order header table after syncing the landed {ORDER_ENTITY[kind]} pages."
    return job


sales_order_sync = _order_job("SO")
estimate_sync = _order_job("ES")
invoice_sync = _order_job("IN")


def customer_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table after syncing the landed customer pages."""
    marks = read_table(spark, folder, "sync_marks")
    return _run(spark, [customer_sync_outcome(spark, folder, marks)], marks, "customer-sync",
                "customer_state")


def lookup_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The four lookup tables refreshed from the list responses, as one listing."""
    marks = read_table(spark, folder, "sync_marks")
    paths = write_outcomes(spark, lookup_outcomes(spark, folder), marks, "lookup-refresh")
    return lookup_rows(spark, paths)


def stage_all(spark: SparkSession, folder: str, given: Staged | None = None) -> Staged:
    """Staged pages of every paged table, adding those not ``given``.

    The page tables parse and checkpoint independently, as concurrent jobs.
    """
    given = dict(given or {})
    missing = [t for t in pg.PAGED_TABLES if t.name not in given]
    if missing:
        with ThreadPoolExecutor(max_workers=len(missing)) as pool:
            for table, pair in zip(missing, pool.map(lambda t: staged(spark, folder, t), missing)):
                given[table.name] = pair
    return given


def full_sync_outcomes(spark: SparkSession, folder: str, marks: DataFrame,
                       given: Staged | None = None, lookups: bool = True) -> list[SyncOutcome]:
    """Every entity sync in order, passing the order tables and address dimension along.

    ``given`` supplies staged pages (see ``staged``); ``lookups`` adds the
    four lookup refreshes after the paged entities.
    """
    given = stage_all(spark, folder, given)
    outcomes = [item_sync_outcome(spark, folder, marks, given)]
    order_outcomes = orders_sync_outcomes(spark, folder, ("SO", "ES", "IN"), marks, given=given)
    # the customer sync adds to the dimension the order kinds produced; cut its lineage once
    dimension = order_outcomes[0].tables["address_state"].checkpoint(eager=True)
    order_outcomes[0].tables["address_state"] = dimension
    outcomes += order_outcomes
    c = customer_sync_outcome(spark, folder, marks, dimension, given)
    outcomes.append(c)
    if lookups:
        outcomes += lookup_outcomes(spark, folder)
    return outcomes


def full_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Run every entity sync and report each entity's status, records and mark."""
    marks = read_table(spark, folder, "sync_marks")
    paths = write_outcomes(spark, full_sync_outcomes(spark, folder, marks), marks, "full-sync")
    return spark.read.parquet(paths["sync_summary"])


# ---------------------------------------------------------------- marks

ENTITY_FEEDS = {"inventory": (pg.ITEM_PAGES, ("ItemQueryRq",), ent.ITEM_TAGS, "ListID"),
                "salesorders": (pg.TXN_PAGES, ("SalesOrderQueryRq",), ("SalesOrderRet",), "TxnID"),
                "estimates": (pg.TXN_PAGES, ("EstimateQueryRq",), ("EstimateRet",), "TxnID"),
                "invoices": (pg.TXN_PAGES, ("InvoiceQueryRq",), ("InvoiceRet",), "TxnID"),
                "customers": (pg.CUSTOMER_PAGES, ("CustomerQueryRq",), ("CustomerRet",), "ListID")}


def incremental_marks(spark: SparkSession, folder: str, marks: DataFrame | None = None,
                      given: Staged | None = None) -> DataFrame:
    """Each paged entity's next mark from its accepted records; held on any failed page.

    The next mark is the greater of the old mark and the newest TimeModified
    among the entity's accepted records at or after it, whether or not the
    record replaced a stored row.
    """
    marks = marks if marks is not None else read_table(spark, folder, "sync_marks")
    per_entity = []
    for table in pg.PAGED_TABLES:
        parsed = (given[table.name][1] if given and table.name in given
                  else pg.parse_pages(pg.read_pages(spark, folder, table), table))
        recs = pg.explode_records(parsed).select(
            "feed", normalize_timestamp(ent.r("TimeModified")).alias("tm"))
        feed_to_key = F.lit(None).cast("string")
        for key, (t, feeds, _, _) in ENTITY_FEEDS.items():
            if t is table:
                for f in feeds:
                    feed_to_key = F.when(F.col("feed") == f, F.lit(key)).otherwise(feed_to_key)
        failed = (parsed.select(feed_to_key.alias("config_key"), "failed")
                  .groupBy("config_key").agg(F.max(F.col("failed").cast("int")).alias("held")))
        times = recs.select(feed_to_key.alias("config_key"), "tm")
        per_entity.append((failed, times))
    failed = per_entity[0][0]
    times = per_entity[0][1]
    for f, t in per_entity[1:]:
        failed = failed.unionByName(f)
        times = times.unionByName(t)
    old = marks.select("config_key", "mark_time")
    newest = (times.join(old, "config_key", "left")
              .filter(F.col("tm").isNotNull()
                      & (F.col("mark_time").isNull() | (F.col("tm") >= F.col("mark_time"))))
              .groupBy("config_key").agg(F.max("tm").alias("newest")))
    held = failed.groupBy("config_key").agg(F.max("held").alias("held"))
    return (marks.join(held, "config_key", "left").join(newest, "config_key", "left")
            .select("id", "config_key",
                    F.when(F.coalesce(F.col("held"), F.lit(0)) == 1, F.col("mark_time"))
                    .otherwise(F.greatest("mark_time", "newest")).alias("mark_time")))


def incremental_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the accepted records of every paged entity, then write the next marks."""
    marks = read_table(spark, folder, "sync_marks")
    given = stage_all(spark, folder)
    outcomes = full_sync_outcomes(spark, folder, marks, given=given, lookups=False)
    nxt = incremental_marks(spark, folder, marks, given).select("id", "mark_time", "config_key")
    paths = write_outcomes(spark, outcomes, marks, "incremental-sync", next_marks=nxt)
    return spark.read.parquet(paths["sync_marks"]).select("config_key", "mark_time")


def rewound_marks(marks: DataFrame, entity: str, when: dt.datetime) -> DataFrame:
    """Marks with one entity's mark set to ``when`` (a year before 1970 is raised to 1970)."""
    if when.year < 1970:
        when = when.replace(year=1970)
    fresh = marks.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("id")).select(
        "id", constant(when).alias("mark_time"),
        F.lit(entity).alias("config_key"))
    return merge.update_or_insert(marks, [("config_key", "=", entity)], {"mark_time": when},
                                  fresh)


def rewind_and_backfill(spark: SparkSession, folder: str, entity: str = "inventory",
                        when: dt.datetime = NEVER) -> DataFrame:
    """Set one entity's mark back, then run that entity's sync from the new mark.

    Returns the rewound marks (config_key, mark_time); the backfill run
    writes its tables and the marks after the replay into a run folder.
    """
    marks = rewound_marks(read_table(spark, folder, "sync_marks"), entity, when)
    marks = marks.checkpoint(eager=True)
    if entity == "inventory":
        outcome = item_sync_outcome(spark, folder, marks)
    elif entity == "customers":
        outcome = customer_sync_outcome(spark, folder, marks)
    else:
        kind = {v: k for k, v in ORDER_ENTITY.items()}.get(entity)
        outcome = order_sync_outcome(spark, folder, kind, marks) if kind else None
    if outcome is not None:
        write_outcomes(spark, [outcome], marks, f"backfill-{entity}")
    return marks.select("config_key", "mark_time")


# ---------------------------------------------------------------- error log and links

def error_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every failure of the landed pages and write-back replies, with levels."""
    ensure_checkpoint_dir(spark)
    from stockwright.sources.replies import failed_requests, parse_replies
    out = None
    for table in (pg.ITEM_PAGES, pg.TXN_PAGES, pg.CUSTOMER_PAGES, pg.LIST_PAGES):
        rows = page_errors(pg.parse_pages(pg.read_pages(spark, folder, table), table), table.name)
        out = rows if out is None else out.unionByName(rows)
    replies = parse_replies(read_table(spark, folder, "mod_replies")).filter(
        F.col("kind") == "mod").checkpoint(eager=True)
    bad = replies.filter(~F.col("well_formed")).select(
        F.lit(ERROR).alias("level"), F.lit("mod_replies").alias("source"),
        F.col("reply_id").alias("ref_id"),
        F.concat(F.lit("ill-formed "), F.col("kind"), F.lit(" reply of batch "),
                 F.col("batch_id").cast("string")).alias("note"))
    failed = failed_requests(replies).select(
        F.lit(ERROR).alias("level"), F.lit("mod_replies").alias("source"),
        F.col("reply_id").alias("ref_id"),
        F.concat(F.lit("request "), F.col("request_pos").cast("string"), F.lit(" of batch "),
                 F.col("batch_id").cast("string"), F.lit(" failed with statusCode "),
                 F.coalesce(F.col("status_code").cast("string"), F.lit("(none)")), F.lit(": "),
                 F.coalesce(F.col("status_message"), F.lit(""))).alias("note"))
    return out.unionByName(bad).unionByName(failed)


def append_links(spark: SparkSession, pages: DataFrame, table: str, run: str) -> DataFrame:
    """Append the links of landed transaction pages to a lasting table, once for each run and page.

    ``table`` is the folder of the link table, which keeps one output for each
    run.  A run that is repeated, also after it died, adds nothing twice, and pages
    that an earlier run has read are left out.  Returns the whole table.
    """
    ensure_checkpoint_dir(spark)
    earlier = finished(spark, table)
    if run not in earlier:
        stored = spark.read.parquet(*earlier.values()) if earlier else None
        if stored is not None:
            pages = pages.join(stored.select("page_id").distinct(), "page_id", "left_anti")
        # a page without links leaves a row with only its id
        records = pg.explode_records(pg.parse_pages(pages, pg.TXN_PAGES))
        links = ent.order_links(records, ("page_id",)).drop("link_pos")
        read = pages.select("page_id").join(links.select("page_id").distinct(), "page_id", "left_anti")
        rows = with_ids(links.unionByName(read, allowMissingColumns=True), stored if stored is not None else 1)
        write_once(rows, table, run)
        earlier = finished(spark, table)
    return with_defaults(spark.read.parquet(*earlier.values()).where("base_id is not null"), "order_link_state")


def table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Links of every transaction record in accepted pages appended to the folder's link table."""
    source = table_path(folder, pg.TXN_PAGES.name)
    tag = hashlib.sha1(source.encode()).hexdigest()
    place = f"{ensure_checkpoint_dir(spark).rstrip('/')}/stockwright-appended/{tag}"
    return append_links(spark, pg.read_pages(spark, folder, pg.TXN_PAGES), place, state_of(spark, source))


# ---------------------------------------------------------------- bootstrap

def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def schema_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Create every missing target table with its layout; seed marks and prefixes.

    Existing tables are read, never changed or copied: only the tables that
    are missing, and the two seeded configuration tables with their missing
    mark keys and prefixes added, are written to a run folder (as concurrent
    jobs).  The result lists each table, whether it existed, its column count
    and its rows.
    """
    from stockwright.sources.tables import SEED_MARK_KEYS, SEED_PREFIXES
    out = new_run_dir(spark, "bootstrap")
    existed = {name: _exists(spark, table_path(folder, name)) for name in LAYOUTS}
    written: dict[str, DataFrame] = {}
    for name in LAYOUTS:
        df = spark.read.parquet(table_path(folder, name)) if existed[name] else None
        if name == "sync_marks":
            df = df if df is not None else empty_table(spark, name)
            seed = spark.createDataFrame([(k,) for k in SEED_MARK_KEYS], "config_key string")
            missing = seed.join(df.select("config_key"), "config_key", "left_anti")
            df = df.unionByName(with_defaults(with_ids(missing, df), "sync_marks"))
        elif name == "reorder_prefixes":
            df = df if df is not None else empty_table(spark, name)
            seed = spark.createDataFrame([(p,) for p in SEED_PREFIXES], "prefix string")
            missing = seed.join(df.select("prefix"), "prefix", "left_anti")
            df = df.unionByName(with_defaults(with_ids(missing, df), "reorder_prefixes"))
        elif df is None:
            df = empty_table(spark, name)
        else:
            continue
        written[name] = with_defaults(df, name)
    with ThreadPoolExecutor(max_workers=8) as pool:
        jobs = [pool.submit(df.write.parquet, table_path(out, name))
                for name, df in written.items()]
        for job in jobs:
            job.result()
    report, counts = [], None
    for name in LAYOUTS:
        location = table_path(out, name) if name in written else table_path(folder, name)
        report.append((name, existed[name], len(LAYOUTS[name].fields)))
        c = spark.read.parquet(location).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    listing = spark.createDataFrame(report, "table_name string, existed boolean, columns int")
    return listing.join(counts, "table_name")
