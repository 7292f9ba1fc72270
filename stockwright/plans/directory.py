"""Customer names, transaction links and lookup names that last from sync to sync.

Each table row keeps the version that wrote it, so a run merges what arrived
with what earlier runs stored, and the newest version wins however the pages
are spread over runs.  Repeating a run changes no table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.columns import normalize_timestamp
from stockwright.operators import entities as ent
from stockwright.plans.sync import page_errors
from stockwright.session import ensure_checkpoint_dir, new_run_dir
from stockwright.sources import pages as pg
from stockwright.sources.tables import table_path

# Lookup table -> record kinds, in rising precedence where an id occurs under several.
LOOKUP_KINDS = {"price_level": [("CustomerTypeRet",)],
                "salesterms": [("StandardTermsRet", "DateDrivenTermsRet")],
                "taxcodes": [("SalesTaxCodeRet",), ("ItemSalesTaxRet",)],
                "salesreps": [("SalesRepRet",)]}
TABLES = ("customers", "orderlinks", *LOOKUP_KINDS)


def _arrived(records: DataFrame, key: str, first: Column, name: Column, links: Column) -> DataFrame:
    """Records as table rows; ``first`` leads the order of a key's versions."""
    return records.select(ent.text(key).alias("id"), name.alias("name"), links.alias("links"),
                          F.struct(first.alias("first"), *ent.LATEST).alias("version"))


def sync_directory(spark: SparkSession, txn_pages: DataFrame, customer_pages: DataFrame,
                   list_pages: DataFrame, stored: str | None = None) -> str:
    """Merge landed pages into the tables of an earlier run and return the new run's folder.

    ``stored`` is the folder that the earlier run returned; None starts with
    empty tables.  Pages that are ill-formed or report an error change nothing
    and are logged in the run's ``error_log`` table.
    """
    ensure_checkpoint_dir(spark)
    parsed = {table: pg.parse_pages(pages, table).checkpoint()
              for table, pages in ((pg.TXN_PAGES, txn_pages), (pg.CUSTOMER_PAGES, customer_pages),
                                   (pg.LIST_PAGES, list_pages))}
    modified = normalize_timestamp(ent.r("TimeModified"))
    no_links = F.array().cast("array<struct<TxnID:string,TxnType:string>>")
    rows = {
        "customers": _arrived(pg.explode_records(parsed[pg.CUSTOMER_PAGES]), "ListID", modified,
                              ent.text("FullName"), no_links),
        # a transaction without links keeps its row, so that no older version brings links back
        "orderlinks": _arrived(pg.explode_records(parsed[pg.TXN_PAGES]), "TxnID", modified,
                               F.lit(""), F.coalesce(ent.r("LinkedTxn"), no_links))}
    entries = pg.explode_records(parsed[pg.LIST_PAGES])
    for table, kinds in LOOKUP_KINDS.items():
        rank = F.coalesce(*[F.when(F.col("record_tag").isin(*tags), n) for n, tags in enumerate(kinds)])
        name = (ent.ref_name(ent.r("SalesRepEntityRef")) if table == "salesreps" else ent.text("Name"))
        rows[table] = _arrived(entries.filter(rank.isNotNull()), "ListID", rank, name, no_links)
    run = new_run_dir(spark, "directory")
    for table, arrived in rows.items():
        if stored:
            arrived = arrived.unionByName(spark.read.parquet(table_path(stored, table)))
        ent.latest(arrived, "id", ["version"]).write.parquet(table_path(run, table))
    errors = None
    for table, pages in parsed.items():
        found = page_errors(pages, table.name)
        errors = found if errors is None else errors.unionByName(found)
    errors.write.parquet(table_path(run, "error_log"))
    return run


def directory_rows(spark: SparkSession, run: str) -> DataFrame:
    """The six tables of a run as one listing: list_table, id, link_pos, link_id, name."""
    out = None
    for table in TABLES:
        rows = spark.read.parquet(table_path(run, table))
        if table == "orderlinks":
            rows = (rows.select("id", F.posexplode("links").alias("pos", "link"))
                    .select("id", (F.col("pos") + 1).alias("link_pos"),
                            ent.text_or_empty("link.TxnID").alias("link_id"),
                            ent.text_or_empty("link.TxnType").alias("name")))
        else:
            rows = rows.select("id", F.lit(0).alias("link_pos"), F.lit("").alias("link_id"), "name")
        rows = rows.select(F.lit(table).alias("list_table"), "*")
        out = rows if out is None else out.unionByName(rows)
    return out
