"""The page stream ends where a batch full sync ends, whatever the batches and restarts."""
import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockwright.plans import sync
from stockwright.sources.tables import read_table
from stockwright.streaming import page_stream as ps

STORED = ("inventory_state", "bom_state", "order_state", "order_line_state", "address_state",
          "sync_marks", "reorder_prefixes")
PAGES = ("item_pages", "txn_pages", "customer_pages")


def _landing_folder(spark, src, root):
    """A copy of the stored tables, and page tables as folders split into three landings."""
    for name in STORED:
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    landings = {}
    for name in PAGES:
        pages = spark.read.parquet(f"{src}/{name}.parquet")
        ranked = pages.withColumn("_part", F.ntile(3).over(Window.orderBy("landed_at", "page_id")))
        landings[name] = [ranked.filter(F.col("_part") == k).drop("_part") for k in (1, 2, 3)]
    return landings


def _land(landings, root, k):
    for name, parts in landings.items():
        parts[k].coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")


def read_rows(spark, path):
    return spark.read.parquet(path)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


TABLES = ("inventory_state", "bom_state", "order_state", "order_line_state", "customer_state", "address_state",
          "sync_marks", "error_log", "quarantine")


def _batch_sync(spark, root):
    marks = read_table(spark, root, "sync_marks")
    return sync.write_outcomes(spark, sync.full_sync_outcomes(spark, root, marks, lookups=False), marks, "batch")


def _assert_same_tables(spark, a, b):
    for name in TABLES:
        x, y = (spark.read.parquet(paths[name]) for paths in (a, b))
        if name == "bom_state":  # new lines take any free id
            x, y = x.drop("id"), y.drop("id")
        assert _same(x, y), name


PAGE = ('<QBXML><QBXMLMsgsRs><ItemQueryRs statusCode="0"><ItemInventoryRet><ListID>made-up</ListID>'
        '<TimeModified>2026-06-{day}T10:00:00</TimeModified><Name>{name}</Name>'
        '</ItemInventoryRet></ItemQueryRs></QBXMLMsgsRs></QBXML>')


def test_a_replaced_file_counts(spark, data_root):
    """The pages are made up for the test: the first is broken, then it is landed anew."""
    src, root = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="stream-test-")
    for name in (*STORED, "txn_pages", "customer_pages"):
        os.symlink(f"{src}/{name}.parquet", f"{root}/{name}.parquet")
    os.mkdir(f"{root}/item_pages.parquet")

    def land(file, page, payload):
        rows = spark.createDataFrame([(page, "ItemQueryRq", page, payload)],
                                     "page_id long, feed string, page_no int, payload string")
        rows = rows.withColumn("landed_at", F.lit("2026-07-01 00:00:00").cast("timestamp_ntz"))
        rows.toPandas().to_parquet(f"{root}/item_pages.parquet/{file}.parquet", coerce_timestamps="us")

    def sync_once():
        paths = ps.streaming_sync_paths(spark, root, os.path.join(root, "_stream"))
        item = read_rows(spark, paths["inventory_state"]).where("list_id = 'made-up'").collect()
        mark = read_rows(spark, paths["sync_marks"]).where("config_key = 'inventory'").first().mark_time
        return [r.name for r in item], mark

    old = read_table(spark, src, "sync_marks").where("config_key = 'inventory'").first().mark_time
    land("a", 1, "<QBXML>")
    land("b", 2, PAGE.format(day="02", name="second"))
    assert sync_once() == (["second"], old)  # a failed page holds the mark
    land("a", 1, PAGE.format(day="03", name="third"))
    assert sync_once() == (["third"], dt.datetime(2026, 6, 3, 10))
    land("b", 2, PAGE.format(day="01", name="older"))
    assert sync_once() == (["third"], dt.datetime(2026, 6, 3, 10))
    land("a", 1, PAGE.format(day="02", name="corrected"))  # what the file said before is gone
    assert sync_once() == (["corrected"], dt.datetime(2026, 6, 2, 10))


def test_nothing_has_landed_yet(spark, data_root):
    src, root = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="stream-test-")
    for name in STORED:
        os.symlink(f"{src}/{name}.parquet", f"{root}/{name}.parquet")
    for name in PAGES:
        os.mkdir(f"{root}/{name}.parquet")
    paths = ps.streaming_sync_paths(spark, root, os.path.join(root, "_stream"))
    assert _same(read_rows(spark, paths["inventory_state"]), read_table(spark, src, "inventory_state"))
