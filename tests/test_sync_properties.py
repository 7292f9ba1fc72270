"""Properties of the syncs and the plan: reruns change nothing, partitioning does not matter."""
import os
import tempfile

from pyspark.sql import functions as F

from stockwright.plans import stored, sync
from stockwright.sources.tables import read_table

STORED = ("inventory_state", "bom_state", "order_state", "order_line_state", "address_state",
          "sync_marks", "reorder_prefixes")
PAGES = ("item_pages", "txn_pages", "customer_pages", "list_pages")


LASTING = ("customer_state", "order_link_state", "price_level_state", "sales_terms_state", "tax_code_state",
           "sales_rep_state")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _full_sync(spark, folder):
    marks = read_table(spark, folder, "sync_marks")
    return sync.write_outcomes(spark, sync.full_sync_outcomes(spark, folder, marks), marks, "t")


def test_sync_over_its_own_output_changes_nothing(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    first = _full_sync(spark, src)
    # a folder holding the same pages and the first run's tables and marks
    root = tempfile.mkdtemp(prefix="rerun-test-")
    for name in PAGES:
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    for name in (*STORED, *LASTING):
        path = first.get(name, f"{src}/{name}.parquet")
        spark.read.parquet(path).write.parquet(f"{root}/{name}.parquet")
    second = _full_sync(spark, root)
    for name in ("inventory_state", "order_state", "order_line_state", "sync_marks", "bom_state", *LASTING):
        a, b = (spark.read.parquet(run[name]) for run in (first, second))
        if name == "order_link_state":  # the links of orders that arrive again take new ids
            a, b = a.drop("id"), b.drop("id")
        assert _same(a, b), name
    # addresses keep their ids; nothing new is created on the rerun
    assert _same(spark.read.parquet(first["address_state"]),
                 spark.read.parquet(second["address_state"]))


def test_older_pages_change_no_newer_row(spark, data_root, tmp_path):
    """The stored rows are made newer than all pages for the test."""
    src = os.path.join(data_root, "sf0.001")
    first, root = _full_sync(spark, src), str(tmp_path)
    for name in (*PAGES, *STORED, *LASTING):
        df = spark.read.parquet(first.get(name, f"{src}/{name}.parquet"))
        if name in ("inventory_state", "order_state", "customer_state"):
            df = df.withColumn("time_modified", F.lit("2030-01-01").cast("timestamp_ntz"))
        if name == "sync_marks":
            df = df.withColumn("mark_time", F.lit("1970-01-01").cast("timestamp_ntz"))
        df.write.parquet(f"{root}/{name}.parquet")
    second = _full_sync(spark, root)
    for name in ("inventory_state", "bom_state", "order_state", "order_line_state", "customer_state", "address_state"):
        assert _same(read_table(spark, root, name), spark.read.parquet(second[name])), name


def test_rerun_with_same_inputs_gives_same_tables(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    a, b = _full_sync(spark, src), _full_sync(spark, src)
    for name in ("inventory_state", "order_state", "order_line_state", "address_state",
                 "customer_state", "sync_marks", "sync_summary"):
        assert _same(spark.read.parquet(a[name]), spark.read.parquet(b[name])), name


def test_plan_does_not_depend_on_partitioning(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(stored.replenishment_plan(spark, folder))
            results.append(stored.change_batches(spark, folder))
        assert _same(results[0], results[2])
        assert _same(results[1], results[3])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
