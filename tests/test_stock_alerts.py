"""Stock alerts against a plain walk through each item's versions."""
import os
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockwright.plans import feeds
from stockwright.sources.tables import read_table
from stockwright.streaming.stock_alerts import stock_alerts


def plain_alerts(spark, folder):
    versions = defaultdict(dict)
    for i in read_table(spark, folder, "inventory_state").collect():
        versions[i.list_id][i.time_modified] = ((), i)
    landed = {p.page_id: p.landed_at for p in read_table(spark, folder, "item_pages").select("page_id", "landed_at").collect()}
    for i in feeds.inventory_items(spark, folder).collect():
        if i.time_modified:
            order = landed[i.page_id], i.page_id, i.record_pos
            known = versions[i.list_id].get(i.time_modified, ((), None))
            versions[i.list_id][i.time_modified] = max(known, (order, i), key=lambda v: v[0])
    found = set()
    for item, times in versions.items():
        start = None
        for time, (_, i) in sorted(times.items()):
            low = i.product_type != "ItemServiceRet" and i.in_stock + i.on_order < i.reorder_point
            if low and not start:
                start = item, time, i.in_stock, i.on_order, i.reorder_point
            elif start and not low:
                found.add((*start[:2], time, *start[2:]))
                start = None
        if start:
            found.add((*start[:2], None, *start[2:]))
    return found


def test_alerts_do_not_depend_on_batches_or_restarts(spark, small, tmp_path):
    folder, state = str(tmp_path / "tables"), str(tmp_path / "state")
    os.mkdir(folder)
    os.symlink(f"{small}/inventory_state.parquet", f"{folder}/inventory_state.parquet")
    pages = read_table(spark, small, "item_pages").withColumn(
        "part", F.ntile(3).over(Window.orderBy(F.xxhash64("page_id"))))  # old versions land late
    for part in (1, 2, 3):
        pages.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{folder}/item_pages.parquet")
        if part != 2:
            got = {tuple(r) for r in stock_alerts(spark, folder, state, per_batch=1).collect()}
    want = plain_alerts(spark, folder)
    assert got == want and len(want) > 10
    assert any(a[2] for a in want)
    assert {tuple(r) for r in stock_alerts(spark, folder, state).collect()} == want
