"""Next sync marks against a brute-force reading of the pages."""
import datetime as dt
import os
import re
import xml.etree.ElementTree as ET

import pandas as pd
import pytest

from stockwright.plans import sync

FEEDS = {"ItemQueryRq": "inventory", "SalesOrderQueryRq": "salesorders",
         "EstimateQueryRq": "estimates", "InvoiceQueryRq": "invoices",
         "CustomerQueryRq": "customers"}
RECORD_TAGS = {"ItemInventoryRet", "ItemInventoryAssemblyRet", "ItemServiceRet", "SalesOrderRet",
               "EstimateRet", "InvoiceRet", "CustomerRet"}
STAMP = re.compile(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?")


def _wall_clock(text):
    t = (text or "").strip()
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
        return dt.datetime.fromisoformat(t + " 12:00:00")
    m = STAMP.fullmatch(t)
    if not m:
        return None
    try:
        return dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2)}{m.group(3) or ''}")
    except ValueError:
        return None


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_incremental_marks_match_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    old = {r.config_key: r.mark_time for r in
           pd.read_parquet(f"{folder}/sync_marks.parquet").itertuples()}
    held, newest = {}, {}
    for table in ("item_pages", "txn_pages", "customer_pages"):
        for p in pd.read_parquet(f"{folder}/{table}.parquet").itertuples():
            key = FEEDS[p.feed]
            try:
                rs = ET.fromstring(p.payload).find("QBXMLMsgsRs")[0]
                code = int((rs.get("statusCode") or "x").strip())
            except (ET.ParseError, TypeError, IndexError, ValueError):
                held[key] = True
                continue
            if code not in (0, 1):
                held[key] = True
            if code != 0:
                continue
            for rec in rs:
                if rec.tag not in RECORD_TAGS:
                    continue
                tm = _wall_clock(rec.findtext("TimeModified"))
                mark = pd.Timestamp(old[key]).to_pydatetime()
                if tm is not None and tm >= mark:
                    newest[key] = max(newest.get(key, tm), tm)
    want = {}
    for key, mark in old.items():
        mark = pd.Timestamp(mark).to_pydatetime()
        want[key] = mark if held.get(key) or key not in newest else max(mark, newest[key])
    got = {r.config_key: r.mark_time for r in sync.incremental_sync(spark, folder).collect()}
    assert got == want
