"""Spark page jobs against a plain ElementTree reading of the same pages."""
import os
import re
import xml.etree.ElementTree as ET

import pandas as pd

from stockwright.plans import feeds

NUMBER = r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _num(x):
    return float(x) if x is not None and re.fullmatch(NUMBER, x) else 0.0


def _trunc(x, default):
    if x is None or x == "":
        return default
    return int(float(x)) if re.fullmatch(NUMBER, x) else 0


def _text(e, tag):
    c = e.find(tag)
    return "" if c is None or c.text is None else c.text


def _pages(folder, table):
    return pd.read_parquet(os.path.join(folder, f"{table}.parquet"))


def test_inventory_items_match_elementtree(spark, small):
    expected = []
    for p in _pages(small, "item_pages").itertuples():
        try:
            root = ET.fromstring(p.payload)
        except ET.ParseError:
            continue
        rs = root.find("QBXMLMsgsRs")[0]
        if rs.get("statusCode") != "0":
            continue
        for pos, rec in enumerate(rs, 1):
            ref = rec.find("UnitOfMeasureSetRef")
            expected.append((p.page_id, pos, _text(rec, "ListID"), rec.tag, _text(rec, "Name"),
                             _num(rec.findtext("QuantityOnHand")), _num(rec.findtext("SalesPrice")),
                             "" if ref is None else _text(ref, "FullName"),
                             1 if rec.findtext("IsActive") == "true" else 0,
                             _trunc(rec.findtext("ReorderPoint"), 0),
                             _trunc(rec.findtext("Max"), -1), _text(rec, "EditSequence")))
    got = (feeds.inventory_items(spark, small)
           .select("page_id", "record_pos", "list_id", "product_type", "name", "in_stock", "price",
                   "uofm", "is_active", "reorder_point", "max_inv", "edit_sequence").collect())
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_status_and_quarantine_match_elementtree(spark, small):
    expected, bad = {}, set()
    for table in ("item_pages", "txn_pages", "customer_pages", "list_pages"):
        for p in _pages(small, table).itertuples():
            try:
                root = ET.fromstring(p.payload)
            except ET.ParseError:
                bad.add((p.feed, p.page_id))
                expected[(p.feed, p.page_id)] = -10
                continue
            rs = root.find("QBXMLMsgsRs")[0]
            code = int(rs.get("statusCode"))
            rem = rs.get("iteratorRemainingCount")
            expected[(p.feed, p.page_id)] = (-100000 + code) if code else int(rem or 0)
    got = {(r.feed, r.page_id): r.outcome for r in feeds.response_status(spark, small).collect()}
    assert got == expected
    quarantined = {(r.feed, r.page_id) for r in feeds.xml_quarantine(spark, small).collect()}
    assert quarantined == bad
