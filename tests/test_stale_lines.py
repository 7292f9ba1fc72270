"""Stale stored lines against a brute-force reading of the transaction pages."""
import datetime as dt
import os
import re
import xml.etree.ElementTree as ET

import pandas as pd

from stockwright.plans import feeds

TXN_TAGS = {"SalesOrderRet", "EstimateRet", "InvoiceRet"}
STAMP = re.compile(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?")


def _wall_clock(text):
    t = (text or "").strip()
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
        return dt.datetime.fromisoformat(t + " 12:00:00")
    m = STAMP.fullmatch(t)
    return dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2)}{m.group(3) or ''}") if m else None


def test_stale_lines_match_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    best = {}
    for p in pd.read_parquet(f"{folder}/txn_pages.parquet").itertuples():
        try:
            rs = ET.fromstring(p.payload).find("QBXMLMsgsRs")[0]
        except (ET.ParseError, TypeError, IndexError):
            continue
        if (rs.get("statusCode") or "").strip() != "0":
            continue
        for pos, rec in enumerate((r for r in rs if r.tag in TXN_TAGS), start=1):
            tm = _wall_clock(rec.findtext("TimeModified"))
            rank = (tm is not None, tm or dt.datetime.min, p.landed_at, p.page_id, pos)
            key = rec.findtext("TxnID") or ""
            if key not in best or best[key][0] < rank:
                lines = {ln.findtext("TxnLineID") or "" for ln in rec
                         if ln.tag.endswith("LineRet")}
                best[key] = (rank, tm, lines)
    stored_tm = {r.txn_id: r.time_modified for r in
                 pd.read_parquet(f"{folder}/order_state.parquet").itertuples()}
    replacing = {}
    for key, (_, tm, lines) in best.items():
        old = stored_tm.get(key)
        old = None if old is None or pd.isna(old) else pd.Timestamp(old).to_pydatetime()
        if old is None or tm is None or tm >= old:
            replacing[key] = lines
    table = pd.read_parquet(f"{folder}/order_line_state.parquet").drop_duplicates("line_id")
    want = {(r.txn_id, r.line_id) for r in table.itertuples()
            if r.txn_id in replacing and r.line_id not in replacing[r.txn_id]}
    got = {(r.txn_id, r.line_id) for r in feeds.stale_lines(spark, folder).collect()}
    assert got == want
