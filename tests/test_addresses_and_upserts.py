"""Address get-or-create on built rows; line upserts and held marks against brute force.

Customer ids and addresses below are made up for the tests.
"""
import os
import xml.etree.ElementTree as ET

import pandas as pd

from stockwright.operators import addresses as addr
from stockwright.plans import stored, sync
from stockwright.sources.tables import read_table

ADDR_SCHEMA = ("id long, customer_list_id string, address1 string, address2 string, "
               "address3 string, address4 string, address5 string, city string, state string, "
               "country string, postal_code string")
FEED_SCHEMA = ADDR_SCHEMA.split(", ", 1)[1]


def _row(owner, a1, city="Springfield", pc="01234"):
    return (owner, a1, "", "", "", "", city, "ST", "USA", pc)


def _empty(owner):
    return (owner, "", "", "", "", "", "", "", "", "")


def test_get_or_create_keeps_ids_and_matches_ignoring_case(spark):
    stored_rows = [(7, *_row("C1", "1 Main St")), (3, *_empty("C1")),
                   (9, *_row("C2", "5 Oak Ave"))]
    dim = spark.createDataFrame(stored_rows, ADDR_SCHEMA)
    feed = spark.createDataFrame([
        _row("C1", "1 MAIN ST"),          # same key as id 7 (case only)
        _row("C1", " 1 Main St"),         # leading space: a new key
        _row("c1", "1 Main St"),          # owner ids compare exactly: a new key
        _row("C2", "5 Oak Ave", pc="1234"),  # postal code without its leading zero: new
        _row("C2", "5 oak ave", pc="1234"),  # same key as the row above, other spelling
        _empty("C3"), _empty("C3"),       # the all-empty address of a new owner, twice
    ], FEED_SCHEMA)
    out = addr.get_or_create(dim, feed).collect()
    by_id = {r.id: r for r in out}
    assert {7, 3, 9} <= set(by_id) and by_id[7].address1 == "1 Main St"
    new = [r for r in out if r.id not in (7, 3, 9)]
    assert len(new) == 4
    assert min(r.id for r in new) > 9 and len({r.id for r in new}) == 4
    c2 = [r for r in new if r.customer_list_id == "C2"]
    assert [r.address1 for r in c2] == ["5 Oak Ave"]  # smallest spelling in binary order
    refs = spark.createDataFrame(
        [("T1", "C1", ("1 main st", "", "", "", "", "SPRINGFIELD", "st", "usa", "01234"),
          None)],
        "record_key string, owner string, ship struct<Addr1:string,Addr2:string,Addr3:string,"
        "Addr4:string,Addr5:string,City:string,State:string,Country:string,PostalCode:string>, "
        "bill struct<Addr1:string,Addr2:string,Addr3:string,Addr4:string,Addr5:string,"
        "City:string,State:string,Country:string,PostalCode:string>")
    ids = addr.resolve(refs, spark.createDataFrame(stored_rows, ADDR_SCHEMA)).collect()[0]
    # the bill address is absent: it is the owner's all-empty address (id 3)
    assert (ids.ship_address_id, ids.bill_address_id) == (7, 3)
    none = addr.resolve(refs.selectExpr("record_key", "'C9' as owner", "ship", "bill"),
                        spark.createDataFrame(stored_rows, ADDR_SCHEMA)).collect()[0]
    assert (none.ship_address_id, none.bill_address_id) == (-1, -1)


def _num(x):
    try:
        return float(x) if x not in (None, "") and x.strip() == x else 0.0
    except ValueError:
        return 0.0


def test_bulk_upsert_matches_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    pages = pd.read_parquet(f"{folder}/txn_pages.parquet")
    arrivals = {}
    for p in pages.itertuples():
        try:
            root = ET.fromstring(p.payload)
        except ET.ParseError:
            continue
        for rs in root.find("QBXMLMsgsRs"):
            if (rs.get("statusCode") or "").strip() != "0":
                continue
            for pos, rec in enumerate(rs, start=1):
                for ln_pos, ln in enumerate(rec.findall("*"), start=1):
                    if not ln.tag.endswith("LineRet"):
                        continue
                    line_id = (ln.findtext("TxnLineID") or "")
                    rank = (p.landed_at, p.page_id, pos, ln_pos)
                    if line_id not in arrivals or arrivals[line_id][0] < rank:
                        arrivals[line_id] = (rank, rec.findtext("TxnID") or "",
                                             _num(ln.findtext("Quantity")))
    table = pd.read_parquet(f"{folder}/order_line_state.parquet").drop_duplicates("line_id")
    want = {r.line_id: (r.txn_id, r.quantity) for r in table.itertuples()}
    want.update({k: (v[1], v[2]) for k, v in arrivals.items()})
    got = {r.line_id: (r.txn_id, r.quantity)
           for r in stored.bulk_upsert(spark, folder).select("line_id", "txn_id",
                                                             "quantity").collect()}
    assert len(got) == len(want)
    assert got == want


def test_marks_hold_on_failed_pages(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    failed = {}
    for table in ("item_pages", "txn_pages", "customer_pages"):
        for p in pd.read_parquet(f"{folder}/{table}.parquet").itertuples():
            try:
                rs = ET.fromstring(p.payload).find("QBXMLMsgsRs")[0]
                code = int((rs.get("statusCode") or "x").strip())
                bad = code not in (0, 1)
            except (ET.ParseError, TypeError, IndexError, ValueError):
                bad = True
            failed[p.feed] = failed.get(p.feed, False) or bad
    entity_feed = {"inventory": "ItemQueryRq", "salesorders": "SalesOrderQueryRq",
                   "estimates": "EstimateQueryRq", "invoices": "InvoiceQueryRq",
                   "customers": "CustomerQueryRq"}
    marks = read_table(spark, folder, "sync_marks")
    old = {r.config_key: r.mark_time for r in marks.collect()}
    summary = {r.entity: r for r in spark.read.parquet(
        sync.write_outcomes(spark, sync.full_sync_outcomes(spark, folder, marks, lookups=False),
                            marks, "marks-test")["sync_summary"]).collect()}
    assert any(failed.values()) and not all(failed.values())
    for entity, feed in entity_feed.items():
        held = failed.get(feed, False)
        assert summary[entity].status == ("held" if held else "ok"), entity
        if held:
            assert summary[entity].mark == old[entity], entity
        else:
            assert summary[entity].mark >= old[entity], entity
