"""Reports against plain Python over the same tables, and on rows made up for the test."""
import datetime as dt
import math
import os
import xml.etree.ElementTree as ET
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stockwright.operators.components import connected_components
from stockwright.operators.shortages import cascade_shortages
from stockwright.plans import directory, reports
from stockwright.sources.tables import read_table

PAGE_COLUMNS = "page_id long, feed string, landed_at timestamp_ntz, page_no int, payload string"


def response(name, body, code=0):
    return (f'<?xml version="1.0" ?><QBXML><QBXMLMsgsRs><{name} requestID="1" statusCode="{code}" '
            f'statusMessage="a > b">{body}</{name}></QBXMLMsgsRs></QBXML>')


def pages(spark, feed, *payloads):
    start = dt.datetime(2026, 6, 1)
    return spark.createDataFrame([(i, feed, start + dt.timedelta(hours=i), i, p)
                                  for i, p in enumerate(payloads, 1)], PAGE_COLUMNS)


def accepted_records(spark, folder, table):
    """(landed_at, page_id, position, element) of each record, read with ElementTree."""
    for p in read_table(spark, folder, table).collect():
        try:
            answer = ET.fromstring(p.payload)[0][0]
        except ET.ParseError:
            continue
        if answer.get("statusCode") == "0":
            for position, record in enumerate(answer, 1):
                yield p.landed_at, p.page_id, position, record


def modified(record):
    text = (record.findtext("TimeModified") or "").strip()
    text += "T12:00:00" if len(text) == 10 else ""  # a bare date means noon
    return dt.datetime.fromisoformat(text[:19]) if len(text) >= 19 else None


def close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, abs_tol=2e-6))


def test_shortages_pass_down_and_stop_at_cycles(spark):
    items = spark.createDataFrame(
        [("top", 10.0, 4.0), ("mid", 0.0, 2.0), ("leaf", 1.0, 0.0), ("own", 1.0, 0.0),
         ("below", 0.0, 0.0), ("alone", 1.0, 5.0)], "list_id string, ordered double, available double")
    bom = spark.createDataFrame(
        [(1, "mid", "top", 2.0), (2, "mid", "top", 2.0), (3, "leaf", "mid", 3.0), (4, "leaf", "top", 1.0),
         (5, "own", "own", 1.0), (6, "below", "own", 1.0), (7, "alone", "unknown", 9.0)],
        "id long, list_id string, reference_list_id string, quantity double")
    got = {r.list_id: (r.built_in, r.shortage) for r in cascade_shortages(items, bom).collect()}
    assert got == {"top": (0, 6), "mid": (12, 10), "leaf": (36, 37), "own": (None, None),
                   "below": (None, None), "alone": (0, 0)}
    assert cascade_shortages(items.limit(0), bom).count() == 0


def test_material_shortages_match_a_recursive_reading(spark, small):
    items = {i.list_id: i for i in read_table(spark, small, "inventory_state").collect()
             if i.product_type != "ItemServiceRet"}
    open_orders = {o.txn_id for o in read_table(spark, small, "order_state").collect()
                   if (o.order_type, o.status, o.is_invoiced) == ("SO", 1, 0)}
    lines = {x.line_id: x for x in read_table(spark, small, "order_line_state").collect()}
    ordered, parents = defaultdict(float), defaultdict(set)
    for x in lines.values():
        if x.txn_id in open_orders:
            ordered[x.item_list_id] += max(x.quantity - x.invoiced, 0)
    for b in read_table(spark, small, "bom_state").collect():
        if b.list_id in items and b.reference_list_id in items:
            parents[b.list_id].add((b.reference_list_id, b.quantity))

    def built_in(item, above=()):
        if item in above:
            return None
        total = 0.0
        for parent, quantity in parents[item]:
            inherited = built_in(parent, (*above, item))
            if inherited is None:
                return None
            total += quantity * shortage(parent, inherited)
        return total

    def shortage(item, inherited):
        return max(ordered[item] + inherited - items[item].in_stock - items[item].on_order, 0)

    got = {r.list_id: r for r in reports.material_shortages(spark, small).collect()}
    assert got.keys() == items.keys()
    for item, row in got.items():
        expected = built_in(item)
        assert close(row.ordered, ordered[item]) and close(row.built_in, expected)
        assert close(row.shortage, None if expected is None else shortage(item, expected))


def test_item_history_has_no_gaps(spark, small):
    versions = {}
    for i in read_table(spark, small, "inventory_state").collect():
        versions[i.list_id, i.time_modified] = ((dt.datetime.min, 0, 0), i.name)
    for *arrival, record in accepted_records(spark, small, "item_pages"):
        if modified(record):
            key = record.findtext("ListID"), modified(record)
            versions[key] = max(versions.get(key, ((dt.datetime.min, 0, 0), "")),
                                (tuple(arrival), record.findtext("Name") or ""))
    got = reports.item_history(spark, small).collect()
    assert {(r.list_id, r.valid_from): r.name for r in got} == {k: v[1] for k, v in versions.items()}
    assert len(got) == len(versions)
    times = defaultdict(list)
    for item, since in sorted(versions):
        times[item].append(since)
    for r in got:
        later = [t for t in times[r.list_id] if t > r.valid_from]
        assert r.valid_to == (later[0] if later else None)


def test_receivables_match_a_plain_sum(spark, small):
    as_of, owed, source = dt.date(2026, 6, 1), defaultdict(lambda: defaultdict(float)), {}
    for o in read_table(spark, small, "order_state").collect():
        if o.order_type == "IN" and o.balance != 0:
            days = 0 if o.due_date == dt.date(1970, 1, 1) else (as_of - o.due_date).days
            age = ("not_due" if days <= 0 else "days_1_30" if days <= 30 else "days_31_60" if days <= 60
                   else "days_61_90" if days <= 90 else "over_90")
            owed[o.customer_list_id][age] += o.balance
    for *arrival, record in accepted_records(spark, small, "customer_pages"):
        version = (modified(record) or dt.datetime.min, *arrival)
        key = record.findtext("ListID")
        source[key] = max(source.get(key, (version, 0)), (version, float(record.findtext("Balance") or 0)))
    got = {r.customer_list_id: r for r in reports.receivables_statement(spark, small).collect()}
    assert got.keys() == owed.keys() | source.keys()
    for key, row in got.items():
        total = sum(owed[key].values())
        assert all(close(row[a], owed[key][a]) for a in ("not_due", "days_1_30", "days_31_60", "days_61_90", "over_90"))
        assert close(row.open_total, total)
        assert close(row.source_balance, source[key][1] if key in source else None)
        assert close(row.difference, source[key][1] - total if key in source else None)


def test_order_tracking_lists_each_line_once(spark, small):
    orders = {o.txn_id: o for o in read_table(spark, small, "order_state").collect()
              if o.order_type in ("SO", "ES")}
    skus = {i.list_id: i.sku for i in read_table(spark, small, "inventory_state").collect()}
    lines = defaultdict(dict)
    for x in read_table(spark, small, "order_line_state").collect():
        lines[x.txn_id][x.line_id] = (x.line_id, skus.get(x.item_list_id) or "", x.description or "",
                                      x.quantity, x.invoiced)
    addresses = {a.id: [v for v in (a.address1, a.address2, a.address3, a.address4, a.address5, a.city,
                                    a.state, a.postal_code, a.country) if v]
                 for a in read_table(spark, small, "address_state").collect()}
    names = {r.findtext("ListID"): r.findtext("Name") for *_, r in sorted(
        accepted_records(spark, small, "list_pages"), key=lambda r: r[:3]) if "Terms" in r.tag}
    got = reports.order_tracking(spark, small).collect()
    assert sorted(r.txn_id for r in got) == sorted(orders)
    for r in got:
        order = orders[r.txn_id]
        assert [tuple(x) for x in r.lines] == [lines[r.txn_id][k] for k in sorted(lines[r.txn_id])]
        assert r.ship_to == addresses.get(order.ship_address_id, [])
        assert r.terms == names.get(order.terms_id, "")
        assert r.ship_date == (None if order.ship_date == dt.date(1970, 1, 1) else order.ship_date)


def test_catalogue_reads_kinds_nobody_listed(spark):
    def item(tag, key, since, name, more=""):
        return (f"<{tag}><ListID>{key}</ListID><TimeModified>{since}</TimeModified><Name>{name}</Name>"
                f"{more}<IsActive>true</IsActive></{tag}>\n")
    old, new = "2026-01-01T10:00:00-05:00", "2026-02-01T10:00:00-05:00"
    good = response("ItemQueryRs", "<!-- <Not><ListID>9</ListID></Not> -->" + item("Odd-Kind", "1", new, "a &lt; b")
                    + item("Bundle", "2", old, "two", "<Part><Bundles>x</Bundles></Part>") + "<Nothing/>"
                    + item("BundleGroup", "3", old, "three"))
    landed = pages(spark, "ItemQueryRq", good, response("ItemQueryRs", item("Bundle", "1", old, "older")),
                   response("ItemQueryRs", item("Bundle", "4", new, "failed"), code=500),
                   response("ItemQueryRs", item("Bundle", "5", new, "cut"))[:-30])
    got = {r.list_id: (r.product_type, r.name, r.is_active) for r in reports.item_catalogue(landed).collect()}
    assert got == {"1": ("Odd-Kind", "a < b", 1), "2": ("Bundle", "two", 1), "": ("Nothing", "", 0),
                   "3": ("BundleGroup", "three", 1)}


def test_catalogue_agrees_with_all_landed_records(spark, small):
    newest = {}
    for *arrival, record in accepted_records(spark, small, "item_pages"):
        version = (modified(record) or dt.datetime.min, *arrival)
        key = record.findtext("ListID") or ""
        if key not in newest or version > newest[key][0]:
            newest[key] = version, record.tag, record.findtext("Name") or ""
    got = {r.list_id: (r.product_type, r.name)
           for r in reports.item_catalogue(read_table(spark, small, "item_pages")).collect()}
    assert got == {k: v[1:] for k, v in newest.items()}


def test_chains_join_links_in_any_direction(spark, small):
    links = spark.createDataFrame([("b", "a"), ("b", "c"), ("d", "c"), ("d", "c"), ("y", "x"), ("s", "s"),
                                   ("", "a"), ("q", "")], "base_id string, link_id string")
    got = {r.txn_id: (r.chain_id, r.transactions, r.order_type)
           for r in reports.order_chains(spark, small, links).collect()}
    assert {k: got[k] for k in "abcdxys"} == {**{k: ("a", 4, "") for k in "abcd"}, "x": ("x", 2, ""),
                                              "y": ("x", 2, ""), "s": ("s", 1, "")}
    assert "" not in got and "q" not in got


def test_components_of_a_long_path(spark):
    path = spark.range(1, 300).select(F.col("id").alias("src"), (F.col("id") - 1).alias("dst"))
    assert {tuple(r) for r in connected_components(path).collect()} == {(i, 0) for i in range(300)}


@pytest.mark.parametrize("cut", [1, 2])
def test_runs_build_on_each_other_wherever_they_are_cut(spark, cut):
    def customer(since, name):
        return f"<CustomerRet><ListID>C</ListID><TimeModified>{since}</TimeModified><FullName>{name}</FullName></CustomerRet>"

    def order(since, links):
        linked = "".join(f"<LinkedTxn><TxnID>{x}</TxnID><TxnType>Invoice</TxnType></LinkedTxn>" for x in links)
        return f"<SalesOrderRet><TxnID>T</TxnID><TimeModified>{since}</TimeModified>{linked}</SalesOrderRet>"
    new, old = "2026-03-01T00:00:00", "2026-01-01T00:00:00"
    landed = (
        pages(spark, "SalesOrderQueryRq", response("SalesOrderQueryRs", order(old, ["1", "2"])),
              response("SalesOrderQueryRs", order(new, [])), response("SalesOrderQueryRs", order(old, ["3"]))),
        pages(spark, "CustomerQueryRq", response("CustomerQueryRs", customer(new, "new")),
              response("CustomerQueryRs", customer(old, "old")), response("CustomerQueryRs", "", code=500)),
        pages(spark, "TermsQueryRq", *[response("TermsQueryRs", "<StandardTermsRet><ListID>N</ListID>"
                                                f"<Name>{n}</Name></StandardTermsRet>") for n in "abc"]))
    first = directory.sync_directory(spark, *[p.filter(F.col("page_id") <= cut) for p in landed])
    late = [p.filter(F.col("page_id") > cut) for p in landed]
    second = directory.sync_directory(spark, *late, stored=first)
    again = directory.sync_directory(spark, *late, stored=second)
    for run in (second, again):
        assert sorted(tuple(r) for r in directory.directory_rows(spark, run).collect()) == [
            ("customers", "C", 0, "", "new"), ("salesterms", "N", 0, "", "c")]
        assert spark.read.parquet(os.path.join(run, "error_log.parquet")).count() == 1
