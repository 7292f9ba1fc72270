"""Odd pages, one parse per page, write-back rounds and lasting rows (all input is made up for the tests)."""
import datetime as dt
import os

import pytest

from stockwright.operators import entities as ent
from stockwright.plans import feeds, stored, sync
from stockwright.sources import pages as pg
from stockwright.sources.tables import read_table, with_defaults

PAGE = "page_id long, feed string, landed_at timestamp_ntz, page_no int, payload string"
REPLY = ("reply_id long, batch_id long, write_round string, kind string, landed_at timestamp_ntz, "
         "payload string")
AT = dt.datetime(2026, 6, 1)


def _items(body, code=0, after=""):
    return (f'<QBXML><QBXMLMsgsRs><ItemQueryRs statusCode="{code}" statusMessage="m{code}">{body}'
            f'</ItemQueryRs></QBXMLMsgsRs></QBXML>{after}')


def _item(tag, key):
    return f"<{tag}><ListID>{key}</ListID><Name>n</Name></{tag}>"


@pytest.fixture
def folder(small, tmp_path):
    """The small tables, whose files a test may replace."""
    for name in os.listdir(small):
        os.symlink(os.path.join(small, name), tmp_path / name)
    return tmp_path


def _replace(df, folder, name):
    path = folder / f"{name}.parquet"
    if path.is_symlink():
        path.unlink()
    df.write.parquet(str(path))


def test_text_after_the_root_sets_a_page_aside(spark, folder):
    bodies = [_items(_item("ItemInventoryRet", "A")),
              _items(_item("ItemInventoryRet", "B"), after="junk"),
              _items(_item("ItemInventoryRet", "C"), after="\n<!-- end --> <?done yes?>\n"),
              _items(_item("ItemInventoryRet", "D"), after="<QBXML></QBXML>"),
              "", None, "<QBXML><QBXMLMsgsRs>"]
    rows = [(i, "ItemQueryRq", AT, i, b) for i, b in enumerate(bodies)]
    _replace(spark.createDataFrame(rows, PAGE), folder, "item_pages")
    aside = {r.page_id: r.payload for r in feeds.xml_quarantine(spark, str(folder)).collect()
             if r.feed == "ItemQueryRq"}
    assert aside == {i: bodies[i] for i in (1, 3, 4, 5, 6)}


def test_first_id_of_pages_with_an_error_status_and_unmapped_kinds(spark, folder):
    bodies = [_items(_item("ItemInventoryRet", "A"), code=3), _items(""), "<QBXML>",
              _items(_item("ItemNewRet", "X") + _item("ItemInventoryRet", "B") + _item("ItemNewRet", "Y"))]
    rows = [(i, "ItemQueryRq", AT, i, b) for i, b in enumerate(bodies)]
    _replace(spark.createDataFrame(rows, PAGE), folder, "item_pages")
    got = {r.page_id: (r.first_id, r.status_message)
           for r in feeds.xml_path_extract(spark, str(folder)).collect() if r.feed == "ItemQueryRq"}
    assert got[0] == ("A", "m3") and got[1] == (None, "m0") and got[2] == (None, None)
    unmapped = feeds.unmapped_records(spark, str(folder)).collect()
    assert [(r.source, r.page_id, r.record_tag, r.records) for r in unmapped] == [
        ("item_pages", 3, "ItemNewRet", 2)]


def test_each_page_is_parsed_once(spark, small):
    for job in (stored.bulk_upsert, feeds.stale_lines, feeds.serial_or_lot, feeds.order_links,
                feeds.orders_union):
        plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("from_xml(") == 1, job.__name__
    plan = feeds.feed_addresses(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_xml(") == 2  # transaction pages and customer pages


def _txn(kind, key, extra, line):
    return (f"<{kind}Ret><TxnID>{key}</TxnID><TimeModified>2026-05-01T10:00:00</TimeModified>"
            f"<IsActive>true</IsActive>{extra}<{kind}LineRet><TxnLineID>{key}-1</TxnLineID>"
            f"<Quantity>2</Quantity>{line}</{kind}LineRet></{kind}Ret>")


def test_estimates_and_invoices_map_to_headers_and_lines(spark):
    pages = []
    for n, (kind, extra) in enumerate((
            ("Estimate", "<ShipDate>2026-05-09</ShipDate><TotalAmount>5.5</TotalAmount>"),
            ("Invoice", "<IsPending>true</IsPending><IsPaid>true</IsPaid><TotalAmount>9</TotalAmount>"
                        "<AppliedAmount>7</AppliedAmount><BalanceRemaining>2</BalanceRemaining>"))):
        body = _txn(kind, kind[0], extra, "<SerialNumber>S9</SerialNumber><Invoiced>1</Invoiced>")
        pages.append((n, f"{kind}QueryRq", AT, n,
                      f'<QBXML><QBXMLMsgsRs><{kind}QueryRs statusCode="0">{body}</{kind}QueryRs>'
                      "</QBXMLMsgsRs></QBXML>"))
    recs = pg.explode_records(pg.parse_pages(spark.createDataFrame(pages, PAGE), pg.TXN_PAGES))
    es, inv = ent.order_headers(recs, "ES").first(), ent.order_headers(recs, "IN").first()
    assert (es.txn_id, es.sale_total, es.balance, es.status, es.is_pending) == ("E", 5.5, 0.0, 0, 1)
    assert es.ship_date == dt.date(1970, 1, 1) and es.notes is None  # an absent memo stays null
    assert (inv.txn_id, inv.sale_total, inv.balance, inv.status, inv.is_pending) == ("I", 7.0, 2.0, 0, 0)
    lines = {r.txn_id: (r.line_id, r.quantity, r.unique_identifier, r.invoiced)
             for r in ent.order_lines(recs).collect()}
    assert lines == {"E": ("E-1", 2.0, "", 0), "I": ("I-1", 2.0, "S9", 0)}


def _reply(batch, code, key, token):
    mod = (f'<QBXML><QBXMLMsgsRs><ItemInventoryModRs statusCode="{code}"></ItemInventoryModRs>'
           "</QBXMLMsgsRs></QBXML>")
    fetched = _items(f"<ItemInventoryRet><ListID>{key}</ListID><EditSequence>{token}</EditSequence>"
                     "</ItemInventoryRet>")
    return [(batch * 2, batch, "max_clear", "mod", AT, mod),
            (batch * 2 + 1, batch, "max_clear", "refetch", AT, fetched)]


def test_the_reorder_round_takes_fresh_tokens_and_leaves_failed_batches_out(spark):
    changes = spark.createDataFrame(
        [(k, "name", "1", i * 10, -1 if k == "D" else 5) for i, k in enumerate("ABCD", 1)],
        "list_id string, name string, edit_sequence string, reorder_point int, max_inv int")
    replies = spark.createDataFrame(_reply(1, 0, "A", "0012") + _reply(2, 3200, "B", "0013"), REPLY)
    sent = stored.send_reorder_round(spark, changes, replies, size=1).collect()
    # B failed and C is unanswered; D had no maximum to clear
    assert sorted((r.batch_no, r.position, r.list_id, r.edit_sequence, r.reorder_point) for r in sent) == [
        (1, 1, "A", "0012", 10), (2, 1, "D", "1", 40)]


def test_a_failed_lookup_response_leaves_its_table(spark, folder):
    _replace(with_defaults(spark.createDataFrame([("OLD", "Net 9")], "list_id string, name string"),
                           "sales_terms_state"), folder, "sales_terms_state")
    failed = ('<QBXML><QBXMLMsgsRs><TermsQueryRs statusCode="3120"></TermsQueryRs></QBXMLMsgsRs></QBXML>')
    _replace(spark.createDataFrame([(1, "TermsQueryRq", AT, 1, failed)], PAGE), folder, "list_pages")
    rows = sync.lookup_refresh(spark, str(folder)).collect()
    assert [(r.list_table, r.list_id, r.name) for r in rows] == [("salesterms", "OLD", "Net 9")]


def test_unchanged_bom_lines_keep_their_ids(spark, folder):
    marks = read_table(spark, str(folder), "sync_marks")
    first = sync.item_sync_outcome(spark, str(folder), marks).tables
    bom = sorted(map(tuple, first["bom_state"].collect()))
    for name in ("bom_state", "inventory_state"):
        _replace(first[name].checkpoint(), folder, name)
    again = sync.item_sync_outcome(spark, str(folder), marks).tables["bom_state"]
    assert sorted(map(tuple, again.collect())) == bom
