"""Jobs without reference SQL against plain Python over the same pages and tables."""
import datetime as dt
import re
import xml.etree.ElementTree as ET
from decimal import ROUND_HALF_UP, Decimal

import pytest

from stockwright.plans import feeds, stored, sync
from stockwright.sources.tables import LAYOUTS, SEED_MARK_KEYS, SEED_PREFIXES, read_table

LINES = {"ItemInventoryAssemblyRet": "ItemInventoryAssemblyLine", "SalesOrderRet": "SalesOrderLineRet",
         "EstimateRet": "EstimateLineRet", "InvoiceRet": "InvoiceLineRet"}


@pytest.fixture(scope="module")
def records(spark, small):
    """(page, position, record) of all accepted pages, by page table."""
    found = {}
    for name in ("item_pages", "txn_pages", "customer_pages", "list_pages"):
        found[name] = []
        for page in read_table(spark, small, name).collect():
            try:
                response = ET.fromstring(page.payload)[0][0]
            except (ET.ParseError, IndexError):
                continue
            if response.get("statusCode") == "0":
                found[name] += [(page, pos, record) for pos, record in enumerate(response, 1)]
    return found


def time(record, name="TimeModified"):
    text = (record.findtext(name) or "").strip()
    if re.fullmatch(r"\d{4}-\d\d-\d\d", text):
        text += "T12:00:00"
    try:
        return dt.datetime.fromisoformat(text).replace(tzinfo=None)
    except ValueError:
        return None


def number(record, name):
    text = record.findtext(name) or ""
    return float(text) if re.fullmatch(r"-?(\d+(\.\d*)?|\.\d+)", text) else 0.0


def latest(records, *tags):
    """The last landed record of each id."""
    rows = [(page.landed_at, page.page_id, pos, record) for page, pos, record in records["list_pages"] if record.tag in tags]
    return {row[3].findtext("ListID"): row[3] for row in sorted(rows, key=lambda row: row[:3])}.values()


def rows(df, *columns):
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=repr)


def base(record, name="Name"):
    return record.findtext("ListID"), int(record.findtext("IsActive") == "true"), record.findtext(name) or ""


def test_lookups(spark, small, records):
    columns = ("list_id", "is_active", "name")
    assert rows(feeds.price_levels(spark, small), *columns, "discount_rate", "time_created", "time_modified") == sorted(
        ((*base(r), 0.0, time(r, "TimeCreated"), time(r)) for r in latest(records, "CustomerTypeRet")), key=repr)
    terms = [(*base(r), int(number(r, "StdDueDays")), int(number(r, "StdDiscountDays")), number(r, "DiscountPct"))
             for r in latest(records, "StandardTermsRet", "DateDrivenTermsRet")]
    assert terms and rows(feeds.sales_terms(spark, small), *columns, "days_due", "discount_days", "discount_rate") == sorted(
        terms, key=repr)
    codes = {r.findtext("ListID"): (*base(r), "ST", r.findtext("ItemSalesTaxRef/ListID") or "",
                                    int(r.findtext("IsTaxable") == "true"), r.findtext("Desc") or "", 0.0)
             for r in latest(records, "SalesTaxCodeRet")}
    items = {r.findtext("ListID"): (*base(r), "IT", "", 1, r.findtext("ItemDesc") or "", number(r, "TaxRate"))
             for r in latest(records, "ItemSalesTaxRet")}
    more = (*columns, "tax_type", "tax_id", "is_taxable", "description", "tax_rate")
    assert codes and items
    assert rows(feeds.tax_codes_union(spark, small), *more) == sorted((codes | items).values(), key=repr)
    reps = [(r.findtext("ListID"), int(r.findtext("IsActive") == "true"), r.findtext("SalesRepEntityRef/FullName") or "",
             r.findtext("Initial") or "") for r in latest(records, "SalesRepRet")]
    assert reps and rows(feeds.sales_reps(spark, small), *columns, "initial") == sorted(reps, key=repr)


def test_scans(spark, small, records):
    want = [(page.page_id, page.feed, pos, r.tag, r.findtext("TxnID") or r.findtext("ListID"), time(r),
             len(r.findall(LINES.get(r.tag, "none")))) for name in ("item_pages", "txn_pages", "customer_pages")
            for page, pos, r in records[name]]
    columns = ("page_id", "feed", "record_pos", "record_tag", "record_key", "time_modified", "lines")
    assert rows(feeds.xml_paged_scan(spark, small), *columns) == sorted(want, key=repr)
    mark = read_table(spark, small, "sync_marks").where("config_key = 'inventory'").first().mark_time
    since = [(page.page_id, pos, r.findtext("ListID"), time(r)) for page, pos, r in records["item_pages"]
             if time(r) and time(r) >= mark]
    assert rows(feeds.modified_since(spark, small), "page_id", "record_pos", "list_id", "time_modified") == sorted(
        since, key=repr)


def test_ship_tos(spark, small, records):
    fields = ("Addr1", "Addr2", "Addr3", "Addr4", "Addr5", "City", "State", "Country", "PostalCode")
    want = [(page.page_id, pos, n, r.findtext("ListID"), *(address.findtext(f) or "" for f in fields))
            for page, pos, r in records["customer_pages"] for n, address in enumerate(r.findall("ShipToAddress"), 1)]
    got = feeds.customer_ship_tos(spark, small)
    assert want and rows(got, *got.columns) == sorted(want, key=repr)


def test_simple_replenishment(spark, small):
    items, orders, lines, bom, prefixes = (read_table(spark, small, t).collect() for t in (
        "inventory_state", "order_state", "order_line_state", "bom_state", "reorder_prefixes"))
    year = {o.txn_id for o in orders if o.order_type == "SO"
            and dt.datetime(2025, 6, 1) < o.time_created < dt.datetime(2026, 6, 1)}
    known, sold = {i.list_id: i for i in items}, {}
    for line in {line.line_id: line for line in lines}.values():
        if line.txn_id in year and line.item_list_id in known:
            sold[line.item_list_id] = sold.get(line.item_list_id, 0) + Decimal(str(line.quantity))

    def quarter(total):
        return int((total / 4).quantize(Decimal(1), ROUND_HALF_UP))

    tally = {k: sold.get(k, Decimal(str(i.running_tally))) for k, i in known.items()}
    point = {k: quarter(sold[k]) if k in sold else i.reorder_point for k, i in known.items()}
    built = {}
    for part, whole, quantity in {(b.list_id, b.reference_list_id, b.quantity) for b in bom}:
        if whole in known:
            built[part] = built.get(part, 0) + Decimal(str(quantity)) * tally[whole]
    point |= {k: quarter(total + tally[k]) for k, total in built.items() if k in known}
    starts = {p.prefix for p in prefixes}
    want = [(k, i.name, point[k], i.edit_sequence, i.max_inv > 0) for k, i in known.items()
            if i.product_type == "ItemInventoryRet" and i.name[:2] in starts]
    got = stored.replenishment_simple(spark, small)
    assert want and rows(got, *got.columns) == sorted(want, key=repr)


def test_rewound_marks(spark, small):
    marks = {r.config_key: r.mark_time for r in read_table(spark, small, "sync_marks").collect()}
    when = dt.datetime(2026, 6, 10, 8, 30)
    got = {r.config_key: r.mark_time for r in sync.rewind_and_backfill(spark, small, "customers", when).collect()}
    assert got == marks | {"customers": when}
    unknown = sync.rewind_and_backfill(spark, small, "returns", dt.datetime(1950, 1, 2)).collect()
    assert {r.config_key: r.mark_time for r in unknown} == marks | {"returns": dt.datetime(1970, 1, 2)}


def test_bootstrap_of_a_new_and_a_used_store(spark, small, tmp_path):
    new = {r.table_name: (r.existed, r.rows) for r in sync.schema_bootstrap(spark, str(tmp_path)).collect()}
    seeds = {"sync_marks": len(SEED_MARK_KEYS), "reorder_prefixes": len(SEED_PREFIXES)}
    assert new == {name: (False, seeds.get(name, 0)) for name in LAYOUTS}
    used = {r.table_name: r for r in sync.schema_bootstrap(spark, small).collect()}
    assert used["inventory_state"].existed and used["inventory_state"].rows == read_table(
        spark, small, "inventory_state").count()
    assert used["inventory_state"].columns == 20 and not used["error_log"].existed
    prefixes = {r.prefix for r in read_table(spark, small, "reorder_prefixes").collect()}
    assert used["reorder_prefixes"].rows == read_table(spark, small, "reorder_prefixes").count() + len(
        set(SEED_PREFIXES) - prefixes)
