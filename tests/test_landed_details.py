"""Item kinds, stored null address lines and time zones (all records are made up for the tests)."""
import datetime as dt
import os
import subprocess
import sys

from stockwright.operators import addresses
from stockwright.operators.entities import inventory_items
from stockwright.sources import pages as pg

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_every_item_kind_arrives_in_its_place(spark):
    kinds = ["ItemNonInventoryRet", "ItemInventoryRet", "ItemDiscountRet", "ItemGroupRet", "ItemNonInventoryRet"]
    body = "".join(f"<{k}><ListID>L{i}</ListID><Name>N{i}</Name></{k}>" for i, k in enumerate(kinds, 1))
    page = (f'<QBXML><QBXMLMsgsRs><ItemQueryRs statusCode="0">{body}</ItemQueryRs></QBXMLMsgsRs></QBXML>')
    df = spark.createDataFrame([(1, "ItemQueryRq", dt.datetime(2026, 6, 1), 1, page)],
                               "page_id long, feed string, landed_at timestamp_ntz, page_no int, payload string")
    rows = inventory_items(pg.explode_records(pg.parse_pages(df, pg.ITEM_PAGES))).collect()
    assert sorted((r.record_pos, r.list_id, r.product_type) for r in rows) == [
        (i, f"L{i}", k) for i, k in enumerate(kinds, 1)]


def test_a_stored_null_address_line_matches_an_absent_one(spark):
    fields = ("customer_list_id string, address1 string, address2 string, address3 string, address4 string, "
              "address5 string, city string, state string, country string, postal_code string")
    stored = spark.createDataFrame([(4, "C1", "1 Main St", "", "", "", None, "Town", "ST", "USA", "01")],
                                   "id long, " + fields)
    feed = spark.createDataFrame([("C1", "1 Main St", "", "", "", "", "Town", "ST", "USA", "01")], fields)
    assert [r.id for r in addresses.get_or_create(stored, feed).collect()] == [4]


def test_times_do_not_depend_on_the_drivers_zone():
    code = ("import datetime as dt\n"
            "from stockwright.session import build_session\n"
            "from stockwright.functions.columns import constant\n"
            "spark = build_session('local[1]')\n"
            "at = constant(dt.datetime(2026, 5, 31, 23)).cast('string')\n"
            "print('AT', spark.range(1).select(at).first()[0])\n")
    out = subprocess.run([sys.executable, "-c", code], cwd=ROOT, capture_output=True, text=True, timeout=200,
                         env=os.environ | {"TZ": "America/New_York", "PYTHONPATH": ROOT}, check=True)
    assert "AT 2026-05-31 23:00:00" in out.stdout
