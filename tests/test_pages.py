"""Page parsing on small pages built here (all records are made up for the tests)."""
import datetime as dt

from pyspark.sql import functions as F

from stockwright.operators import entities as ent
from stockwright.sources import pages as pg

T0 = dt.datetime(2026, 6, 1, 8)


def item_page(status="0", body="", remaining="0"):
    return ('<?xml version="1.0" ?><!-- landed --><QBXML><QBXMLMsgsRs>'
            f'<ItemQueryRs requestID="1" statusCode="{status}" statusSeverity="Info" '
            f'statusMessage="Status &amp; OK" iteratorRemainingCount="{remaining}" iteratorID="it-1">'
            f'{body}</ItemQueryRs></QBXMLMsgsRs></QBXML>')


PART = ('<ItemInventoryRet><ListID>A1</ListID><TimeModified>2026-06-02T10:00:00-05:00</TimeModified>'
        '<Name> 02-Valve &amp; Seal </Name><FullName>02-Valve</FullName><IsActive>true</IsActive>'
        '<Max>7.9</Max><ReorderPoint>3</ReorderPoint><SalesPrice>0012</SalesPrice>'
        '<UnitOfMeasureSetRef><ListID>U</ListID><FullName>Each</FullName></UnitOfMeasureSetRef>'
        '</ItemInventoryRet>')
ASSEMBLY = ('<ItemInventoryAssemblyRet><ListID>B1</ListID><Name>03-Pump</Name><Max/>'
            '<IsActive>FALSE</IsActive><ItemInventoryAssemblyLine><ItemInventoryRef>'
            '<ListID>A1</ListID></ItemInventoryRef><Quantity>2</Quantity></ItemInventoryAssemblyLine>'
            '<ItemInventoryAssemblyLine><Quantity>x</Quantity></ItemInventoryAssemblyLine>'
            '</ItemInventoryAssemblyRet>')
SERVICE = ('<ItemServiceRet><ListID>C1</ListID><Name>Labor</Name><SalesOrPurchase><Price>5</Price>'
           '<Desc>nested</Desc></SalesOrPurchase></ItemServiceRet>')


def pages_df(spark, payloads):
    rows = [(i + 1, "ItemQueryRq", T0, i + 1, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "page_id long, feed string, landed_at timestamp_ntz, "
                                       "page_no int, payload string")


def test_status_and_quarantine(spark):
    payloads = [item_page(body=PART), item_page(status="1"), item_page(status="3100"),
                item_page(body=PART)[:-20], item_page(body=PART).replace("</Name>", "</Nme>", 1),
                ""]
    parsed = pg.parse_pages(pages_df(spark, payloads), pg.ITEM_PAGES).orderBy("page_id").collect()
    assert [r.well_formed for r in parsed] == [True, True, True, False, False, False]
    assert [r.accepted for r in parsed] == [True, False, False, False, False, False]
    assert [r.empty for r in parsed] == [False, True, False, False, False, False]
    assert [r.failed for r in parsed] == [False, False, True, True, True, True]
    assert parsed[0].status_message == "Status & OK"
    outcome = pg.page_outcome(F.col("status_code"), F.col("remaining"), F.col("has_response"))
    got = (pg.parse_pages(pages_df(spark, payloads), pg.ITEM_PAGES).orderBy("page_id")
           .select(outcome.alias("o")).collect())
    assert [r.o for r in got] == [0, -99999, -96900, -10, -10, -10]


def test_records_keep_document_order_across_tags(spark):
    payloads = [item_page(body=SERVICE + PART + ASSEMBLY + PART.replace("A1", "A2"))]
    recs = pg.explode_records(pg.parse_pages(pages_df(spark, payloads), pg.ITEM_PAGES))
    rows = ent.inventory_items(recs).orderBy("record_pos").collect()
    assert [(r.record_pos, r.list_id, r.product_type) for r in rows] == [
        (1, "C1", "ItemServiceRet"), (2, "A1", "ItemInventoryRet"),
        (3, "B1", "ItemInventoryAssemblyRet"), (4, "A2", "ItemInventoryRet")]
    part = rows[1]
    assert part.name == " 02-Valve & Seal "
    assert part.max_inv == 7 and part.reorder_point == 3 and part.price == 12.0
    assert part.uofm == "Each" and part.is_active == 1
    assert part.time_modified == dt.datetime(2026, 6, 2, 10)
    assembly, service = rows[2], rows[0]
    assert assembly.max_inv == -1 and assembly.is_active == 0
    assert service.price == 0.0 and service.details == ""
    lines = ent.assembly_lines(recs).orderBy("line_pos").collect()
    assert [(r.line_pos, r.list_id, r.reference_list_id, r.quantity) for r in lines] == [
        (1, "A1", "B1", 2.0), (2, "", "B1", 0.0)]


def test_winner_is_newest_then_latest_landed(spark):
    older = PART.replace("2026-06-02T10:00:00-05:00", "2026-06-01T10:00:00")
    newer = PART.replace("<ReorderPoint>3", "<ReorderPoint>9")
    rows = [(1, "ItemQueryRq", T0, 1, item_page(body=newer)),
            (2, "ItemQueryRq", T0 + dt.timedelta(hours=1), 2, item_page(body=older)),
            (3, "ItemQueryRq", T0 + dt.timedelta(hours=2), 3, item_page(body=PART))]
    df = spark.createDataFrame(rows, "page_id long, feed string, landed_at timestamp_ntz, "
                                     "page_no int, payload string")
    recs = pg.explode_records(pg.parse_pages(df, pg.ITEM_PAGES))
    from stockwright.functions.columns import normalize_timestamp
    w = pg.winning_versions(recs, ent.text("ListID"), normalize_timestamp(ent.r("TimeModified")))
    (win,) = w.collect()
    # pages 1 and 3 tie on TimeModified; page 3 landed later and wins
    assert win.page_id == 3
