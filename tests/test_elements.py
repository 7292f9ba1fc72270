"""Every element of a page against a plain XML reader; the pages are made up for the test."""
import collections
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from stockwright.plans import feeds
from stockwright.sources import pages as pg

RESPONSE = '<QBXML><QBXMLMsgsRs><ItemQueryRs statusCode="{code}">{records}</ItemQueryRs></QBXMLMsgsRs></QBXML>'
RECORDS = [
    "<ItemInventoryRet><ListID>007</ListID><Max/><Max></Max><Name> </Name></ItemInventoryRet>",
    "<Unlisted_Kind-2 a=\"1 > 0\"><!-- <No> --><e n='x/'>5</e><Same><Same><Same>deep</Same></Same></Same></Unlisted_Kind-2>",
    "<ItemServiceRet><Note><![CDATA[<a> & b]]></Note><Note>x &lt;i&gt; &amp; <b>y</b> z</Note><?go on?></ItemServiceRet>",
    "<ItemServiceRet>\n <Line><Q>1</Q></Line>\n <Line><Q>2</Q><Q>-3.5</Q></Line>\n <Line x='/'/></ItemServiceRet>",
    "<Empty/>",
]


@pytest.fixture(scope="module")
def pages(spark):
    texts = ['<?xml version="1.0"?>\n<!-- <x> -->' + RESPONSE.format(code=0, records="\n".join(RECORDS)),
             RESPONSE.format(code=0, records=RECORDS[0] * 2), RESPONSE.format(code=0, records=""),
             RESPONSE.format(code=500, records=RECORDS[0]), "<QBXML>", None]
    rows = [(i, "ItemQueryRq", i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "page_id long, feed string, page_no int, payload string").withColumn(
        "landed_at", F.timestamp_add("day", -F.col("page_id"), F.lit("2026-06-09").cast("timestamp_ntz")))


def plain(element, path):
    text = "".join([element.text or "", *(child.tail or "" for child in element)])
    yield path, text, len(element) > 0
    for child in element:
        yield from plain(child, f"{path}/{child.tag}")


def records_of(pages):
    for row in pages.collect()[:3]:
        for pos, record in enumerate(ET.fromstring(row.payload)[0][0], 1):
            yield row, pos, list(plain(record, record.tag))


@pytest.fixture
def folder(spark, pages, tmp_path):
    """The page tables of a folder, of which only the item pages have rows."""
    def write(items):
        for table in feeds.ALL_PAGE_TABLES:
            (items if table is pg.ITEM_PAGES else items.limit(0)).write.parquet(f"{tmp_path}/{table.name}.parquet")
        return str(tmp_path)
    return write


def test_value_kinds_and_unread_fields(spark, pages, folder):
    path = folder(pages)
    got = {(r.field, r.kind): r.n for r in feeds.value_type_profile(spark, path).collect()}
    assert got == {("ListID", "INTEGER"): 3, ("Max", "STRING"): 6, ("Name", "STRING"): 3, ("Note", "STRING"): 1,
                   ("Line", "STRING"): 1}
    unread = {r.path for r in feeds.unread_fields(spark, path).collect()}
    assert {"Empty", "ItemServiceRet/Line/Q", "Unlisted_Kind-2/e"} <= unread
    assert not {"ItemInventoryRet", "ItemInventoryRet/ListID"} & unread
    shredded = feeds.xml_column_shred(spark, path).where("record_tag = 'Unlisted_Kind-2'").first()
    assert [tuple(f) for f in shredded.fields] == [("Unlisted_Kind-2/e", "5"), ("Unlisted_Kind-2/Same/Same/Same", "deep")]


def test_a_removed_page_is_named(spark, folder):
    """Four pages of ten records; the second is removed and the run ends early."""
    page = ('<QBXML><QBXMLMsgsRs><ItemQueryRs statusCode="{code}" iteratorID="{run}" iteratorRemainingCount="{left}">'
            '{records}</ItemQueryRs></QBXMLMsgsRs></QBXML>')
    rows = [(n, 0, "a", left, 10) for n, left in ((1, 90), (3, 70), (4, 60))]
    rows += [(5, 0, "a", 70, 10), (6, 3100, "a", 50, 0), (7, 0, "b", 0, 3), (8, 0, "c", "", 2), (9, 0, "c", 4, 2)]
    texts = [(n, "ItemQueryRq", n, page.format(code=code, run=run, left=left, records="<NewKindRet/>" * size))
             for n, code, run, left, size in rows]
    df = spark.createDataFrame(texts, "page_id long, feed string, page_no int, payload string").withColumn(
        "landed_at", F.lit("2026-06-01").cast("timestamp_ntz"))
    got = {tuple(r)[1:] for r in feeds.lost_pages(spark, folder(df)).collect()}
    assert got == {("a", 1, 5, 10), ("a", 4, None, 60), ("c", 9, None, 4)}
