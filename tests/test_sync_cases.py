"""Entity syncs on small hand-written pages (all records are made up for the tests)."""
import datetime as dt
import tempfile

from stockwright.plans import sync
from stockwright.sources.tables import read_table, with_defaults

T0 = dt.datetime(2026, 6, 1, 8)
MARK = dt.datetime(2026, 5, 1, 12)


def _page(response, body, status="0"):
    return ('<?xml version="1.0" ?><QBXML><QBXMLMsgsRs>'
            f'<{response} requestID="1" statusCode="{status}" statusSeverity="Info" '
            f'statusMessage="ok" iteratorRemainingCount="0" iteratorID="it">'
            f'{body}</{response}></QBXMLMsgsRs></QBXML>')


def _assembly(modified, components):
    lines = "".join(f"<ItemInventoryAssemblyLine><ItemInventoryRef><ListID>{c}</ListID>"
                    f"</ItemInventoryRef><Quantity>{q}</Quantity></ItemInventoryAssemblyLine>"
                    for c, q in components)
    return (f"<ItemInventoryAssemblyRet><ListID>B1</ListID><TimeModified>{modified}"
            f"</TimeModified><Name>03-Pump</Name><FullName>03-Pump</FullName>{lines}"
            "</ItemInventoryAssemblyRet>")


def _part(list_id, modified, name):
    return (f"<ItemInventoryRet><ListID>{list_id}</ListID><TimeModified>{modified}</TimeModified>"
            f"<Name>{name}</Name><FullName>{name}</FullName><IsActive>true</IsActive>"
            "</ItemInventoryRet>")


def _folder(spark, pages, feed, table):
    root = tempfile.mkdtemp(prefix="sync-case-")
    rows = [(i + 1, feed, T0 + dt.timedelta(hours=i), i + 1, p) for i, p in enumerate(pages)]
    spark.createDataFrame(rows, "page_id long, feed string, landed_at timestamp_ntz, "
                                "page_no int, payload string").write.parquet(f"{root}/{table}")
    spark.createDataFrame([(1, MARK, "inventory"), (2, MARK, "customers")],
                          "id long, mark_time timestamp_ntz, config_key string"
                          ).write.parquet(f"{root}/sync_marks.parquet")
    return root


def test_item_sync_cases(spark):
    pages = [
        _page("ItemQueryRs", _assembly("2026-06-02T10:00:00", [("A1", "2"), ("A2", "1")])
              + _part("A1", "2026-06-03T09:00:00-05:00", "02-Valve &amp; Seal")),
        # the same assembly again, newer: its lines replace the older version's
        _page("ItemQueryRs", _assembly("2026-06-04", [("A1", "3")])),
        # an older version of A1 landing later does not win
        _page("ItemQueryRs", _part("A1", "2026-06-02T09:00:00Z", "02-Old")),
        # the stored row of A3 is newer than this one
        _page("ItemQueryRs", _part("A3", "2026-06-02T09:00:00", "02-Incoming")),
        # mismatched closing tag: quarantined, and the mark is held
        _page("ItemQueryRs", _part("A4", "2026-06-05", "02-Bad")).replace("</Name>", "</Nme>"),
    ]
    root = _folder(spark, pages, "ItemQueryRq", "item_pages.parquet")
    stored = with_defaults(spark.createDataFrame(
        [("A3", dt.datetime(2026, 6, 10), "02-Stored", "ItemInventoryRet", 1)],
        "list_id string, time_modified timestamp_ntz, name string, product_type string, "
        "is_edited int"), "inventory_state")
    stored.write.parquet(f"{root}/inventory_state.parquet")
    spark.createDataFrame([(1, "A9", "B1", 5.0), (2, "A1", "Z1", 1.0)],
                          "id long, list_id string, reference_list_id string, quantity double"
                          ).write.parquet(f"{root}/bom_state.parquet")
    marks = read_table(spark, root, "sync_marks")
    paths = sync.write_outcomes(spark, [sync.item_sync_outcome(spark, root, marks)], marks, "case")
    inv = {r.list_id: r for r in spark.read.parquet(paths["inventory_state"]).collect()}
    assert inv["A1"].name == "02-Valve & Seal"
    assert inv["A1"].time_modified == dt.datetime(2026, 6, 3, 9)
    assert inv["A3"].name == "02-Stored" and inv["A3"].is_edited == 1
    assert inv["B1"].time_modified == dt.datetime(2026, 6, 4, 12)
    assert "A4" not in inv
    bom = sorted((r.list_id, r.reference_list_id, r.quantity)
                 for r in spark.read.parquet(paths["bom_state"]).collect())
    assert bom == [("A1", "B1", 3.0), ("A1", "Z1", 1.0)]
    quarantine = spark.read.parquet(paths["quarantine"]).collect()
    assert [r.page_id for r in quarantine] == [5] and "</Nme>" in quarantine[0].payload
    assert {r.level for r in spark.read.parquet(paths["error_log"]).collect()} == {2}
    mark = {r.config_key: r.mark_time for r in spark.read.parquet(paths["sync_marks"]).collect()}
    assert mark["inventory"] == MARK


def test_customer_sync_keeps_text_and_reads_numbers(spark):
    body = ("<CustomerRet><ListID>C1</ListID><TimeModified>2026-06-02</TimeModified>"
            "<FullName> Acme &amp; Sons </FullName><Balance>100</Balance><CreditLimit>abc"
            "</CreditLimit><BillAddress><Addr1>1 Main</Addr1><PostalCode>00501</PostalCode>"
            "</BillAddress><ShipToAddress><Addr1>Dock 7</Addr1></ShipToAddress></CustomerRet>")
    root = _folder(spark, [_page("CustomerQueryRs", body)], "CustomerQueryRq",
                   "customer_pages.parquet")
    spark.createDataFrame([], "id long, customer_list_id string, address1 string, "
                              "address2 string, address3 string, address4 string, "
                              "address5 string, city string, state string, country string, "
                              "postal_code string").write.parquet(f"{root}/address_state.parquet")
    marks = read_table(spark, root, "sync_marks")
    outcome = sync.customer_sync_outcome(spark, root, marks)
    paths = sync.write_outcomes(spark, [outcome], marks, "case")
    c = spark.read.parquet(paths["customer_state"]).first()
    assert (c.full_name, c.balance, c.credit_limit) == (" Acme & Sons ", 100.0, 0.0)
    assert c.time_modified == dt.datetime(2026, 6, 2, 12)
    addresses = {r.id: r for r in spark.read.parquet(paths["address_state"]).collect()}
    assert addresses[c.bill_address_id].postal_code == "00501"
    # bill, ship (absent: the all-empty row) and one ship-to address
    assert len(addresses) == 3
    assert addresses[c.ship_address_id].address1 == ""
    mark = {r.config_key: r.mark_time for r in spark.read.parquet(paths["sync_marks"]).collect()}
    assert mark["customers"] == dt.datetime(2026, 6, 2, 12)
