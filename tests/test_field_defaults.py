"""Default usage per field against a brute-force count over the page text."""
import os
import xml.etree.ElementTree as ET
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockwright.operators import entities as ent
from stockwright.plans import feeds
from stockwright.sources import pages as pg


def _brute_force(spark, folder):
    counts = Counter()
    for table, kinds in feeds.DEFAULTED_FIELDS.items():
        for row in spark.read.parquet(f"{folder}/{table.name}.parquet").collect():
            try:
                root = ET.fromstring(row.payload)
            except ET.ParseError:
                continue
            for msgs in root:
                for response in msgs:
                    code = (response.get("statusCode") or "").strip()
                    if not code.lstrip("-").isdigit() or int(code) != 0:
                        continue
                    for rec in response:
                        for f in kinds.get(rec.tag, ()):
                            el = rec.find(f.replace(".", "/"))
                            key = (row.feed, rec.tag, f)
                            counts[key + ("records",)] += 1
                            if el is None:
                                counts[key + ("absent",)] += 1
                            elif not el.text:
                                counts[key + ("empty",)] += 1
    return counts


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_field_defaults_match_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    want = _brute_force(spark, folder)
    got = feeds.field_defaults(spark, folder).collect()
    assert got
    for r in got:
        key = (r.feed, r.record_tag, r.field)
        assert r.records == want[key + ("records",)], key
        assert r.absent == want[key + ("absent",)], key
        assert r.empty == want[key + ("empty",)], key
    assert sum(r.records for r in got) == sum(v for k, v in want.items() if k[-1] == "records")


def _leaves(kind, path=""):
    """The texts that a record schema reads outside its repeated elements and addresses."""
    for field in kind.fields:
        if isinstance(field.dataType, T.StringType):
            yield path + field.name
        elif isinstance(field.dataType, T.StructType) and field.dataType is not pg.ADDRESS:
            yield from _leaves(field.dataType, f"{path}{field.name}.")


def _maps():
    """Each record kind with the map that reads it."""
    for tag in ent.ITEM_TAGS:
        yield pg.ITEM_PAGES, tag, lambda df: df.select("record_pos", *ent.inventory_columns())
    for kind, tag in ent.ORDER_TAGS.items():
        yield pg.TXN_PAGES, tag, lambda df, kind=kind: ent.order_headers(df, kind)
    yield pg.CUSTOMER_PAGES, "CustomerRet", ent.customers
    for tag, of in (("CustomerTypeRet", ent.price_levels), ("StandardTermsRet", ent.sales_terms),
                    ("DateDrivenTermsRet", ent.sales_terms), ("SalesTaxCodeRet", ent.sales_tax_codes),
                    ("ItemSalesTaxRet", ent.item_sales_taxes), ("SalesRepRet", ent.sales_reps)):
        yield pg.LIST_PAGES, tag, of


def test_the_list_holds_what_the_maps_read_with_a_default(spark):
    """Each field is given to its map alone: it has a default if it changes a column that is filled without it."""
    key = {"ListID", "TxnID"}  # without its key, a record is none
    for table, tag, read in _maps():
        if table is pg.ITEM_PAGES and tag != ent.ITEM_TAGS[0]:
            assert feeds.DEFAULTED_FIELDS[table][tag] == feeds.DEFAULTED_FIELDS[table][ent.ITEM_TAGS[0]]
            continue
        fields = [f for f in _leaves(table.record_schema) if f not in key]
        probes = [(f, value) for f in fields for value in ("true", "7", "2020-02-02")]
        rows = []
        for n, (field, value) in enumerate([("", ""), *probes]):
            record = {"ListID": str(n), "TxnID": str(n)}
            *outer, last = field.split(".")
            (record.setdefault(outer[0], {}) if outer else record)[last] = value
            record.pop("", None)
            rows.append((n, n, tag, record))
        schema = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("record_pos", T.IntegerType()),
                               T.StructField("record_tag", T.StringType()), T.StructField("rec", table.record_schema)])
        df = spark.createDataFrame(rows, schema).withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
        by_key = {int(r["txn_id" if table is pg.TXN_PAGES else "list_id"]): r.asDict() for r in read(df).collect()}
        plain, ignored = by_key.pop(0), {"page_id", "record_pos", "list_id", "txn_id"}
        want = {probes[n - 1][0] for n, row in by_key.items()
                if any(plain[c] is not None and row[c] != plain[c] for c in row if c not in ignored)}
        assert set(feeds.DEFAULTED_FIELDS[table][tag]) == want, tag
