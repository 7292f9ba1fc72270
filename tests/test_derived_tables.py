"""Derived tables give what the tables behind them give, and lasting appends happen once."""
import datetime as dt
import os

import pytest

from stockwright.operators import query, search
from stockwright.plans import stored, sync
from stockwright.sources import pages as pg
from stockwright.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("term", ["valve", "VALVE", "ve", "%", "", "va_ve", "brass%knob", "für", "zz-none", "a\\%b", "-0"])
def test_search_finds_what_a_scan_finds(spark, small, term):
    scan = query.like_search(read_table(spark, small, "inventory_state"), term, ["name", "sku", "details"],
                             [("is_active", "=", 1)], columns=["list_id", "name"])
    assert rows(stored.like_search(spark, small, term, limit=0)) == rows(scan)


def test_only_candidates_are_compared(spark):
    """The rows are made up for the test."""
    df = spark.createDataFrame([(1, "Ball valve", None), (2, "ball", "valve"), (3, "lava", "live"), (4, None, "va"),
                                (5, "İstanbul", "")], "id int, a string, b string")
    pieces = search.text_pieces(df, "id", ["a", "b"])
    assert [r.id for r in search.candidates(df, "id", pieces, "valve").sort("id").collect()] == [1, 2]
    assert [r.id for r in search.candidates(df, "id", pieces, "ball valve").collect()] == [1]
    assert search.candidates(df, "id", pieces, "va").count() == 5
    assert search.text_pieces(df.limit(0), "id", ["a", "b"]).count() == 0


@pytest.mark.parametrize("limit, offset", [(50, 0), (50, 1), (7, 333), (0, 40), (50, 10**6), (10**6, 20)])
def test_later_pages_match_a_full_sort(spark, small, limit, offset):
    plain = query.page(read_table(spark, small, "address_state"), "id", limit, offset)
    assert stored.newest_first_page(spark, small, limit, offset).collect() == plain.collect()


def test_a_deep_page_reads_only_its_range(spark):
    df = spark.range(3_000_000).where("id % 1000 != 7").withColumnRenamed("id", "key")
    within, skip = search.page_within(df, "key", search.key_ranges(df, "key"), 50, 1_000_000)
    assert within.count() < 1000
    assert query.page(within, "key", 50, skip).collect() == query.page(df, "key", 50, 1_000_000).collect()


def test_links_are_appended_once(spark, small, tmp_path):
    pages = pg.read_pages(spark, small, pg.TXN_PAGES)
    first = pages.where("page_id % 2 = 0")
    whole = rows(sync.table_append(spark, small).drop("id"))
    table = str(tmp_path / "links")
    some = rows(sync.append_links(spark, first, table, "one"))
    assert rows(sync.append_links(spark, first, table, "one")) == some
    both = rows(sync.append_links(spark, pages, table, "two"))
    assert set(some) <= set(both) and len({r[0] for r in both}) == len(both)
    assert sorted((r[1:] for r in both), key=repr) == whole
    assert rows(sync.append_links(spark, pages, table, "three")) == both
    assert rows(sync.table_append(spark, small).drop("id")) == whole
