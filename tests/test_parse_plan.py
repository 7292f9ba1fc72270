"""Plan shape of the page parse: parsed once, spread only when the input is coarse."""
import datetime as dt

from pyspark.sql import functions as F

from stockwright.sources import pages as pg

SCHEMA = "page_id long, feed string, landed_at timestamp_ntz, page_no int, payload string"


def _pages(spark, n, parts):
    # made-up empty item responses
    body = ('<QBXML><QBXMLMsgsRs><ItemQueryRs statusCode="1" statusMessage="none">'
            '</ItemQueryRs></QBXMLMsgsRs></QBXML>')
    rows = [(i, "ItemQueryRq", dt.datetime(2026, 6, 1), i, body) for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_on_parse_results_do_not_parse_again(spark):
    parsed = pg.parse_pages(_pages(spark, 20, 2), pg.ITEM_PAGES)
    for df in (parsed.filter(~F.col("well_formed")), parsed.filter("accepted"),
               pg.explode_records(parsed)):
        assert _plan(df).count("from_xml(") == 1


def test_pages_spread_only_when_coarse(spark):
    cores = spark.sparkContext.defaultParallelism
    coarse = _pages(spark, 40, 1)
    assert pg.spread_pages(coarse).rdd.getNumPartitions() == cores
    fine = _pages(spark, 40, cores * 2)
    assert pg.spread_pages(fine) is fine
