import datetime as dt

from pyspark.sql import functions as F

from stockwright.functions import columns as c


def test_timestamps_keep_wall_clock(spark):
    rows = [("2026-06-04T05:06:07-05:00",), ("2026-06-04T05:06:07Z",), ("2026-06-04T05:06:07",),
            ("2026-06-04",), ("",), ("junk",), (None,), (" 2026-06-04T05:06:07+01:00 ",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string")
           .select(c.normalize_timestamp("t")).collect()]
    t = dt.datetime(2026, 6, 4, 5, 6, 7)
    assert got == [t, t, t, dt.datetime(2026, 6, 4, 12), None, None, None, t]


def test_numbers_and_flags(spark):
    rows = [("7.9",), ("abc",), ("1e3",), ("-3",), ("",), (None,), ("0012",), (".5",)]
    df = spark.createDataFrame(rows, "x string")
    got = df.select(c.as_double("x").alias("d"), c.as_int("x", -1).alias("i")).collect()
    assert [r.d for r in got] == [7.9, 0.0, 0.0, -3.0, 0.0, 0.0, 12.0, 0.5]
    assert [r.i for r in got] == [7, 0, 0, -3, -1, -1, 12, 0]
    flags = spark.createDataFrame([("true",), ("TRUE",), (" true",), ("false",), (None,)], "x string")
    assert [r[0] for r in flags.select(c.flag("x")).collect()] == [1, 0, 0, 0, 0]


def test_value_kinds(spark):
    rows = [("12",), ("-4",), ("1.5",), ("1.",), ("1.2.3",), ("abc",), ("1e3",), ("-",)]
    got = [r[0] for r in spark.createDataFrame(rows, "x string")
           .select(c.value_kind("x")).collect()]
    assert got == ["INTEGER", "INTEGER", "DECIMAL", "DECIMAL", "STRING", "STRING", "STRING",
                   "STRING"]


def test_serial_falls_back_to_lot(spark):
    rows = [("S1", "L1"), ("", "L2"), (None, "L3"), (None, None)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string, l string")
           .select(c.serial_or_lot("s", "l")).collect()]
    assert got == ["S1", "L2", "L3", ""]


def test_dates_default(spark):
    rows = [("2026-01-02",), ("2026-01-02T10:00:00",), (None,), ("",)]
    got = [r[0] for r in spark.createDataFrame(rows, "x string")
           .select(c.as_date(F.col("x"))).collect()]
    assert got == [dt.date(2026, 1, 2), dt.date(2026, 1, 2), dt.date(1970, 1, 1),
                   dt.date(1970, 1, 1)]
