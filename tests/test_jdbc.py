"""Read-back ranges and the round-trip comparison of the JDBC publisher, without a database."""
import datetime as dt

from stockwright.sources.jdbc import same_rows, string_range_predicates


def test_string_ranges_cover_every_key_once(spark):
    keys = [f"8000{i:04d}-1600000000" for i in range(0, 500, 3)] + [None, "a'b"]
    df = spark.createDataFrame([(k,) for k in keys], "list_id string")
    preds = string_range_predicates(df, "list_id", 8)
    assert 2 <= len(preds) <= 8
    hits = [df.where(p).count() for p in preds]
    assert sum(hits) == len(keys)
    for k in keys:
        cond = "list_id IS NULL" if k is None else "list_id = '" + k.replace("'", "''") + "'"
        inside = [df.where(f"({p}) AND {cond}").count() for p in preds]
        assert sum(1 for n in inside if n) == 1, k


def test_same_rows_is_a_multiset_test(spark):
    schema = "k long, t timestamp_ntz, x double, s string"
    t = dt.datetime(2026, 6, 1, 12, 0, 0, 123456)
    a = spark.createDataFrame([(1, t, 0.1, "é "), (1, t, 0.1, "é "), (2, None, None, None)], schema)
    assert same_rows(a, a.select("s", "x", "t", "k"))
    assert not same_rows(a, a.dropDuplicates())
    b = spark.createDataFrame([(1, t, 0.1, "é"), (1, t, 0.1, "é "), (2, None, None, None)], schema)
    assert not same_rows(a, b)
