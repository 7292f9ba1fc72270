"""Write-back change sets, batches, documents and reply reconciliation on built rows.

Item ids, names and tokens below are made up for the tests.
"""
import datetime as dt
import xml.etree.ElementTree as ET

from stockwright.operators import merge
from stockwright.operators.numbering import batch_rows, number_rows
from stockwright.sources.replies import (batch_outcomes, confirmed_renames, parse_replies,
                                         refreshed_tokens)


def test_batches_of_fixed_size(spark):
    df = spark.createDataFrame([(f"id{i}",) for i in (5, 3, 1, 4, 2)], "list_id string")
    got = sorted((r.list_id, r.batch_no, r.position)
                 for r in batch_rows(df.repartition(3), "list_id", 2).collect())
    assert got == [("id1", 1, 1), ("id2", 1, 2), ("id3", 2, 1), ("id4", 2, 2), ("id5", 3, 1)]


def test_numbering_is_dense_across_partitions(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr("cast(id * 7919 % 1000 as long) as k")
    got = number_rows(df, ["k"], "n").orderBy("k").collect()
    assert [r.n for r in got] == list(range(1, 1001))
    assert [r.k for r in got] == list(range(1000))


def _reply(requests):
    body = "".join(
        f'<ItemInventoryModRs requestID="{i}" statusCode="{code}" statusMessage="m">'
        + (f"<ItemInventoryRet><ListID>{lid}</ListID><EditSequence>{tok}</EditSequence>"
           f"<Name>{name}</Name></ItemInventoryRet>" if code == 0 else "")
        + "</ItemInventoryModRs>"
        for i, (code, lid, tok, name) in enumerate(requests, 1))
    return f'<?xml version="1.0" ?><QBXML><QBXMLMsgsRs onError="stopOnError">{body}</QBXMLMsgsRs></QBXML>'


def _refetch(items):
    body = "".join(f"<ItemInventoryRet><ListID>{lid}</ListID><EditSequence>{tok}</EditSequence>"
                   "</ItemInventoryRet>" for lid, tok in items)
    return ('<?xml version="1.0" ?><QBXML><QBXMLMsgsRs><ItemQueryRs statusCode="0">'
            f"{body}</ItemQueryRs></QBXMLMsgsRs></QBXML>")


def test_reply_reconciliation(spark):
    t = dt.datetime(2026, 6, 1)
    rows = [
        (1, 10, "reorder", "mod", t, _reply([(0, "A", "1", "a"), (0, "B", "2", "b")])),
        (2, 10, "reorder", "refetch", t, _refetch([("A", "11"), ("B", "12")])),
        (3, 11, "reorder", "mod", t, _reply([(0, "C", "3", "c"), (3200, "", "", "")])),
        (4, 12, "reorder", "mod", t, _reply([(0, "D", "4", "d")])[:-10]),
        (5, 13, "rename", "mod", t, _reply([(0, "E", "5", "1e &amp; f")])),
        (6, 14, "max_clear", "mod", t, _reply([(0, "A", "7", "a")])),
        (7, 14, "max_clear", "refetch", t + dt.timedelta(hours=1), _refetch([("A", "21")])),
    ]
    df = spark.createDataFrame(rows, "reply_id long, batch_id long, write_round string, "
                                     "kind string, landed_at timestamp_ntz, payload string")
    parsed = parse_replies(df)
    outcomes = {r.batch_id: (r.requests, r.failed, r.passed)
                for r in batch_outcomes(parsed).collect()}
    assert outcomes == {10: (2, 0, True), 11: (2, 1, False), 12: (0, 0, False),
                        13: (1, 0, True), 14: (1, 0, True)}
    tokens = {r.list_id: r.edit_sequence for r in refreshed_tokens(parsed).collect()}
    assert tokens == {"A": "21", "B": "12"}
    renames = {r.list_id: (r.name, r.edit_sequence) for r in confirmed_renames(parsed).collect()}
    assert renames == {"E": ("1e & f", "5")}


def test_partial_upsert_inserts_with_defaults(spark):
    from stockwright.sources.tables import INVENTORY, NEVER
    stored = spark.createDataFrame([("A", NEVER, NEVER, "n", "s", "ItemInventoryRet", 1.0, 2.0,
                                     3.0, 4.0, 5.0, "d", None, "Ea", 1, 7, 9, 0.0, "old", 1)],
                                   INVENTORY)
    updates = spark.createDataFrame([("A", "new"), ("Z", "z1")], "list_id string, edit_sequence string")
    got = {r.list_id: r for r in merge.partial_upsert(stored, updates, "list_id",
                                                       "inventory_state").collect()}
    assert got["A"].edit_sequence == "new" and got["A"].reorder_point == 7 and got["A"].is_edited == 1
    z = got["Z"]
    assert (z.edit_sequence, z.uofm, z.is_active, z.max_inv, z.name, z.in_stock) == (
        "z1", "Ea", 1, -1, "", 0.0)
    assert z.time_created == NEVER


def test_update_or_insert(spark):
    marks = spark.createDataFrame([(1, dt.datetime(2026, 1, 1), "inventory"),
                                   (4, dt.datetime(2026, 1, 1), "customers")],
                                  "id long, mark_time timestamp_ntz, config_key string")
    t = dt.datetime(2026, 6, 30)

    def run(key):
        fresh = spark.createDataFrame([(5, t, key)], marks.schema)
        return merge.update_or_insert(marks, [("config_key", "=", key)], {"mark_time": t}, fresh)

    assert sorted((r.id, r.config_key, r.mark_time) for r in run("inventory").collect()) == [
        (1, "inventory", t), (4, "customers", dt.datetime(2026, 1, 1))]
    assert sorted(r.config_key for r in run("estimates").collect()) == [
        "customers", "estimates", "inventory"]
