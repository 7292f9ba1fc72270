"""Repairs of conversations against an exhaustive search; all turns are made up for the test."""
import heapq
import random
from itertools import groupby

from stockwright.llm import structure

NAMES = ["conv", "turn", "role", "text"]
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}


def searched(kinds):
    """The cheapest and then first edits, found by trying all in the order of their cost."""
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, done, last = heapq.heappop(waiting)
        if (done, last) in seen:
            continue
        seen.add((done, last))
        if done == len(kinds) and last in ("", "a"):
            return cost, edits
        heapq.heappush(waiting, (cost + 5, edits + "I", done, DUE[last]))
        if done < len(kinds):
            kind = kinds[done]
            heapq.heappush(waiting, (cost + 2, edits + "D", done + 1, last))
            if kind != "x":
                more, role = 5 * kind.isupper(), kind.lower()
                if role == DUE[last] or role == "s" and last == "":
                    heapq.heappush(waiting, (cost + more, edits + "K", done + 1, role))
                heapq.heappush(waiting, (cost + 1 + more, edits + "R", done + 1, DUE[last]))


def as_runs(kinds):
    return [(k, len(list(g))) for k, g in groupby(kinds)]


def test_cheapest_edits_match_an_exhaustive_search():
    rand = random.Random(3)
    for _ in range(4000):
        kinds = [k for _ in range(rand.randint(0, 6)) for k in rand.choice("ssuuuaaaoxSUAO") * rand.choice([1, 1, 2, 7])]
        assert structure.cheapest_edits(as_runs(kinds)) == searched(kinds)


def test_very_long_runs():
    cost, audit = structure.cheapest_edits([("s", 1), ("u", 1_000_001), ("x", 300), ("a", 1)])
    assert audit == "K" + "KR" * 500_000 + "K" + "D" * 300 + "K"
    assert cost == 500_000 + 600


def repaired(df):
    repairs = structure.find_repairs(df, *NAMES).checkpoint()
    turns = {}
    for row in structure.apply_repairs(df, *NAMES, repairs).collect():
        assert row.place == len(turns.setdefault(row.conv, []))
        turns[row.conv].append(f"{row.role}:{row.text}")
    return {r.conv: r for r in repairs.collect()}, turns


def test_faults_and_repaired_turns(spark):
    talks = {
        1: [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Hi!")],
        2: [(0, "user", "Hello?"), (0, "user", "Hello?"), (5, "user", "Go on."), (None, "tool", "x = 1")],
        3: [(0, "user", " \t\n"), (1, None, None)],
        4: [(0, "assistant", "No end"), (1, "user", "Why?"), (2, "assistant", "Why?"), (3, "user", "Why?")],
        None: [(None, "system", "Alone.")],
    }
    rows = [(c, *t, "x", 0) for c, turns in talks.items() for t in turns]
    df = spark.createDataFrame(rows, "conv long, turn int, role string, text string, audit string, cost int")
    found, turns = repaired(df.repartition(3))
    counts = {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for c, r in found.items()}
    assert counts == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (4, 0, 1, 1, 3, 5, "DKDR"),
                      3: (0, 2, 0, 0, 1, 4, "DD"), 4: (0, 0, 1, 1, 0, 4, "DKKD"), None: (0, 0, 0, 0, 0, 2, "D")}
    assert turns == {1: ["system:Be kind.", "user:Hello?", "assistant:Hi!"], 2: ["user:Hello?", "assistant:Go on."],
                     4: ["user:Why?", "assistant:Why?"]}
    assert structure.find_repairs(df.limit(0), *NAMES).count() == 0


def test_an_empty_turn_is_inserted_where_that_is_cheapest(spark):
    turns = [(1, i, role, f"{i}.") for i, role in enumerate(["user", "assistant"] * 4 + ["assistant", "user"] * 4)]
    df = spark.createDataFrame(turns, ", ".join(f"{n} {k}" for n, k in zip(NAMES, ("int", "int", "string", "string"))))
    found, repaired_turns = repaired(df)
    assert (found[1].cost, found[1].audit) == searched([role[0] for _, _, role, _ in turns])
    assert "I" not in found[1].audit and len(repaired_turns[1]) == 14
    assert structure.cheapest_edits(as_runs("uauuauaua")) == searched("uauuauaua")
