"""Conversation structure repair: the cheapest edits that make turns alternate.

A repaired conversation is empty, or has an optional system turn and then pairs
of a user and an assistant turn.  What an edit may do next depends only on the
turn before, so each kind of row is a small table of costs between four states.  Equal
rows in a row are one run, which the powers of its table (by doubling) cross in
a few steps, from the last run to the first; then the edits are read off forward.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import batched, chain, groupby
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.manifest import record_digest

BLANKS = " \t\n\v\f\r"
# Rows that are sent back together.
ROWS = 1000

KEEP, DELETE, INSERT, REROLE, TRUNCATED = 0, 2, 5, 1, 5
# States: nothing yet, after a system turn, after a user's, after an assistant's.
STATES = range(4)
EMPTY, SYSTEM, USER, ASSISTANT = STATES
ROLES = {USER: "user", ASSISTANT: "assistant"}
DUE = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# What it costs to end in each state: turns that are due have to be inserted.
ENDS = (0, 2 * INSERT, INSERT, 0)

# Kinds of rows: a role's initial, or "o" for others; in capitals if the text is cut off; "x" has to go.
GONE = "x"
Table = tuple[tuple[float, ...], ...]


def edits_of(kind: str, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a row: the edit, its cost and the state after it, in the order of the edits."""
    edits = [("D", DELETE, state)]
    if kind != GONE:
        more, role = TRUNCATED * kind.isupper(), INITIALS.get(kind.lower())
        if role == DUE[state] or role == SYSTEM and state == EMPTY:
            edits.append(("K", KEEP + more, role))
        edits.append(("R", REROLE + more, DUE[state]))
    return edits


@lru_cache(maxsize=None)
def table(kind: str, doublings: int) -> Table:
    """Least costs from state to state over 2 ** doublings rows of a kind, with insertions before each."""
    if doublings:
        half = table(kind, doublings - 1)
        return tuple(tuple(min(half[a][m] + half[m][b] for m in STATES) for b in STATES) for a in STATES)
    rows = []
    for start in STATES:
        costs, state = [inf] * 4, start
        for inserted in range(3):
            for _, cost, after in edits_of(kind, state):
                costs[after] = min(costs[after], inserted * INSERT + cost)
            state = DUE[state]
        rows.append(tuple(costs))
    return tuple(rows)


def costs_before(kind: str, length: int, after: tuple) -> tuple:
    """Least costs from each state to the end, before a run, given those after it."""
    for doublings in range(length.bit_length()):
        if length >> doublings & 1:
            after = tuple(min(c + a for c, a in zip(row, after)) for row in table(kind, doublings))
    return after


@lru_cache(maxsize=100_000)
def _short_run(kind: str, length: int, state: int, after: tuple) -> tuple[str, int]:
    if length > 1:
        return _halves(kind, length, state, after)
    edits, costs = "", costs_before(kind, 1, after)
    while True:
        options = [(e, cost + after[to], to) for e, cost, to in edits_of(kind, state)]
        options.insert(1, ("I", INSERT + costs[DUE[state]], DUE[state]))
        edit, _, to = next(o for o in options if o[1] == costs[state])
        edits, state = edits + edit, to
        if edit != "I":
            return edits, state


def _halves(kind: str, length: int, state: int, after: tuple) -> tuple[str, int]:
    second = 1 << ((length - 1).bit_length() - 1)
    first_edits, state = run_edits(kind, length - second, state, costs_before(kind, second, after))
    second_edits, state = run_edits(kind, second, state, after)
    return first_edits + second_edits, state


def run_edits(kind: str, length: int, state: int, after: tuple) -> tuple[str, int]:
    """The first by letters of the cheapest rows of edits for a run, and the state after it."""
    least = min(after)
    return (_short_run if length <= 256 else _halves)(kind, length, state, tuple(c - least for c in after))


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """The least cost of a repair and its edits, for rows given as kinds and their numbers."""
    ahead = [ENDS]
    for kind, length in reversed(runs):
        ahead.append(costs_before(kind, length, ahead[-1]))
    cost, state, parts = int(ahead.pop()[EMPTY]), EMPTY, []
    for kind, length in runs:
        edits, state = run_edits(kind, length, state, ahead.pop())
        parts.append(edits)
    return cost, "".join(parts) + "I" * (ENDS[state] // INSERT)


def _in_order(df: DataFrame, first: list[str]) -> DataFrame:
    """Each conversation's rows one after another in one partition."""
    return df.repartition("_key").sortWithinPartitions("_key", *first, "_turn", "_role", "_text")


def _turns(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    def words(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(""))
    return df.select(F.col(conversation).alias("_key"), F.col(turn).cast("long").alias("_turn"),
                     words(role).alias("_role"), words(text).alias("_text"))


def _streamed(df: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], kinds: dict[str, str]) -> DataFrame:
    """Pass each partition's rows through a generator; results begin with a value of the first column."""
    types = {"long": pa.int64(), "string": pa.string()}

    def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            rows = (row for b in chain([first], batches) for row in zip(*(c.to_pylist() for c in b.columns)))
            for some in batched(work(rows), ROWS):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*some), [first.schema[0].type, *map(types.get, kinds.values())])],
                    names=["_key", *kinds])

    key = df.schema["_key"].dataType.simpleString()
    return df.mapInArrow(batches_of, ", ".join([f"_key {key}", *(f"{n} {k}" for n, k in kinds.items())]))


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


def find_repairs(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Count each conversation's faults and find its cheapest repair.

    Returns the conversation column; ``gaps``, numbers missing between its first
    and last turn; rows whose first fault is that they are ``blank``,
    ``duplicate`` (an earlier row has their role and text) or ``truncated`` (no
    mark ends their sentence); ``illegal``, neighbours whose roles may not follow each
    other; the repair's ``cost`` and its ``audit``.  The audit has a letter for each edit, in
    order: K keeps a row, R gives it the role that is due, D deletes it, which
    blank rows and duplicates need, and I inserts an empty turn.  Of
    equally cheap audits the first by letters counts.

    Null roles and texts are empty, and a role that is none of the three cannot be kept.  Rows
    without a conversation form one of their own.  Null turns come first and
    leave no gaps; equal turns go by role and text.  Other columns are ignored
    and an empty table gives an empty result.  A task reads one conversation
    after another and holds no texts, only one letter for each row and edit.
    """
    rows = _turns(df, conversation, turn, role, text).withColumn("_said", record_digest("_role", "_text"))
    # written once, so that Spark can split a conversation that is much longer than others
    repeated = (rows.groupBy(F.col("_key").alias("_of"), F.col("_said").alias("_again"))
                .agg(F.min(F.struct("_turn")).alias("_first"), F.count("*").alias("_n"))
                .where("_n > 1").drop("_n").checkpoint())
    body = F.rtrim("_text", F.lit(BLANKS))
    initial = F.coalesce(*[F.when(F.left("_role", F.lit(1)) == i, F.lit(i)) for i in INITIALS], F.lit("o"))
    marked = (rows.join(repeated, F.col("_key").eqNullSafe(F.col("_of")) & (F.col("_said") == F.col("_again")), "left")
              .select("_key", "_turn", "_role", "_text", "_said", initial.alias("_initial"),
                      F.when(body == "", "blank").when(F.struct("_turn") > F.col("_first"), "duplicate")
                      .when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated").alias("_fault")))

    def audited(turns: Iterator[tuple]) -> Iterator[tuple]:
        for key, several in groupby(turns, lambda row: row[0]):
            counts, runs = dict.fromkeys(COUNTS, 0), []
            last = said = before = None
            for _, number, words, role, fault in several:
                if words == said and number == last and fault != "blank":
                    fault = "duplicate"
                if number is not None and last is not None and number > last:
                    counts["gaps"] += number - last - 1
                if fault:
                    counts[fault] += 1
                if before and before + role not in ("su", "ua", "au"):
                    counts["illegal"] += 1
                kind = GONE if fault in ("blank", "duplicate") else role.upper() if fault else role
                if runs and runs[-1][0] == kind:
                    runs[-1] = kind, runs[-1][1] + 1
                else:
                    runs.append((kind, 1))
                last, said, before = number, words, role
            yield key, *counts.values(), *cheapest_edits(runs)

    kinds = dict.fromkeys([*COUNTS, "cost"], "long") | {"audit": "string"}
    return _streamed(_in_order(marked, []).select("_key", "_turn", "_said", "_initial", "_fault"), audited, kinds
                     ).withColumnRenamed("_key", conversation)


def apply_repairs(df: DataFrame, conversation: str, turn: str, role: str, text: str, repairs: DataFrame) -> DataFrame:
    """The repaired turns, by the audits that ``find_repairs`` has found for the same rows.

    Returns the conversation column, ``place`` (from 0), ``role`` and ``text``.
    A conversation's turns come one after another in one partition.
    """
    audits = repairs.select(F.col(conversation).alias("_key"), F.lit(None).cast("long").alias("_turn"),
                            F.lit("").alias("_role"), F.lit("").alias("_text"), F.col("audit").alias("_audit"))
    turns = _turns(df, conversation, turn, role, text).withColumn("_audit", F.lit(None).cast("string"))
    rows = _in_order(audits.unionByName(turns).withColumn("_later", F.col("_audit").isNull()), ["_later"])

    def repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, several in groupby(rows, lambda row: row[0]):
            state, place = EMPTY, 0
            edits = iter(next(several)[3])
            for _, role, text, _ in chain(several, [(key, None, None, None)]):
                for edit in edits:
                    if edit == "D":
                        break
                    state = INITIALS[role[0]] if edit == "K" else DUE[state]
                    yield key, place, role if edit == "K" else ROLES[state], "" if edit == "I" else text
                    place += 1
                    if edit != "I":
                        break

    return _streamed(rows.select("_key", "_role", "_text", "_audit"), repaired,
                     {"place": "long", "role": "string", "text": "string"}).withColumnRenamed("_key", conversation)
