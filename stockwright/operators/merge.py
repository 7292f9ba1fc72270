"""Keyed changes to stored tables, each a function from DataFrames to the next version.

Plain Parquet tables take no ``MERGE``, ``UPDATE`` or ``DELETE``, so every
change is expressed as joins and projections whose result is written to a new
folder.  A deployment with a table format that has ``MERGE`` can run the same
logic there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.columns import constant
from stockwright.sources.tables import LAYOUTS, default_value

Test = tuple[str, str, object]  # (column, "=" or "!=", value)


def last_arrival(source: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One source row per key: the greatest by ``order`` (pre-aggregated ``max_by``)."""
    cols = [c for c in source.columns if c != key]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return (source.groupBy(key).agg(best.alias("_w"))
            .select(key, *[F.col("_w").getField(c).alias(c) for c in cols]))


def bulk_upsert(target: DataFrame, source: DataFrame, key: str, order: Sequence[str],
                keep_newer: str | None = None) -> DataFrame:
    """Insert rows, replacing stored rows on a key match; the last arrival wins.

    ``order`` ranks source rows of one key (last is greatest).  Repeated
    stored rows of one key (copies) appear once.  With ``keep_newer`` naming a
    column (such as ``time_modified``), a stored row that is newer than the
    arriving one is kept.  The result has the target's columns.
    """
    winners = last_arrival(source, key, order).select(*target.columns)
    return replace_rows(target, winners, key, keep_newer)


def replace_rows(target: DataFrame, arrived: DataFrame, key: str,
                 keep_newer: str | None = None) -> DataFrame:
    """The target with every arrived row (one per key) in place of the stored one.

    One full outer join, so neither side is computed twice.
    """
    cols = target.columns
    stored = target.dropDuplicates([key])
    s, w = stored.alias("s"), arrived.withColumn("_arrived", F.lit(True)).alias("w")
    joined = s.join(w, F.col(f"s.{key}") == F.col(f"w.{key}"), "full_outer")
    take_new = F.col("w._arrived").isNotNull()
    if keep_newer is not None:
        take_new = take_new & (
            F.col(f"s.{key}").isNull() | F.col(f"s.{keep_newer}").isNull()
            | (F.col(f"w.{keep_newer}") >= F.col(f"s.{keep_newer}")))
    return joined.select(*[F.when(take_new, F.col(f"w.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
                           for c in cols])


def partial_upsert(target: DataFrame, updates: DataFrame, key: str, table: str) -> DataFrame:
    """Upsert some columns: matches keep their other columns, new keys take defaults.

    ``updates`` holds the key and the columns to write; ``table`` names the
    layout whose defaults fill new rows.
    """
    layout = LAYOUTS[table]
    written = [c for c in updates.columns if c != key]
    t, u = target.alias("t"), updates.alias("u")
    joined = t.join(u, F.col(f"t.{key}") == F.col(f"u.{key}"), "full_outer")
    in_target = F.col(f"t.{key}").isNotNull()
    in_updates = F.col(f"u.{key}").isNotNull()
    out = []
    for field in layout.fields:
        c = field.name
        if c == key:
            out.append(F.coalesce(F.col(f"t.{key}"), F.col(f"u.{key}")).alias(c))
        elif c in written:
            out.append(F.when(in_updates, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}"))
                       .cast(field.dataType).alias(c))
        else:
            out.append(F.when(in_target, F.col(f"t.{c}"))
                       .otherwise(default_value(table, c, field.dataType)).alias(c))
    return joined.select(*out)


def predicate(tests: Sequence[Test]) -> Column:
    """AND of equality and inequality tests; a test on a null value does not hold."""
    if not tests:
        raise ValueError("a filter needs at least one test")
    cond = None
    for column, op, value in tests:
        if op == "=":
            c = F.col(column) == constant(value)
        elif op == "!=":
            c = F.col(column) != constant(value)
        else:
            raise ValueError(f"unsupported test {op!r}")
        cond = c if cond is None else cond & c
    return F.coalesce(cond, F.lit(False))


def update_where(df: DataFrame, tests: Sequence[Test], assignments: dict[str, object]) -> DataFrame:
    """Assign values to the rows where every test holds; others are unchanged."""
    if not assignments:
        raise ValueError("an update needs at least one assignment")
    hit = predicate(tests)
    types = dict(df.dtypes)
    return df.withColumns({c: F.when(hit, constant(v).cast(types[c])).otherwise(F.col(c))
                           for c, v in assignments.items()})


def delete_where(df: DataFrame, tests: Sequence[Test]) -> DataFrame:
    """Delete the rows where every test holds (an empty filter is refused)."""
    return df.filter(~predicate(tests))


def delete_matching(df: DataFrame, column: str, keys: DataFrame, key_column: str) -> DataFrame:
    """Delete rows whose ``column`` is in a set of keys held as a table (anti join)."""
    return df.join(keys.select(F.col(key_column).alias(column)).distinct(), column, "left_anti")


def update_or_insert(df: DataFrame, tests: Sequence[Test], assignments: dict[str, object],
                     new_row: DataFrame) -> DataFrame:
    """Update every row matching the tests, or append ``new_row`` when none matches.

    ``new_row`` is a one-row DataFrame in the table's layout.  Whether any
    stored row matches is one flag, read on the driver with a limit of one
    row, so no join with the one-row table is planned.
    """
    updated = update_where(df, tests, assignments)
    if df.filter(predicate(tests)).limit(1).count() > 0:
        return updated
    return updated.unionByName(new_row.select(*df.columns))
