"""Reading stored tables: filtered projections, search, paging and caller SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.columns import constant
from stockwright.operators.merge import Test, predicate


def select_where(df: DataFrame, columns: Sequence[str] | None, tests: Sequence[Test]) -> DataFrame:
    """Project columns (all when None) of the rows where every test holds."""
    kept = df.filter(predicate(tests)) if tests else df
    return kept.select(*(columns or df.columns))


def page(df: DataFrame, key: str, limit: int = 0, offset: int = 0, descending: bool = True
         ) -> DataFrame:
    """Sort by ``key`` and cut one page; limit and offset apply only when positive.

    With a limit the sort plans as a top-k per partition, so no full sort of
    the table is needed.
    """
    ordered = df.orderBy(F.col(key).desc() if descending else F.col(key).asc())
    if offset > 0:
        ordered = ordered.offset(offset)
    if limit > 0:
        ordered = ordered.limit(limit)
    return ordered


def like_search(df: DataFrame, term: str, search_columns: Sequence[str],
                tests: Sequence[Test] = (), order_by: str = "list_id", descending: bool = True,
                limit: int = 0, offset: int = 0, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows where ``term`` occurs in any search column (case ignored) and every test holds.

    ``%`` and ``_`` in the term keep their wildcard meaning.  Null columns do
    not match.
    """
    pattern = f"%{term}%"
    hit = None
    for c in search_columns:
        m = F.coalesce(F.col(c).ilike(pattern), F.lit(False))
        hit = m if hit is None else hit | m
    cond = hit if not tests else hit & predicate(tests)
    found = df.filter(cond)
    if columns:
        found = found.select(*columns)
    return page(found, order_by, limit, offset, descending)


def parameterized_sql(spark: SparkSession, sql: str, args: Sequence[object] | dict | None,
                      views: dict[str, DataFrame]) -> DataFrame:
    """Run caller-written SQL with positional (``?``) or named parameters over views."""
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return spark.sql(sql, args=list(args) if isinstance(args, (list, tuple)) else args)


def modified_since(records: DataFrame, time_modified: str, mark) -> DataFrame:
    """Records modified at or after the mark; a missing mark keeps every record
    with a time.  Records without a time are dropped."""
    kept = records.filter(F.col(time_modified).isNotNull())
    if mark is None:
        return kept
    return kept.filter(F.col(time_modified) >= constant(mark))
