"""Search and paging over derived tables: pieces of texts, and key ranges with their row counts."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 3
# Ranges that a key is cut into; their counts are read by the driver.
RANGES = 10_000


def _pieces(text: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - PIECE + 1, F.lit(1)))
    return F.transform(starts, lambda at: F.substr(text, at, F.lit(PIECE)))


def text_pieces(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """All runs of three characters in the rows' texts, in lower case: piece and key, sorted by piece.

    A search for some pieces then reads only the parts of the files that hold them.
    """
    pieces = F.concat(*[_pieces(F.lower(F.coalesce(F.col(c), F.lit("")))) for c in columns])
    return (df.select(F.explode(F.array_distinct(pieces)).alias("piece"), F.col(key).alias("key"))
            .where(F.length("piece") == PIECE).sort("piece", "key"))


def pieces_of(term: str) -> list[str]:
    """The pieces that every text with the term has; none if no run between its wildcards is long enough."""
    runs = re.split(r"[%_]", re.sub(r"\\.", "%", term.lower()))
    return sorted({run[i:i + PIECE] for run in runs for i in range(len(run) - PIECE + 1)})


def candidates(df: DataFrame, key: str, pieces: DataFrame, term: str) -> DataFrame:
    """The rows that have all pieces of a search term; all rows if the term is too short for any."""
    wanted = pieces_of(term)
    if not wanted:
        return df
    keys = (pieces.where(F.col("piece").isin(wanted)).groupBy("key").agg(F.count_distinct("piece").alias("n"))
            .where(F.col("n") == len(wanted)))
    return df.join(keys, df[key] == keys["key"], "left_semi")


def key_ranges(df: DataFrame, key: str) -> DataFrame:
    """Cut a whole-number key into ranges of equal width: low, high and the rows in between."""
    low, high = df.agg(F.min(key), F.max(key)).first()
    width = ((high or 0) - (low or 0)) // RANGES + 1
    start = F.col(key) - F.pmod(F.col(key) - F.lit(low or 0), F.lit(width))
    return (df.groupBy(start.alias("low")).agg(F.count("*").alias("rows"))
            .select("low", (F.col("low") + width - 1).alias("high"), "rows"))


def page_within(df: DataFrame, key: str, ranges: DataFrame, limit: int, offset: int, descending: bool = True
                ) -> tuple[DataFrame, int]:
    """The rows of the ranges that a page touches, and how many of them come before the page.

    The filter on the key reaches the scan, and no earlier row is sorted.
    """
    counted = sorted((tuple(row) for row in ranges.where("rows > 0").collect()), reverse=descending)
    before, touched, skip = 0, [], 0
    for low, high, rows in counted:
        if before + rows > offset and (limit <= 0 or before < offset + limit):
            skip = skip if touched else offset - before
            touched += [low, high]
        before += rows
    if not touched:
        return df.where(F.lit(False)), 0
    return df.where(F.col(key).between(min(touched), max(touched))), skip
