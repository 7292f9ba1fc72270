"""Licence scan: texts compared with licence notices, file headers and whole licences.

Text and notices are normalised to lower-case words; their likeness is the
Dice coefficient of their sets of word pairs.  Each line is compared, and windows
of words across line breaks, from the shortest that can be like a notice to the
longest; what is found is then cut down to where the notice begins and ends.  A passage that
reaches the threshold shares so many pairs with the notice that one of any few
more than the rest is among them; texts without such a pair are left out
before any pair is looked up.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Short notices by which a text names its licence.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found"
                    " in the LICENSE file.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International"
                 " License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0"
                    " International License.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License,"
               " v. 2.0.",
}

# Whole licences, and as <licence>.header.txt what source files carry instead.
TEXTS = Path(__file__).with_name("licence_texts")

WORD = r"[\p{L}\p{N}]+(?:\.\p{N}+)*"

# Notices are sent to every task, so their number is bounded.
MAX_NOTICES = 10_000
# Windows grow in steps of this part of a notice, or of one word.  A notice with fewer pairs
# than that only names its licence, so it is not looked for in parts.
STEPS = 15


def known_notices() -> dict[str, list[str]]:
    """The short notices, headers and whole texts of each licence."""
    out = defaultdict(list, {licence: [notice] for licence, notice in NOTICES.items()})
    for path in sorted(TEXTS.glob("*.txt")):
        out[path.name.removesuffix(".txt").removesuffix(".header")].append(path.read_text("utf-8"))
    return dict(out)


def neighbours(words: Column) -> Column:
    """All pairs of neighbouring words, in order."""
    return F.zip_with(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
        F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
        lambda a, b: F.concat_ws(" ", a, b))


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def notice_pairs(spark: SparkSession, notices: Mapping[str, str | Sequence[str]]) -> DataFrame:
    """One row for each notice and pair, with the notice's length and the size of its set."""
    texts = [(k, v) for k, several in notices.items() for v in ([several] if isinstance(several, str) else several)]
    if not 0 < len(texts) <= MAX_NOTICES:
        raise ValueError(f"between 1 and {MAX_NOTICES} notices are needed")
    rows = F.array(*(F.struct(F.lit(i).alias("_notice"), F.lit(k).alias("licence"), F.lit(v).alias("_text"))
                     for i, (k, v) in enumerate(texts)))
    return (spark.range(1).select(F.inline(rows))
            .withColumn("_all", neighbours(words_of(F.col("_text"))))
            .withColumn("_pairs", F.array_distinct("_all"))
            .select("_notice", "licence", F.size("_all").alias("_length"), F.size("_pairs").alias("_notice_size"),
                    F.explode("_pairs").alias("_pair")))


def telling_pairs(index: Iterable, narrow: float) -> set[str]:
    """Pairs of which every passage that is like a notice has one; long words, as they are rare."""
    by_notice = defaultdict(list)
    for row in index:
        by_notice[row["_notice"]].append(row["_pair"])
    out: set[str] = set()
    for pairs in by_notice.values():
        pairs.sort(key=lambda pair: (-len(pair), pair))
        out.update(pairs[:len(pairs) - math.ceil(narrow * len(pairs) - 1e-9) + 1])
    return out


def like_segments(segments: DataFrame, index: DataFrame, narrow: float) -> DataFrame:
    """Compare each segment (_row, _line, _start, _pairs) as a whole with the notices."""
    sized = segments.withColumn("_length", F.size("_pairs")).withColumn("_pairs", F.array_distinct("_pairs"))
    return (sized.select("_row", "_line", "_start", "_length", F.size("_pairs").alias("_size"),
                         F.explode("_pairs").alias("_pair"))
            .join(F.broadcast(index.drop("_length")), "_pair")
            .where(F.least("_size", "_notice_size") >= narrow * F.greatest("_size", "_notice_size"))
            .groupBy("_row", "_line", "_notice")
            .agg(F.first("licence").alias("licence"), F.first("_start").alias("_start"),
                 F.first("_length").alias("_length"), F.first("_size").alias("_size"),
                 F.first("_notice_size").alias("_notice_size"), F.count(F.lit(1)).alias("_shared"))
            .drop("_line"))


def like_windows(texts: DataFrame, index: DataFrame, narrow: float, threshold: float) -> DataFrame:
    """Compare the windows of each text (_row, _pairs) whose length lets them be like a notice.

    A pair counts in the windows that begin after its last occurrence and not
    after itself, so running sums over those bounds give the size of every window's set.
    """
    longest = F.ceil(F.col("_length") / narrow).cast("int")
    needed = F.ceil(narrow * F.col("_notice_size") - 1e-9).cast("int")
    hits = (texts.select("_row", F.posexplode("_pairs").alias("_at", "_pair"))
            .join(F.broadcast(index), "_pair").groupBy("_row", "_notice", "licence", "_length", "_notice_size")
            .agg(F.sort_array(F.collect_list("_at")).alias("_hits")))
    # so many shared pairs have to follow within the longest window
    dense = F.filter("_hits", lambda at, i: F.get("_hits", i + needed - 1) < at + longest)
    near = (hits.withColumn("_dense", dense).where(F.size("_dense") > 0)
            .select("_row", "_notice", "licence", "_length", "_notice_size", F.array_min("_dense").alias("_low"),
                    (F.array_max("_dense") + longest).alias("_high")))
    pairs = (near.join(texts, "_row")
             .select(*near.columns, F.posexplode(F.slice("_pairs", F.col("_low") + 1, F.col("_high") - F.col("_low")))
                     .alias("_at", "_pair"))
             .join(F.broadcast(index.select("_notice", "_pair", F.lit(1).alias("_known"))),
                   ["_notice", "_pair"], "left"))
    last = F.lag("_at", 1, -1).over(Window.partitionBy("_row", "_notice", "_pair").orderBy("_at"))
    step = F.greatest(F.lit(1), F.floor(F.col("_length") / STEPS).cast("int"))
    shorter = F.when(F.col("_notice_size") < STEPS, 0).otherwise(
        step * F.floor((1 - narrow) * F.col("_length") / step).cast("int"))
    bounds = (pairs.withColumn("_last", last)
              .withColumn("_window", F.explode(F.sequence(F.col("_length") - shorter, longest, step)))
              .withColumn("_from", F.greatest(F.col("_last") + 1, F.col("_at") - F.col("_window") + 1))
              .where(F.col("_from") <= F.col("_at"))
              .withColumn("_known", F.coalesce("_known", F.lit(0)))
              .select("_row", "_notice", "licence", "_notice_size", "_low", "_window", F.inline(F.array(
                  F.struct(F.col("_from").alias("_begin"), F.lit(1).alias("_more"),
                           F.col("_known").alias("_more_shared")),
                  F.struct((F.col("_at") + 1).alias("_begin"), F.lit(-1).alias("_more"),
                           (-F.col("_known")).alias("_more_shared")))))
              .groupBy("_row", "_notice", "licence", "_notice_size", "_low", "_window", "_begin")
              .agg(F.sum("_more").alias("_more"), F.sum("_more_shared").alias("_more_shared")))
    so_far = Window.partitionBy("_row", "_notice", "_window").orderBy("_begin")
    return (bounds.withColumn("_size", F.sum("_more").over(so_far).cast("int"))
            .withColumn("_shared", F.sum("_more_shared").over(so_far))
            .where(2 * F.col("_shared") >= threshold * (F.col("_size") + F.col("_notice_size")))
            .select("_row", "_notice", "licence", (F.col("_low") + F.col("_begin")).alias("_start"),
                    F.col("_window").alias("_length"), "_size", "_notice_size", "_shared"))


def cut_down(found: DataFrame, texts: DataFrame, index: DataFrame) -> DataFrame:
    """Passages (_row, _match) from their first to their last pair of the notice, with the likeness of these."""
    passage = found.select("_row", "_match._start", F.col("_match._end").alias("_end"), "_match._notice", "_match.licence")
    inside = F.slice("_pairs", F.col("_start") + 1, F.col("_end") - F.col("_start"))
    known = index.select("_notice", "_pair", "_notice_size")
    ends = (passage.join(texts, "_row").select(*passage.columns, F.posexplode(inside).alias("_at", "_pair"))
            .join(F.broadcast(known), ["_notice", "_pair"])
            .groupBy("_row", "_start", "_notice", "licence", "_notice_size")
            .agg((F.col("_start") + F.min("_at")).alias("_first"), (F.max("_at") - F.min("_at") + 1).alias("_length"),
                 F.count_distinct("_pair").alias("_shared")))
    size = F.size(F.array_distinct(F.slice("_pairs", F.col("_first") + 1, F.col("_length"))))
    return (ends.join(texts, "_row")
            .select("_row", "licence", F.col("_first").alias("_start"),
                    (2 * F.col("_shared") / (size + F.col("_notice_size"))).alias("dice")))


def scan_licences(df: DataFrame, key: str, text: str,
                  notices: Mapping[str, str | Sequence[str]] | None = None,
                  threshold: float = 0.8, by_line: bool = True) -> DataFrame:
    """List each passage that is a known licence or notice, or with ``by_line`` off each whole text.

    ``notices`` has one or several texts for each licence, by default all known
    ones.  Returns the key column, ``line`` where the passage starts (from 1, or
    0 for whole texts), ``licence`` and ``dice``, if that likeness reaches
    ``threshold``.  Of passages that overlap, the one stays that has most pairs
    in common with its notice, less those that only one of them has; of equals,
    the most alike and then the first by name.  Null and empty texts match
    nothing; rows with one key are told apart.  Other columns are ignored and an
    empty table gives an empty result.
    """
    # sets of sizes a <= b have a coefficient of 2a / (a + b) at most
    narrow = threshold / (2 - threshold)
    # a window may be longer than the passage in it by a step
    least = threshold * (1 + narrow) / (1 + narrow + 1 / STEPS) if by_line else threshold
    # written once, so that later plans do not carry the texts
    index = notice_pairs(df.sparkSession, known_notices() if notices is None else notices).checkpoint()
    telling = F.split(F.lit("\n".join(sorted(telling_pairs(index.collect(), narrow)))), "\n")

    texts = (df.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("_text"))
             .withColumn("_pairs", neighbours(words_of(F.col("_text"))))
             .where(F.arrays_overlap("_pairs", telling))
             .withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    if by_line:
        lines = F.split("_text", "\n")
        counted = texts.withColumn("_line_of", F.flatten(F.transform(
            lines, lambda line, i: F.array_repeat(i + 1, F.size(words_of(line))))))
        segments = (counted.select("_row", "_line_of", F.posexplode(lines).alias("_line", "_text"))
                    .select("_row", "_line",
                            (F.array_position("_line_of", F.col("_line") + 1) - 1).cast("int").alias("_start"),
                            neighbours(words_of(F.col("_text"))).alias("_pairs")))
        alike = like_segments(segments, index, narrow).unionByName(
            like_windows(texts.select("_row", "_pairs"), index, narrow, least))
        line = F.get("_line_of", F.col("_start"))
    else:
        counted = texts
        alike = like_segments(texts.select("_row", F.lit(0).alias("_line"), F.lit(0).alias("_start"), "_pairs"),
                              index, narrow)
        line = F.lit(0)

    # in the order in which passages are preferred
    match = F.struct((F.col("_size") + F.col("_notice_size") - 3 * F.col("_shared")).alias("_rank"),
                     (-2 * F.col("_shared") / (F.col("_size") + F.col("_notice_size"))).alias("_unlike"),
                     "licence", "_start", (F.col("_start") + F.col("_length")).alias("_end"), "_notice",
                     "_notice_size")
    apart = F.aggregate("_matches", F.slice("_matches", 1, 1), lambda chosen, m: F.when(
        F.exists(chosen, lambda c: (c["_start"] < m["_end"]) & (m["_start"] < c["_end"])), chosen)
        .otherwise(F.concat(chosen, F.array(m))))
    found = (alike.select("_row", match.alias("_match")).where(-F.col("_match._unlike") >= least)
             .groupBy("_row").agg(F.sort_array(F.collect_list("_match")).alias("_matches"))
             .select("_row", F.explode(apart).alias("_match")))
    def as_found(rows: DataFrame) -> DataFrame:
        return rows.select("_row", "_match.licence", "_match._start", (-F.col("_match._unlike")).alias("dice"))

    if by_line:
        found, short = found.checkpoint(), F.col("_match._notice_size") < STEPS
        found = (cut_down(found.where(~short), texts.select("_row", "_pairs"), index)
                 .unionByName(as_found(found.where(short))))
    else:
        found = as_found(found)
    return (found.where(F.col("dice") >= threshold).join(counted, "_row")
            .select(F.col("_key").alias(key), line.cast("int").alias("line"), "licence", "dice"))
