"""Exact deduplication by recipes of content-defined chunks.

Each text is cut where its own content says so, so equal texts are cut alike
and long texts become a short list of chunk identifiers.  An identifier is a
64-bit fingerprint that has been verified: every distinct chunk is compared
byte by byte with the others of its fingerprint, and where two differ the
chunk itself takes the fingerprint's place.  Texts are equal exactly when
their recipes are, and only recipes are grouped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# A chunk has 256 to 4096 characters and ends behind the first of these letters that a space
# follows, or where the text ends: in running text every few words.
CHUNK = r"(?s).{256,4095}?[aeiouy](?= )|.{1,4096}"


def chunks_of(text: Column) -> Column:
    """The chunks of a text in order; joined, they are the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def recipes(df: DataFrame, text: str,
            fingerprint: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Add ``_recipe``, equal for two rows exactly when their ``text`` columns are equal.

    Distinct chunks cross the network once, to be compared within their
    fingerprint.  Only if fingerprints clash are chunks kept in recipes.
    """
    chunk = df.select(F.explode(chunks_of(F.col(text))).alias("_chunk"))
    distinct = chunk.select(fingerprint(F.col("_chunk")).alias("_print"), "_chunk").distinct()
    clashes = (distinct.groupBy("_print").agg(F.count(F.lit(1)).alias("_n"))
               .where("_n > 1").select("_print"))
    if clashes.isEmpty():
        return df.withColumn("_recipe", F.transform(
            chunks_of(F.col(text)), lambda c: fingerprint(c).cast("string")))
    # written down, as row numbers may change when Spark computes them again
    marked = df.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    parts = marked.select("_row", F.posexplode_outer(chunks_of(F.col(text))).alias("_at", "_chunk"))
    parts = (parts.withColumn("_print", fingerprint(F.col("_chunk")))
             .join(clashes.withColumn("_clash", F.lit(True)), "_print", "left"))
    identifier = F.when(F.col("_clash"), F.concat(F.lit("="), "_chunk")).otherwise(
        F.col("_print").cast("string"))
    lists = (parts.groupBy("_row")
             .agg(F.sort_array(F.collect_list(F.struct("_at", identifier.alias("_id")))).alias("_l"))
             .select("_row", F.transform("_l", lambda x: x["_id"]).alias("_recipe")))
    return marked.join(lists, "_row").drop("_row")


def exact_duplicates(df: DataFrame, key: str, text: str,
                     fingerprint: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Name for every row the row of equal text that stays.

    Texts are equal when they are identical once each run of white space is
    one space; null counts as empty.  Returns the key column, ``keep_id`` (the
    smallest key of the group), ``group_size``, ``kept`` and ``text_sha256``
    of the normalised text.  Rows that repeat the smallest key all stay; a null
    key is never the smallest unless the group has no other.  Other columns
    are ignored and an empty table gives an empty result.
    """
    rows = df.select(
        F.col(key).alias("_key"),
        F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), WHITE_SPACE, " ")
        .alias("_text"))
    small = recipes(rows, "_text", fingerprint).select(
        "_key", F.sha2("_text", 256).alias("text_sha256"), "_recipe")
    # written once, so that Spark can split a text with very many copies in the join
    groups = small.groupBy("_recipe").agg(F.min("_key").alias("keep_id"),
                                          F.count(F.lit(1)).alias("group_size")).checkpoint()
    return (small.join(groups, "_recipe")
            .select(F.col("_key").alias(key), "keep_id", "group_size",
                    F.col("_key").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
