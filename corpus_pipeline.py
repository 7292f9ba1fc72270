"""From raw documents to training tokens: filter, deduplicate, mix and encode.

``STAGES`` lists the stages in order.  Each takes the documents that the stage
before it kept, as (spark, docs, sf_dir), and all but the last return documents
with the same columns.  ``run`` writes each stage's result to the shared folder
and reads it again, so a later failure repeats one stage at most.

Documents have to come from Parquet files: the stages tell rows apart by their
place in the files, so ids may be null or repeat without any text being lost.
Null and empty texts are documents like others; an empty table passes through all
stages, and columns that the stages do not know stay as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm import bpe, exact, jobs, mixing, near, quality
from stockwright.operators.numbering import number_rows
from stockwright.session import new_run_dir
from stockwright.sources.tables import read_table


MAX_BROADCAST_FILES = 100_000
# A place is a file's number and, in so many bits, the row's number in it.
FILE_BITS = 40


def with_places(docs: DataFrame) -> DataFrame:
    """Add ``_place``: the row's number in the order of the files and of the rows in them."""
    rows = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    # files of one run are numbered in their names, with more digits from some number on
    files = number_rows(rows.select("_file", F.length("_file").alias("_length")).distinct(), ["_length", "_file"],
                        "_number", 0).drop("_length").checkpoint()
    # beyond that many files, Spark shuffles the documents to them
    known = F.broadcast(files) if files.count() <= MAX_BROADCAST_FILES else files
    return (rows.join(known, "_file").withColumn("_place", F.shiftleft("_number", FILE_BITS) + F.col("_index"))
            .drop("_file", "_index", "_number"))


def without_copies(placed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Drop the rows that are not kept."""
    return placed.join(verdicts.where("not kept").select("_place"), "_place", "left_anti").drop("_place")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a model of the folder's labels finds good."""
    labels = read_table(spark, sf_dir, "labels").where(~jobs.held_out(F.col("doc_id")))
    model = quality.train(docs, "doc_id", "text", labels, "doc_id", "quality")
    scored = quality.score_quality(docs, "text", model, "_quality_score")
    return scored.where(F.col("_quality_score") >= 0.5).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group with equal texts."""
    placed = with_places(docs)
    return without_copies(placed, exact.exact_duplicates(placed, "_place", "text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group linked by shared word shingles."""
    placed = with_places(docs)
    return without_copies(placed, near.near_duplicates(placed, "_place", "text"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents by their source's weight, and put them in training order."""
    placed = with_places(docs)
    uses = (mixing.mix_sources(placed, "_place", "text", "source")
            .select("_place", F.explode("positions").alias("_position")))
    return placed.join(uses, "_place").sort("_position", "_place").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, with its ``place`` in the training order and sorted by it."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))
    rows = with_places(docs).select(F.struct("_place", "doc_id").alias("_row"), "text")
    file = F.shiftright("place", FILE_BITS).cast("int")
    files = with_places(docs.select("doc_id")).select(F.max(F.shiftright("_place", FILE_BITS))).first()[0] or 0
    # each file's rows stay together; a sort would encode all texts twice, to find its ranges first
    return (bpe.encode(rows, "_row", "text", ranks)
            .select("_row.doc_id", F.col("_row._place").alias("place"), "ids")
            .repartitionById(files + 1, file).sortWithinPartitions("place"))


STAGES = [
    ("filter_quality", filter_quality),
    ("drop_exact_copies", drop_exact_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix_by_source", mix_by_source),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
