"""The operators applied to a folder of corpus tables.

Each job is ``job(spark, folder)``: it reads ``<folder>/<table>.parquet``
whole and returns a DataFrame.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm import (bpe, chat, exact, licences, manifest, mixing, near, passages, pieces, quality, structure,
                             urls, vectors)
from stockwright.sources.tables import read_table

# Host rules of the crawl: whole top-level domains and languages of single hosts.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"),
             ("allow", "org/fr/"))

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every crawled page."""
    return urls.judge_urls(read_table(spark, folder, "pages"), "page_id", "url", URL_RULES)


def held_out(key: F.Column) -> F.Column:
    """A third of all keys, whose labels are kept for measuring the classifier."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def train_quality(spark: SparkSession, folder: str) -> quality.AdditiveModel:
    """The quality model of a folder's labelled documents, without those held out."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return quality.train(read_table(spark, folder, "documents"), "doc_id", "text",
                         labels, "doc_id", "quality")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document and call it good from 0.5 on."""
    scored = quality.score_quality(read_table(spark, folder, "documents").select("doc_id", "text"),
                                   "text", train_quality(spark, folder), "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Name the document that stays for every group of equal texts."""
    return exact.exact_duplicates(read_table(spark, folder, "documents"), "doc_id", "text")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents by source, with weights 1, 2, 3 in turn."""
    return mixing.mix_sources(read_table(spark, folder, "documents"), "doc_id", "text", "source")


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again and return digests of both."""
    ranks = bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    ids = bpe.encode(read_table(spark, folder, "documents"), "doc_id", "text", ranks)
    return bpe.decode(ids, "ids", ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with the piece model, decode the ids again and return digests of both."""
    model = pieces.read_model(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return pieces.encode(read_table(spark, folder, "documents"), "doc_id", "text", model, "decoded").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_proofs(documents: DataFrame) -> DataFrame:
    """Prove every document's place in the corpus, by language, and check ``received_text`` against the proof."""
    fields = ["doc_id", "source", "lang", "n_chars"]
    digests = documents.select("doc_id", "lang", manifest.record_digest(*fields, "text").alias("digest"),
                               manifest.record_digest(*fields, "received_text").alias("received"))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return manifest.prove_records(digests, "doc_id", "lang", "digest", "received").select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """List every document line that is a licence notice."""
    return licences.scan_licences(read_table(spark, folder, "documents"), "doc_id", "text")


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.95 or more and keep one of each group."""
    return vectors.near_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding", 0.95)


def near_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Link all documents that share three quarters of their word shingles; keep one of each group."""
    return near.near_duplicates(read_table(spark, folder, "documents"), "doc_id", "text")


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all passages of 200 bytes that occur more than once in the documents."""
    cleaned = passages.remove_repeated_passages(read_table(spark, folder, "documents"), "doc_id", "text", 200)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans",
                          F.sha2("remaining", 256).alias("kept_sha256"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and digest what can be read back from each.

    The digests cover all turns, and the texts that the loss mask marks.
    """
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for formatted, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = chat.read_turns(formatted)
                marked = "".join(chat.read_marked(formatted, [(s["start"], s["end"]) for s in spans]))
                rows.append((
                    len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                    len(marked), hashlib.sha256(marked.encode()).hexdigest(), len(formatted)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    formatted = chat.format_conversations(conversations, "conv_id", "turn", "role", "text")
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        digested, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                  "formatted_chars long")


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Repair the structure of conversations (conv_id, turn, role, text) and digest the repaired turns.

    ``conversations`` names all of them (conv_id), also those without a turn left.
    """
    names = ["conv_id", "turn", "role", "text"]
    repairs = structure.find_repairs(turns, *names).checkpoint()

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = digest = kind = None
        for batch in batches:
            done = []
            for conv, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if digest:
                        done.append((key, digest.hexdigest()))
                    key, digest = conv, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            kind = batch.schema[0].type
            yield _keyed(done, kind)
        if digest:
            yield _keyed([(key, digest.hexdigest())], kind)

    texts = structure.apply_repairs(turns, *names, repairs).mapInArrow(
        digested, f"_conv {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")
    found = repairs.join(texts, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    every = conversations.select(F.col("conv_id").alias("_conv")).distinct()
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in (*structure.COUNTS, "cost")]
    return (every.join(found, F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
            .select(F.col("_conv").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))


def _keyed(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    keys, digests = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(digests, pa.string())],
                                      names=["_conv", "repaired_sha256"])
