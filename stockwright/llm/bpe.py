"""Byte-level BPE over a corpus: a word that many texts share is encoded once.

Texts are split into words in blocks.  The distinct words of all blocks meet in
one shuffle, where each is encoded once, and their token ids go back to the
blocks, where each text is put together from its words in order.  A word that
its block has only once stays there and is encoded in place: to move it would
cost more than it saves, and most distinct words are like that.
"""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.arrow_text import blocks, lists

# How the published vocabularies split a text into words before merging bytes.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# A block ends with the text that brings it to so many bytes.
BLOCK_BYTES = 8_000_000

# A vocabulary is sent to every task, so its size is bounded.
MAX_TOKENS = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a local rank file: a token in base 64 and its id on each line."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in islice(lines, MAX_TOKENS + 1) if line.strip()]
    if len(pairs) > MAX_TOKENS:
        raise ValueError(f"the vocabulary has more than {MAX_TOKENS} tokens")
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


_IDS = pa.list_(pa.int32())


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Blocks of rows, numbered in the order of the table from their partition on."""
    number = -1
    for batch in batches:
        if number < 0 and batch.num_rows:
            number = batch.column(2)[0].as_py() << 32
        for rows, _, _ in blocks(batch, 1, BLOCK_BYTES):
            yield number, rows
            number += 1


class Codes(dict):
    """Token ids by word; a word that is not known yet is encoded when it is asked for."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> list[int]:
        ids = self[word] = self.encode(word)
        return ids


def encode(df: DataFrame, key: str, text: str, ranks: dict[bytes, int]) -> DataFrame:
    """Return the key column and ``ids``, the text's token ids, with rows in the order of ``df``.

    Special tokens have no meaning here.  A null or empty text has no ids;
    every row is encoded for itself, also if its key repeats or is null.  Other
    columns are ignored and an empty table gives an empty result.  A task holds
    one block's words and one batch of texts.
    """
    source = df.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("_text"),
                       F.spark_partition_id().alias("_part"))
    kind = source.schema["_key"].dataType.simpleString()

    def find_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(PATTERN).findall
        for block, rows in _numbered(batches):
            counts: Counter[str] = Counter()
            for value in rows.column(1).to_pylist():
                counts.update(find(value or ""))
            words = [w for w, n in counts.items() if n > 1]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(block, pa.int64()), len(words)), pa.array(words, pa.string())],
                names=["block", "word"])

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, last = Codes(ranks), None
        for batch in batches:
            ids = []
            for word in batch.column(1).to_pylist():
                if word != last:
                    codes.clear()
                    last = word
                ids.append(codes[word])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, _IDS)],
                                             names=["block", "word", "ids"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for block, rows in _numbered(batches):
            n = rows.num_rows
            packed = [packer.compress((t or "").encode()) for t in rows.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(block, pa.int64()), n), pa.array(range(n), pa.int32()),
                 rows.column(0), pa.array(packed, pa.binary())], names=["block", "number", "_key", "packed"])

    codes = (source.mapInArrow(find_words, "block long, word string")
             .repartition("word").sortWithinPartitions("word")
             .mapInArrow(encode_words, "block long, word string, ids array<int>")
             .select("block", F.lit(-1).alias("number"), F.lit(None).cast(kind).alias("_key"),
                     F.lit(None).cast("binary").alias("packed"), "word", "ids"))
    texts = (source.mapInArrow(pack, f"block long, number int, _key {kind}, packed binary")
             .select("*", F.lit(None).cast("string").alias("word"), F.lit(None).cast("array<int>").alias("ids")))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, unpack = regex.compile(PATTERN).findall, zstandard.ZstdDecompressor().decompress
        known, current = Codes(ranks), None
        for batch in batches:
            keys, out = [], []
            for i, (block, packed) in enumerate(zip(batch.column(0).to_pylist(), batch.column(3))):
                if block != current:
                    known.clear()
                    current = block
                if packed.is_valid:
                    words = find(unpack(packed.as_py()).decode())
                    out.append(np.fromiter(chain.from_iterable(map(known.__getitem__, words)), np.int32))
                    keys.append(i)
                else:
                    known[batch.column(4)[i].as_py()] = batch.column(5)[i].as_py()
            yield pa.RecordBatch.from_arrays([batch.column(2).take(pa.array(keys, pa.int32())), lists(out)],
                                             names=["_key", "ids"])

    # a block goes to the partition of its rows' old place, which keeps their order
    parts = max(source.rdd.getNumPartitions(), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (codes.unionByName(texts).repartitionById(parts, F.shiftright("block", 32).cast("int"))
            .sortWithinPartitions("block", "number")
            .mapInArrow(assemble, f"_key {kind}, ids array<int>").withColumnRenamed("_key", key))


def decode(df: DataFrame, ids: str, ranks: dict[bytes, int], to: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for, from the vocabulary's table of bytes.

    A null list stays null; an id that the vocabulary lacks is an error.  The
    new column replaces one of its name.
    """
    table: list[bytes | None] = [None] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token

    @F.arrow_udf("binary")
    def bytes_of(lists: pa.Array) -> pa.Array:
        tokens = pa.array(table, pa.large_binary()).take(lists.flatten())
        if tokens.null_count:
            raise ValueError("the vocabulary lacks an id")
        # the tokens lie one after another, so texts are cut where their lists end
        starts = np.frombuffer(tokens.buffers()[1], np.int64)
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        bounds = starts[np.append(0, np.cumsum(sizes))].astype(np.int64)
        texts = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(lists), [None, pa.py_buffer(bounds), tokens.buffers()[2]])
        return pc.if_else(lists.is_valid(), texts, None).cast(pa.binary())

    return df.withColumn(to, bytes_of(F.col(ids)))
