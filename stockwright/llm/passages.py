"""Removal of passages that occur more than once, found with a family of suffix indexes.

A passage is any string of ``length`` bytes.  Its anchor is the least of the
short strings in it, by fingerprint, so equal passages have the same anchor at
the same place.  Anchors that occur once rule out most of the corpus; around
the others, the suffixes that a passage may start are sent to the task of
their anchor.  There each batch of suffixes gets an array in the order of its
passages' fingerprints, is matched against the arrays of earlier batches, and
joins them; arrays of equal size are merged, so few are left at any time.  An
anchor that very many pieces of text share is split over several tasks; each
then sends one suffix for each passage to a second comparison between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm import arrow_text

# Bytes of the strings that anchors are chosen from.
ANCHOR = 40
# Pieces of text around one anchor that a task compares; more are split over several tasks.
MAX_PIECES = 20_000
# Low bits that hold a place where hashes are compared; the leftmost of equal strings is the anchor.
_PLACE = np.uint64(28)


def anchored(data: np.ndarray, bounds: np.ndarray, length: int
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring passages with one anchor: text, first and last start, anchor's fingerprint."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none.astype(np.uint64)
    places = np.arange(len(data) - ANCHOR + 1)
    strings = arrow_text.prints(arrow_text.prefix_sums(data), places, places + ANCHOR)
    least = (strings >> _PLACE << _PLACE) | (places.astype(np.uint64) & np.uint64((1 << 28) - 1))
    width, covered = length - ANCHOR + 1, 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(least)]
    start = np.flatnonzero(np.arange(len(least)) + length <= bounds[1:][owner])
    if not len(start):
        return none, none, none, none.astype(np.uint64)
    chosen = least[start]
    new = np.flatnonzero(np.append(True, (chosen[1:] != chosen[:-1]) | (np.diff(start) != 1)))
    first, last = start[new], start[np.append(new[1:], len(start)) - 1]
    low = chosen[new] & np.uint64((1 << 28) - 1)
    anchor = first + ((low.astype(np.int64) - first) & ((1 << 28) - 1))
    text = owner[first]
    return text, first - bounds[text], last - bounds[text], strings[anchor]


class SuffixFamily:
    """Sorted arrays of passages seen so far, each of another size."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0
        self.repeated: list[np.ndarray] = []

    def add(self, prints: np.ndarray) -> None:
        """Match a batch with itself and with all levels, then make it one of them."""
        order = np.argsort(prints, kind="stable")
        prints, entries = prints[order], order + self.size
        self.size += len(prints)
        same = prints[1:] == prints[:-1]
        self.repeated += [entries[1:][same], entries[:-1][same]]
        for known, known_entries in self.levels:
            at = np.minimum(np.searchsorted(known, prints), len(known) - 1)
            hit = known[at] == prints
            self.repeated += [entries[hit], known_entries[at[hit]]]
        # one entry of each passage is enough to find the next
        first = np.append(True, ~same) if len(prints) else np.zeros(0, bool)
        level = prints[first], entries[first]
        while self.levels and len(self.levels[-1][0]) <= 2 * len(level[0]):
            level = self._merge(self.levels.pop(), level)
        if len(level[0]):
            self.levels.append(level)

    @staticmethod
    def _merge(old: tuple[np.ndarray, np.ndarray], new: tuple[np.ndarray, np.ndarray]
               ) -> tuple[np.ndarray, np.ndarray]:
        prints, entries = np.concatenate([old[0], new[0]]), np.concatenate([old[1], new[1]])
        order = np.argsort(prints, kind="stable")
        prints = prints[order]
        first = np.append(True, prints[1:] != prints[:-1])
        return prints[first], entries[order][first]

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint and an entry of each passage."""
        if not self.levels:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        prints, entries = (np.concatenate(x) for x in zip(*self.levels))
        prints, first = np.unique(prints, return_index=True)
        return prints, entries[first]

    def flags(self) -> np.ndarray:
        """For each passage in order of arrival, whether it occurs again."""
        out = np.zeros(self.size, bool)
        for entries in self.repeated:
            out[entries] = True
        return out


def _runs(flags: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of runs of true flags that no start of a piece cuts."""
    edge = np.zeros(len(flags) + 1, bool)
    edge[starts] = True
    before = np.append(False, flags[:-1])
    after = np.append(flags[1:], False)
    return (np.flatnonzero(flags & (~before | edge[:-1])), np.flatnonzero(flags & (~after | edge[1:])))


def match_pieces(batches: list[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The repeated passages among pieces of text (_task, _row, _first, _piece) that hold all of their anchors.

    Pieces of a split anchor also send one of each passage, with its fingerprint.
    """
    family, pieces = SuffixFamily(), []
    names = ["_row", "_start", "_end", "_print", "_known"]
    for batch in batches:
        for rows, data, bounds in arrow_text.blocks(batch, 3):
            counts = np.diff(bounds) - length + 1
            ends = np.cumsum(counts)
            start = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends + counts, counts)
            family.add(arrow_text.prints(arrow_text.prefix_sums(data), start, start + length))
            pieces.append((rows.column(0).to_numpy() & 1 == 1, rows.column(1).to_numpy(),
                           rows.column(2).to_numpy(), counts))
    if not pieces:
        return
    shared, row, first, counts = (np.concatenate(x) for x in zip(*pieces))
    begins = np.cumsum(counts) - counts
    flags = family.flags()
    low, high = _runs(flags, begins)
    piece = np.searchsorted(begins, low, "right") - 1
    shift = first[piece] - begins[piece]
    yield pa.RecordBatch.from_arrays(
        [pa.array(row[piece]), pa.array(low + shift, pa.int32()), pa.array(high + shift + length, pa.int32()),
         pa.nulls(len(low), pa.int64()), pa.nulls(len(low), pa.bool_())], names=names)
    if shared.any():
        prints, entry = family.distinct()
        for at in range(0, len(entry), 1_000_000):
            some, hashes = entry[at:at + 1_000_000], prints[at:at + 1_000_000]
            piece = np.searchsorted(begins, some, "right") - 1
            some, hashes, piece = (x[shared[piece]] for x in (some, hashes, piece))
            start = some - begins[piece] + first[piece]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[piece]), pa.array(start, pa.int32()), pa.array(start + length, pa.int32()),
                 pa.array(hashes.view(np.int64)), pa.array(flags[some])], names=names)


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages that several tasks have seen, where none of a task's own was a repetition; sorted by fingerprint."""
    for table in arrow_text.whole_groups(batches, "_print"):
        prints = table["_print"].to_numpy()
        same = prints[1:] == prints[:-1]
        new = (np.append(same, False) | np.append(False, same)) & ~table["_known"].to_numpy()
        yield from table.select(["_row", "_start", "_end"]).filter(pa.array(new)).to_batches()


def remove_repeated_passages(df: DataFrame, key: str, text: str, length: int = 200) -> DataFrame:
    """Remove every byte of a passage of ``length`` bytes that also starts anywhere else.

    Texts are taken as UTF-8, and passages end with their text.  All
    occurrences go, the first as well, and overlapping ones count.  Returns the
    key column, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken removed runs)
    and ``remaining``, the other bytes in order.  A null text has no bytes;
    rows that repeat a text lose all of it if it is long enough, whether their
    keys differ or not.  Other columns are ignored and an empty table gives an
    empty result.  A task compares the pieces around one anchor at a time, besides
    the batch that it reads.
    """
    if length <= ANCHOR:
        raise ValueError(f"passages need more than {ANCHOR} bytes")
    source = df.select(F.col(key).alias("_key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    source = source.withColumn("_row", F.xxhash64("_key", "_text"))
    kind = source.schema["_key"].dataType.simpleString()

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in arrow_text.blocks(batch, 1):
                owner, first, last, anchor = anchored(data, bounds, length)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(owner)), pa.array(anchor.view(np.int64)),
                     pa.array(first, pa.int32()), pa.array(last, pa.int32())],
                    names=["_row", "_anchor", "_first", "_last"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            packed = [packer.compress(t.encode()) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(packed, pa.binary())],
                                             names=["_row", "_key", "_packed"])

    anchors = source.select("_row", "_text").mapInArrow(
        find_anchors, "_row long, _anchor long, _first int, _last int")
    # a table of its own, so that Spark can split the join of an anchor that very many texts share
    repeated = (anchors.groupBy("_anchor").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
                .select("_anchor", F.ceil(F.col("_n") / MAX_PIECES).alias("_parts")).checkpoint())
    split = not repeated.where("_parts > 1").isEmpty()
    # the lowest bit says whether an anchor is split
    part = F.xxhash64("_anchor", F.pmod(F.xxhash64("_row", "_first"), "_parts"))
    task = (F.when(F.col("_parts") > 1, part.bitwiseOR(F.lit(1))).otherwise(F.col("_anchor").bitwiseAND(F.lit(-2)))
            if split else F.col("_anchor").bitwiseAND(F.lit(-2)))
    wanted = (anchors.join(repeated, "_anchor").select("_row", task.alias("_task"), "_first", "_last").groupBy("_row")
              .agg(F.collect_list(F.struct("_task", "_first", "_last")).alias("_places")))
    # texts cross the network compressed, and once: both joins below read the same shuffle, for which
    # the filter that an inner join adds has to be there for both
    packed = (source.select("_row", "_key", "_text").mapInArrow(pack, f"_row long, _key {kind}, _packed binary")
              .where("_row is not null"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for i in range(batch.num_rows):
                data = unpack(batch.column(2)[i].as_py())
                task, first, last = batch.column(3)[i].values.flatten()
                pieces = [data[a:b + length] for a, b in zip(first.to_pylist(), last.to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [task, pa.repeat(batch.column(0)[i], len(first)), first, pa.array(pieces, pa.binary())],
                    names=["_task", "_row", "_first", "_piece"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in arrow_text.whole_groups(batches, "_task"):
            yield from match_pieces(table.to_batches(), length)

    found = (packed.join(wanted, "_row").select("_row", "_key", "_packed", "_places")
             .mapInArrow(cut, "_task long, _row long, _first int, _piece binary")
             .repartition("_task").sortWithinPartitions("_task")
             .mapInArrow(match, "_row long, _start int, _end int, _print long, _known boolean"))
    if split:
        met = (found.where("_print is not null").repartition("_print").sortWithinPartitions("_print")
               .mapInArrow(_meet, "_row long, _start int, _end int"))
        found = found.where("_print is null").select("_row", "_start", "_end").unionByName(met)
    spans = found.groupBy("_row").agg(F.collect_list(F.struct("_start", "_end")).alias("_spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            for packed_text, found in zip(batch.column(1), batch.column(2)):
                data, parts, at, runs = unpack(packed_text.as_py()), [], 0, 0
                for span in sorted((s["_start"], s["_end"]) for s in found.as_py() or ()):
                    if not runs or span[0] > at:
                        parts.append(data[at:span[0]])
                        runs += 1
                    at = max(at, span[1])
                remaining = b"".join([*parts, data[at:]])
                out.append((len(data), len(data) - len(remaining), runs, remaining))
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 3 + [pa.binary()]))],
                names=["_key", "n_bytes", "n_removed", "n_spans", "remaining"])

    return (packed.join(spans, "_row", "left").select("_key", "_packed", "_spans")
            .mapInArrow(remove, f"_key {kind}, n_bytes long, n_removed long, n_spans long, remaining binary")
            .withColumnRenamed("_key", key))
