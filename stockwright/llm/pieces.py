"""SentencePiece BPE over a corpus: texts to the ids of a model's pieces, and back.

A model merges neighbouring pieces, the best-scored one first, until no merge is
left.  The pieces that remain are the only row of pieces in which each pair of
neighbours, merged anew by itself, stays as it is.  So a word is covered from
the left with the longest pieces that pass this check, found in one scan for all
pieces; where none passes, the search steps back and remembers the place.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.arrow_text import blocks, lists

SPACE = "▁"  # how models write a space
NEVER = -math.inf  # the score of pieces that do not merge

# A model is sent to every task, so its size is bounded.
MAX_MODEL_BYTES = 64_000_000
# Words, and pairs of pieces, that a task remembers, and the longest word among them.
MAX_KNOWN = 500_000
LONG_WORD = 100


def read_model(path: str) -> bytes:
    """The content of a local model file."""
    with open(path, "rb") as file:
        model = file.read(MAX_MODEL_BYTES + 1)
    if len(model) > MAX_MODEL_BYTES:
        raise ValueError(f"the model has more than {MAX_MODEL_BYTES} bytes")
    return model


class Encoder(dict):
    """Ids by word, as bytes; a word that is not known yet is encoded when it is asked for."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self.model = library(model)
        plain = [i for i in range(self.model.vocab_size())
                 if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))]
        self.ids = {self.model.id_to_piece(i): i for i in plain}
        self.scores = {self.model.id_to_piece(i): self.model.get_score(i) for i in plain}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(self.model.is_byte, self.bytes)):
            raise ValueError("the model has no pieces for single bytes")
        self.steps = {p: steps for p in self.ids if (steps := list(self.merges(p)))[-1][1] == p}  # others never remain
        self.finder = ahocorasick.Automaton()
        spans: dict[str, tuple] = {}
        for piece in sorted(self.steps):  # a piece comes after those that it begins with
            shorter = next((spans[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in spans), None)
            spans[piece] = len(piece), piece, shorter
            self.finder.add_word(piece, spans[piece])
        self.finder.make_automaton()
        self.forget_pairs()
        single = [p for p in self.ids if len(p) == 1]
        self.known = re.compile(f"[{re.escape(''.join(single))}]+|.", re.S)
        # texts are cut where no piece can lie across: before spaces, around line ends and runs of letters
        letters = "".join(filter(str.isalpha, single))
        across = re.compile(f"[^{SPACE}]{SPACE}|.\n|\n.|[{letters}][^{letters}]|[^{letters}{SPACE}][{letters}]", re.S)
        words = f"{SPACE}*[{letters}]+|{SPACE}*[^{letters}{SPACE}\n]+|{SPACE}+|\n"
        self.words = re.compile(".+" if not letters or any(map(across.search, self.ids)) else words, re.S).findall

    def merges(self, text: str) -> Iterator[tuple[float, str, str]]:
        """Merge a text by itself: each merge's score, with the first and last piece before it.

        Of equal scores the first is merged first.  The last row is what remains.
        """
        parts = list(text)
        while True:
            scores = [self.scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(scores, default=NEVER)
            yield best, parts[0], parts[-1]
            if best == NEVER:
                return
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def compatible(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces stay as they are when their text is merged anew.

        Each side merges as it does by itself, until a merge across both is due.
        """
        a, b, score = iter(self.steps[left]), iter(self.steps[right]), self.scores.get
        (ahead, _, end), (behind, start, _) = next(a), next(b)
        while True:
            across = score(end + start, NEVER)
            if across > ahead and across >= behind and across > NEVER:
                return False
            if ahead >= behind:
                if ahead == NEVER:
                    return True
                ahead, _, end = next(a)
            else:
                behind, start, _ = next(b)

    def forget_pairs(self) -> None:
        self.pairs: dict[str, dict[str, bool]] = {piece: {} for piece in self.steps}
        self.known_pairs = 0

    def check(self, left: str, right: str) -> bool:
        if self.known_pairs >= MAX_KNOWN:
            self.forget_pairs()
        self.known_pairs += 1
        fits = self.pairs[left][right] = self.compatible(left, right)
        return fits

    def cover(self, text: str) -> list[str]:
        """The pieces of a text whose characters are all pieces."""
        # the longest piece from each place, which leads to the shorter ones
        longest = {last - span[0]: span for last, span in self.finder.iter(text)}
        chosen: list[tuple] = []
        failed = 0  # one bit for each place
        place, span, size, after = 0, longest[-1], len(text), None
        while place < size:
            while span:
                end = place + span[0]
                if not failed or not failed >> end & 1:
                    if after is None:
                        break
                    fits = after.get(span[1])
                    if fits or fits is None and self.check(chosen[-1][1], span[1]):
                        break
                span = span[2]
            if span:
                chosen.append(span)
                place, after, span = end, self.pairs[span[1]], longest.get(end - 1)
            else:
                failed |= 1 << place
                last = chosen.pop()
                place, span = place - last[0], last[2]
                after = self.pairs[chosen[-1][1]] if chosen else None
        return [span[1] for span in chosen]

    def __missing__(self, word: str) -> bytes:
        found: list[int] = []
        for part in self.known.findall(word):
            if len(part) > 1 or part in self.ids:
                found += map(self.ids.__getitem__, self.cover(part))
            else:
                found += [self.bytes[b] for b in part.encode()]
        ids = array("i", found).tobytes()
        if len(word) <= LONG_WORD:
            if len(self) >= MAX_KNOWN:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        words = self.words(self.model.normalize(text))
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)


@lru_cache(maxsize=1)
def library(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=1)
def encoder(model: bytes) -> Encoder:
    """The encoder of a model, which later tasks of a worker find with its known words."""
    return Encoder(model)


def encode(df: DataFrame, key: str, text: str, model: bytes, decoded: str | None = None) -> DataFrame:
    """Return the key column and ``ids``, the ids of the text's pieces, without marks for its begin or end.

    The ids are those of the sentencepiece library.  Characters that the model
    lacks become the ids of their bytes; names of control pieces are ordinary
    text.  With ``decoded``, a column of that name has what ``decode`` makes of
    the ids, in the same pass.  A null or empty text has no ids; every row is
    encoded for itself, also if its key repeats or is null.  Other columns are
    ignored and an empty table gives an empty result.  Rows stay where they are, and a task holds one
    batch of texts and a bounded number of known words.
    """
    source = df.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("_text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, join = encoder(model).encode, library(model).decode
        for batch in batches:
            for some, _, _ in blocks(batch, 1):
                ids = [ids_of(value or "") for value in some.column(1).to_pylist()]
                columns = [some.column(0), lists(ids)]
                if decoded:
                    columns.append(pa.array([join(row.tolist()) for row in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=["_key", "ids", "_decoded"][:len(columns)])

    kind = source.schema["_key"].dataType.simpleString()
    found = source.mapInArrow(encoded, f"_key {kind}, ids array<int>" + ", _decoded string" * bool(decoded))
    return found.withColumnsRenamed({"_key": key} | ({"_decoded": decoded} if decoded else {}))


def decode(df: DataFrame, ids: str, model: bytes, to: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for, as the model's library joins their pieces.

    A null list stays null; an id that the model lacks is an error.  The new
    column replaces one of its name.
    """
    @F.arrow_udf("string")
    def text_of(rows: pa.Array) -> pa.Array:
        join = library(model).decode
        return pa.array([None if row is None else join(row) for row in rows.to_pylist()], pa.string())

    return df.withColumn(to, text_of(F.col(ids)))
