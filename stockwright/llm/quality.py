"""Quality classifier: an additive model over measurements of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm import arrow_text
from stockwright.llm.additive import AdditiveModel, fit

# Labelled rows that a model is fitted on at most; the rest are never needed to fit its tables.
MAX_TRAINING_ROWS = 20_000

FEATURES = ("words", "word_length", "distinct_words", "repeated_neighbours", "letters", "digits",
            "capitals", "stops", "commas", "symbols", "bars", "symbol_words", "line_length",
            "distinct_lines", "two_letter_words", "capital_words")

_BYTES = np.arange(256)
_CLASSES = {
    "letters": (_BYTES >= 128) | ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "capitals": (_BYTES >= 65) & (_BYTES <= 90),
    "stops": np.isin(_BYTES, list(b".!?")),
    "commas": np.isin(_BYTES, list(b",;:")),
    "symbols": np.isin(_BYTES, list(b"#$%&*+/<=>@\\^_`{}~[]")),
    "bars": _BYTES == ord("|"),
}


def _distinct(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """How many different values each of ``n`` owners has."""
    return np.bincount(owner[arrow_text.first_of_each(owner, values)], minlength=n)


def measure(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` for each text of a block; an empty text has zeros."""
    n = len(bounds) - 1
    size = np.maximum(np.diff(bounds), 1)
    out = dict.fromkeys(FEATURES, np.zeros(n))
    for name, table in _CLASSES.items():
        sums = np.zeros(len(data) + 1, np.int64)
        np.cumsum(table[data], out=sums[1:])
        out[name] = (sums[bounds[1:]] - sums[bounds[:-1]]) / size
        if name == "symbols":
            symbol_sums = sums
    start, end, owner = arrow_text.words(data, bounds)
    if len(start):
        n_words = np.bincount(owner, minlength=n)
        each = np.maximum(n_words, 1)
        sums = arrow_text.prefix_sums(data)
        word = arrow_text.prints(sums, start, end)
        same = np.zeros(len(word), bool)
        same[1:] = (word[1:] == word[:-1]) & (owner[1:] == owner[:-1])
        out["words"] = np.log2(n_words + 1)
        out["word_length"] = np.bincount(owner, end - start, n) / each
        out["distinct_words"] = _distinct(owner, word, n) / each ** 0.75
        out["repeated_neighbours"] = np.bincount(owner, same, n) / each
        out["symbol_words"] = np.bincount(owner, symbol_sums[end] > symbol_sums[start], n) / each
        out["two_letter_words"] = np.bincount(owner, end - start <= 2, n) / each
        out["capital_words"] = np.bincount(owner, _CLASSES["capitals"][data[start]], n) / each
        breaks = np.flatnonzero(data == 10)
        line_start = np.union1d(bounds[:-1][np.diff(bounds) > 0], breaks[breaks + 1 < len(data)] + 1)
        line_end = np.append(line_start[1:], len(data))
        line_owner = np.searchsorted(bounds, line_start, "right") - 1
        lines = np.maximum(np.bincount(line_owner, minlength=n), 1)
        out["line_length"] = np.log2(size / lines)
        out["distinct_lines"] = _distinct(
            line_owner, arrow_text.prints(sums, line_start, line_end), n) / lines
    return np.stack([out[name] for name in FEATURES], 1)


def train(df: DataFrame, key: str, text: str, labels: DataFrame, label_key: str, label: str,
          max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fit the model on labelled texts, at most ``max_rows`` of them in an order fixed by key.

    Only measurements reach the driver.  Null labels and labels without a text
    are ignored; a key with several labels counts with each.
    """
    known = (labels.select(F.col(label_key).alias("_label_key"), F.col(label).cast("double").alias("_y"))
             .where("_label_key is not null and _y in (0, 1)")
             .orderBy(F.xxhash64("_label_key"), "_label_key", "_y").limit(max_rows))
    texts = (df.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("_text"))
             .join(F.broadcast(known), F.col("_key") == F.col("_label_key")).select("_y", "_text"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in arrow_text.blocks(batch, 1):
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), arrow_text.binary_rows(measure(data, bounds))], names=["y", "x"])

    rows = texts.mapInArrow(measured, "y double, x binary").toArrow()
    x = arrow_text.matrix(rows["x"], np.float64, len(FEATURES))
    y = rows["y"].to_numpy()
    order = np.lexsort((*x.T, y))  # the same model however the rows arrive
    return fit(x[order], y[order])


def score_quality(df: DataFrame, text: str, model: AdditiveModel, to: str = "quality_score") -> DataFrame:
    """Add the probability of label 1 to every row, from its whole text.

    Null counts as empty, and empty texts are scored like any other.  No rows
    move; a column named ``to`` is replaced.
    """
    @F.pandas_udf("double")
    def scored(texts):
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True)], names=["t"])
        return texts.__class__(np.concatenate(
            [model.score(measure(data, bounds)) for _, data, bounds in arrow_text.blocks(batch, 0)]
            or [np.zeros(0)]))

    return df.withColumn(to, scored(F.col(text).cast("string")))
