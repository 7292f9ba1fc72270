"""Texts in Arrow batches as arrays of bytes, words and fingerprints.

The helpers work on all bytes of a block of texts at once.  A fingerprint of
bytes [a, b) is a polynomial in an odd base modulo 2**64, read off prefix sums
and then mixed, so any substring costs one subtraction and one product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

# A block ends with the text that brings it to so many bytes.
BLOCK_BYTES = 2_000_000

_powers = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the base, or of its inverse."""
    known = _powers[inverse]
    if len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES), INVERSE if inverse else BASE, np.uint64)
        steps[0] = 1
        known = _powers[inverse] = np.multiply.accumulate(steps)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(batch: pa.RecordBatch, column: int, limit: int = BLOCK_BYTES
           ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into blocks of whole texts: rows, their bytes, and the texts' bounds in them.

    Null texts have no bytes.
    """
    texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + limit, "left"))
        last = min(max(last, first + 1), len(texts))
        yield (batch.slice(first, last - first), data[bounds[first]:bounds[last]],
               bounds[first:last + 1] - bounds[first])
        first = last


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums of byte * base**place, from which ``prints`` reads substrings."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data)), out=out[1:])
    return out


def prints(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprints of the substrings [start, end)."""
    return mix((sums[end] - sums[start]) * powers(len(sums), inverse=True)[start])


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words, which white space of ASCII separates, and each word's text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins = inside[1:-1] & ~inside[:-2]
    begins[bounds[:-1][bounds[:-1] < len(data)]] = True
    begins &= inside[1:-1]
    start = np.flatnonzero(begins)
    ends = inside[1:-1] & ~inside[2:]
    last = bounds[1:][bounds[1:] > 0] - 1
    ends[last] = inside[1:-1][last]
    return start, np.flatnonzero(ends) + 1, np.searchsorted(bounds, start, "right") - 1


def lower(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def first_of_each(owner: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places of the first occurrence of each value within its owner, in order."""
    keys = values ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    return np.sort(order[first])


def binary_rows(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as binary values."""
    flat = np.ascontiguousarray(values)
    width = flat.shape[1] * flat.dtype.itemsize
    bounds = np.arange(len(flat) + 1, dtype=np.int64) * width
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(flat), [None, pa.py_buffer(bounds), pa.py_buffer(flat.tobytes())]
    ).cast(pa.binary())


def matrix(column: pa.Array, dtype: type, width: int) -> np.ndarray:
    """The rows that ``binary_rows`` wrote."""
    flat = b"".join(column.to_pylist())
    return np.frombuffer(flat, dtype).reshape(-1, width)


def lists(arrays: list[np.ndarray], kind: pa.DataType = pa.int32()) -> pa.Array:
    """One list of whole numbers for each array."""
    bounds = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=bounds[1:])
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat, kind))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no group of equal keys is cut; at most one group waits."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        end = keys[-1]
        other = pc.is_valid(keys) if not end.is_valid else pc.fill_null(pc.not_equal(keys, end), True)
        cut = int(np.count_nonzero(other.to_numpy(zero_copy_only=False)))
        if waiting and (cut or not waiting[-1].column(key)[-1].equals(end)):
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.Table.from_batches(waiting)
