"""Vectorised word and shingle hashing over Arrow text columns.

A word is a run of bytes other than ASCII white space. All functions work on
the whole column at once with numpy; ``slices`` keeps the working set small
however long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_random = np.random.default_rng(20240501)
_BYTE = _random.integers(0, 2**64, 256, dtype=np.uint64)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes, and where each text starts (one more entry
    than texts). Null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data else np.empty(0, np.uint8)
    return flat, at - at[0]


def slices(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """The column cut into runs of rows of about ``max_bytes`` (one row at
    least), each with its first row's number."""
    size = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(size)
    first = 0
    while first < len(column):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield first, column.slice(first, last - first)
        first = last


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def word_starts(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte position of every word, and the number of the first word of each
    text (one more entry than texts)."""
    inside = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = at[:-1][at[:-1] < at[1:]]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, at)


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the first word of each text."""
    starts, first = word_starts(data, at)
    if not len(starts):
        return np.empty(0, np.uint64), first
    length = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, length)
    with np.errstate(over="ignore"):
        power = np.cumprod(np.full(int(length.max()), FACTOR))
        value = _BYTE[data[starts[0] :]] * power[place]
        value[_IS_SPACE[data[starts[0] :]]] = 0
        return mixed(np.add.reduceat(value, starts - starts[0])), first


def shingle_hashes(words: np.ndarray, first: np.ndarray, k: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``k`` words within a text, and the first run of
    each text. A text of fewer than ``k`` words, but one at least, is one run."""
    count = np.diff(first)
    runs = np.where(count >= k, count - k + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    index = np.arange(begin[-1]) - np.repeat(begin[:-1] - first[:-1], runs)
    left = np.repeat(first[1:], runs) - index
    padded = np.append(words, np.zeros(k, np.uint64))
    total = np.zeros(len(index), np.uint64)
    with np.errstate(over="ignore"):
        for i in range(k):
            value = padded[index + i]
            if i:
                value[left <= i] = 0
            total = total * FACTOR + value
        return mixed(total), begin


class MinHash:
    """Signatures of ``size`` 32-bit values; equal values at one place occur
    with the probability of the texts' Jaccard similarity over shingles."""

    def __init__(self, size: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.factor = random.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.shift = random.integers(0, 2**64, size, dtype=np.uint64)

    def __call__(self, shingles: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """One row per text; texts without a shingle get zeros."""
        out = np.zeros((len(begin) - 1, len(self.factor)), np.uint32)
        filled = np.flatnonzero(np.diff(begin))
        if len(filled):
            at = begin[filled]
            with np.errstate(over="ignore"):
                for i, (a, b) in enumerate(zip(self.factor, self.shift)):
                    out[filled, i] = np.minimum.reduceat(shingles * a + b, at) >> np.uint64(32)
        return out

