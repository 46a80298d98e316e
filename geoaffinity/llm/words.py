"""Words, n-grams and their 64-bit hashes for Arrow string columns, without a Python loop per word.

A text column arrives as one byte buffer with row offsets.  Word borders are
found on the bytes, and any span of bytes or words is hashed from prefix sums
of a polynomial modulo 2**64, so every window of a text costs a subtraction and
a multiplication.  Equal words or word sequences have equal hashes on every
machine; different ones differ but for 64-bit collisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# ASCII white space: everything else belongs to a word.
ASCII_SPACES = b"\t\n\x0b\x0c\r "

_BASE = 0x9E3779B97F4A7C13
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20_011)).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse modulo 2**64, kept for later batches."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, 2 * len(_powers[0]))
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = (tables[0], tables[1])
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class SpanHasher:
    """Hashes of any ``[start, end)`` span of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        powers, self._inverse = _power_table(len(codes))
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers[: len(codes)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        span = (self._sums[end] - self._sums[start]) * self._inverse[start]
        return mix(span + (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the byte offset of each row (one more than rows); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n, skip = len(column), column.offset
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[skip: skip + n + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of a batch of texts: byte borders, hash of each, and the first word of each row (one more than rows)."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray

    @property
    def row(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    @property
    def count(self) -> np.ndarray:
        """Words in each row."""
        return np.diff(self.first)


def find_words(column: pa.Array, breaks: bytes = ASCII_SPACES, fold: bool = False) -> Words:
    """Maximal runs of bytes outside ``breaks``; ``fold`` hashes A-Z as a-z."""
    data, offsets = text_buffer(column)
    is_break = np.zeros(256, bool)
    is_break[np.frombuffer(breaks, np.uint8)] = True
    inside = ~is_break[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    opens = inside & ~before[:-1]
    borders = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[borders] = inside[borders]
    closes = np.ones(len(data), bool)
    closes[:-1] = ~inside[1:] | opens[1:]
    closes &= inside
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    code = SpanHasher((_FOLDED_CODES if fold else _BYTE_CODES)[data])(start, end)
    return Words(data, start, end, code, np.searchsorted(start, offsets))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words inside one row."""
    left = np.repeat(words.first[1:], words.count) - np.arange(len(words.code))
    at = np.flatnonzero(left >= size)
    return at, SpanHasher(words.code)(at, at + size)


def bounded_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a slice holds about ``max_bytes`` of text, or one longer row."""
    for batch in batches:
        _, offsets = text_buffer(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def gather_spans(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``values[start:start+length]`` for each span; also the offset of each span in the result."""
    offsets = np.zeros(len(start) + 1, np.int64)
    np.cumsum(length, out=offsets[1:])
    at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], length)
    return values[at], offsets
