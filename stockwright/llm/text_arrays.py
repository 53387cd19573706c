"""Tokens of whole Arrow string columns as numpy arrays, without a Python loop over words.

Every function walks a column in slices of a few hundred documents, so memory
follows the slice (or the longest single text), not the batch.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
WHITE_SPACE = b" \t\n\v\f\r"


def slices(column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of ``column`` (nulls as empty texts) with their first row."""
    column = column.cast(pa.large_string())
    ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    lo = 0
    while lo < len(column):
        before = ends[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield lo, column.slice(lo, hi - lo).fill_null("")
        lo = hi


def row_slices(batches: Iterable[pa.RecordBatch], at: int,
               most_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """The rows of ``batches`` by slices of their text column ``at``, each with those texts.

    A task that returns its rows slice by slice never holds a second copy of a whole batch of texts.
    """
    for batch in batches:
        for lo, part in slices(batch.column(at), most_bytes):
            yield batch.slice(lo, len(part)), part


def release_memory() -> None:
    """Gives memory that is free but still held by this process back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def releasing(task: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``task`` over a partition's batches, its memory given back at the end.

    Python workers outlive their tasks.  What an idle one still held would be missing to
    the joins and sorts that follow on the same executor.
    """
    def run(batches):
        try:
            yield from task(batches)
        finally:
            release_memory()
    return run


def utf8(part: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large_string array and the offsets of its texts in them."""
    offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset:part.offset + len(part) + 1]
    if part.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(part) + 1, np.int64)
    return np.frombuffer(part.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every bit depends on all others."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        p = np.full(n, base, np.uint64)
        p[0] = 1
        return np.cumprod(p, dtype=np.uint64)
    return of(_BASE), of(pow(_BASE, -1, 1 << 64))


@lru_cache(maxsize=8)
def _byte_codes(separators: bytes) -> np.ndarray:
    """Code of each byte, A-Z as a-z; 0 for separators."""
    codes = np.arange(1, 257, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    codes[list(separators)] = 0
    return codes


class SpanHashes:
    """64-bit hashes of any spans of a code array, from one running sum; equal spans hash alike anywhere."""

    def __init__(self, codes: np.ndarray):
        power, self._inverse = _powers(1 << max(20, int(len(codes)).bit_length()))
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * power[:len(codes)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(part: pa.Array, separators: bytes = WHITE_SPACE,
                first_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice, A-Z lower-cased, or of their first bytes, and the row of each word."""
    data, offsets = utf8(part)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes = _byte_codes(separators)[data]
    inside = codes != 0
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~first[:-1]
    after = np.concatenate((inside[1:], [False])) & ~first[1:]
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    if first_bytes:
        ends = np.minimum(ends, starts + first_bytes)
    return SpanHashes(codes)(starts, ends), np.searchsorted(offsets, starts, side="right") - 1


def code_points(part: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of a slice's texts, one after another, and the length of each text."""
    data, _ = utf8(part)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    return points, pc.utf8_length(part).to_numpy(zero_copy_only=False).astype(np.int64)
