"""Texts as UTF-8 bytes in numpy arrays: spans of words, content hashes, bounded slices.

Arrow hands a column over as one run of bytes with offsets, so a task works on thousands of
texts at once without making a Python string of any. Hashes depend on the bytes alone: equal
words, shingles or passages hash alike in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql.types import StructType

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15 | 1
SLICE_BYTES = 1 << 20


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` whose texts hold about ``limit`` bytes; a longer text stands alone.

    Afterwards Arrow gives back what it keeps of earlier batches: workers outlive their tasks, and would
    otherwise hold it while the next stages run.
    """
    ends = np.cumsum(np.diff(utf8(batch.column(text))[1]))
    at = 0
    while at < batch.num_rows:
        start = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, start + limit, "right")))
        yield batch.slice(at, to - at)
        at = to
    pa.default_memory_pool().release_unused()


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column end to end, and each row's offsets in them (null: empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def with_columns(batch: pa.RecordBatch, more: dict[str, pa.Array]) -> pa.RecordBatch:
    """``batch`` and further columns after its own."""
    return pa.RecordBatch.from_arrays([*batch.columns, *more.values()], names=[*batch.schema.names, *more])


def added(schema: StructType, more: str) -> StructType:
    """``schema`` and further columns, given as DDL."""
    return StructType([*schema.fields, *StructType.fromDDL(more).fields])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z, other bytes unchanged."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is True for every byte outside the given inclusive ranges."""
    table = np.ones(256, bool)
    for low, high in ranges:
        table[low : high + 1] = False
    return table


def word_spans(data: np.ndarray, offsets: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of word bytes; a run never crosses two texts."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(1 << bits, b, U64) for b in (BASE, pow(BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class PrefixHashes:
    """Polynomial hashes of any span of ``data`` in constant time, modulo 2**64."""

    def __init__(self, data: np.ndarray):
        self.powers, inverse = _powers(max(20, int(len(data)).bit_length()))
        self.sums = np.zeros(len(data) + 1, U64)
        np.cumsum((data + U64(1)) * inverse[: len(data)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.powers[starts] + (ends - starts).astype(U64))

    def windows(self, size: int) -> np.ndarray:
        """The hash of every run of ``size`` bytes, by start."""
        n = max(0, len(self.sums) - size)
        return mixed((self.sums[size:] - self.sums[:n]) * self.powers[:n] + U64(size))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (a fixed bijection)."""
    x = x ^ (x >> U64(32))
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    return x


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive word hashes."""
    n = len(words) - size + 1
    total = np.zeros(max(0, n), U64)
    for k in range(size if n > 0 else 0):
        total = (total + words[k : k + n]) * U64(BASE)
    return mixed(total)


def text_shingles(data: np.ndarray, offsets: np.ndarray, word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the word shingles of every text; a shorter text is one shingle of all its words."""
    starts, ends = word_spans(data, offsets, word)
    hashes = PrefixHashes(data).spans(starts, ends)
    bounds = np.searchsorted(starts, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    whole = shingles(hashes, size)
    kept = row[: len(whole)] == row[size - 1 :] if len(whole) else np.zeros(0, bool)
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < size))
    extra = [shingles(hashes[bounds[i] : bounds[i + 1]], int(bounds[i + 1] - bounds[i]))[0] for i in short]
    return np.concatenate([row[: len(whole)][kept], short]), np.concatenate([whole[kept], np.array(extra, U64)])
