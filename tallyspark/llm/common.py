"""Helpers shared by the text operators: staged tables and vectorised words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: ASCII white space: what separates words in most operators.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Odd factor of the rolling hashes.
HASH_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def staged(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller made with :func:`job_dir` in this run and needs no longer."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of text.

    A single longer text makes a slice of its own; texts are never cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_offsets(batch.column(column))[1]
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(ends, ends[first] + max_bytes, side="right")) - 1
            last = max(last, first + 1)
            yield batch.slice(first, last - first)
            first = last


def text_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the n + 1 offsets between them."""
    wide = texts.cast(pa.large_binary())
    if wide.null_count:
        wide = wide.fill_null(b"")
    _, offsets, data = wide.buffers()
    ends = np.frombuffer(offsets, np.int64)[wide.offset:wide.offset + len(wide) + 1]
    if data is None or ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), np.zeros(len(ends), np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; every other byte as it is."""
    return _LOWER[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


@cache
def byte_values() -> np.ndarray:
    """What each byte adds to a rolling hash."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(HASH_BASE))


_power_tables = (np.zeros(0, np.uint64), np.zeros(0, np.uint64))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of the hash factor and of its inverse; only the longest tables are kept."""
    global _power_tables
    if len(_power_tables[0]) < size:
        def run(base: int) -> np.ndarray:
            steps = np.full(1 << max(16, size.bit_length()), base, np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps, out=steps)
        _power_tables = run(HASH_BASE), run(pow(HASH_BASE, -1, 1 << 64))
    return _power_tables


class SpanHashes:
    """64-bit hashes of any spans of one byte array, each in constant time."""

    def __init__(self, data: np.ndarray):
        up, self._down = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(byte_values()[data] * up[:len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Equal spans have equal hashes wherever they lie."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


@dataclass
class Words:
    """Words of several texts: spans in ``data``; text i has words first[i]:first[i + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return SpanHashes(self.data)(self.start, self.end)


def words(texts: pa.Array, separators: bytes = SPACES) -> Words:
    """Lower-case A-Z and split at ``separators`` (ASCII); null texts have no words."""
    data, ends = text_offsets(texts)
    data = lower_ascii(data)
    gap = np.zeros(256, bool)
    gap[list(separators)] = True
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~gap[data]
    before = np.concatenate(([False], inside[:-1]))
    before[ends] = False  # no word runs over the end of a text
    start = np.flatnonzero(inside & ~before)
    after = np.concatenate((inside[1:], [False]))
    after[ends[1:][ends[1:] > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, start, end, np.searchsorted(start, ends))


def shingles(text_words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of each text's distinct runs of ``size`` words, and their offsets.

    A text with fewer words has one shingle, the whole sequence; one without
    words has none.
    """
    hashes, first = text_words.hashes(), text_words.first
    count = np.diff(first)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    offsets = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(offsets[-1]) + np.repeat(first[:-1] - offsets[:-1], runs)
    left = np.repeat(first[1:], runs) - at
    value = np.zeros(len(at), np.uint64)
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    for i in range(size):
        value = (value + np.where(left > i, padded[at + i], np.uint64(i + 1))) * np.uint64(HASH_BASE)
    value = mix(value)
    for a, b in zip(offsets[:-1], offsets[1:]):
        value[a:b].sort()
    keep = np.ones(len(value), bool)
    keep[1:] = value[1:] != value[:-1]
    keep[offsets[:-1][runs > 0]] = True
    return value[keep], np.concatenate(([0], np.cumsum(keep)))[offsets]
