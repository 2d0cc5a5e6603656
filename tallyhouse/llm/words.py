"""Words of a text: runs of characters other than space, tab, line feed, vertical tab, form feed, return.

``word_array`` splits inside Spark.  ``WordBatch`` splits and hashes the texts of an
Arrow column with numpy, straight on the UTF-8 bytes, without one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
# Texts are handled in slices of about this many bytes, so that memory stays small; one longer text is a slice.
SLICE_BYTES = 1 << 20

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def word_array(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for NULL or a text without words."""
    inner = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(inner) > 0, F.split(inner, r"[\x20\x09-\x0D]+")).otherwise(
        F.array().cast("array<string>"))


@lru_cache
def byte_table(characters: str) -> np.ndarray:
    """For each byte whether it is one of the ASCII ``characters``."""
    table = np.zeros(256, bool)
    table[[ord(c) for c in characters]] = True
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for positions 0 to n."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if size > 8 * SLICE_BYTES:
            return tables[0], tables[1]
        _powers = (tables[0], tables[1])
    return _powers


class WordBatch:
    """The words of some texts, numbered through.

    ``first[i]:first[i + 1]`` are the words of text i; ``starts`` and ``ends`` are byte
    positions in ``data``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool, blanks: str = BLANKS):
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets
        inside = ~byte_table(blanks)[self.data]
        begins, closes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        heads, tails = offsets[:-1][offsets[:-1] < offsets[1:]], offsets[1:][offsets[:-1] < offsets[1:]] - 1
        begins[heads] = inside[heads]
        closes[tails] = inside[tails]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes between each start and end."""
        power, inverse = _power_tables(len(self.data))
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[self.data] * power[:len(self.data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * inverse[starts] + np.uint64(1))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return self.hash_spans(self.starts, self.ends)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` consecutive values from each position on; shorter by length - 1."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * np.uint64(_BASE) + hashes[i:i + n]
    return mix(out)


def stretch_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the values between each start and end."""
    power, inverse = _power_tables(len(hashes))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * power[:len(hashes)])])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def text_slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut Arrow batches into slices of bounded text size, each with the bytes of ``column`` and where its texts start and end.

    NULL counts as empty.
    """
    for batch in batches:
        texts = batch.column(column)
        if texts.null_count:
            texts = texts.fill_null("")
        texts = texts.cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
            part = offsets[at:to + 1]
            yield batch.slice(at, to - at), data[part[0]:part[-1]], part - part[0]
            at = to


def slices(batches: Iterator[pa.RecordBatch], column: str, lower: bool,
           blanks: str = BLANKS) -> Iterator[tuple[pa.RecordBatch, WordBatch]]:
    """The slices of ``text_slices``, each with the words of its texts."""
    for batch, data, offsets in text_slices(batches, column):
        yield batch, WordBatch(data, offsets, lower, blanks)
