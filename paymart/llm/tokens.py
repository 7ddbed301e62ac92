"""Words and hashes of whole Arrow batches of texts, computed with numpy.

A word is a maximal run of bytes other than ASCII white space. Hashes of words,
of runs of words and of byte strings all come from one prefix sum of a
polynomial modulo 2**64, so hashing every window of a text costs the same for
any window width.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

CHUNK_BYTES = 2 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: ASCII letters in lower case and digits; other ASCII characters part words.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[:128] = [c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 else 32
              for c in range(128)]
_BASE = 0x9E3779B97F4A7C15 | 1
_SYMBOLS = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A never-null id that keeps the order of ids; rows without an id get one from
    their text, above all real ids."""
    spare = F.lit((1 << 63) - 1) - F.xxhash64(text).bitwiseAND(F.lit((1 << 40) - 1))
    return F.coalesce(F.col(doc_id).cast("long"), spare)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, at least one row."""
    for batch in batches:
        _, offsets = raw(batch.column(column))
        row = 0
        while row < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
            stop = min(max(stop, row + 1), batch.num_rows)
            yield batch.slice(row, stop - row)
            row = stop


def raw(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and each text's offset; a null text is empty."""
    column = column.cast(pa.large_string()) if pa.types.is_string(column.type) else column
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _power(n: int, way: str) -> np.ndarray:
    if len(_powers[way]) < n:
        base = _BASE if way == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[way] = np.cumprod(steps, dtype=np.uint64)
    return _powers[way][:n]


class Spans:
    """Hashes of arbitrary ranges of a sequence of 64-bit symbols."""

    def __init__(self, symbols: np.ndarray):
        self.n = len(symbols)
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(symbols * _power(self.n, "up"), out=self.sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each range from start to end."""
        return mix((self.sums[ends] - self.sums[starts]) * _power(self.n + 1, "down")[starts])

    def windows(self, width: int) -> np.ndarray:
        """One hash for each window of ``width`` symbols."""
        if self.n < width:
            return np.zeros(0, np.uint64)
        count = self.n - width + 1
        return mix((self.sums[width:] - self.sums[:count]) * _power(count, "down"))


def byte_spans(data: np.ndarray) -> Spans:
    return Spans(_SYMBOLS[data])


@dataclass
class Words:
    """The words of several texts in a row; ``first[r]`` is the first word of text r."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(data: np.ndarray, offsets: np.ndarray, wide: bool = False) -> Words:
    """Split all texts into words and hash each word. With ``wide``, characters of three
    bytes or more begin a word, as their scripts often put no space between words."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    cuts = offsets[:-1]
    begins[cuts] |= inside[cuts]
    if wide:
        cuts = np.append(cuts, np.flatnonzero(data >= 0xE0))
        begins[cuts] |= inside[cuts]
    cuts = cuts[cuts > 0] - 1
    stops[cuts] |= inside[cuts]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets),
                 byte_spans(data).between(starts, ends))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    if len(values) < width:
        return values[:0]
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values
