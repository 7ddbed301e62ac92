"""Fingerprints of documents as multisets of paragraphs.

Every paragraph is hashed to a wide vector, and a text's fingerprint is the sum of its
paragraphs' vectors, each entry modulo a power of two. So the order of paragraphs does
not matter, and a stored fingerprint follows an edit by adding what came in and taking
away what went out, without the rest of the text.

Four entries of 64 bits come from a cryptographic hash of the whole paragraph and tell
equal texts from different ones. The other entries, of 16 bits, count the paragraph's
distinct sequences of five words: each adds +1 or -1 at a place that its hash chooses. In
the difference of two such sums, what both texts share cancels out, and its length shows
how much they do not share.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from paymart.llm import tokens

#: Words in a sequence, and the number of 16-bit entries, a power of two.
SHINGLE, SIGNS = 5, 256
_BYTES = 32 + 2 * SIGNS


def _exact_sums(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Per text, the sum of its paragraphs' BLAKE2 hashes, as four numbers of 64 bits."""
    hashes, counts = [], []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        paragraphs = data[a:b].split(b"\n")
        counts.append(len(paragraphs))
        hashes += [hashlib.blake2b(p, digest_size=32).digest() for p in paragraphs]
    values = np.frombuffer(b"".join(hashes), "<u8").reshape(-1, 4)
    return np.add.reduceat(values, np.cumsum(counts) - counts, axis=0)


def _sign_sums(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text, the sum of the vectors that count its paragraphs' distinct sequences."""
    words = tokens.words(data, offsets, wide=True)
    if not len(words.hashes):
        return np.zeros((len(offsets) - 1, SIGNS), np.int64)
    line = np.append(0, np.cumsum(data == 10))[words.starts] + words.rows
    cuts = np.append(np.flatnonzero(np.diff(line, prepend=-1)), len(line))
    size = np.diff(cuts)
    counts = np.maximum(size - SHINGLE + 1, 1)
    owner = np.repeat(np.arange(len(size)), counts)
    start = np.arange(len(owner)) + np.repeat(cuts[:-1] - np.cumsum(counts) + counts, counts)
    end = start + np.minimum(size, SHINGLE)[owner]
    hashes = tokens.Spans(words.hashes).between(start, end)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, text = hashes[new], words.rows[cuts[owner[new]]]
    place = text * SIGNS + (hashes & np.uint64(SIGNS - 1)).astype(np.int64)
    sign = np.where(hashes >> np.uint64(63), 1.0, -1.0)
    return np.bincount(place, sign, (len(offsets) - 1) * SIGNS).astype(np.int64).reshape(-1, SIGNS)


def _hash_texts(column: pa.Array) -> pa.Array:
    parts = []
    for batch in tokens.slices(iter([pa.RecordBatch.from_arrays([column], ["text"])])):
        data, offsets = tokens.raw(batch.column("text"))
        parts.append(_packed(_exact_sums(data.tobytes(), offsets), _sign_sums(data, offsets)))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())


def _packed(exact: np.ndarray, signs: np.ndarray) -> pa.Array:
    data = np.concatenate([exact.astype("<u8").view(np.uint8),
                           signs.astype("<i2").view(np.uint8)], axis=1)
    cuts = np.arange(len(data) + 1, dtype=np.int32) * _BYTES
    return pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(cuts),
                                                          pa.py_buffer(data.tobytes())])


def _parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit and the 16-bit entries; a missing fingerprint is that of no paragraph."""
    data = b"".join(v if v is not None else bytes(_BYTES) for v in column.to_pylist())
    rows = np.frombuffer(data, np.uint8).reshape(-1, _BYTES)
    return rows[:, :32].copy().view("<u8"), rows[:, 32:].copy().view("<i2")


def _change(stored: pa.Array, added: pa.Array, removed: pa.Array) -> pa.Array:
    (a, x), (b, y), (c, z) = _parts(stored), _parts(added), _parts(removed)
    return _packed(a + b - c, x + y - z)


def _compare(left: pa.Array, right: pa.Array) -> pa.Array:
    (a, x), (b, y) = _parts(left), _parts(right)
    apart = ((x - y).astype(float) ** 2).sum(axis=1)
    total = (x.astype(float) ** 2).sum(axis=1) + (y.astype(float) ** 2).sum(axis=1)
    near = np.clip(1 - apart / np.maximum(total, 1), 0, 1)
    equal = (a == b).all(axis=1) & (apart == 0)
    # without any word there is nothing in common but equality
    return pa.array(np.where(equal, 1.0, np.where(total > 0, near, 0.0)))


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text, as binary. Paragraphs are parted by line breaks; an empty
    one counts too. A null text is taken as empty, which is one empty paragraph."""
    return F.arrow_udf(_hash_texts, "binary")(text)


def edited(stored: Column | str, added: Column | str, removed: Column | str) -> Column:
    """The fingerprint ``stored`` after an edit, from the fingerprints of the paragraphs that
    came in and of those that went out. Null stands for no paragraph."""
    return F.arrow_udf(_change, "binary")(stored, added, removed)


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimated share, from 0 to 1, of five-word sequences that two fingerprints have in
    common; exactly 1 for equal texts. The standard error is about 0.06. It says less about
    texts with more than 32,767 equal paragraphs, whose counts wrap around."""
    return F.arrow_udf(_compare, "double")(left, right)
