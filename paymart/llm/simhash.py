"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints in Gray order differ little from their neighbours, so a block of them
shares many bits. The index keeps, for each block, the bits on which all its members
agree, and the same again for blocks of blocks. A search compares the shared bits
first: differences found there count for every member, and a whole block is left as
soon as they exceed the allowed distance.

One index over a corpus fits no machine. Two fingerprints at distance d or less agree
on at least one of d + 1 bands of bits, so each band value gets an index of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from paymart.llm import tokens
from paymart.operators.graph import component_roots

BLOCK = 16
#: Nodes of the top level, which a search compares without going through upper ones.
TOP = 512
#: Small band values share an index until it holds this many fingerprints.
INDEX_CODES = 256
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """Bit b is set if more than half of the text's shingles have bit b set in their
    XXH64. A text with fewer words than a shingle is one shingle, one without words 0."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    shingle = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in
                       zip(starts[:len(words) - shingle + 1].tolist(),
                           ends[shingle - 1:].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8)
        ones += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """All rows with their 64-bit ``fingerprint`` (long) instead of the text."""
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t, shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("doc_id"),
                 pa.array(np.array(values, np.uint64).view(np.int64))],
                ["id", "doc_id", "fingerprint"])

    return (documents.select(tokens.document_key().alias("id"),
                             F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(hash_texts, "id long, doc_id long, fingerprint long"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Distinct fingerprints in Gray order under levels of shared bit patterns."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes))]
        every = ~np.uint64(0)
        self.levels = [(self.codes, np.full(len(codes), every))]
        while len(self.levels[-1][0]) > TOP:
            value, mask = self.levels[-1]
            heads = np.arange(0, len(value), BLOCK)
            shared = (np.bitwise_and.reduceat(mask, heads)
                      & ~(np.bitwise_or.reduceat(value & mask, heads)
                          ^ np.bitwise_and.reduceat(value | ~mask, heads)))
            self.levels.append((value[heads] & shared, shared))

    def within(self, queries: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (position in queries, position in codes) at ``distance`` bits or less."""
        value, mask = self.levels[-1]
        who, node = np.nonzero(
            np.bitwise_count((queries[:, None] ^ value) & mask) <= distance)
        for value, mask in self.levels[-2::-1]:
            who = np.repeat(who, BLOCK)
            node = (node[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            who, node = who[node < len(value)], node[node < len(value)]
            near = np.bitwise_count((queries[who] ^ value[node]) & mask[node]) <= distance
            who, node = who[near], node[near]
        return who, node


def root_of(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    while (parent[at] != at).any():
        parent[at] = parent[parent[at]]
        at = parent[at]
    return at


def _links(distance: int) -> Callable:
    """Per band value, or several small ones: index the fingerprints and link each to the first one that chains of
    near fingerprints reach, one row for each instead of one for each pair."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            codes = np.unique(np.concatenate(parts))
            if len(codes) < 2:
                return
            index = GrayIndex(codes)
            parent = np.arange(len(codes))
            for at in range(0, len(codes), 1024):
                who, other = index.within(index.codes[at:at + 1024], distance)
                who, other = who + at, np.minimum(other, who + at)
                while len(who):
                    a, b = root_of(parent, who), root_of(parent, other)
                    who, other = np.maximum(a, b)[a != b], np.minimum(a, b)[a != b]
                    np.minimum.at(parent, who, other)
            root = root_of(parent, np.arange(len(codes)))
            near = root != np.arange(len(codes))
            yield pa.RecordBatch.from_arrays(
                [pa.array(index.codes[near].view(np.int64)),
                 pa.array(index.codes[root[near]].view(np.int64))], ["src", "dst"])

        held, parts = None, []
        for batch in batches:
            bands = np.asarray(batch.column("band"))
            codes = np.asarray(batch.column("fingerprint")).view(np.uint64)
            cuts = [0, *(np.flatnonzero(np.diff(bands)) + 1).tolist(), len(bands)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if bands[a] != held and sum(map(len, parts)) >= INDEX_CODES:
                    yield from found(parts)
                    parts = []
                held = bands[a]
                parts.append(codes[a:b])
        if parts:
            yield from found(parts)
    return search


def in_bands(codes: DataFrame, distance: int) -> DataFrame:
    """(fingerprint, band) for each of ``distance`` + 1 blocks of bits, sorted by band within
    partitions. Fingerprints at ``distance`` bits or less agree on one band at least."""
    bands = distance + 1
    cuts = [64 * k // bands for k in range(bands + 1)]
    values = [F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1))
              .bitwiseOR(F.lit(k << 58)) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    return (codes.select("fingerprint", F.explode(F.array(*values)).alias("band"))
            .repartition("band").sortWithinPartitions("band", "fingerprint"))


def fingerprint_links(codes: DataFrame, distance: int = 3) -> DataFrame:
    """Edges (src, dst) that join two fingerprints by a path exactly if steps of at most
    ``distance`` bits do. ``codes`` has one distinct ``fingerprint`` per row."""
    return in_bands(codes, distance).mapInArrow(_links(distance), "src long, dst long")


def near_duplicate_groups(documents: DataFrame, shingle: int = 3,
                          distance: int = 3) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id that chains of links at ``distance`` bits or less reach.

    Equal fingerprints are linked too and meet as one vertex, so a group of copies of any
    size costs one. Null and empty texts have fingerprint 0 and are linked like others;
    rows without an id take part, and a group of such rows only has a null component_id.
    """
    rows = fingerprints(documents, shingle).checkpoint()
    codes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = component_roots(fingerprint_links(codes.select("fingerprint"), distance))
    labelled = (codes.join(roots, codes.fingerprint == roots.v, "left")
                .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
                .checkpoint())
    named = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = labelled.join(named, "root").select("fingerprint", "component_id").checkpoint()
    return rows.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
