"""Find benchmark items inside training documents with a BM25 index of the items.

The inverted index holds the test items, not the corpus: it is small and goes to every
task, and each training passage is a query against it. Items are grouped in blocks,
and for each term the index knows the most it can add to any item of a block. Only
blocks whose best possible score reaches the threshold are scored exactly, so nearly
all passages are passed over after one sum. Every item above the threshold is
retrieved, then checked: the passage must hold most of the item's word sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from paymart.llm import tokens
from paymart.session import checkpoint_root

K1, B = 1.2, 0.75
PART_WORDS = 64
BLOCK_ITEMS = 8
SHARD_ITEMS = 20_000
SHINGLE = 5


@dataclass
class Postings:
    """Per term, the places (items or blocks) it adds to and how much."""

    offsets: np.ndarray
    places: np.ndarray
    gains: np.ndarray

    def expand(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(position in terms, place, gain) for every posting of the given terms."""
        counts = self.offsets[terms + 1] - self.offsets[terms]
        owner = np.repeat(np.arange(len(terms)), counts)
        at = np.arange(len(owner)) + np.repeat(self.offsets[terms] - np.cumsum(counts) + counts,
                                               counts)
        return owner, self.places[at], self.gains[at]


@dataclass
class ItemIndex:
    """Items cut into parts of at most ``PART_WORDS`` words; ``item`` is each part's item."""

    vocabulary: np.ndarray
    parts: Postings
    blocks: Postings
    item: np.ndarray
    shingles: list[np.ndarray]
    widths: list[int]


def _words(column: pa.Array) -> tokens.Words:
    data, offsets = tokens.raw(column)
    return tokens.words(tokens.FOLD[data], offsets, wide=True)


def _postings(terms: np.ndarray, places: np.ndarray, gains: np.ndarray, size: int) -> Postings:
    order = np.argsort(terms, kind="stable")
    return Postings(np.searchsorted(terms[order], np.arange(size + 1)), places[order],
                    gains[order])


@dataclass
class TermCounts:
    """How many parts of all items there are, their words, and how many parts hold each term."""

    parts: int
    words: int
    terms: np.ndarray
    holders: np.ndarray


def _parts(words: tokens.Words) -> tuple[np.ndarray, np.ndarray]:
    """The part of each word, numbered over all texts, and whether the word begins it."""
    begins = (np.arange(len(words.hashes)) - words.first[:-1][words.rows]) % PART_WORDS == 0
    return np.cumsum(begins) - 1, begins


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per term, the parts that hold it; one row without a term has all parts and words."""
    for batch in tokens.slices(batches, limit=1 << 20):
        words = _words(batch.column("text"))
        part, begins = _parts(words)
        held = np.unique(np.rec.fromarrays([words.hashes, part], names="term,part")).term
        term, parts = np.unique(held, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *term.view(np.int64).tolist()], pa.int64()),
             pa.array([int(begins.sum()), *parts.tolist()], pa.int64()),
             pa.array([len(part)] + [0] * len(term), pa.int64())], ["term", "parts", "words"])


def build_index(items: pa.Array, counts: TermCounts) -> ItemIndex:
    """Index the texts. A term's gain in a part is its BM25 score as a share of the score
    that the part's own text would get. ``counts`` covers all items, indexed here or not."""
    words = _words(items)
    rows = words.rows
    part, begins = _parts(words)
    vocabulary, term = np.unique(words.hashes, return_inverse=True)
    count = int(part[-1]) + 1 if len(part) else 0
    pair, tf = np.unique(part * max(len(vocabulary), 1) + term, return_counts=True)
    where, term = np.divmod(pair, max(len(vocabulary), 1))
    length = np.bincount(part, minlength=count)
    df = counts.holders[np.searchsorted(counts.terms, vocabulary)]
    idf = np.log1p((counts.parts - df + 0.5) / (df + 0.5))
    norm = K1 * (1 - B + B * length / max(counts.words / max(counts.parts, 1), 1))
    gain = idf[term] * tf * (K1 + 1) / (tf + norm[where])
    gain /= np.bincount(where, gain, minlength=count)[where]

    blocks = max(1, -(-count // BLOCK_ITEMS))
    best, place = np.unique(term * blocks + where // BLOCK_ITEMS, return_inverse=True)
    most = np.zeros(len(best))
    np.maximum.at(most, place, gain)
    widths = np.minimum(np.diff(words.first), SHINGLE).tolist()
    spans = tokens.Spans(words.hashes)
    return ItemIndex(
        vocabulary, _postings(term, where, gain, len(vocabulary)),
        _postings(best // blocks, best % blocks, most, len(vocabulary)),
        rows[np.flatnonzero(begins)],
        [spans.between(s := np.arange(a, b - w + 1), s + w) if w else np.zeros(0, np.uint64)
         for a, b, w in zip(words.first, words.first[1:], widths)], widths)


def _passages(words: tokens.Words) -> tuple[np.ndarray, np.ndarray]:
    """Start and end word of overlapping passages, so that every ``PART_WORDS`` neighbouring
    words of a text lie in one."""
    rows = len(words.first) - 1
    counts = np.maximum(1, -(-np.diff(words.first) // PART_WORDS) - 1)
    owner = np.repeat(np.arange(rows), counts)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = words.first[owner] + step * PART_WORDS
    return start, np.minimum(start + 2 * PART_WORDS, words.first[owner + 1])


def search(index: ItemIndex, words: tokens.Words, threshold: float
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start of passage, part of an item, score) for all scores at the threshold or above."""
    start, end = _passages(words)
    place = np.minimum(np.searchsorted(index.vocabulary, words.hashes), len(index.vocabulary) - 1)
    known = index.vocabulary[place] == words.hashes
    sums = np.append(0, np.cumsum(known))
    at = np.flatnonzero(known)
    counts = sums[end] - sums[start]
    owner = np.repeat(np.arange(len(start)), counts)
    term = place[at[np.arange(len(owner)) + np.repeat(sums[start] - np.cumsum(counts) + counts,
                                                      counts)]]
    size = len(index.vocabulary)
    owner, term = np.divmod(np.unique(owner * size + term), size)

    blocks = int(index.blocks.places.max()) + 1
    who, block, gain = index.blocks.expand(term)
    key, spot = np.unique(owner[who] * blocks + block, return_inverse=True)
    open_ = key[np.bincount(spot, gain) >= threshold]
    some = np.isin(owner, open_ // blocks)
    owner, term = owner[some], term[some]
    who, part, gain = index.parts.expand(term)
    close = np.isin(owner[who] * blocks + part // BLOCK_ITEMS, open_)
    parts = len(index.item)
    key, spot = np.unique(owner[who][close] * parts + part[close], return_inverse=True)
    score = np.bincount(spot, gain[close], minlength=len(key))
    key, score = key[score >= threshold], score[score >= threshold]
    return start[key // parts], key % parts, score


def _overlap(index: ItemIndex, item: int, words: tokens.Words, start: int, row: int) -> float:
    """Share of the item's word sequences that stand around the passage."""
    wanted, width = index.shingles[item], index.widths[item]
    reach = len(wanted) + width
    a = max(words.first[row], start - reach)
    b = min(words.first[row + 1], start + 2 * PART_WORDS + reach)
    at = np.arange(a, b - width + 1)
    return float(np.isin(wanted, tokens.Spans(words.hashes[a:b])
                         .between(at - a, at - a + width)).mean())


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.6,
                         overlap: float = 0.8) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, id, item_id, score, and
    overlap, the share of the item's word sequences that the document holds.

    Words are compared in lower case without ASCII punctuation, overlap in runs of five
    words. Null and empty texts match nothing. Words weigh by how rare they are among all
    items; an index in memory holds about ``SHARD_ITEMS`` of them at a time.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    texts = documents.select(tokens.document_key().alias("id"),
                             F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, id long, item_id long, score double, overlap double"
    items = benchmark.where(F.col("text").rlike("[A-Za-z0-9\\x{80}-\\x{10FFFF}]"))
    shards = max(1, -(-items.count() // SHARD_ITEMS))
    count_schema = "term long, parts long, words long"
    counted = (items.select("text").mapInArrow(_count_terms, count_schema).groupBy("term")
               .agg(F.sum("parts").alias("parts"), F.sum("words").alias("words")).checkpoint())
    out = spark.createDataFrame([], schema)
    for shard in range(shards):
        mine = items.where(F.pmod(F.xxhash64("text"), F.lit(shards)) == shard)
        part = (mine.select(F.col("item_id").cast("long").alias("item_id"), "text")
                .toArrow().combine_chunks())
        if part.num_rows:
            used = mine.select("text").mapInArrow(_count_terms, count_schema).select(
                F.col("term").alias("_term")).distinct()
            counts = counted.join(used, F.col("term").eqNullSafe(F.col("_term")), "left_semi")
            out = out.union(texts.mapInArrow(
                _matcher(part, _term_counts(counts.toArrow()), threshold, overlap), schema))
    return out


def _term_counts(rows: pa.Table) -> TermCounts:
    total = rows.filter(rows["term"].is_null())
    rows = rows.filter(rows["term"].is_valid())
    terms = rows["term"].to_numpy().view(np.uint64)
    order = np.argsort(terms)
    return TermCounts(total["parts"][0].as_py(), total["words"][0].as_py(), terms[order],
                      rows["parts"].to_numpy()[order])


def _matcher(items: pa.Table, counts: TermCounts, threshold: float, overlap: float):
    names = items["item_id"].to_pylist()
    index = build_index(pa.concat_arrays(items["text"].chunks), counts)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches, limit=1 << 20):
            words = _words(batch.column("text"))
            best: dict[tuple[int, int], tuple] = {}
            if len(words.hashes):
                rows = words.rows
                for start, part, score in zip(*(x.tolist() for x in
                                                search(index, words, threshold))):
                    row, item = int(rows[start]), int(index.item[part])
                    share = _overlap(index, item, words, start, row)
                    if share >= overlap:
                        best[row, item] = max(best.get((row, item), (0,)), (score, share))
            at = pa.array([row for row, _ in best], pa.int64())
            found = [pa.array([v[k] for v in best.values()], pa.float64()) for k in range(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(at), batch.column("id").take(at),
                 pa.array([names[item] for _, item in best], pa.int64()), *found],
                ["doc_id", "id", "item_id", "score", "overlap"])
    return match
