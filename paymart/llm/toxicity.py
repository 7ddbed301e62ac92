"""Toxicity scores from hashed word n-grams and skip-grams.

A text is the set of its words, word pairs, and pairs with one word between them.
FTRL-proximal logistic regression leaves most of their weights at zero, so the model
that goes to every task lists the few that matter, and a text's length alone does not
move its score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from paymart.llm import linear, sampling, tokens

BITS = 20
#: ASCII letters in lower case; other ASCII characters part words.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:128] = [c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 else 32 for c in range(128)]


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of every gram; repeats included."""
    data, offsets = tokens.raw(column)
    words = tokens.words(_LETTERS[data], offsets)
    rows, shift = words.rows, np.uint64(64 - BITS)
    text, feature = [rows], [words.hashes >> shift]
    for gap in (1, 2):
        pair = words.hashes[:-gap] * np.uint64(2 * gap + 1) + (words.hashes[gap:] >> np.uint64(1))
        same = rows[:-gap] == rows[gap:]
        text.append(rows[:-gap][same])
        feature.append(tokens.mix(pair[same]) >> shift)
    return np.concatenate(text), np.concatenate(feature).astype(np.int64)


def _distinct(text: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique((text << BITS) | feature)
    return both >> BITS, both & ((1 << BITS) - 1)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tokens.slices(batches):
        text, feature = _distinct(*_features(batch.column("text")))
        cuts = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.ListArray.from_arrays(cuts, feature.astype(np.int32))],
            ["label", "features"])


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 5000) -> np.ndarray:
    """Learn from the texts of ``documents`` (doc_id, text) whose ``labels`` (doc_id, label)
    are 0 or 1, at most ``per_class`` of each, chosen by hash before any text moves. Null texts
    teach nothing. Returns one weight for each feature and the intercept; all 0 without
    examples."""
    known = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").select("doc_id", "label")
    chosen = sampling.sample_each(known, "label", ["doc_id"], per_class)
    texts = documents.select("doc_id", "text").where("text IS NOT NULL")
    sample = (texts.join(F.broadcast(chosen), "doc_id")
              .select("text", F.col("label").cast("int").alias("label"))
              .repartition(1).sortWithinPartitions(F.xxhash64("text"), "label"))
    fitted = sample.mapInArrow(_fit, "feature int, weight double").toArrow()
    weights = np.zeros((1 << BITS) + 1)
    weights[np.asarray(fitted["feature"])] = np.asarray(fitted["weight"])
    return weights


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit the bounded sample in one task; the driver only gets the weights that are not 0."""
    parts = list(_sets(batches))
    labels = np.concatenate([np.asarray(b.column("label")) for b in parts] or [np.zeros(0)])
    if not len(labels):
        return
    sets = pa.concat_arrays([b.column("features") for b in parts])
    features, offsets = np.asarray(sets.flatten()), np.asarray(sets.offsets)
    keep = (np.bincount(features, minlength=1 << BITS) >= 3)[features]
    rows = linear.Sparse(features[keep], np.ones(keep.sum(), np.float32),
                         np.append(0, np.cumsum(keep))[offsets])
    weights = linear.train(rows, labels, np.arange(len(labels)), 2, 1 << BITS, alpha=0.3, l1=1.5,
                           l2=0.5)
    weights = weights[:, 1] - weights[:, 0]
    at = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(weights[at])],
                                     ["feature", "weight"])


def score_toxicity(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """All columns of the documents and ``toxicity``, the probability of label 1. Null and
    empty texts get the score of a text without known features."""
    at = np.flatnonzero(weights[:-1])
    values, intercept = weights[at], float(weights[-1])

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        dense = np.zeros(1 << BITS)
        dense[at] = values
        for column in batches:
            parts = []
            whole = pa.RecordBatch.from_arrays([column], ["text"])
            for batch in tokens.slices(iter([whole])):
                text, feature = _features(batch.column("text"))
                known = dense[feature] != 0
                text, feature = _distinct(text[known], feature[known])
                parts.append(np.bincount(text, dense[feature], minlength=batch.num_rows))
            total = np.concatenate(parts) if parts else np.zeros(0)
            yield pa.array(1 / (1 + np.exp(-np.clip(total + intercept, -50, 50))))

    return documents.withColumn("toxicity", F.arrow_udf(score, "double")("text"))
