"""Language identification: multinomial logistic regression on character n-grams.

Texts are bags of hashed 1- to 3-grams of characters, weighted by TF-IDF. Document
frequencies come from every training text; the weights are fitted on a bounded number
of them per language, and a held-back part of those sets the temperature that turns
scores into honest probabilities. A text's score is an average over its n-grams, so
whole texts of any length are read in one pass without listing their features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from paymart.llm import linear, sampling, tokens

FEATURES = 1 << 15
SCALE = 50.0
_MULTIPLIERS = np.array([2654435761, 2246822519, 3266489917], np.uint32)
_FOLD = np.arange(128, dtype=np.uint32)
_FOLD[:97] = _FOLD[123:] = 32


@dataclass
class LanguageModel:
    """``weights`` (features, languages) include the inverse document frequencies."""

    languages: list[str]
    weights: np.ndarray
    intercept: np.ndarray


def _grams(texts: list[str | None]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashed n-grams at every character, for n = 1, 2, 3, and where each text begins and
    ends. Everything in ASCII but letters is one separator."""
    texts = [(t or "").lower() for t in texts]
    codes = np.frombuffer("  ".join([*texts, ""]).encode("utf-32-le", "replace"), np.uint32).copy()
    plain = codes < 128
    codes[plain] = _FOLD[codes[plain]]
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 2) - 2
    grams, mixed = [], np.zeros(max(len(codes) - 2, 0), np.uint32)
    for k in range(3):
        mixed = (mixed ^ codes[k:k + len(mixed)]) * _MULTIPLIERS[k]
        mixed = mixed ^ (mixed >> np.uint32(15))
        grams.append((mixed * _MULTIPLIERS[0]) >> np.uint32(17))
    return grams, ends - sizes, ends


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, and the number of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(FEATURES + 1, np.int64)
        for batch in tokens.slices(batches, limit=1 << 19):
            for at in range(0, batch.num_rows, 256):
                part = batch.column("text").slice(at, 256).to_pylist()
                grams, starts, ends = _grams(part)
                seen = np.zeros((len(part), FEATURES), bool)
                row = np.repeat(np.arange(len(part)), ends - starts)
                place = np.arange(len(row)) + 2 * row
                for g in grams:
                    seen[row, g[place]] = True
                found[:-1] += seen.sum(axis=0)
                found[-1] += len(part)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(found[at])],
                                         ["feature", "n"])

    rows = (texts.select("text").mapInArrow(count, "feature int, n long")
            .groupBy("feature").agg(F.sum("n").alias("n")).toArrow())
    found = np.zeros(FEATURES + 1)
    found[np.asarray(rows["feature"])] = np.asarray(rows["n"])
    return found[:-1], int(found[-1])


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The features of each text with their share of its n-grams."""
    for batch in tokens.slices(batches):
        features, shares = [], []
        for text in batch.column("text").to_pylist():
            grams, starts, ends = _grams([text])
            counts = np.bincount(np.concatenate([g[starts[0]:ends[0]] for g in grams]),
                                 minlength=FEATURES)
            at = np.flatnonzero(counts)
            features.append(at.astype(np.int32))
            shares.append((counts[at] / max(counts.sum(), 1)).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array(features, pa.list_(pa.int32())),
             pa.array(shares, pa.list_(pa.float32()))], ["label", "features", "shares"])


def fit_languages(examples: DataFrame, per_language: int = 1000) -> LanguageModel | None:
    """Learn from (text, lang), with doc_id if at hand. All texts count for document
    frequencies; weights come from at most ``per_language`` texts of each language, chosen by hash. None without examples."""
    examples = examples.where("text IS NOT NULL AND lang IS NOT NULL")
    found, total = _document_frequencies(examples)
    key = [c for c in ("doc_id", "text") if c in examples.columns]
    sample = (sampling.sample_each(examples, "lang", key, per_language)
              .select("text", F.col("lang").alias("label"))
              .repartition(1).sortWithinPartitions(F.xxhash64("text"), "label"))
    weight = SCALE * (1 + np.log((1 + total) / (1 + found)))
    fitted = sample.mapInArrow(_fitter(weight), "languages array<string>, weights binary, "
                                                "intercept array<double>").collect()
    if not fitted:
        return None
    names, weights, intercept = fitted[0]
    return LanguageModel(names, np.frombuffer(weights, np.float32).reshape(FEATURES, -1),
                         np.array(intercept))


def _fitter(weight: np.ndarray) -> Callable:
    """Fit the bounded sample in one task; the driver only gets the weights."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bags = list(_bags(batches))
        if not sum(b.num_rows for b in bags):
            return
        given = [x for b in bags for x in b.column("label").to_pylist()]
        names = sorted(set(given))
        labels = np.array([names.index(x) for x in given])
        sets = pa.concat_arrays([b.column("features") for b in bags])
        features = np.asarray(sets.flatten())
        shares = np.concatenate([np.asarray(b.column("shares").flatten()) for b in bags])
        rows = linear.Sparse(features, shares * weight.astype(np.float32)[features],
                             np.asarray(sets.offsets))
        back = np.arange(len(labels)) % 5 == 4
        fitted = linear.train(rows, labels, np.flatnonzero(~back), len(names), FEATURES,
                              l1=0.05, l2=0.1)
        heat = linear.temperature(linear.logits(rows, np.flatnonzero(back), fitted),
                                  labels[back]) if back.any() else 1.0
        weights = (fitted[:-1] * weight[:, None] / heat / 3).astype(np.float32)
        yield pa.RecordBatch.from_arrays(
            [pa.array([names], pa.list_(pa.string())), pa.array([weights.tobytes()], pa.binary()),
             pa.array([(fitted[-1] / heat).tolist()], pa.list_(pa.float64()))],
            ["languages", "weights", "intercept"])
    return fit


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """All columns of the documents, then ``lang_pred`` and ``score``, its probability.

    Texts that are null or have no letter are ``und`` with score 0, and so is everything
    if there is no model. Only the text is looked at.
    """
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return documents.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = [_probabilities(texts.slice(at, 256).to_pylist(), model)
                   for at in range(0, len(texts), 256)]
            p = np.concatenate(out) if out else np.zeros((0, len(model.languages)))
            best = p.argmax(axis=1)
            yield pa.StructArray.from_arrays(
                [pa.array(np.array(model.languages, object)[best], pa.string()),
                 pa.array(p[np.arange(len(best)), best].astype(float))], ["lang", "score"])

    predict = F.arrow_udf(score, "lang string, score double")
    return (documents.withColumn("_language", predict("text"))
            .withColumns({"lang_pred": F.when(known, F.col("_language.lang")).otherwise("und"),
                          "score": F.when(known, F.col("_language.score")).otherwise(0.0)})
            .drop("_language"))


def _probabilities(texts: list[str | None], model: LanguageModel) -> np.ndarray:
    """Softmax of the mean weight of each text's n-grams; long texts are summed in parts."""
    scores = np.zeros((len(texts), len(model.languages)))
    group: list[int] = []
    size = 0

    def flush() -> None:
        grams, starts, ends = _grams([texts[i] for i in group])
        some = ends > starts
        cuts = np.stack([starts[some], ends[some]], 1).ravel()
        for g in grams if some.any() else ():
            values = model.weights[g]
            values = np.concatenate([values, values[:1]])
            scores[np.array(group)[some]] += (
                np.add.reduceat(values, cuts, axis=0)[::2] / (ends - starts)[some][:, None])

    for i, text in enumerate(texts):
        group.append(i)
        size += len(text or "")
        if size > 1 << 19 or i == len(texts) - 1:
            flush()
            group, size = [], 0
    return linear.softmax(scores + model.intercept)


def learnable(doc_id: str, folds: int, held_out: int) -> Column:
    """Whether a document may be learnt from: its id's CRC-32 is not in the held-out fold."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds != held_out, F.lit(False))
