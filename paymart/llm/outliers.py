"""Quality rules: reject documents whose statistics are far from their language and source.

Each document gets a few counts, and from them a vector of rates that do not depend on
its length. For every language and source, minimum-covariance-determinant estimates
describe the densest half of the vectors, so even a source that is one third junk is
measured by its ordinary documents. Documents at a large Mahalanobis distance go.

The estimates start from medians and repeat concentration steps: take the half of the
documents nearest to the centre, and estimate centre and covariance from that half. The
usual spread of each rate is added to the covariance. It fades as a group grows, down to a
share that keeps a single repeated line from being an outlier where such lines are rare.
Everything is built-in expressions; only one row of estimates per group outlives a step.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, functions as F

from paymart.session import checkpoint_root

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
GROUP = ["lang", "source"]
#: Each rate with its usual spread among ordinary texts, a standard deviation.
RATES = {"word_length": 0.15, "symbol_share": 0.5, "line_repeats": 0.2, "word_repeats": 0.15}
PRIOR_ROWS = 20
#: What is left of the usual variance in a large group.
LEAST_PRIOR = 0.5
STEPS = 4
#: Chi-square quantile for the four rates that one ordinary text in a million exceeds.
CUTOFF = 33.4


def text_statistics(documents: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    Words in a three-word window that occurs twice or more in the text count as repeated.
    The windows are compared by 64-bit hashes, sorted so that equal ones are neighbours.
    """
    text = F.coalesce("text", F.lit(""))
    blank = F.translate(text, " \t\n\x0b\f\r", "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    parsed = documents.select(
        "*", F.array_remove(F.split(text, SPACE), "").alias("_words"), lines.alias("_lines"),
        F.length(blank).cast("long").alias("word_chars"),
        (F.length(blank) - F.length(F.translate(blank, SYMBOLS, ""))).cast("long")
        .alias("n_symbols"))
    words = F.col("_words")
    windows = F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))).otherwise(
        F.array().cast("array<long>"))
    hashed = parsed.select("*", windows.alias("_windows"))
    several = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = hashed.select("*", F.when(several, F.sort_array(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("_sorted"))
    near = F.col("_sorted")
    repeated = F.filter(near, lambda x, k: (
        (F.when(k > 0, near[F.greatest(k - 1, F.lit(0))]["h"]) == x["h"])
        | F.coalesce(F.get(near, k + 1)["h"] == x["h"], F.lit(False))))
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))
    return placed.select(
        *documents.columns, F.size(words).cast("long").alias("n_words"), "word_chars",
        "n_symbols", F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(several, covered).otherwise(0).cast("long").alias("n_repeat_words"))


def _rates() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {"word_length": F.log((F.col("word_chars") + 5) / (words + 1)),
            "symbol_share": F.log1p(100 * F.col("n_symbols")
                                    / F.greatest("word_chars", F.lit(1))),
            "line_repeats": F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
            "word_repeats": F.sqrt(F.col("n_repeat_words") / words)}


def _with_factor(estimates: DataFrame) -> DataFrame:
    """Replace the covariances c_a_b by their Cholesky factor l_a_b."""
    names, factor = list(RATES), {}
    out = estimates
    for a, b in ((a, b) for i, a in enumerate(names) for b in names[:i + 1]):
        rest = F.col(f"c_{b}_{a}") - sum(
            (F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}") for k in names[:names.index(b)]), F.lit(0.0))
        factor[a, b] = F.sqrt(rest) if a == b else rest / F.col(f"l_{b}_{b}")
        out = out.withColumn(f"l_{a}_{b}", factor[a, b])
    return out.select(*GROUP, *(f"m_{a}" for a in names), *(f"l_{a}_{b}" for a, b in factor))


def _distances(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add each row's squared Mahalanobis distance from its group's centre."""
    names = list(RATES)
    same = [rows[g].eqNullSafe(estimates[g]) for g in GROUP]
    joined = rows.join(estimates, same, "left").drop(*(estimates[g] for g in GROUP))
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"m_{a}") - sum(
            (F.col(f"l_{a}_{b}") * F.col(f"y_{b}") for b in names[:i]), F.lit(0.0))
        joined = joined.withColumn(f"y_{a}", rest / F.col(f"l_{a}_{a}"))
    return joined.select(*rows.columns, sum((F.col(f"y_{a}") ** 2 for a in names), F.lit(0.0))
                         .alias("distance"))


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Per language and source: centre and Cholesky factor of the covariance of the densest
    half of its rows."""
    names = list(RATES)
    prior = {(a, b): RATES[a] ** 2 if a == b else 0.0
             for a, b in combinations_with_replacement(names, 2)}
    start = rows.groupBy(*GROUP).agg(*(F.median(a).alias(f"m_{a}") for a in names))
    estimates = _with_factor(start.select("*", *(F.lit(v).alias(f"c_{a}_{b}")
                                                 for (a, b), v in prior.items()))).checkpoint()
    for _ in range(STEPS):
        near = _distances(rows, estimates)
        half = near.groupBy(*GROUP).agg(F.percentile_approx("distance", 0.5).alias("half"))
        same = [near[g].eqNullSafe(half[g]) for g in GROUP]
        dense = near.join(half, same).where("distance <= half").select(near["*"])
        blend = F.col("n") / (F.col("n") + PRIOR_ROWS)
        left = F.greatest(1 - blend, F.lit(LEAST_PRIOR))
        moments = dense.groupBy(*GROUP).agg(
            F.count(F.lit(1)).alias("n"), *(F.avg(a).alias(f"m_{a}") for a in names),
            *(F.covar_pop(a, b).alias(f"c_{a}_{b}") for a, b in prior))
        # half of a normal sample nearest to its centre has about 0.45 of the covariance
        estimates = _with_factor(moments.select(
            *GROUP, *(f"m_{a}" for a in names),
            *((blend * F.col(f"c_{a}_{b}") / 0.45 + left * v)
              .alias(f"c_{a}_{b}") for (a, b), v in prior.items()))).checkpoint()
    return estimates


def judge_quality(documents: DataFrame, cutoff: float = CUTOFF, min_words: int = 50,
                  max_repeats: float = 0.5) -> DataFrame:
    """Per document: doc_id, lang, source, its counts, base_failed, distance and kept.

    base_failed: fewer than ``min_words`` words, or more than ``max_repeats`` of them in
    repeated windows. Others are kept unless their squared distance exceeds ``cutoff``.
    Null texts count as empty and fail; null languages and sources are groups of their own.
    """
    checkpoint_root(documents.sparkSession)
    counts = text_statistics(documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                                              "lang", "source", "text")).drop("text")
    failed = ((F.col("n_words") < min_words)
              | (F.col("n_repeat_words") > max_repeats * F.col("n_words")))
    rows = counts.select("*", failed.alias("base_failed"),
                         *(c.alias(a) for a, c in _rates().items())).checkpoint()
    estimates = robust_estimates(rows.where("NOT base_failed").select(*GROUP, *RATES))
    return _distances(rows, estimates).select(
        "doc_id", *GROUP, "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
        "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)).alias("kept"))
