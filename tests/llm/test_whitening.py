"""Whitening against an eigendecomposition of the covariance."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paymart.llm import whitening


def _expected(rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    rows = np.unique(rows, axis=0)
    values, axes = np.linalg.eigh(np.cov(rows.T, bias=True))
    return values[::-1][:size], axes[:, ::-1][:, :size]


@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_components_equal_those_of_the_covariance(spark, kind):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(400, 6)) * [900, 300, 100, 40, 9, 2] @ rng.normal(size=(6, 6)) + 1e6
    rows = np.floor(rows) if kind == "bigint" else rows
    rows[50:90] = rows[7]
    given = [(i, [int(x) if kind == "bigint" else float(x) for x in r]) for i, r in
             enumerate(rows)]
    df = spark.createDataFrame(given, f"id long, vector array<{kind}>").repartition(5)
    model = whitening.fit_whitening(df)
    values, axes = _expected(rows, 6)
    assert model.count == 360 and model.error < 1e-9
    assert np.allclose(model.variances, values, rtol=1e-9)
    assert np.allclose(np.abs((model.axes * axes).sum(axis=0)), 1)
    got = dict(df.select("id", whitening.whiten(model, "vector", 4).alias("w")).collect())
    white = np.array([got[i] for i in range(400)])
    assert white.shape == (400, 4)
    assert np.allclose(np.cov(np.unique(white.round(9), axis=0).T, bias=True), np.eye(4), atol=1e-6)


def test_entries_without_variance_get_no_component(spark):
    rng = np.random.default_rng(4)
    rows = [([float(a), 5.0, float(b), float(a + b)],) for a, b in rng.normal(size=(50, 2))]
    model = whitening.fit_whitening(spark.createDataFrame(rows, "vector array<double>"))
    assert model.axes.shape == (4, 2) and model.error < 1e-9


def test_incomplete_vectors_are_left_out(spark):
    # made-up vectors, most of them broken on purpose
    rows = [([1.0, 2.0],), ([3.0, 2.5],), ([4.0, 9.0],), ([1.0, 2.0],), (None,), ([None, 1.0],),
            ([float("nan"), 1.0],), ([1.0, float("-inf")],), ([1.0],), ([],)]
    df = spark.createDataFrame(rows, "vector array<double>")
    model = whitening.fit_whitening(df)
    assert model.count == 3
    got = df.select(whitening.whiten(model, "vector").alias("w")).where(F.col("w").isNotNull())
    assert got.count() == 4
    assert whitening.fit_whitening(df.where("vector IS NULL")) is None
    one = whitening.fit_whitening(df.limit(1))
    assert one.count == 1 and one.axes.shape[1] == 0
