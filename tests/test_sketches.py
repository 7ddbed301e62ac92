"""Approximate summaries stay within their stated error of the exact answer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paymart.operators import sketches
from paymart.sources import tables


def test_quantiles_within_one_percent_rank(spark, odd_dir):
    payments = tables.payments(spark, odd_dir)
    got = {r.currency_code: r for r in sketches.approx_amount_quantiles(payments).collect()}
    rows = (payments.where("account_number_from > 0 AND account_number_to > 0 "
                           "AND currency_code IS NOT NULL AND amount IS NOT NULL")
            .select("currency_code", F.abs("amount").alias("x")).collect())
    values = {}
    for code, x in rows:
        values.setdefault(code, []).append(x)
    assert set(got) == set(values)
    for code, xs in values.items():
        n = len(xs)
        assert got[code].n == n
        for q, v in ((0.5, got[code].p50), (0.9, got[code].p90), (0.99, got[code].p99)):
            below = sum(1 for x in xs if x < v)
            at_most = sum(1 for x in xs if x <= v)
            assert below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n


def test_top_senders_threshold(spark, odd_dir):
    payments = tables.payments(spark, odd_dir)
    got = {(r[0], r[1]): r[2] for r in sketches.approx_top_senders(payments).collect()}
    used = payments.where("account_number_from > 0 AND account_number_to > 0 "
                          "AND currency_code IS NOT NULL")
    counts = {(r[0], r[1]): r[2] for r in
              used.groupBy("currency_code", "account_number_from").count().collect()}
    totals = {}
    for (c, _), k in counts.items():
        totals[c] = totals.get(c, 0) + k
    for (c, a), k in counts.items():
        share = k / totals[c]
        if share >= 0.01:
            assert abs(got[(c, a)] - k) <= 0.001 * totals[c]
        if share < 0.009:
            assert (c, a) not in got


def test_large_and_small_groups_within_five_percent(spark):
    sizes = {410: 25_000, 420: 300, 430: 1}
    rows = None
    for currency, n in sizes.items():
        part = spark.range(2 * n).selectExpr(
            f"concat('{currency}-', id % {n}) AS operation_id", "1L AS account_number_from",
            "2L AS account_number_to", f"CAST({currency} AS DECIMAL(3,0)) AS currency_code",
            "'x' AS country", "'done' AS status", "'t' AS transaction_type", "1L AS amount",
            "TIMESTAMP_NTZ '2025-03-01 10:00:00' AS transaction_dt")
        rows = part if rows is None else rows.union(part)
    got = {r.currency_from: r.approx_operations
           for r in sketches.approx_distinct_operations(rows).collect()}
    assert set(got) == set(sizes)
    assert all(abs(got[c] - n) <= 0.05 * n for c, n in sizes.items())
