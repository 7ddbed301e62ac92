"""Approximate summaries: distinct counts, quantiles and heavy senders.

They trade exactness for bounded memory per group: HyperLogLog++ registers for
distinct counts and Greenwald-Khanna summaries for quantiles, both merged
map-side before the shuffle, so a hot group never ships its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from paymart.functions import columns as C
from paymart.operators.mart import KEYS, valid_payments


def approx_distinct_operations(payments: DataFrame, lg_registers: int = 14) -> DataFrame:
    """Per group of valid rows: estimated distinct operations, within 5% of the truth.

    One HyperLogLog sketch per group, built map-side in a single pass. It counts small
    groups nearly exactly and has a standard error under 1% beyond.
    """
    sketch = F.hll_sketch_agg("operation_id", F.lit(lg_registers))
    return (valid_payments(payments).groupBy(*KEYS).agg(sketch.alias("sketch"))
            .select(*KEYS, F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double")
                    .alias("approx_operations")))


def approx_amount_quantiles(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per currency: exact row count and approximate p50, p90, p99 of abs(amount).

    ``accuracy`` bounds the rank error by 1/accuracy of the rows.
    """
    rows = (payments.where(C.valid_accounts() & F.col("currency_code").isNotNull()
                           & F.col("amount").isNotNull())
            .select("currency_code", F.abs(F.col("amount").cast("decimal(20,0)"))
                    .cast("double").alias("x")))
    q = F.percentile_approx("x", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("currency_code")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("currency_code", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_top_senders(payments: DataFrame, share: float = 0.01) -> DataFrame:
    """Per currency: senders holding at least ``share`` of its valid rows, with row counts.

    Counts per (currency, sender) are combined map-side, and the per-currency
    totals are a handful of rows, so the result is exact at the cost of one
    aggregation; exact counts satisfy any error bound.
    """
    rows = payments.where(C.valid_accounts() & F.col("currency_code").isNotNull())
    per_sender = rows.groupBy("currency_code", "account_number_from").agg(
        F.count(F.lit(1)).alias("rows"))
    totals = rows.groupBy("currency_code").agg(F.count(F.lit(1)).alias("n"))
    return (per_sender.join(F.broadcast(totals), "currency_code")
            .where(F.col("rows") >= F.col("n") * F.lit(share))
            .select("currency_code", "account_number_from",
                    F.col("rows").cast("double").alias("est_rows")))
