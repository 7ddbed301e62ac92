"""Checks of the stored mart: declared key and reconciliation with a fresh build."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from paymart.operators.mart import KEYS

METRICS = ["amount_total", "cnt_transactions", "avg_transactions_per_account",
           "cnt_account_make_transactions"]


def mart_key_check(mart: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Key values that have a NULL part or are held by more than one row.

    Grouping puts rows with NULL in the same key parts together, so a repeated
    NULL key is reported once with its row count. An empty result means the key
    holds.
    """
    keys = keys or KEYS
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    return (mart.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
            .where((F.col("row_count") > 1) | has_null))


def _same_amount(a, b, rel: float):
    both_null = a.isNull() & b.isNull()
    close = F.abs(a.cast("double") - b.cast("double")) <= (
        F.greatest(F.abs(a.cast("double")), F.abs(b.cast("double"))) * F.lit(rel))
    return both_null | F.coalesce(close, F.lit(False))


def mart_reconcile(fresh: DataFrame, stored: DataFrame, rel: float = 1e-12) -> DataFrame:
    """Keys added, removed or changed between a fresh mart and the stored one.

    NULL key parts compare equal. A key is 'changed' when any stored row holding
    it differs from the fresh row in a metric (NULL equals NULL; amount_total
    within relative ``rel``); keys whose stored rows all agree are left out.
    """
    f = fresh.select(*[F.col(c).alias(f"f_{c}") for c in KEYS + METRICS],
                     F.lit(True).alias("in_fresh"))
    s = stored.select(*KEYS, *METRICS, F.lit(True).alias("in_stored"))
    on = F.lit(True)
    for k in KEYS:
        on = on & s[k].eqNullSafe(f[f"f_{k}"])
    differs = ~_same_amount(F.col("amount_total"), F.col("f_amount_total"), rel)
    for m in METRICS[1:]:
        differs = differs | ~F.col(m).eqNullSafe(F.col(f"f_{m}"))
    # one full join, so the fresh mart is computed once
    keys = [F.when(F.col("in_stored"), F.col(k)).otherwise(F.col(f"f_{k}")).alias(k) for k in KEYS]
    found = (s.join(f, on, "full").select(*keys, "in_stored", "in_fresh", differs.alias("differs"))
             .groupBy(*KEYS).agg(F.count("in_stored").alias("stored_rows"),
                                 F.count("in_fresh").alias("fresh_rows"),
                                 F.max("differs").alias("differs")))
    change = (F.when(F.col("stored_rows") == 0, "added").when(F.col("fresh_rows") == 0, "removed")
              .when(F.col("differs"), "changed"))
    return (found.select(*KEYS, change.alias("change"), "stored_rows")
            .where(F.col("change").isNotNull()))
