"""Exchange-rate reports: as-of rates, coverage gaps, duplicates, inverse checks.

Rates hold one row per currency pair and day, so everything here is sized by
pairs x calendar days. Calendars are generated per pair with ``sequence`` and
``explode`` rather than joined in, and forward filling uses the per-key as-of
window of :func:`paymart.operators.mart.attach_as_of`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from paymart import constants
from paymart.functions import columns as C
from paymart.operators.mart import attach_as_of

PAIR = ["currency_code", "currency_code_with"]


def _date_bounds(fx_rates: DataFrame):
    """Smallest and largest day of date_update over the whole table (one small job)."""
    row = fx_rates.agg(F.min(C.day_of("date_update")), F.max(C.day_of("date_update"))).first()
    return row[0], row[1]


def fx_rate_as_of(fx_rates: DataFrame) -> DataFrame:
    """For every pair and day from the pair's first non-NULL rate to the table's last
    day: the latest non-NULL rate on or before that day (largest on a tie), and
    the date_update it comes from."""
    _, last_day = _date_bounds(fx_rates)
    rated = (fx_rates.where(F.col("currency_code").isNotNull()
                            & F.col("currency_code_with").isNotNull()
                            & F.col("date_update").isNotNull()
                            & F.col("currency_with_div").isNotNull())
             .select(*PAIR, C.day_of("date_update").alias("rate_day"), "date_update",
                     "currency_with_div"))
    best = (rated.groupBy(*PAIR, "rate_day")
            .agg(F.max(F.struct("date_update", "currency_with_div")).alias("best")))
    if last_day is None:
        return best.select(*PAIR, F.col("rate_day").alias("day"),
                           F.col("best.currency_with_div").alias("rate"),
                           F.col("best.date_update").alias("rate_date")).where(F.lit(False))
    days = (best.groupBy(*PAIR).agg(F.min("rate_day").alias("first_day"))
            .select(*PAIR, F.explode(F.sequence(F.col("first_day"), F.lit(last_day)))
                    .alias("day")))
    filled = attach_as_of(days, best, "best", key=PAIR, day="day")
    return filled.select(*PAIR, "day",
                         F.col("matched.value.currency_with_div").alias("rate"),
                         F.col("matched.value.date_update").alias("rate_date"))


def rate_coverage_gaps(fx_rates: DataFrame,
                       target: int = constants.TARGET_CURRENCY) -> DataFrame:
    """Days of the table's span on which a currency with rates into ``target`` has no
    non-NULL rate into it, with the latest earlier covered day."""
    first_day, last_day = _date_bounds(fx_rates)
    into = fx_rates.where((F.col("currency_code_with") == F.lit(target))
                          & F.col("currency_code").isNotNull())
    covered = (into.where(F.col("currency_with_div").isNotNull()
                          & F.col("date_update").isNotNull())
               .select("currency_code", C.day_of("date_update").alias("rate_day"))
               .distinct())
    currencies = into.select("currency_code").distinct()
    if first_day is None:
        return currencies.select("currency_code", F.lit(None).cast("date").alias("gap_day"),
                                 F.lit(None).cast("date").alias("covered_by")).where(F.lit(False))
    span = currencies.select("currency_code", F.explode(
        F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
    gaps = span.join(covered.withColumnRenamed("rate_day", "day"),
                     ["currency_code", "day"], "left_anti")
    filled = attach_as_of(gaps, covered.withColumn("seen", F.col("rate_day")), "seen",
                          key="currency_code", day="day")
    return filled.select("currency_code", F.col("day").alias("gap_day"),
                         F.col("matched.rate_day").alias("covered_by"))


def duplicate_rates(fx_rates: DataFrame) -> DataFrame:
    """Pair-days held by more than one rate row, which the cumulative rule counts twice."""
    return (fx_rates.groupBy(*PAIR, C.day_of("date_update").alias("rate_day"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("currency_with_div").alias("distinct_rates"),
                 F.min("currency_with_div").alias("min_rate"),
                 F.max("currency_with_div").alias("max_rate"))
            .where(F.col("row_count") > 1))


def rate_inverse_check(fx_rates: DataFrame,
                       target: int = constants.TARGET_CURRENCY) -> DataFrame:
    """Per currency and day with both directions rated: forward x backward rate."""
    dated = (fx_rates.where(F.col("currency_with_div").isNotNull()
                            & F.col("date_update").isNotNull())
             .withColumn("day", C.day_of("date_update")))
    forward = (dated.where((F.col("currency_code_with") == F.lit(target))
                           & F.col("currency_code").isNotNull()
                           & (F.col("currency_code") != F.lit(target)))
               .groupBy(F.col("currency_code"), "day")
               .agg(F.max("currency_with_div").alias("forward")))
    backward = (dated.where((F.col("currency_code") == F.lit(target))
                            & F.col("currency_code_with").isNotNull()
                            & (F.col("currency_code_with") != F.lit(target)))
                .groupBy(F.col("currency_code_with").alias("currency_code"), "day")
                .agg(F.max("currency_with_div").alias("backward")))
    return (forward.join(backward, ["currency_code", "day"], "inner")
            .select("currency_code", "day", "forward", "backward",
                    (F.col("forward") * F.col("backward")).alias("product")))


def rate_cross_check(fx_rates: DataFrame,
                     target: int = constants.TARGET_CURRENCY) -> DataFrame:
    """Per cross pair c -> d (neither the target) and day with a direct rate and both
    legs through ``target``: the direct rate, the rate through the target, and
    their ratio. A ratio far from 1 flags a stale or mistyped cross rate.

    Each side is the largest non-NULL rate of its pair and day; the legs are
    joined on the intermediate currency and day, sized by pairs x days.
    """
    dated = (fx_rates.where(F.col("currency_with_div").isNotNull()
                            & F.col("date_update").isNotNull()
                            & F.col("currency_code").isNotNull()
                            & F.col("currency_code_with").isNotNull())
             .withColumn("day", C.day_of("date_update")))
    best = dated.groupBy(*PAIR, "day").agg(F.max("currency_with_div").alias("rate"))
    direct = best.where((F.col("currency_code") != F.lit(target))
                        & (F.col("currency_code_with") != F.lit(target))
                        & (F.col("currency_code") != F.col("currency_code_with")))
    into = best.where(F.col("currency_code_with") == F.lit(target)).select(
        F.col("currency_code"), "day", F.col("rate").alias("leg_in"))
    out = best.where(F.col("currency_code") == F.lit(target)).select(
        F.col("currency_code_with"), "day", F.col("rate").alias("leg_out"))
    return (direct.join(into, ["currency_code", "day"]).join(out, ["currency_code_with", "day"])
            .select(*PAIR, "day", F.col("rate").alias("direct"),
                    (F.col("leg_in") * F.col("leg_out")).alias("via_target"),
                    F.try_divide(F.col("rate"), F.col("leg_in") * F.col("leg_out"))
                    .alias("ratio")))
