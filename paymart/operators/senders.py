"""How senders behave over time: whether they come back, charges made twice, peak spending."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from paymart import constants
from paymart.functions import columns as C
from paymart.operators.rates import fx_rate_as_of


def weekly_retention(payments: DataFrame) -> DataFrame:
    """Per week of first payment and number of weeks later: senders that paid again.

    A sender is reduced to its set of weeks, which the calendar bounds, before the shuffle,
    so the busiest sender weighs no more than others.
    """
    day = C.day_of()
    weeks = (payments.where(C.valid_accounts() & F.col("transaction_dt").isNotNull())
             .select("account_number_from", F.date_sub(day, F.weekday(day)).alias("week"))
             .groupBy("account_number_from").agg(F.min("week").alias("cohort_week"),
                                                 F.collect_set("week").alias("weeks")))
    active = (weeks.select("cohort_week", F.explode("weeks").alias("week"))
              .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int")
                       .alias("weeks_later")).agg(F.count(F.lit(1)).alias("active_senders")))
    # every sender is active in its own first week
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active_senders"))).over(
        Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_size", size).withColumn(
        "retention", F.col("active_senders") / F.col("cohort_size"))


def double_charges(payments: DataFrame, minutes: int = 10) -> DataFrame:
    """Completed charges that repeat the one before them, equal in both accounts, currency and
    amount, within ``minutes`` and under another operation id."""
    same = ["account_number_from", "account_number_to", "currency_code", "amount"]
    charges = (payments.where(C.valid_accounts() & C.is_completed() & (F.col("amount") > 0))
               .dropna(subset=["operation_id", "currency_code", "transaction_dt"])
               .groupBy("operation_id", *same).agg(F.min("transaction_dt").alias("charged_at")))
    order = Window.partitionBy(*same).orderBy("charged_at", "operation_id")
    gap = F.timestamp_diff("MICROSECOND", F.lag("charged_at").over(order), F.col("charged_at"))
    return (charges.select("*", F.lag("operation_id").over(order).alias("previous_operation_id"),
                           gap.alias("gap"))
            .where(F.col("gap") <= minutes * 60_000_000).drop("gap"))


def with_converted_value(payments: DataFrame, fx_rates: DataFrame,
                         target: int = constants.TARGET_CURRENCY) -> DataFrame:
    """Payments with ``value``, their absolute amount in ``target`` at the latest rate known on
    their day; NULL without one."""
    last_day = F.lit(fx_rates.agg(F.max(C.day_of("date_update"))).first()[0]).cast("date")
    rates = fx_rate_as_of(fx_rates).where(F.col("currency_code_with") == target).select(
        F.col("currency_code").alias("_code"), F.col("day").alias("_day"), "rate")
    code = C.currency_key()
    known = payments.join(rates, (code == F.col("_code")) & (
        F.least(C.day_of(), last_day) == F.col("_day")), "left")
    rate = F.when(code == target, 1.0).otherwise(F.col("rate"))
    return known.withColumn("value", C.abs_amount().cast("double") * rate).drop(
        "_code", "_day", "rate")


def peak_outflow(payments: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Per sender, the largest value of completed payments within any 24 hours, when that
    stretch begins, and how many payments have no rate. Repeated rows count once.

    Going back in time from a day's end, a running sum takes in each payment and lets go of
    those 24 hours later. It starts with the sum of the next day, so every day of a busy sender
    is a task of its own, and payments of one moment are added up before.
    """
    done = (payments.where(C.valid_accounts() & C.is_completed())
            .dropna(subset=["currency_code", "amount", "transaction_dt"]).distinct())
    day, at, value = C.day_of(), F.col("transaction_dt"), F.col("value")

    def change(day, at, step, value):
        return F.struct(day.alias("day"), at.alias("at"), F.lit(step).alias("step"),
                        value.alias("value"))

    before = F.date_sub(day, 1)
    changes = F.array(change(before, day.cast("timestamp_ntz"), 0, value),
                      change(before, at - F.expr("INTERVAL '24' HOUR"), 1, -value),
                      change(day, at, 2, value))
    moments = (with_converted_value(done, fx_rates)
               .select(F.col("account_number_from").alias("account_number"), F.inline(changes))
               .groupBy("account_number", "day", "at", "step")
               .agg(F.sum("value").alias("value"),
                    F.count(F.when(F.col("value").isNull(), 1)).alias("unrated")))
    so_far = (Window.partitionBy("account_number", "day").orderBy(F.desc("at"), "step")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (moments.withColumn("total", F.sum("value").over(so_far)).where("step = 2")
            .groupBy("account_number")
            .agg(F.max(F.when(F.col("value").isNotNull(), F.struct("total", "at"))).alias("peak"),
                 F.sum("unrated").alias("unrated_rows"))
            .select("account_number", F.col("peak.total").alias("peak_total"),
                    F.col("peak.at").alias("peak_from"), "unrated_rows"))
