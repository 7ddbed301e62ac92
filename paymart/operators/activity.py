"""Activity reports over payments: accounts, pairs, countries, months, rollups.

All of them are single aggregations (partial aggregation before the shuffle).
Distinct counts shuffle on (group, counted value), so a hot account or currency
does not pile its rows into one task. Windows appear only where a group has at
most one row per calendar day and currency, or with a per-group limit pushed below
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from paymart import constants
from paymart.functions import columns as C
from paymart.operators.mart import valid_payments


def account_daily_activity(payments: DataFrame) -> DataFrame:
    """Per account (> 0) and day: operations and rows sent and received.

    Each row contributes once per side on which its account is positive, so an
    account paying itself counts as sender and as receiver.
    """
    day = C.day_of("transaction_dt")
    sides = (payments.where(F.col("transaction_dt").isNotNull())
             .select(day.alias("day"), "operation_id",
                     F.array(
                         F.when(F.col("account_number_from") > 0, F.struct(
                             F.col("account_number_from").alias("account"),
                             F.lit(True).alias("sent"))),
                         F.when(F.col("account_number_to") > 0, F.struct(
                             F.col("account_number_to").alias("account"),
                             F.lit(False).alias("sent")))).alias("sides"))
             .select("day", "operation_id", F.explode("sides").alias("side"))
             .where(F.col("side").isNotNull())
             .select(F.col("side.account").alias("account_number"), "day", "operation_id",
                     F.col("side.sent").alias("sent")))
    return sides.groupBy("account_number", "day").agg(
        F.count_distinct(F.when(F.col("sent"), F.col("operation_id"))).alias("ops_sent"),
        F.count_distinct(F.when(~F.col("sent"), F.col("operation_id"))).alias("ops_received"),
        F.count(F.when(F.col("sent"), F.lit(1))).alias("rows_sent"),
        F.count(F.when(~F.col("sent"), F.lit(1))).alias("rows_received"),
    )


def counterparty_pairs(payments: DataFrame) -> DataFrame:
    """Per ordered (sender, receiver) pair, both > 0: operations, rows, first and last time."""
    return (payments.where(C.valid_accounts())
            .groupBy("account_number_from", "account_number_to")
            .agg(F.count_distinct("operation_id").alias("operations"),
                 F.count(F.lit(1)).alias("row_count"),
                 F.min("transaction_dt").alias("first_dt"),
                 F.max("transaction_dt").alias("last_dt")))


def country_daily_activity(payments: DataFrame) -> DataFrame:
    """Per day and country exactly as stored: rows, distinct operations and senders."""
    return (payments.groupBy(C.day_of("transaction_dt").alias("day"), "country")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("operation_id").alias("operations"),
                 F.count_distinct("account_number_from").alias("senders")))


def monthly_currency_metrics(payments: DataFrame,
                             completed: str = constants.COMPLETED_STATUS) -> DataFrame:
    """Per calendar month and currency of valid rows: distinct operations, senders and
    completed senders over the whole month (not a sum of daily values)."""
    valid = valid_payments(payments)
    return (valid.groupBy(F.trunc(C.day_of("transaction_dt"), "month").alias("month"),
                          "currency_from")
            .agg(F.count_distinct("operation_id").alias("cnt_transactions"),
                 F.count_distinct("account_number_from").alias("senders"),
                 F.count_distinct(F.when(C.is_completed("status", completed),
                                         F.col("account_number_from")))
                 .alias("completed_senders")))


TURNOVER_LEVELS = {0: "day_currency", 1: "day", 2: "currency", 3: "total"}


def turnover_rollup(payments: DataFrame) -> DataFrame:
    """Unconverted absolute turnover, distinct operations and rows of valid rows by
    (day, currency), by currency, by day and in total.

    An operation counts where it first appears within its day, its currency and overall.
    These counts add up, so the CUBE runs over one row per day and currency, and each
    distinct (operation, day, currency) is held once, not once for every level.

    The level comes from grouping_id(), so a NULL currency is a real group and is
    never confused with a rolled-up one.
    """
    valid = (payments.where(C.valid_accounts() & F.col("transaction_dt").isNotNull())
             .select(C.day_of("transaction_dt").alias("date_update"), "currency_code",
                     "operation_id", "amount"))
    seen = (valid.groupBy("operation_id", "date_update", "currency_code")
            .agg(F.sum(C.abs_amount("amount")).alias("amount_abs_sum"),
                 F.count(F.lit(1)).alias("row_count")))

    def first_in(*group: str) -> Column:
        rest = [c for c in ("date_update", "currency_code") if c not in group]
        place = F.row_number().over(Window.partitionBy("operation_id", *group).orderBy(*rest))
        return F.col("operation_id").isNotNull() & (place == 1)

    counted = {0: F.col("operation_id").isNotNull(), 1: first_in("date_update"),
               2: first_in("currency_code"), 3: first_in()}
    groups = (seen.select("*", *[c.alias(TURNOVER_LEVELS[k]) for k, c in counted.items()])
              .groupBy("date_update", "currency_code")
              .agg(F.sum("amount_abs_sum").alias("amount_abs_sum"),
                   F.sum("row_count").alias("row_count"),
                   *[F.count_if(name).alias(name) for name in TURNOVER_LEVELS.values()]))
    cube = groups.cube("date_update", "currency_code").agg(
        F.grouping_id("date_update", "currency_code").alias("gid"),
        F.sum("amount_abs_sum").alias("amount_abs_sum"), F.sum("row_count").alias("row_count"),
        F.create_map(*[x for k, v in TURNOVER_LEVELS.items() for x in (F.lit(k), F.sum(v))])
        .alias("operations"))
    label = F.create_map(*[x for k, v in TURNOVER_LEVELS.items() for x in (F.lit(k), F.lit(v))])
    return cube.select(label[F.col("gid")].alias("level"), "date_update", "currency_code",
                       F.col("amount_abs_sum").cast("bigint").alias("amount_abs_sum"),
                       F.col("operations")[F.col("gid")].alias("operations"), "row_count")


def rolling_7day_operations(payments: DataFrame, days: int = 7) -> DataFrame:
    """Per currency and day with valid rows: distinct operations over the trailing
    ``days`` days (the day included) and on the day itself.

    An operation enters the count on each day it is seen and leaves it ``days`` days
    later, or when it is seen again before that; a running total of both, over one row
    per currency and day, gives the trailing count. So each distinct (currency,
    operation, day) is held once, not once for every window it belongs to.
    """
    rows = (payments.where(C.valid_accounts() & F.col("transaction_dt").isNotNull()
                           & F.col("currency_code").isNotNull())
            .select("currency_code", C.day_of("transaction_dt").alias("day"), "operation_id")
            .distinct())
    again = F.lead("day").over(Window.partitionBy("currency_code", "operation_id").orderBy("day"))
    known = F.col("operation_id").isNotNull().cast("int")
    steps = (rows.select("currency_code", "day", known.alias("known"),
                         F.least(F.date_add("day", days), again).alias("leaves"))
             .select("currency_code", F.explode(F.array(
                 F.struct("day", F.col("known").alias("entered"), F.lit(0).alias("left"),
                          F.lit(True).alias("seen")),
                 F.struct(F.col("leaves").alias("day"), F.lit(0).alias("entered"),
                          F.col("known").alias("left"), F.lit(False).alias("seen")))).alias("s"))
             .groupBy("currency_code", "s.day")
             .agg(F.sum("s.entered").alias("operations_1d"), F.sum("s.left").alias("left"),
                  F.max("s.seen").alias("seen")))
    running = (Window.partitionBy("currency_code").orderBy("day")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (steps.withColumn("operations_7d",
                             F.sum(F.col("operations_1d") - F.col("left")).over(running))
            .where("seen").select("currency_code", "day", "operations_7d", "operations_1d"))


def new_senders_by_day(payments: DataFrame) -> DataFrame:
    """Per day: senders whose first valid payment falls on it, and the running total.

    First days come from one aggregation per sender; the running total is a
    window over the resulting per-day counts, one row per calendar day.
    """
    firsts = (payments.where(C.valid_accounts() & F.col("transaction_dt").isNotNull())
              .groupBy("account_number_from")
              .agg(F.min("transaction_dt").alias("first_dt")))
    per_day = firsts.groupBy(C.day_of("first_dt").alias("day")).agg(
        F.count(F.lit(1)).alias("new_senders"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("day", "new_senders",
                          F.sum("new_senders").over(running).alias("cumulative_senders"))


def top_senders_by_turnover(payments: DataFrame, k: int = 10,
                            completed: str = constants.COMPLETED_STATUS) -> DataFrame:
    """Per currency, the senders of rank <= k by completed absolute turnover, ties at
    the cut included (rank = 1 + senders with a strictly larger turnover).

    The rank filter lets Spark push a per-currency group limit below the
    shuffle, so only each task's top candidates travel to the final ranking.
    """
    turnover = (payments
                .where(C.valid_accounts() & C.is_completed("status", completed)
                       & F.col("currency_code").isNotNull() & F.col("amount").isNotNull())
                .groupBy("currency_code", "account_number_from")
                .agg(F.sum(C.abs_amount("amount")).cast("bigint").alias("turnover")))
    w = Window.partitionBy("currency_code").orderBy(F.col("turnover").desc())
    return (turnover.withColumn("rank", F.rank().over(w))
            .where(F.col("rank") <= k)
            .select("currency_code", "account_number_from", "turnover",
                    F.col("rank").cast("int").alias("rank")))


def invalid_account_rows(payments: DataFrame) -> DataFrame:
    """Rows the mart's account rule drops, counted per day and first failing reason."""
    reason = (F.when(F.col("account_number_from").isNull(), "sender_missing")
              .when(F.col("account_number_from") <= 0, "sender_not_positive")
              .when(F.col("account_number_to").isNull(), "receiver_missing")
              .when(F.col("account_number_to") <= 0, "receiver_not_positive"))
    return (payments.select(C.day_of("transaction_dt").alias("date_update"),
                            reason.alias("reason"), "operation_id")
            .where(F.col("reason").isNotNull())
            .groupBy("date_update", "reason")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("operation_id").alias("operations")))
