"""Account statements: money in, money out and the running balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from paymart.functions import columns as C


def daily_balance(payments: DataFrame) -> DataFrame:
    """Per account, currency and day with completed payments: received, sent, and the balance
    since the first day.

    Repeated rows count once; a refund's negative amount lowers both sides. Sums per day come
    first, combined before the shuffle, so the running sum of the busiest account only goes
    over one row for each day.
    """
    moved = (payments.where(C.valid_accounts() & C.is_completed())
             .dropna(subset=["currency_code", "amount", "transaction_dt"]).distinct())
    sides = F.array(
        F.struct(F.col("account_number_to").alias("account_number"),
                 F.col("amount").alias("received"), F.lit(0).cast("bigint").alias("sent")),
        F.struct(F.col("account_number_from").alias("account_number"),
                 F.lit(0).cast("bigint").alias("received"), F.col("amount").alias("sent")))
    days = (moved.select("currency_code", C.day_of().alias("day"), F.inline(sides))
            .groupBy("account_number", "currency_code", "day")
            .agg(F.sum("received").alias("received"), F.sum("sent").alias("sent")))
    so_far = Window.partitionBy("account_number", "currency_code").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("balance", F.sum(F.col("received") - F.col("sent")).over(so_far))
