"""Find days that got transactions after their last import, and import them again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from paymart.functions import columns as C
from paymart.plans import daily
from paymart.plans import tables as T
from paymart.sources import landing
from paymart.sources import tables as sources


def late_days(lines: DataFrame, deliveries: DataFrame, runs: DataFrame) -> DataFrame:
    """Days with good transaction rows that arrived after the day's last successful staging,
    or that was never staged: the rows missed, those imported, and the latest such delivery.

    Rows are counted per file and day before anything is joined.
    """
    counted = (landing.load_transactions(lines)
               .groupBy("file_name", C.day_of().alias(T.PART)).agg(F.count(F.lit(1)).alias("n"))
               .where(F.col(T.PART).isNotNull()))
    staged = (runs.where("target_table = 'transactions' AND step = 'stage' AND state = 'success'")
              .groupBy(F.col("logical_date").alias(T.PART))
              .agg(F.max_by("started_at", "run_id").alias("last_import")))
    rows = (counted.join(deliveries.select("file_name", "delivered_at"), "file_name")
            .join(staged, T.PART, "left"))
    missed = F.col("last_import").isNull() | (F.col("delivered_at") > F.col("last_import"))
    return (rows.groupBy(T.PART).agg(
        F.first("last_import").alias("last_import"),
        F.coalesce(F.sum(F.when(missed, F.col("n"))), F.lit(0)).alias("missed_rows"),
        F.coalesce(F.sum(F.when(~missed, F.col("n"))), F.lit(0)).alias("imported_rows"),
        F.max(F.when(missed, F.col("delivered_at"))).alias("last_delivery"))
        .where("missed_rows > 0"))


def reload_days(spark: SparkSession, wh: T.Warehouse, lines: DataFrame,
                days: list[dt.date]) -> None:
    """Stage and promote ``days`` of transactions again, each as a whole, then refresh the
    mart once. Other days stay as they are."""
    if days:
        daily.stage_days(spark, wh, lines, T.TRANSACTIONS, days)
        daily.promote_days(spark, wh, T.TRANSACTIONS, days)
        daily.refresh_mart(spark, wh)


def reload_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload every day that missed transactions; returns what was missing before that."""
    wh, lines = daily.new_warehouse(spark), sources.landing_files(spark, data_dir)
    found = late_days(lines, sources.file_deliveries(spark, data_dir),
                      sources.import_runs(spark, data_dir)).checkpoint()
    reload_days(spark, wh, lines, [r[0] for r in found.select(T.PART).collect()])
    return found
