"""Take late or corrected exchange rates into core and show what that does to the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from paymart.operators import mart
from paymart.plans import daily
from paymart.plans import tables as T
from paymart.sources import tables as sources


def take_delivered_rates(spark: SparkSession, wh: T.Warehouse, lines: DataFrame) -> None:
    """Replace core's rates on each day that has delivered ones. Other days stay; lines that do
    not parse go to the quarantine."""
    rows = daily.good_rows(lines, T.CURRENCIES).where(F.col(T.PART).isNotNull())
    days = [r[0] for r in rows.select(T.PART).distinct().collect()]
    T.replace_partitions(spark, rows, wh.table("core", T.CURRENCIES), days,
                         T.SORT_KEYS[T.CURRENCIES])
    daily.record_rejects(spark, wh, lines, T.CURRENCIES)


def restate(spark: SparkSession, wh: T.Warehouse, payments: DataFrame,
            lines: DataFrame) -> DataFrame:
    """Take the delivered rates into core, then publish the mart once. Returns the turnover of
    each mart key before and after; every earlier rate counts, so a day's change reaches all
    later days of its currency."""
    rates = spark.table(wh.table("core", T.CURRENCIES))
    before = mart.converted_turnover(payments, rates).withColumnRenamed(
        "amount_total", "old_total").checkpoint()
    take_delivered_rates(spark, wh, lines)
    T.publish_mart(spark, wh, mart.global_metrics(payments,
                                                  spark.table(wh.table("core", T.CURRENCIES))))
    after = T.read_mart(spark, wh).select(*mart.KEYS, F.col("amount_total").alias("new_total"))
    return before.join(after, mart.KEYS, "full").select(*mart.KEYS, "old_total", "new_total")


def restate_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnover per mart key before and after the delivered rates replace the stored ones."""
    wh = daily.new_warehouse(spark)
    daily.rewrite_table(spark, sources.fx_rates(spark, data_dir), wh.table("core", T.CURRENCIES),
                        T.CURRENCIES)
    return restate(spark, wh, sources.payments(spark, data_dir),
                   sources.landing_files(spark, data_dir))
