"""Incremental daily metrics over a stream of payment rows.

Exact distinct counts are not available as streaming aggregations, so each
micro-batch is handled in ``foreachBatch`` in two idempotent steps:

1. the batch's valid rows are reduced to one state row per (day, currency,
   operation, sender, completed) with its row count and absolute amount, and
   written to ``state/date_update=<day>/batch_id=<epoch>``, replacing those
   folders. A batch that is replayed after a failure rewrites the same folders,
   so no row is counted twice, and the streaming checkpoint guarantees no batch
   is skipped;
2. the days the batch touched are recomputed from the state of those days only
   (partition pruning on the day) and overwrite the same days of the result
   table. Late rows simply touch an older day; nothing is dropped for lateness.

The result table is partitioned by day and always holds the totals of every
batch committed so far.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from paymart import constants, schemas
from paymart.functions import columns as C
from paymart.operators import mart
from paymart.session import make_folder

STATE_KEYS = ["date_update", "currency_from", "operation_id", "account_number_from",
              "completed"]


def payment_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None
                   ) -> DataFrame:
    """Payment rows arriving as Parquet files under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(schemas.TRANSACTIONS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return schemas.conform(reader.parquet(source), schemas.TRANSACTIONS)


def batch_state(batch: DataFrame, completed: str = constants.COMPLETED_STATUS) -> DataFrame:
    """One row per (day, currency, operation, sender, completed) of a batch's valid rows."""
    return (mart.valid_payments(batch)
            .withColumn("completed", F.coalesce(C.is_completed("status", completed), F.lit(False)))
            .groupBy(*STATE_KEYS)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(C.abs_amount("amount")).alias("amount_abs_sum")))


def _day_folder(root: str, day) -> str:
    value = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
    return f"{root}/date_update={value}"


class DailyMetricsSink:
    """``foreachBatch`` handler maintaining a day-partitioned result table.

    State lives in ``state/date_update=<day>/batch_id=<epoch>``: a replayed batch
    overwrites exactly its own folders (dynamic partition overwrite), and a
    batch reads back only the folders of the days it touched, by path, so the
    cost of a batch grows with the days it touches, not with the stream's age.

    ``build(state)`` turns the state rows of some days into the result rows of
    those days; it must be a function of the state alone, so recomputing a day
    is idempotent.
    """

    def __init__(self, spark: SparkSession, work_dir: str,
                 build: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.state_path = f"{work_dir}/state"
        self.result_path = f"{work_dir}/result"
        self.build = build

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        # range-partitioned by day so each task writes a few day folders (a large day
        # still spans several tasks) instead of every task writing every day
        state = (batch_state(batch).withColumn("batch_id", F.lit(epoch_id))
                 .repartitionByRange("date_update", "currency_from").persist())
        try:
            days = [r[0] for r in state.select("date_update").distinct().collect()]
            if not days:
                return
            (state.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("date_update", "batch_id").parquet(self.state_path))
        finally:
            state.unpersist()
        stored = (self.spark.read.option("basePath", self.state_path)
                  .parquet(*[_day_folder(self.state_path, d) for d in days]))
        # result rows: at most one per day and currency, so hashing by day is safe
        (self.build(stored).repartition("date_update")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date_update").parquet(self.result_path))

    def read(self) -> DataFrame:
        """The stored metrics; an empty table if no valid payment has come yet."""
        none = self.spark.createDataFrame([], schemas.TRANSACTIONS)
        return (self.spark.read.schema(self.build(batch_state(none)).schema)
                .parquet(make_folder(self.spark, self.result_path)))


def operations_from_state(state: DataFrame) -> DataFrame:
    """Per (day, currency): valid rows and distinct operations."""
    return (state.groupBy("date_update", "currency_from")
            .agg(F.sum("rows").alias("row_count"),
                 F.count_distinct("operation_id").alias("cnt_transactions")))


def mart_from_state(fx_rates: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """State rows -> mart rows of their days, with rates as a static table."""
    def build(state: DataFrame) -> DataFrame:
        groups = state.groupBy("date_update", "currency_from").agg(
            F.sum("amount_abs_sum").alias("amount_abs_sum"),
            F.count_distinct("operation_id").alias("cnt_transactions"),
            F.count_distinct("account_number_from").alias("senders"),
            F.count_distinct(F.when(F.col("completed"), F.col("account_number_from")))
            .alias("cnt_account_make_transactions"))
        matched = mart.attach_as_of(groups, mart.cumulative_rate_sums(fx_rates), "rate_sum")
        return mart._mart_columns(
            matched.where(F.col("matched").isNotNull()),
            mart.converted_amount("amount_abs_sum", F.col("matched.value")))
    return build


def run_to_end(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop (a scheduled incremental run)."""
    query = (stream.writeStream.foreachBatch(sink)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def start(stream: DataFrame, sink: DailyMetricsSink, checkpoint: str,
          interval: str = "1 minute") -> StreamingQuery:
    """Run continuously, one micro-batch per ``interval``."""
    return (stream.writeStream.foreachBatch(sink)
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval).start())
