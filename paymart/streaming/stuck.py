"""Operations that never reached a final status, kept current while payments stream in.

Each micro-batch is reduced to one row per operation: whether a final status came, how far it
got, its first and last time. Such rows merge by minimum, maximum and "any", so neither the
order of arrival nor a repeated row matters, and a replayed batch replaces its own folder. Every
few batches all rows so far are merged into one per operation, which bounds what a reader of
the list has to merge. Operations with a final status stay in this state, since their earlier
rows may still arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from paymart import schemas
from paymart.session import folder_names

OPEN_STATUSES = ("queued", "in_progress")


def summarise(payments: DataFrame) -> DataFrame:
    """One row per operation of some payment rows."""
    status = F.coalesce("status", F.lit(OPEN_STATUSES[0]))
    return (payments.where("operation_id IS NOT NULL").groupBy("operation_id").agg(
        F.bool_or(~status.isin(*OPEN_STATUSES)).alias("closed"),
        F.max(F.when(F.col("status") == "in_progress", 2).when(F.col("status") == "queued", 1))
        .alias("step"),
        F.min("transaction_dt").alias("first_dt"), F.max("transaction_dt").alias("last_dt")))


def merge(summaries: DataFrame) -> DataFrame:
    """One row per operation of summaries of several batches."""
    return summaries.groupBy("operation_id").agg(
        F.bool_or("closed").alias("closed"), F.max("step").alias("step"),
        F.min("first_dt").alias("first_dt"), F.max("last_dt").alias("last_dt"))


def stuck(summary: DataFrame, hours: int = 24) -> DataFrame:
    """Open operations whose last time is more than ``hours`` before the newest of all."""
    newest = summary.agg(F.max("last_dt").cast("string")).first()[0]
    limit = F.lit(newest).cast("timestamp_ntz") - F.make_dt_interval(hours=F.lit(hours))
    reached = F.when(F.col("step") == 2, "in_progress").when(F.col("step") == 1, "queued")
    return (summary.where(~F.col("closed") & (F.col("last_dt") < limit))
            .select("operation_id", reached.alias("reached"), "first_dt", "last_dt"))


class OperationsSink:
    """``foreachBatch`` handler that keeps the summaries under ``work_dir``."""

    def __init__(self, spark: SparkSession, work_dir: str, merge_every: int = 20):
        self.spark, self.merge_every = spark, merge_every
        self.batches, self.merged = f"{work_dir}/batches", f"{work_dir}/merged"

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        summarise(batch).write.mode("overwrite").parquet(f"{self.batches}/{epoch_id}")
        if (epoch_id + 1) % self.merge_every == 0:
            # a replay must not read the folder that it writes
            merge(self._stored(before=epoch_id)).write.mode("overwrite").parquet(
                f"{self.merged}/{epoch_id}")

    def _stored(self, before: int | None = None) -> DataFrame:
        """The newest complete merge, made before batch ``before``, and all batches since."""
        done = [int(n) for n in folder_names(self.spark, self.merged, "_SUCCESS")]
        upto = max((n for n in done if before is None or n < before), default=-1)
        paths = [f"{self.merged}/{upto}"] if upto >= 0 else []
        paths += [f"{self.batches}/{n}" for n in folder_names(self.spark, self.batches, "_SUCCESS")
                  if int(n) > upto]
        if not paths:
            return summarise(self.spark.createDataFrame([], schemas.TRANSACTIONS))
        return self.spark.read.parquet(*paths)

    def read(self) -> DataFrame:
        """The operations that are stuck as of the batches handled so far."""
        return stuck(merge(self._stored()))
