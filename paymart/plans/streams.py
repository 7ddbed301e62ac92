"""Streaming jobs run to completion over the stored tables.

Each job reads its input as a stream, processes everything available, stops,
and returns the table it maintains. Checkpoints and tables live in a fresh
folder under the session's shared checkpoint root; pointing a job at the same
folder again resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paymart import schemas
from paymart.session import make_folder, unique_location
from paymart.sources import tables
from paymart.streaming import landing as landing_stream
from paymart.streaming import payments as payment_stream
from paymart.streaming.stuck import OperationsSink

OPERATIONS_COLUMNS = ["date_update", "currency_from", "row_count", "cnt_transactions"]


def daily_operations(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """Run the per-day, per-currency row and operation counts over ``source``."""
    sink = payment_stream.DailyMetricsSink(spark, work_dir, payment_stream.operations_from_state)
    payment_stream.run_to_end(payment_stream.payment_stream(spark, source), sink,
                              f"{work_dir}/checkpoint")
    return sink.read().select(*OPERATIONS_COLUMNS)


def global_metrics(spark: SparkSession, source: str, fx_rates: DataFrame,
                   work_dir: str) -> DataFrame:
    """Run the incremental mart over ``source`` with static rates."""
    sink = payment_stream.DailyMetricsSink(spark, work_dir,
                                           payment_stream.mart_from_state(fx_rates))
    payment_stream.run_to_end(payment_stream.payment_stream(spark, source), sink,
                              f"{work_dir}/checkpoint")
    return schemas.conform(sink.read(), schemas.GLOBAL_METRICS)


def stage_transactions(spark: SparkSession, lines: DataFrame, work_dir: str
                       ) -> tuple[DataFrame, DataFrame]:
    """Stage a stream of landing lines; returns (staging, quarantine) as stored."""
    staging, quarantine = f"{work_dir}/staging", f"{work_dir}/quarantine"
    for query in landing_stream.start_staging(lines, staging, quarantine,
                                              f"{work_dir}/checkpoint"):
        query.awaitTermination()
    none = spark.createDataFrame([], schemas.LANDING_LINES)
    return (_stored(landing_stream.staged_rows(none), staging),
            _stored(landing_stream.quarantined_rows(none), quarantine))


def _stored(like: DataFrame, path: str) -> DataFrame:
    """What a stream of rows such as ``like`` has written, which may be nothing yet."""
    spark = like.sparkSession
    return (spark.read.schema(like.schema).parquet(make_folder(spark, path))
            .select(*like.columns))


def stream_daily_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day, per-currency valid rows and distinct operations, kept current as
    payments stream in."""
    return daily_operations(spark, tables.stream_path(data_dir, "payments"),
                            unique_location(spark, "stream-daily-operations"))


def stream_global_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily mart maintained incrementally from the payment stream."""
    return global_metrics(spark, tables.stream_path(data_dir, "payments"),
                          tables.fx_rates(spark, data_dir),
                          unique_location(spark, "stream-global-metrics"))


def stream_stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good transaction rows of the landing stream, staged by day exactly once."""
    lines = landing_stream.line_stream_from_table(spark,
                                                  tables.stream_path(data_dir, "landing_files"))
    staging, _ = stage_transactions(spark, lines,
                                    unique_location(spark, "stream-stage-transactions"))
    return staging


def stream_stuck_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operations of the payment stream that stopped short of a final status."""
    work_dir = unique_location(spark, "stream-stuck-operations")
    sink = OperationsSink(spark, work_dir)
    payment_stream.run_to_end(
        payment_stream.payment_stream(spark, tables.stream_path(data_dir, "payments")), sink,
        f"{work_dir}/checkpoint")
    return sink.read()
