"""Continuous staging of delivered transaction files.

Landing lines are parsed exactly as in the batch load and split into two
streaming queries over the same source: good rows go to the staging folder,
partitioned by day, and rejected lines go to a quarantine folder. Both use
Spark's Parquet file sink, whose commit log makes every micro-batch appear
exactly once even when the job stops and restarts, and the file source's
checkpoint makes each delivered file part of exactly one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from paymart import schemas
from paymart.sources import landing


def line_stream_from_table(spark: SparkSession, source: str,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Landing lines stored as Parquet (file_name, line_no, line) under ``source``."""
    reader = spark.readStream.schema(schemas.LANDING_LINES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def line_stream_from_files(spark: SparkSession, folder: str,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Raw delivered text files under ``folder`` as (file_name, line_no, line) rows.

    Each file is read whole by one task, so all its lines arrive in the same
    micro-batch and are numbered without a window (windows over rows are not
    available on streams). Suited to delivery-sized files; the batch reader
    :func:`paymart.sources.landing.read_landing_folder` splits large files.
    """
    reader = spark.readStream.format("text").option("wholetext", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    raw = reader.load(folder).select(F.col("_metadata.file_name").alias("file_name"), "value")
    body = F.when(F.col("value").endswith("\n"),
                  F.expr("substr(value, 1, length(value) - 1)")).otherwise(F.col("value"))
    return (raw.select("file_name", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"))
            .select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"))


def staged_rows(lines: DataFrame) -> DataFrame:
    """Good transaction rows with file, line and their day as ``part_date``."""
    return (landing.load_transactions(lines)
            .withColumn(schemas.PART_COLUMN, F.col("transaction_dt").cast("date")))


def quarantined_rows(lines: DataFrame) -> DataFrame:
    """Rejected lines of transaction files with file, line and text."""
    return (landing.parse_transaction_lines(lines).where(~F.col("good"))
            .select("file_name", "line_no", F.lit(landing.TRANSACTIONS).alias("target_table"),
                    "line"))


def start_staging(lines: DataFrame, staging: str, quarantine: str, checkpoint: str,
                  available_now: bool = True) -> list[StreamingQuery]:
    """Start the staging and quarantine queries; with ``available_now`` they stop
    after processing every file delivered so far."""
    def sink(df, path, name, partition=None):
        writer = (df.writeStream.format("parquet").option("path", path)
                  .option("checkpointLocation", f"{checkpoint}/{name}"))
        if partition:
            writer = writer.partitionBy(partition)
        writer = writer.trigger(availableNow=True) if available_now \
            else writer.trigger(processingTime="1 minute")
        return writer.start()
    return [sink(staged_rows(lines), staging, "staging", schemas.PART_COLUMN),
            sink(quarantined_rows(lines), quarantine, "quarantine")]
