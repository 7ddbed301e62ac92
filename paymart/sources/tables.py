"""Readers for the stored tables a job works on.

Each reader takes the folder that holds the tables and returns a DataFrame with
the declared column order and types. Reads are lazy, so filters and column
selections downstream reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paymart import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored Parquet table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core transactions: one row per status event of a payment operation."""
    return schemas.conform(read_table(spark, data_dir, "payments"), schemas.TRANSACTIONS)


def fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core exchange rates: a dated multiplier per ordered currency pair."""
    return schemas.conform(read_table(spark, data_dir, "fx_rates"), schemas.CURRENCIES)


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered landing files, one row per text line."""
    return schemas.conform(read_table(spark, data_dir, "landing_files"), schemas.LANDING_LINES)


def mart_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics mart as last stored."""
    return schemas.conform(read_table(spark, data_dir, "mart_snapshot"), schemas.GLOBAL_METRICS)


def import_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduler's log of import and refresh runs."""
    return schemas.conform(read_table(spark, data_dir, "import_runs"), schemas.IMPORT_RUNS)


def file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each landing file arrived and when an import last loaded it."""
    return schemas.conform(read_table(spark, data_dir, "file_deliveries"),
                           schemas.FILE_DELIVERIES)


def mart_publishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every write of the mart: the whole of it, or one replaced day."""
    return schemas.conform(read_table(spark, data_dir, "mart_publishes"), schemas.MART_PUBLISHES)


def mart_published_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart rows that each publish wrote."""
    return schemas.conform(read_table(spark, data_dir, "mart_published_rows"),
                           schemas.MART_PUBLISHED_ROWS)


def stream_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` as a glob matching exactly that name.

    The streaming file source takes a folder or a glob; a glob also accepts a
    table stored as a single file (its last character is bracketed, which
    matches only itself).
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"
