"""Build core and mart anew from the landing history, and switch to them at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from paymart.plans import daily
from paymart.plans import tables as T
from paymart.sources import landing
from paymart.sources import tables as sources

SKIPPED = "skipped_files"
LIVE = (T.TRANSACTIONS, T.CURRENCIES, T.GLOBAL_METRICS)


def skipped_copies(lines: DataFrame) -> DataFrame:
    """Files (file_name) with the content of another one of the same target (``kept_file``)."""
    copies = landing.duplicate_files(lines).select("file_name", "content_group",
                                                   landing.route().alias("target_table"))
    first = copies.groupBy("content_group", "target_table").agg(F.min("file_name")
                                                                .alias("kept_file"))
    return (copies.join(first, ["content_group", "target_table"])
            .where("file_name <> kept_file").select("file_name", "kept_file"))


def build_from_landing(spark: SparkSession, wh: T.Warehouse, lines: DataFrame) -> None:
    """Fill the empty warehouse ``wh`` from all landing lines: copies of files are skipped and
    listed in core, bad lines go to the quarantine, then the mart is computed."""
    skipped = f"{wh.core}.{SKIPPED}"
    spark.sql(f"CREATE TABLE {skipped} (file_name STRING, kept_file STRING) USING parquet")
    skipped_copies(lines).write.insertInto(skipped)
    lines = lines.join(spark.table(skipped), "file_name", "left_anti")
    for table in daily.TABLES:
        rows = daily.good_rows(lines, table).where(F.col(T.PART).isNotNull())
        daily.rewrite_table(spark, rows, wh.table("core", table), table)
        daily.record_rejects(spark, wh, lines, table)
    daily.refresh_mart(spark, wh)


def go_live(spark: SparkSession, wh: T.Warehouse, database: str) -> None:
    """Point the views that readers use, in ``database``, at ``wh``: core first, then the mart.
    Each view changes in one catalog operation, and the warehouse behind it before stays."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table in LIVE:
        source = T.mart_view(wh) if table == T.GLOBAL_METRICS else wh.table("core", table)
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{table} AS SELECT * FROM {source}")


def rebuild(spark: SparkSession, lines: DataFrame, database: str) -> T.Warehouse:
    """Build a new warehouse from the landing history and switch ``database`` to it. If that
    fails, readers of ``database`` keep the core and mart they had."""
    wh = daily.new_warehouse(spark)
    build_from_landing(spark, wh, lines)
    go_live(spark, wh, database)
    return wh


def rebuild_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart after a rebuild of core from all landing files, copies loaded once."""
    wh = daily.new_warehouse(spark)
    build_from_landing(spark, wh, sources.landing_files(spark, data_dir))
    return T.read_mart(spark, wh)
