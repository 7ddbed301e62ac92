"""Move old core days to an archive while the mart keeps them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from paymart import schemas
from paymart.operators import mart
from paymart.plans import daily
from paymart.plans import tables as T
from paymart.session import unique_suffix
from paymart.sources import tables as sources


def archive_table(wh: T.Warehouse) -> str:
    return f"{wh.core}.{T.TRANSACTIONS}_archive"


def _contents(rows: DataFrame, *keys: str) -> dict[tuple, tuple]:
    """Row count and sum of row hashes by ``keys``; one entry for each stored day and batch."""
    code = F.xxhash64(*[f.name for f in schemas.TRANSACTIONS.fields]).cast("decimal(38,0)")
    found = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(code).alias("code"))
    return {tuple(r[k] for k in keys): (r.n, r.code) for r in found.collect()}


def archive_before(spark: SparkSession, wh: T.Warehouse, cutoff: dt.date) -> list[dt.date]:
    """Move core transactions of days before ``cutoff`` to the archive; returns those days.

    Rows leave core only once the archive holds them: every copied day is read back and
    compared by count and hashes. After an interruption, days already copied whole are not
    copied again. Rows that reach an archived day later are archived as another batch.
    """
    core, archive = wh.table("core", T.TRANSACTIONS), archive_table(wh)
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {archive}
                  ({schemas.ddl(schemas.TRANSACTIONS)}, {T.PART} DATE, batch STRING)
                  USING parquet OPTIONS ('partitionOverwriteMode' = 'dynamic')
                  PARTITIONED BY ({T.PART}, batch)""")
    old = spark.table(core).where(F.col(T.PART) < F.lit(cutoff))
    wanted = _contents(old, T.PART)
    if not wanted:
        return []

    def copied() -> set[tuple]:
        held = _contents(spark.table(archive).where(F.col(T.PART) < F.lit(cutoff)), T.PART, "batch")
        return {(day,) for (day, _), content in held.items() if wanted.get((day,)) == content}

    missing = [day for day, in wanted.keys() - copied()]
    if missing:
        rows = old.where(F.col(T.PART).isin(missing)).withColumn("batch", F.lit(unique_suffix()))
        keys = [T.PART, *T.SORT_KEYS[T.TRANSACTIONS]]
        (rows.select(*spark.table(archive).columns).repartitionByRange(*keys)
         .sortWithinPartitions(*keys).write.insertInto(archive))
    if wanted.keys() - copied():
        raise RuntimeError("the archive differs from core; nothing was removed from core")
    for day, in wanted:
        spark.sql(f"ALTER TABLE {core} DROP IF EXISTS PARTITION ({T.PART} = {T.day_literal(day)})")
    return sorted(day for day, in wanted)


def refresh_mart_from(spark: SparkSession, wh: T.Warehouse, cutoff: dt.date) -> None:
    """Publish a mart with its stored rows of days before ``cutoff``, whose payments core no
    longer has, and fresh rows from then on; then drop the versions that nobody reads."""
    kept = T.read_mart(spark, wh).where(F.col("date_update") < F.lit(cutoff))
    fresh = mart.global_metrics(
        spark.table(wh.table("core", T.TRANSACTIONS)).where(F.col(T.PART) >= F.lit(cutoff)),
        spark.table(wh.table("core", T.CURRENCIES)))
    T.publish_mart(spark, wh, kept.unionByName(fresh.select(*kept.columns)), check_key=False)
    T.drop_old_mart_versions(spark, wh)


def retire_old_data(spark: SparkSession, data_dir: str, cutoff: dt.date) -> DataFrame:
    """Archive the stored payments of days before ``cutoff`` and refresh the stored mart for
    the days that stay; returns the mart."""
    wh = daily.new_warehouse(spark)
    daily.load_core(spark, wh, sources.payments(spark, data_dir), sources.fx_rates(spark, data_dir))
    T.publish_mart(spark, wh, sources.mart_snapshot(spark, data_dir), check_key=False)
    archive_before(spark, wh, cutoff)
    refresh_mart_from(spark, wh, cutoff)
    return T.read_mart(spark, wh)
