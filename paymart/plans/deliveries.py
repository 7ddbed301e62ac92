"""Incremental imports: every delivered file is parsed once, whenever it arrives.

The store keeps the parsed lines of all deliveries by day and load. A load takes the files
that no finished load has taken, writes their rows under a new load id and, last of all,
enters the files in the ledger under that id. Only loads in the ledger count: readers skip
the rows of an unfinished load, and the next load removes them and takes its files again.
So a restart neither loses nor doubles a file.

Rejected lines are stored beside the rows, without a day but with their text, so that one
pass over the lines serves both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paymart import schemas
from paymart.functions import columns as C
from paymart.operators import mart
from paymart.plans import daily
from paymart.plans import tables as T
from paymart.session import unique_suffix
from paymart.sources import landing
from paymart.sources import tables as sources

LEDGER = "loaded_files"


def store(wh: T.Warehouse, table: str) -> str:
    """Name of the table with the delivered rows of ``table``."""
    return f"{wh.core}.{table}_by_load"


def create_store(spark: SparkSession, wh: T.Warehouse) -> None:
    """Create the store and its ledger if they do not exist yet."""
    for table, schema in T.SCHEMAS.items():
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {store(wh, table)}
                      ({schemas.ddl(schema)}, file_name STRING, line_no BIGINT, rejected STRING,
                       {T.PART} DATE, load_id STRING)
                      USING parquet OPTIONS ('partitionOverwriteMode' = 'dynamic')
                      PARTITIONED BY ({T.PART}, load_id)""")
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {wh.core}.{LEDGER}
                  (file_name STRING, load_id STRING) USING parquet PARTITIONED BY (load_id)""")


def _load_ids(spark: SparkSession, table: str) -> dict[str, list[str]]:
    """The partitions of each load in ``table``, as partition specs."""
    found: dict[str, list[str]] = {}
    for (path,) in spark.sql(f"SHOW PARTITIONS {table}").collect():
        values = dict(p.split("=", 1) for p in path.split("/"))
        day = values.get(T.PART)
        spec = f"load_id = '{values['load_id']}'"
        if day:
            day = "NULL" if day == "__HIVE_DEFAULT_PARTITION__" else f"DATE'{day}'"
            spec = f"{T.PART} = {day}, {spec}"
        found.setdefault(values["load_id"], []).append(spec)
    return found


def unfinished_loads(spark: SparkSession, wh: T.Warehouse, table: str) -> dict[str, list[str]]:
    """Loads with rows in the store of ``table`` but not in the ledger."""
    finished = _load_ids(spark, f"{wh.core}.{LEDGER}")
    return {i: specs for i, specs in _load_ids(spark, store(wh, table)).items()
            if i not in finished}


def _finished(spark: SparkSession, wh: T.Warehouse, table: str) -> DataFrame:
    rows, left = spark.table(store(wh, table)), unfinished_loads(spark, wh, table)
    return rows.where(~F.col("load_id").isin(list(left))) if left else rows


def delivered(spark: SparkSession, wh: T.Warehouse, table: str) -> DataFrame:
    """Good rows of ``table`` from all finished loads, with file, day and load. Rows without
    a date belong to no day and are left out."""
    return _finished(spark, wh, table).where(F.col(T.PART).isNotNull()).drop("rejected")


def rejected(spark: SparkSession, wh: T.Warehouse, table: str) -> DataFrame:
    """Quarantine: lines of finished loads that do not parse and were not recovered since, with
    file and line number."""
    rows = _finished(spark, wh, table)
    return (rows.where(F.col(T.PART).isNull() & F.col("rejected").isNotNull())
            .join(rows.where("rejected IS NULL").select("file_name", "line_no"),
                  ["file_name", "line_no"], "left_anti")
            .select("file_name", "line_no", F.col("rejected").alias("line"), "load_id"))


def _write(rows: DataFrame, table: str, load_id: str) -> None:
    """Append rows under ``load_id``; each day's rows go to one file or a few large ones."""
    rows = rows.withColumn("load_id", F.lit(load_id))
    names = rows.sparkSession.table(table).columns
    rows.select(*names).repartitionByRange(T.PART, "line_no").write.insertInto(table)


def enter_files(spark: SparkSession, wh: T.Warehouse, files: DataFrame, load_id: str) -> None:
    """Record ``files`` (file_name) as loaded by ``load_id``, which makes its rows count."""
    rows = files.select("file_name").distinct()
    rows.withColumn("load_id", F.lit(load_id)).coalesce(1).write.insertInto(f"{wh.core}.{LEDGER}")


def start_with(spark: SparkSession, wh: T.Warehouse, transactions: DataFrame,
               currencies: DataFrame, files: DataFrame) -> None:
    """Begin a store with rows that core already holds and the files they came from."""
    create_store(spark, wh)
    for table, rows in ((T.TRANSACTIONS, transactions), (T.CURRENCIES, currencies)):
        _write(rows.select("*", F.lit(None).cast("string").alias("file_name"),
                           F.lit(None).cast("bigint").alias("line_no"),
                           F.lit(None).cast("string").alias("rejected"),
                           C.day_of(daily.DAY_COLUMN[table]).alias(T.PART)),
               store(wh, table), "initial")
    # the load counts even if no file is known to have been loaded
    none = spark.createDataFrame([(None,)], "file_name string")
    enter_files(spark, wh, files.select("file_name").unionByName(none), "initial")


def new_lines(spark: SparkSession, wh: T.Warehouse, lines: DataFrame) -> DataFrame:
    """Lines of routed files that no finished load has taken."""
    known = spark.table(f"{wh.core}.{LEDGER}").select("file_name")
    return lines.where(landing.route().isNotNull()).join(known, "file_name", "left_anti")


def load_new_files(spark: SparkSession, wh: T.Warehouse, lines: DataFrame) -> str | None:
    """Parse the new files among ``lines`` and add their rows, each on its own day however
    late. Returns the load's id, or None if there was no new file.

    Files are known by name: a file with other content needs a name of its own.
    """
    create_store(spark, wh)
    remove_unfinished(spark, wh)
    fresh = new_lines(spark, wh, lines)
    if fresh.isEmpty():
        return None
    load_id = f"load_{unique_suffix()}"
    for table in daily.TABLES:
        good = F.col("good")
        _write(daily.parsed_lines(fresh, table).select(
            *(F.when(good, F.col(c)).alias(c) for c in daily.COLUMNS[table]), "file_name",
            "line_no", F.when(~good, F.col("line")).alias("rejected"),
            F.when(good, C.day_of(daily.DAY_COLUMN[table])).alias(T.PART)),
            store(wh, table), load_id)
    enter_files(spark, wh, fresh, load_id)
    return load_id


def remove_unfinished(spark: SparkSession, wh: T.Warehouse) -> None:
    """Drop the rows of loads that stopped half-way."""
    for table in daily.TABLES:
        for specs in unfinished_loads(spark, wh, table).values():
            for spec in specs:
                spark.sql(f"ALTER TABLE {store(wh, table)} DROP IF EXISTS PARTITION ({spec})")


def recover_lines(spark: SparkSession, wh: T.Warehouse, lines: DataFrame) -> str:
    """Add the payments and rates of ``lines`` that their load lost but that can be read, each
    on its own day, as a load of their own. Returns its id.

    Lines that the store already holds as rows are passed over, so a rerun adds none twice.
    """
    remove_unfinished(spark, wh)
    load_id = f"recovery_{unique_suffix()}"
    repaired = {T.TRANSACTIONS: landing.repaired_transactions(lines),
                T.CURRENCIES: landing.repaired_currencies(lines)}
    for table, rows in repaired.items():
        held = _finished(spark, wh, table).where("rejected IS NULL").select("file_name", "line_no")
        _write(rows.join(held, ["file_name", "line_no"], "left_anti")
               .withColumns({"rejected": F.lit(None).cast("string"),
                             T.PART: C.day_of(daily.DAY_COLUMN[table])}),
               store(wh, table), load_id)
    enter_files(spark, wh, spark.createDataFrame([(None,)], "file_name string"), load_id)
    return load_id


def refresh_mart(spark: SparkSession, wh: T.Warehouse) -> str:
    """Publish the mart over everything in the store."""
    return T.publish_mart(spark, wh, mart.global_metrics(delivered(spark, wh, T.TRANSACTIONS),
                                                         delivered(spark, wh, T.CURRENCIES)))


def load_report(spark: SparkSession, wh: T.Warehouse, load_id: str | None) -> DataFrame:
    """Per table and day that a load added rows to: its files and rows, and all rows now."""
    mine: Column = F.col("load_id") == F.lit(load_id or "")
    parts = []
    for table in (T.TRANSACTIONS, T.CURRENCIES):
        rows = delivered(spark, wh, table)
        days = rows.where(mine).select(T.PART).distinct()
        parts.append(rows.join(days, T.PART, "left_semi").groupBy(T.PART).agg(
            F.count_distinct(F.when(mine, F.col("file_name"))).alias("new_files"),
            F.count(F.when(mine, 1)).alias("new_rows"), F.count(F.lit(1)).alias("day_rows"))
            .select(F.lit(table).alias("table_name"), T.PART, "new_files", "new_rows", "day_rows"))
    return parts[0].unionByName(parts[1])


def stage_day(spark: SparkSession, wh: T.Warehouse, lines: DataFrame, table: str,
              day: dt.date) -> None:
    """Load what is new among ``lines``, then replace staging's ``day`` from the store, of
    which only that day is read."""
    load_new_files(spark, wh, lines)
    rows = delivered(spark, wh, table).where(F.col(T.PART) == F.lit(day))
    T.replace_partition(spark, rows, wh.table("staging", table), day, T.SORT_KEYS[table])


def import_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the files that no import has loaded yet to a core of the stored payments and rates;
    per table and day that received rows, the new files and rows and all rows of the day."""
    wh = daily.new_warehouse(spark)
    loaded = sources.file_deliveries(spark, data_dir).where("loaded_at IS NOT NULL")
    start_with(spark, wh, sources.payments(spark, data_dir), sources.fx_rates(spark, data_dir),
               loaded)
    return load_report(spark, wh, load_new_files(spark, wh, sources.landing_files(spark, data_dir)))


def recover_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landing files, add the payments and rates that this load lost but that can be
    read, and refresh the mart once; returns the recovered payments."""
    wh, lines = daily.new_warehouse(spark), sources.landing_files(spark, data_dir)
    load_new_files(spark, wh, lines)
    load_id = recover_lines(spark, wh, lines)
    refresh_mart(spark, wh)
    return (spark.table(store(wh, T.TRANSACTIONS)).where(F.col("load_id") == load_id)
            .select("file_name", "line_no", *landing.TRANSACTION_COLUMNS))
