"""Daily load jobs: stage a day from landing lines, promote it to core, refresh the mart.

The flow of one logical day D, for rates and for transactions independently:

1. **stage**: clone the staging table to an empty scratch table of this run, parse every
   routed landing line, fill scratch with the good rows of D (so read and parse
   failures happen before staging is touched), record the rejected lines with
   their file and line number, replace staging's partition D from scratch (an
   empty result empties it) and drop scratch;
2. **promote**: copy staging's partition D over core's partition D, reading
   only that partition and leaving staging as it is;
3. **refresh**: rebuild the mart over all of core and publish it at once.

Every step replaces whole day partitions, so rerunning a day gives the same
tables. A range of days is handled with one parse and one write per layer.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from paymart.functions import columns as C
from paymart.operators import mart
from paymart.operators.operations import clean_operations
from paymart.plans import tables as T
from paymart.session import unique_location, unique_suffix
from paymart.sources import landing
from paymart.sources import tables as sources

log = logging.getLogger(__name__)

DAY_COLUMN = {T.TRANSACTIONS: "transaction_dt", T.CURRENCIES: "date_update"}
COLUMNS = {T.TRANSACTIONS: landing.TRANSACTION_COLUMNS, T.CURRENCIES: landing.CURRENCY_COLUMNS}
TABLES = (T.CURRENCIES, T.TRANSACTIONS)


def parsed_lines(lines: DataFrame, table: str) -> DataFrame:
    """Considered landing lines of ``table`` with typed columns and a ``good`` flag."""
    if table == T.TRANSACTIONS:
        return landing.parse_transaction_lines(lines)
    return landing.parse_currency_lines(lines)


def good_rows(lines: DataFrame, table: str, parsed: DataFrame | None = None) -> DataFrame:
    """Typed good rows of ``table`` with their day as ``part_date``."""
    parsed = parsed if parsed is not None else parsed_lines(lines, table)
    return (parsed.where(F.col("good"))
            .select(*COLUMNS[table], C.day_of(DAY_COLUMN[table]).alias(T.PART)))


def day_and_rejects(lines: DataFrame, table: str, first: dt.date, last: dt.date) -> DataFrame:
    """The parsed lines a load of days ``first``..``last`` needs: good lines of those
    days and every rejected line, persisted so the landing history is parsed once
    for both the load and the quarantine (recomputed from its lineage if lost)."""
    parsed = parsed_lines(lines, table)
    day = C.day_of(DAY_COLUMN[table])
    return (parsed.where(~F.col("good") | day.between(F.lit(first), F.lit(last)))
            .persist(StorageLevel.MEMORY_AND_DISK))


def record_rejects(spark: SparkSession, wh: T.Warehouse, lines: DataFrame, table: str,
                   parsed: DataFrame | None = None) -> None:
    """Replace the quarantine of ``table`` with the lines its load rejects."""
    parsed = parsed if parsed is not None else parsed_lines(lines, table)
    bad = parsed.where(~F.col("good")).select("file_name", "line_no", "line")
    view = f"_paymart_rejects_{wh.name}_{table}"
    bad.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {wh.staging}.{T.REJECTS} "
                  f"PARTITION (target_table = '{table}') "
                  f"SELECT file_name, line_no, line FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def fill_scratch(spark: SparkSession, wh: T.Warehouse, lines: DataFrame, table: str,
                 day: dt.date) -> str:
    """Parse the landing lines and store the good rows of ``day`` in a new scratch table, a
    clone of staging's, for a look before they go live. Returns its name."""
    scratch = T.clone_table(spark, wh.table("staging", table),
                            f"{wh.table('staging', table)}_{T.day_key(day)}_{unique_suffix()}")
    parsed = day_and_rejects(lines, table, day, day)
    try:
        T.insert_select(spark, good_rows(lines, table, parsed), scratch)
        record_rejects(spark, wh, lines, table, parsed)
    except Exception:
        T.drop_table(spark, scratch)
        raise
    finally:
        parsed.unpersist()
    return scratch


def put_live(spark: SparkSession, wh: T.Warehouse, scratch: str, table: str,
             day: dt.date) -> None:
    """Replace staging's ``day`` with the scratch table's, which is then dropped."""
    T.replace_partition(spark, T.read_partition(spark, scratch, day).drop(T.PART),
                        wh.table("staging", table), day, T.SORT_KEYS[table])
    T.drop_table(spark, scratch)


def stage_day(spark: SparkSession, wh: T.Warehouse, lines: DataFrame, table: str,
              day: dt.date) -> None:
    """Replace staging's day ``day`` of ``table`` with the good rows of that day in ``lines``.

    Every line given is parsed, since a row may arrive in any later file. A daily run that
    should only parse what is new uses :func:`paymart.plans.deliveries.stage_day`.
    """
    put_live(spark, wh, fill_scratch(spark, wh, lines, table, day), table, day)


def stage_days(spark: SparkSession, wh: T.Warehouse, lines: DataFrame, table: str,
               days: list[dt.date]) -> None:
    """Stage every day of ``days`` from one parse of the landing lines.

    The good rows of the whole range go to staging in one dynamic partition
    overwrite: Spark writes them aside and swaps the days in only when the job
    commits, so a failed load leaves staging as it was. Days of the range
    without rows are emptied. Rejected lines are recorded once.
    """
    days = sorted(set(days))
    parsed = day_and_rejects(lines, table, days[0], days[-1])
    try:
        T.replace_partitions(spark, good_rows(lines, table, parsed), wh.table("staging", table),
                             days, T.SORT_KEYS[table])
        record_rejects(spark, wh, lines, table, parsed)
    finally:
        parsed.unpersist()


def promote_day(spark: SparkSession, wh: T.Warehouse, table: str, day: dt.date) -> None:
    """Copy staging's day over core's day; staging is left intact."""
    T.promote_partition(spark, wh.table("staging", table), wh.table("core", table), day,
                        T.SORT_KEYS[table])


def promote_days(spark: SparkSession, wh: T.Warehouse, table: str,
                 days: list[dt.date]) -> None:
    """Copy each of ``days`` from staging over core, empty days included."""
    T.promote_partitions(spark, wh.table("staging", table), wh.table("core", table), days,
                         T.SORT_KEYS[table])


def run_day(spark: SparkSession, wh: T.Warehouse, lines: DataFrame, day: dt.date) -> None:
    """Stage and promote ``day`` for rates and transactions, each independently.

    A failure of one table does not stop the other; it is raised once both ran.
    """
    failures = {}
    for table in TABLES:
        try:
            stage_day(spark, wh, lines, table, day)
            promote_day(spark, wh, table, day)
        except Exception as exc:
            log.exception("import of %s for %s failed", table, day)
            failures[table] = exc
    if failures:
        raise RuntimeError(f"import of {sorted(failures)} for {day} failed") \
            from next(iter(failures.values()))


def run_days(spark: SparkSession, wh: T.Warehouse, lines: DataFrame, first: dt.date,
             last: dt.date) -> list[dt.date]:
    """Stage and promote every day from ``first`` to ``last`` for both tables."""
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    for table in TABLES:
        stage_days(spark, wh, lines, table, days)
        promote_days(spark, wh, table, days)
    return days


def day_counts(spark: SparkSession, wh: T.Warehouse, layers: list[str],
               days: list[dt.date]) -> DataFrame:
    """Rows per (layer, table, day) for the given days, 0 where a day is empty."""
    parts = []
    for layer in layers:
        for table in (T.TRANSACTIONS, T.CURRENCIES):
            parts.append(T.partition_counts(spark, wh.table(layer, table), days)
                         .select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"),
                                 T.PART, "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rewrite_table(spark: SparkSession, rows: DataFrame, table: str, kind: str) -> None:
    """Rewrite ``table`` from ``rows`` by day, sorted within each day.

    Rows are range-partitioned on (day, sort keys) so a large day is written by
    many tasks and its files cover consecutive key ranges; every day present is
    replaced, and days no longer present are dropped.
    """
    src = rows.select(*COLUMNS[kind], C.day_of(DAY_COLUMN[kind]).alias(T.PART))
    keys = [T.PART, *T.SORT_KEYS[kind]]
    before = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    src.repartitionByRange(*keys).sortWithinPartitions(*keys).write.insertInto(
        table, overwrite=True)
    if not before:
        return
    after = {r[0] for r in src.select(T.PART).distinct().collect()}
    for spec in before:
        value = spec.split("=", 1)[1]
        if value == "__HIVE_DEFAULT_PARTITION__":
            if None not in after:
                spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({T.PART} = NULL)")
        elif dt.date.fromisoformat(value) not in after:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({T.PART} = DATE'{value}')")


def load_core(spark: SparkSession, wh: T.Warehouse, transactions: DataFrame,
              currencies: DataFrame) -> None:
    """Store given transactions and rates as the core layer, laid out by day."""
    rewrite_table(spark, transactions, wh.table("core", T.TRANSACTIONS), T.TRANSACTIONS)
    rewrite_table(spark, currencies, wh.table("core", T.CURRENCIES), T.CURRENCIES)


def refresh_mart(spark: SparkSession, wh: T.Warehouse) -> str:
    """Rebuild the mart over all of core and publish it at once."""
    fresh = mart.global_metrics(spark.table(wh.table("core", T.TRANSACTIONS)),
                                spark.table(wh.table("core", T.CURRENCIES)))
    return T.publish_mart(spark, wh, fresh)


def mart_for_day(payments: DataFrame, fx_rates: DataFrame, day: dt.date) -> DataFrame:
    """Mart rows of one day from that day's payments and the rates up to it."""
    return mart.global_metrics(payments.where(C.on_day("transaction_dt", day)),
                               fx_rates.where(C.up_to_day("date_update", day)))


def new_warehouse(spark: SparkSession) -> T.Warehouse:
    """A fresh warehouse under the session's shared checkpoint folder."""
    return T.Warehouse(spark, unique_location(spark, "warehouse")).create()


# --- jobs over a folder of stored tables ----------------------------------------------

def stage_transactions_day(spark: SparkSession, data_dir: str, day: dt.date) -> DataFrame:
    """Stage day ``day`` of transactions from all landing files; returns that partition."""
    wh = new_warehouse(spark)
    stage_day(spark, wh, sources.landing_files(spark, data_dir), T.TRANSACTIONS, day)
    return T.read_partition(spark, wh.table("staging", T.TRANSACTIONS), day)


def stage_currencies_day(spark: SparkSession, data_dir: str, day: dt.date) -> DataFrame:
    """Stage day ``day`` of rates from all landing files; returns that partition."""
    wh = new_warehouse(spark)
    stage_day(spark, wh, sources.landing_files(spark, data_dir), T.CURRENCIES, day)
    return T.read_partition(spark, wh.table("staging", T.CURRENCIES), day)


def promote_transactions_day(spark: SparkSession, data_dir: str, day: dt.date) -> DataFrame:
    """Promote day ``day`` of stored payments from staging to core; returns core's day."""
    wh = new_warehouse(spark)
    stored = sources.payments(spark, data_dir).where(C.on_day(DAY_COLUMN[T.TRANSACTIONS], day))
    T.replace_partition(spark, stored, wh.table("staging", T.TRANSACTIONS), day, T.SORT_KEYS[T.TRANSACTIONS])
    promote_day(spark, wh, T.TRANSACTIONS, day)
    return T.read_partition(spark, wh.table("core", T.TRANSACTIONS), day)


def promote_currencies_day(spark: SparkSession, data_dir: str, day: dt.date) -> DataFrame:
    """Promote day ``day`` of stored rates from staging to core; returns core's day."""
    wh = new_warehouse(spark)
    stored = sources.fx_rates(spark, data_dir).where(C.on_day(DAY_COLUMN[T.CURRENCIES], day))
    T.replace_partition(spark, stored, wh.table("staging", T.CURRENCIES), day, T.SORT_KEYS[T.CURRENCIES])
    promote_day(spark, wh, T.CURRENCIES, day)
    return T.read_partition(spark, wh.table("core", T.CURRENCIES), day)


def import_day(spark: SparkSession, data_dir: str, day: dt.date) -> DataFrame:
    """Stage and promote day ``day`` of rates and transactions; row counts per layer."""
    wh = new_warehouse(spark)
    run_day(spark, wh, sources.landing_files(spark, data_dir), day)
    return day_counts(spark, wh, ["staging", "core"], [day])


def backfill_day_range(spark: SparkSession, data_dir: str, first: dt.date,
                       last: dt.date) -> DataFrame:
    """Import every day from ``first`` to ``last``; core row counts per table and day."""
    wh = new_warehouse(spark)
    days = run_days(spark, wh, sources.landing_files(spark, data_dir), first, last)
    return day_counts(spark, wh, ["core"], days).drop("layer")


def daily_import_and_mart(spark: SparkSession, data_dir: str, day: dt.date) -> DataFrame:
    """Import day ``day`` into core, then rebuild and publish the mart over that day and the
    stored payments and rates of all others; returns the mart."""
    wh = new_warehouse(spark)
    run_day(spark, wh, sources.landing_files(spark, data_dir), day)
    stored = {T.TRANSACTIONS: sources.payments(spark, data_dir),
              T.CURRENCIES: sources.fx_rates(spark, data_dir)}
    core = [with_day_replaced(rows, T.read_partition(spark, wh.table("core", table), day),
                              DAY_COLUMN[table], day) for table, rows in stored.items()]
    T.publish_mart(spark, wh, mart.global_metrics(*core))
    return T.read_mart(spark, wh)


def with_day_replaced(stored: DataFrame, rows: DataFrame, ts: str, day: dt.date) -> DataFrame:
    """``stored`` with ``rows`` in place of its own rows of ``day``; only reads are combined,
    so no other day is written again."""
    others = stored.where(F.col(ts).isNull() | ~C.on_day(ts, day))
    return others.unionByName(rows.select(*stored.columns))


def global_metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart over the stored payments and rates and publish it; returns it."""
    wh = new_warehouse(spark)
    T.publish_mart(spark, wh, mart.global_metrics(sources.payments(spark, data_dir),
                                                  sources.fx_rates(spark, data_dir)))
    return T.read_mart(spark, wh)


def global_metrics_day_upsert(spark: SparkSession, data_dir: str, day: dt.date) -> DataFrame:
    """Recompute day ``day`` and merge it into the stored mart; returns the stored mart."""
    wh = new_warehouse(spark)
    T.publish_mart(spark, wh, sources.mart_snapshot(spark, data_dir), check_key=False)
    fresh = mart_for_day(sources.payments(spark, data_dir), sources.fx_rates(spark, data_dir),
                         day)
    T.replace_mart_day(spark, wh, fresh, day)
    return T.read_mart(spark, wh)


def relayout_core_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored payments into day partitions sorted within each day."""
    wh = new_warehouse(spark)
    table = wh.table("core", T.TRANSACTIONS)
    rewrite_table(spark, sources.payments(spark, data_dir), table, T.TRANSACTIONS)
    return spark.table(table)



def build_operations_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one clean row per payment operation, in place of the earlier table."""
    return T.publish_table(spark, new_warehouse(spark), "operations",
                           clean_operations(sources.payments(spark, data_dir)))
