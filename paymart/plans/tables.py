"""Catalog tables of the two layers and the statements that move days between them.

A :class:`Warehouse` is a pair of catalog databases, ``staging`` and ``core``,
whose data lives under an explicit location (a shared folder, e.g. an object
store prefix). Transactions and rates are stored per day in a ``part_date``
partition, so loading, replacing or promoting a day touches that one folder and
reads of a day are pruned to it.

Every partitioned table declares ``partitionOverwriteMode=dynamic`` in its
options. An ``INSERT OVERWRITE ... PARTITION (part_date = D)`` names its day
and replaces exactly that partition, also with no rows; a write of several days
replaces only the days it carries. Neither can wipe other days.

The mart is published behind a view: each refresh writes a complete new version
table, checks its key, then repoints the view in one catalog operation, so
readers see either the old or the new mart, never a partial one. Earlier
versions stay in place (readers of an old version are never cut off); retiring
them is a separate, deliberate step for the operator (see :func:`mart_versions`).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from paymart import schemas
from paymart.session import unique_suffix

TRANSACTIONS = "transactions"
CURRENCIES = "currencies"
GLOBAL_METRICS = "global_metrics"
REJECTS = "landing_rejects"

# Stored order of rows within a day: facts by (status, type, time), rates by (date, pair).
SORT_KEYS = {
    TRANSACTIONS: ["status", "transaction_type", "transaction_dt"],
    CURRENCIES: ["date_update", "currency_code", "currency_code_with"],
}
SCHEMAS = {TRANSACTIONS: schemas.TRANSACTIONS, CURRENCIES: schemas.CURRENCIES}
PART = schemas.PART_COLUMN


def day_literal(day: dt.date) -> str:
    """A SQL date literal for a partition spec."""
    return f"DATE'{day.isoformat()}'"


def day_key(day: dt.date) -> str:
    """The compact yyyyMMdd key used in scratch table names."""
    return day.strftime("%Y%m%d")


class Warehouse:
    """The staging and core databases of one deployment.

    ``root`` is the folder that holds all table data; ``name`` distinguishes
    deployments sharing a session (database names are ``staging_<name>`` and
    ``core_<name>``).
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name or unique_suffix()
        self.staging = f"staging_{self.name}"
        self.core = f"core_{self.name}"

    def table(self, layer: str, table: str) -> str:
        db = {"staging": self.staging, "core": self.core}[layer]
        return f"{db}.{table}"

    def create(self, buckets: int | None = None) -> "Warehouse":
        """Create both databases and their tables if they do not exist yet."""
        create_tables(self.spark, self, buckets=buckets)
        return self


def create_tables(spark: SparkSession, wh: Warehouse, buckets: int | None = None) -> None:
    """Create the databases and the day-partitioned tables of both layers.

    With ``buckets``, transactions are also hashed on (operation_id,
    transaction_dt) into that many buckets and sorted within each bucket.
    """
    for db, folder in ((wh.staging, "staging"), (wh.core, "core")):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{wh.root}/{folder}'")
    for db in (wh.staging, wh.core):
        for table, schema in SCHEMAS.items():
            layout = ""
            if buckets and table == TRANSACTIONS:
                layout = (f" CLUSTERED BY (operation_id, transaction_dt)"
                          f" SORTED BY ({', '.join(SORT_KEYS[table])}) INTO {buckets} BUCKETS")
            spark.sql(f"""CREATE TABLE IF NOT EXISTS {db}.{table}
                          ({schemas.ddl(schema)}, {PART} DATE)
                          USING parquet
                          OPTIONS ('partitionOverwriteMode' = 'dynamic')
                          PARTITIONED BY ({PART}){layout}""")
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {wh.staging}.{REJECTS}
                  (file_name STRING, line_no BIGINT, line STRING, target_table STRING)
                  USING parquet
                  OPTIONS ('partitionOverwriteMode' = 'dynamic')
                  PARTITIONED BY (target_table)""")


def clone_table(spark: SparkSession, source: str, target: str) -> str:
    """Create ``target`` as an empty table with ``source``'s schema, partitioning,
    buckets and options. Fails if ``target`` exists; replacing one is an explicit
    :func:`drop_table` first."""
    spark.sql(f"CREATE TABLE {target} LIKE {source}")
    return target


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def truncate_table(spark: SparkSession, table: str) -> None:
    """Remove all rows and keep the definition."""
    spark.sql(f"TRUNCATE TABLE {table}")


def _temp_view(df: DataFrame) -> str:
    name = f"_paymart_src_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(name)
    return name


def replace_partition(spark: SparkSession, rows: DataFrame, table: str, day: dt.date,
                      sort_keys: Iterable[str] = ()) -> None:
    """Replace day ``day`` of ``table`` with ``rows``, even when ``rows`` is empty.

    ``rows`` carries the table's columns except ``part_date``. Rows are sorted
    within each task by ``sort_keys`` so the day's files keep the declared order.
    """
    columns = [c for c in spark.table(table).columns if c != PART]
    src = rows.select(*columns)
    sort_keys = list(sort_keys)
    if sort_keys:
        src = src.sortWithinPartitions(*sort_keys)
    view = _temp_view(src)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({PART} = {day_literal(day)}) "
                  f"SELECT {', '.join(f'`{c}`' for c in columns)} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def replace_partitions(spark: SparkSession, rows: DataFrame, table: str,
                       days: Iterable[dt.date], sort_keys: Iterable[str] = ()) -> None:
    """Replace every day in ``days`` of ``table`` with the ``rows`` of that day.

    ``rows`` carries all table columns including ``part_date``. Days present in
    ``rows`` are overwritten in one write (dynamic partition overwrite); days of
    ``days`` without rows are dropped after it, so a failed write loses no day. Rows outside
    ``days`` are ignored and other days are never touched.
    """
    days = sorted(set(days))
    if not days:
        return
    columns = spark.table(table).columns
    src = rows.where(F.col(PART).isin(days)).select(*columns)
    written = {r[0] for r in src.select(PART).distinct().collect()}
    sort_keys = list(sort_keys)
    if sort_keys:
        src = src.repartitionByRange(PART, *sort_keys).sortWithinPartitions(PART, *sort_keys)
    src.write.insertInto(table, overwrite=True)
    for day in days:
        if day not in written:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({PART} = {day_literal(day)})")


def read_partition(spark: SparkSession, table: str, day: dt.date) -> DataFrame:
    """Rows of one day; the filter on the partition column prunes to its folder."""
    return spark.table(table).where(F.col(PART) == F.lit(day))


def promote_partition(spark: SparkSession, source: str, target: str, day: dt.date,
                      sort_keys: Iterable[str] = ()) -> None:
    """Copy day ``day`` of ``source`` over the same day of ``target``; source unchanged."""
    replace_partition(spark, read_partition(spark, source, day).drop(PART), target, day,
                      sort_keys)


def promote_partitions(spark: SparkSession, source: str, target: str,
                       days: Iterable[dt.date], sort_keys: Iterable[str] = ()) -> None:
    """Copy each day of ``days`` from ``source`` over ``target`` (empty days too)."""
    days = sorted(set(days))
    if not days:
        return
    rows = spark.table(source).where(F.col(PART).between(days[0], days[-1]))
    replace_partitions(spark, rows, target, days, sort_keys)


def insert_select(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Append rows by position in the table's column order, cast to its types."""
    target = spark.table(table)
    rows.select(*[F.col(f.name).cast(f.dataType) for f in target.schema.fields]) \
        .write.insertInto(table)


def partition_counts(spark: SparkSession, table: str, days: Iterable[dt.date]) -> DataFrame:
    """Rows per day of ``table`` for each of ``days``, 0 for days without rows."""
    days = sorted(set(days))
    calendar = spark.createDataFrame([(d,) for d in days], f"{PART} date")
    counts = (spark.table(table).where(F.col(PART).isin(days))
              .groupBy(PART).agg(F.count(F.lit(1)).alias("row_count")))
    return (calendar.join(counts, PART, "left")
            .select(PART, F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


def publish_table(spark: SparkSession, wh: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Store ``rows`` as core's ``name``, in place of all earlier ones, and return them as
    stored. The new table is complete before the view ``name`` turns to it; the one before it
    is then dropped."""
    view, version = f"{wh.core}.{name}", f"{wh.core}.{name}_v{unique_suffix()}"
    rows.write.saveAsTable(version)
    old = [f"{wh.core}.{t.name}" for t in spark.catalog.listTables(wh.core)
           if t.name.startswith(f"{name}_v") and f"{wh.core}.{t.name}" != version]
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {version}")
    for table in old:
        drop_table(spark, table)
    return spark.table(view)


# --- the mart -------------------------------------------------------------------------

MART_COLUMNS = [f.name for f in schemas.GLOBAL_METRICS.fields]


def mart_view(wh: Warehouse) -> str:
    return f"{wh.core}.{GLOBAL_METRICS}"


def current_mart_version(spark: SparkSession, wh: Warehouse) -> str | None:
    """The version table the mart view points at, or None before the first publish."""
    if not spark.catalog.tableExists(mart_view(wh)):
        return None
    rows = spark.sql(f"SHOW TBLPROPERTIES {mart_view(wh)} ('version')").collect()
    return rows[0]["value"] if rows else None


def publish_mart(spark: SparkSession, wh: Warehouse, mart: DataFrame,
                 check_key: bool = True) -> str:
    """Store ``mart`` as a new version and switch the mart view to it at once.

    The version table is partitioned by date_update. With ``check_key`` the new
    version must have a unique, non-NULL (date_update, currency_from) key, or the
    publish fails and the old mart stays in place. Returns the version table.
    """
    from paymart.operators.quality import mart_key_check

    version = f"{wh.core}.{GLOBAL_METRICS}_v{uuid.uuid4().hex[:12]}"
    body = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                     for f in schemas.GLOBAL_METRICS.fields if f.name != "date_update")
    spark.sql(f"""CREATE TABLE {version} ({body}, date_update DATE)
                  USING parquet
                  OPTIONS ('partitionOverwriteMode' = 'dynamic')
                  PARTITIONED BY (date_update)""")
    try:
        # at most one row per day and currency: clustering by day gives one file per day
        insert_select(spark, schemas.conform(mart, schemas.GLOBAL_METRICS)
                      .repartition("date_update"), version)
        if check_key and not mart_key_check(spark.table(version)).isEmpty():
            raise ValueError("mart key (date_update, currency_from) is not unique and non-NULL")
    except Exception:
        drop_table(spark, version)
        raise
    spark.sql(f"""CREATE OR REPLACE VIEW {mart_view(wh)}
                  TBLPROPERTIES ('version' = '{version}')
                  AS SELECT {', '.join(MART_COLUMNS)} FROM {version}""")
    return version


def mart_versions(spark: SparkSession, wh: Warehouse) -> list[str]:
    """Every stored mart version table; the view reads one of them."""
    prefix = f"{GLOBAL_METRICS}_v"
    return sorted(f"{wh.core}.{t.name}" for t in spark.catalog.listTables(wh.core)
                  if t.name.startswith(prefix))


def drop_old_mart_versions(spark: SparkSession, wh: Warehouse) -> None:
    """Drop every mart version but the published one. Queries still reading an old version
    fail, so call this when none run."""
    current = current_mart_version(spark, wh)
    for version in mart_versions(spark, wh):
        if version != current:
            drop_table(spark, version)


def read_mart(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The published mart in its declared column order."""
    return spark.table(mart_view(wh))


def replace_mart_day(spark: SparkSession, wh: Warehouse, rows: DataFrame, day: dt.date) -> None:
    """Publish a mart in which ``rows`` take the place of day ``day``. The mart is small, so a
    whole new version is written and readers switch from the old one at once."""
    if current_mart_version(spark, wh) is None:
        raise ValueError("no mart has been published yet")
    others = read_mart(spark, wh).where(~F.col("date_update").eqNullSafe(F.lit(day)))
    publish_mart(spark, wh, others.unionByName(schemas.conform(rows, schemas.GLOBAL_METRICS)),
                 check_key=False)
