"""Erase account numbers: put a substitute in their place wherever payments are stored.

Payments stay countable, since one account gets one substitute everywhere, but nothing links the
two: the substitutes are drawn at random and stored nowhere but in the payments themselves. Each
table is rewritten only in the partitions that held a listed number, which Spark swaps in when
the write commits. After a failure, call :func:`erase` again with the same substitutes.
"""

from __future__ import annotations

import operator
import random
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paymart.plans import daily
from paymart.plans import tables as T
from paymart.sources import landing
from paymart.sources import tables as sources

FILES = "landing_lines"
ACCOUNTS = ["account_number_from", "account_number_to"]
# Columns that hold the text of a delivered line.
TEXTS = ["line", "rejected"]
# An account number as a field of a line: outer spaces and leading zeros don't matter.
NUMBER_FIELD = r"^ *0*([0-9]+) *\r?\z"


def store_files(spark: SparkSession, wh: T.Warehouse, lines: DataFrame) -> str:
    """Keep delivered lines in the warehouse, one partition for each file."""
    table = f"{wh.staging}.{FILES}"
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {table} (line_no BIGINT, line STRING, file_name STRING)
                  USING parquet OPTIONS ('partitionOverwriteMode' = 'dynamic')
                  PARTITIONED BY (file_name)""")
    (lines.select("line_no", "line", "file_name").repartitionByRange("file_name", "line_no")
     .sortWithinPartitions("file_name", "line_no").write.insertInto(table, overwrite=True))
    return table


def payment_tables(spark: SparkSession, wh: T.Warehouse) -> list[str]:
    """Partitioned tables of the warehouse with account numbers or delivered lines. Tables that
    are built from core as a whole have no partitions; build them again afterwards."""
    names = [f"{db}.{t.name}" for db in (wh.core, wh.staging)
             for t in spark.catalog.listTables(db) if t.tableType != "VIEW"]
    return [n for n in names if _partition_columns(spark, n)
            and set(spark.table(n).columns) & {*ACCOUNTS, *TEXTS}]


def _partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def numbers_in(rows: DataFrame) -> DataFrame:
    """Every account number in ``rows`` as text (``number``), those of delivered lines too."""
    found = [F.array(*[F.col(c).cast("string") for c in ACCOUNTS if c in rows.columns])]
    found += [F.transform(F.slice(F.split(c, ",", -1), 2, 2),
                          lambda f: F.regexp_extract(f, NUMBER_FIELD, 1))
              for c in TEXTS if c in rows.columns]
    return rows.select(F.explode(F.concat(*[F.coalesce(f, F.array().cast("array<string>"))
                                            for f in found])).alias("number"))


def may_hold(rows: DataFrame, numbers: Iterable[int]) -> Column:
    """True for all rows with one of ``numbers``; the scan skips stored blocks without them.
    Every delivered line may hold one, since its numbers show only when it is split."""
    if {*TEXTS} & {*rows.columns}:
        return F.lit(True)
    return reduce(operator.or_, [F.col(c).isin([*numbers]) for c in ACCOUNTS if c in rows.columns])


def draw_substitutes(spark: SparkSession, wh: T.Warehouse, accounts: Iterable[int]
                     ) -> dict[int, int]:
    """A random number for each account, above zero and found nowhere in the warehouse."""
    accounts = sorted(set(accounts))
    if any(a <= 0 for a in accounts):
        raise ValueError("only account numbers above zero belong to customers")
    while True:
        drawn = random.SystemRandom().sample(range(10 ** 17, 10 ** 18), len(accounts))
        texts = [str(d) for d in drawn]
        stored = [spark.table(t) for t in payment_tables(spark, wh)]
        if all(numbers_in(rows.where(may_hold(rows, drawn))).where(F.col("number").isin(texts))
               .isEmpty() for rows in stored):
            return dict(zip(accounts, drawn))


def _new_line(line: str, substitutes: Column) -> Column:
    """A line with substitutes in its second and third field; lines of rate files stay."""
    def new_field(field: Column, i: Column) -> Column:
        to = substitutes[F.regexp_extract(field, NUMBER_FIELD, 1)]
        return F.when(i.isin(1, 2) & to.isNotNull(),
                      F.regexp_replace(field, F.lit("[0-9]+"), to)).otherwise(field)

    new = F.array_join(F.transform(F.split(line, ",", -1), new_field), ",")
    return F.when(landing.routed_to(landing.CURRENCIES), F.col(line)).otherwise(new)


def erase_in(spark: SparkSession, table: str, substitutes: dict[int, int]) -> DataFrame:
    """Replace the accounts of ``substitutes`` in one table; rows changed per partition."""
    pairs = F.create_map(*[F.lit(str(n)) for pair in substitutes.items() for n in pair])
    rows, parts = spark.table(table), _partition_columns(spark, table)
    new = {c: F.coalesce(pairs[F.col(c).cast("string")].cast("bigint"), F.col(c))
           for c in ACCOUNTS if c in rows.columns}
    new |= {c: _new_line(c, pairs) for c in TEXTS if c in rows.columns}
    same = F.lit(True)
    for column, value in new.items():
        same &= F.col(column).eqNullSafe(value)
    listed = may_hold(rows, substitutes) & ~same
    changed = rows.where(listed).groupBy(*parts).agg(F.count(F.lit(1)).alias("changed_rows"))
    changed = changed.checkpoint()
    held = changed.select(*parts).collect()
    if held:
        touched = rows
        for part in parts:
            values = {r[part] for r in held}
            one = F.col(part).isin([v for v in values if v is not None])
            touched = touched.where(one | F.col(part).isNull() if None in values else one)
        order = [c for c in (*T.SORT_KEYS[T.TRANSACTIONS], "file_name", "line_no")
                 if c in rows.columns and c not in parts]
        (touched.withColumns(new).select(*rows.columns).repartitionByRange(*parts, *order)
         .sortWithinPartitions(*parts, *order).write.insertInto(table, overwrite=True))
        if not spark.table(table).where(listed).isEmpty():
            raise RuntimeError(f"{table} still holds a listed account number")
    return changed


def erase(spark: SparkSession, wh: T.Warehouse, substitutes: dict[int, int]
          ) -> dict[str, DataFrame]:
    """Replace the accounts of ``substitutes`` in every table of payments or delivered lines;
    rows changed by table and partition."""
    return {table: erase_in(spark, table, substitutes) for table in payment_tables(spark, wh)}


def erase_account_numbers(spark: SparkSession, data_dir: str, accounts: Iterable[int]
                          ) -> DataFrame:
    """Erase ``accounts`` from the stored payments and delivered files; rows and lines changed
    per day of core and per file."""
    wh = daily.new_warehouse(spark)
    core = wh.table("core", T.TRANSACTIONS)
    daily.rewrite_table(spark, sources.payments(spark, data_dir), core, T.TRANSACTIONS)
    files = store_files(spark, wh, sources.landing_files(spark, data_dir))
    changed = erase(spark, wh, draw_substitutes(spark, wh, accounts))
    return (changed[core].select(F.lit("core").alias("store"),
                                 F.col(T.PART).cast("string").alias("place"), "changed_rows")
            .unionByName(changed[files].select(F.lit("landing").alias("store"),
                                               F.col("file_name").alias("place"), "changed_rows")))
