"""Day staging, promotion, import, backfill and mart publishing on catalog tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from paymart.plans import daily, reference_sql
from paymart.plans import tables as T
from paymart.sources import landing, tables
from tests.conftest import duck_rows

DAY = dt.date(2025, 4, 10)


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture()
def wh(spark):
    return daily.new_warehouse(spark)


def expected_staged(spark, data_dir, table, day):
    lines = tables.landing_files(spark, data_dir)
    load = landing.load_transactions(lines) if table == T.TRANSACTIONS \
        else landing.load_currencies(lines)
    col = daily.DAY_COLUMN[table]
    return (load.where(F.col(col).cast("date") == F.lit(day)).drop("file_name", "line_no")
            .withColumn(T.PART, F.lit(day)))


@pytest.mark.parametrize("table", [T.TRANSACTIONS, T.CURRENCIES])
def test_stage_day_is_the_good_rows_of_the_day_and_repeatable(spark, wh, small_dir, table):
    lines = tables.landing_files(spark, small_dir)
    daily.stage_day(spark, wh, lines, table, DAY)
    staged = T.read_partition(spark, wh.table("staging", table), DAY)
    expected = expected_staged(spark, small_dir, table, DAY)
    assert staged.count() > 0
    assert same_rows(staged, expected)
    daily.stage_day(spark, wh, lines, table, DAY)
    assert same_rows(T.read_partition(spark, wh.table("staging", table), DAY), expected)
    # the scratch copy is gone and rejects were recorded with file and line
    assert not [t for t in spark.catalog.listTables(wh.staging) if "_2025" in t.name]
    rejects = spark.table(f"{wh.staging}.{T.REJECTS}").where(F.col("target_table") == table)
    assert rejects.count() == landing.bad_lines(lines).where(
        F.col("target_table") == table).count()


def test_empty_day_clears_and_other_days_stay(spark, wh, small_dir):
    lines = tables.landing_files(spark, small_dir)
    other = DAY + dt.timedelta(days=1)
    daily.stage_day(spark, wh, lines, T.TRANSACTIONS, DAY)
    daily.stage_day(spark, wh, lines, T.TRANSACTIONS, other)
    before_other = T.read_partition(spark, wh.table("staging", T.TRANSACTIONS), other).collect()
    # a delivery without any row of DAY empties that staged day
    no_rows = lines.where(~F.col("line").contains(DAY.isoformat()))
    daily.stage_day(spark, wh, no_rows, T.TRANSACTIONS, DAY)
    assert T.read_partition(spark, wh.table("staging", T.TRANSACTIONS), DAY).isEmpty()
    after_other = T.read_partition(spark, wh.table("staging", T.TRANSACTIONS), other).collect()
    assert sorted(map(str, before_other)) == sorted(map(str, after_other))


def test_promote_copies_and_keeps_staging(spark, wh, small_dir):
    lines = tables.landing_files(spark, small_dir)
    daily.stage_day(spark, wh, lines, T.TRANSACTIONS, DAY)
    staged = T.read_partition(spark, wh.table("staging", T.TRANSACTIONS), DAY)
    n = staged.count()
    daily.promote_day(spark, wh, T.TRANSACTIONS, DAY)
    daily.promote_day(spark, wh, T.TRANSACTIONS, DAY)
    core = T.read_partition(spark, wh.table("core", T.TRANSACTIONS), DAY)
    assert core.count() == n and staged.count() == n
    assert same_rows(core, staged)
    plan = core._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_import_day_counts(spark, small_dir):
    counts = {(r.layer, r.table_name): r.row_count
              for r in daily.import_day(spark, small_dir, DAY).collect()}
    tx = expected_staged(spark, small_dir, T.TRANSACTIONS, DAY).count()
    cur = expected_staged(spark, small_dir, T.CURRENCIES, DAY).count()
    assert counts == {("staging", "transactions"): tx, ("core", "transactions"): tx,
                      ("staging", "currencies"): cur, ("core", "currencies"): cur}


def test_backfill_matches_daily_loads(spark, small_dir):
    first, last = dt.date(2025, 4, 1), dt.date(2025, 4, 12)
    got = {(r.table_name, r.part_date): r.row_count
           for r in daily.backfill_day_range(spark, small_dir, first, last).collect()}
    assert len(got) == 2 * 12
    lines = tables.landing_files(spark, small_dir)
    for table in (T.TRANSACTIONS, T.CURRENCIES):
        per_day = {r[0]: r[1] for r in daily.good_rows(lines, table)
                   .groupBy(T.PART).count().collect()}
        for i in range(12):
            d = first + dt.timedelta(days=i)
            assert got[(table, d)] == per_day.get(d, 0)


def test_refresh_equals_sql(spark, small_dir):
    got = daily.global_metrics_refresh(spark, small_dir)
    assert len(duck_rows(small_dir, reference_sql("global_metrics_refresh"))) == got.count()


def test_relayout_reads_back_the_input_sorted_by_day(spark, small_dir):
    out = daily.relayout_core_transactions(spark, small_dir)
    payments = tables.payments(spark, small_dir)
    assert same_rows(out.drop(T.PART), payments)
    assert out.where(F.col(T.PART).isNull()).count() == \
        payments.where(F.col("transaction_dt").isNull()).count()
    keys = T.SORT_KEYS[T.TRANSACTIONS]
    for path in out.inputFiles()[:5]:
        rows = spark.read.parquet(path).select(*keys).collect()
        assert rows == sorted(rows, key=lambda r: tuple((v is not None, v) for v in r))


def test_clone_keeps_layout_and_truncate_empties(spark, small_dir):
    wh = T.Warehouse(spark, daily.unique_location(spark, "warehouse")).create(buckets=4)
    source = wh.table("core", T.TRANSACTIONS)
    daily.rewrite_table(spark, tables.payments(spark, small_dir).limit(50), source,
                        T.TRANSACTIONS)
    clone = T.clone_table(spark, source, f"{source}_copy")
    assert spark.table(clone).isEmpty()
    described = {r[0]: r[1] for r in spark.sql(f"DESCRIBE EXTENDED {clone}").collect()}
    assert described["Num Buckets"] == "4"
    assert "part_date" in spark.sql(f"DESCRIBE EXTENDED {clone}").toPandas()["col_name"].tolist()
    T.truncate_table(spark, source)
    assert spark.table(source).isEmpty()
    T.drop_table(spark, clone)
    assert not spark.catalog.tableExists(clone)


def test_scratch_can_be_inspected_before_it_goes_live(spark, wh, small_dir):
    lines = tables.landing_files(spark, small_dir)
    scratch = daily.fill_scratch(spark, wh, lines, T.CURRENCIES, DAY)
    expected = expected_staged(spark, small_dir, T.CURRENCIES, DAY)
    assert same_rows(spark.table(scratch), expected)
    assert T.read_partition(spark, wh.table("staging", T.CURRENCIES), DAY).isEmpty()
    daily.put_live(spark, wh, scratch, T.CURRENCIES, DAY)
    assert same_rows(T.read_partition(spark, wh.table("staging", T.CURRENCIES), DAY), expected)
    assert not spark.catalog.tableExists(scratch)


def test_failed_load_leaves_staging_untouched(spark, wh, small_dir):
    lines = tables.landing_files(spark, small_dir)
    daily.stage_day(spark, wh, lines, T.TRANSACTIONS, DAY)
    before = T.read_partition(spark, wh.table("staging", T.TRANSACTIONS), DAY).collect()
    # a delivery whose reading fails part-way (simulated with a failing expression)
    broken = lines.withColumn("line", F.when(F.col("line_no") == 7, F.raise_error(F.lit("read")))
                              .otherwise(F.col("line")))
    with pytest.raises(Exception):
        daily.stage_day(spark, wh, broken, T.TRANSACTIONS, DAY)
    after = T.read_partition(spark, wh.table("staging", T.TRANSACTIONS), DAY).collect()
    assert sorted(map(str, before)) == sorted(map(str, after))
    assert not [t for t in spark.catalog.listTables(wh.staging) if "_2025" in t.name]


def test_backfill_leaves_days_outside_the_range(spark, wh, small_dir):
    lines = tables.landing_files(spark, small_dir)
    outside = dt.date(2025, 4, 20)
    daily.stage_day(spark, wh, lines, T.TRANSACTIONS, outside)
    daily.promote_day(spark, wh, T.TRANSACTIONS, outside)
    before = T.read_partition(spark, wh.table("core", T.TRANSACTIONS), outside).count()
    assert before > 0
    # the range is backfilled from a delivery that no longer holds the outside day
    trimmed = lines.where(~F.col("line").contains(outside.isoformat()))
    daily.run_days(spark, wh, trimmed, dt.date(2025, 4, 1), dt.date(2025, 4, 12))
    assert T.read_partition(spark, wh.table("core", T.TRANSACTIONS), outside).count() == before


def test_tables_import_independently(spark, wh, small_dir):
    lines = tables.landing_files(spark, small_dir)
    # transaction files become unreadable part-way; rate files stay intact
    broken = lines.withColumn(
        "line", F.when(F.col("file_name").contains("transactions") & (F.col("line_no") == 3),
                       F.raise_error(F.lit("read"))).otherwise(F.col("line")))
    with pytest.raises(RuntimeError):
        daily.run_day(spark, wh, broken, DAY)
    rates = expected_staged(spark, small_dir, T.CURRENCIES, DAY).count()
    assert T.read_partition(spark, wh.table("core", T.CURRENCIES), DAY).count() == rates
    assert T.read_partition(spark, wh.table("core", T.TRANSACTIONS), DAY).isEmpty()


def test_promoting_a_day_writes_no_other_day(spark, wh, small_dir, monkeypatch):
    monkeypatch.setattr(daily, "new_warehouse", lambda _: wh)
    for run, table in ((daily.promote_transactions_day, T.TRANSACTIONS),
                       (daily.daily_import_and_mart, T.TRANSACTIONS),
                       (daily.promote_currencies_day, T.CURRENCIES)):
        assert run(spark, small_dir, DAY).count() > 0
        for layer in ("staging", "core"):
            partitions = spark.sql(f"SHOW PARTITIONS {wh.table(layer, table)}").collect()
            assert [r[0] for r in partitions] == [f"{T.PART}={DAY}"]


def test_rewrite_drops_days_that_disappear(spark, wh, small_dir):
    table = wh.table("core", T.TRANSACTIONS)
    # plus a made-up row without a time, which belongs to no day
    undated = spark.createDataFrame([("x", 1, 2, None, None, "done", "t", 5, None)],
                                    tables.schemas.TRANSACTIONS)
    payments = tables.payments(spark, small_dir).unionByName(undated)
    daily.rewrite_table(spark, payments, table, T.TRANSACTIONS)
    assert spark.table(table).where(F.col(T.PART).isNull()).count() > 0
    # a rewrite from rows of one day only leaves just that day
    daily.rewrite_table(spark, payments.where(F.col("transaction_dt").cast("date") == F.lit(DAY)),
                        table, T.TRANSACTIONS)
    days = {r[0] for r in spark.table(table).select(T.PART).distinct().collect()}
    assert days == {DAY}
