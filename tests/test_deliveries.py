"""Incremental imports, rebuilds and archiving: restarts, failures and late rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paymart.plans import archive, daily, deliveries, rebuild
from paymart.plans import tables as T
from paymart.sources import landing, tables
from tests.test_daily import same_rows

DAY = dt.date(2025, 4, 10)


def _tx_rows(lines):
    return (landing.load_transactions(lines).where("transaction_dt IS NOT NULL")
            .select(*landing.TRANSACTION_COLUMNS, "file_name", "line_no"))


def _stored(spark, wh):
    return deliveries.delivered(spark, wh, T.TRANSACTIONS).select(
        *landing.TRANSACTION_COLUMNS, "file_name", "line_no")


def test_each_file_is_parsed_once_and_a_restart_neither_loses_nor_doubles(
        spark, small_dir, monkeypatch):
    wh = daily.new_warehouse(spark)
    lines = tables.landing_files(spark, small_dir)
    early = lines.where(landing.delivery_day() <= F.lit(DAY))
    assert deliveries.load_new_files(spark, wh, early) is not None
    assert same_rows(_stored(spark, wh), _tx_rows(early))

    # the second load stops after its rows are written and before its files are entered
    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(deliveries, "enter_files", stop)
        with pytest.raises(RuntimeError):
            deliveries.load_new_files(spark, wh, lines)
    assert deliveries.unfinished_loads(spark, wh, T.TRANSACTIONS)
    assert same_rows(_stored(spark, wh), _tx_rows(early))

    load_id = deliveries.load_new_files(spark, wh, lines)
    assert same_rows(_stored(spark, wh), _tx_rows(lines))
    assert not deliveries.unfinished_loads(spark, wh, T.TRANSACTIONS)
    second = _stored(spark, wh).join(
        spark.table(f"{wh.core}.{deliveries.LEDGER}").where(F.col("load_id") == load_id),
        "file_name", "left_semi")
    newer = _tx_rows(lines).join(early.select("file_name").distinct(), "file_name", "left_anti")
    assert same_rows(second, newer)
    assert deliveries.load_new_files(spark, wh, lines) is None

    rejects = deliveries.rejected(spark, wh, T.TRANSACTIONS).drop("load_id")
    bad = landing.bad_lines(lines).where("target_table = 'transactions'").drop("target_table")
    assert same_rows(rejects, bad)

    # a day staged from the store needs no line a second time
    unreadable = lines.withColumn("line", F.raise_error(F.lit("read")).cast("string"))
    deliveries.stage_day(spark, wh, unreadable, T.TRANSACTIONS, DAY)
    staged = T.read_partition(spark, wh.table("staging", T.TRANSACTIONS), DAY).drop(T.PART)
    expected = _tx_rows(lines).where(F.col("transaction_dt").cast("date") == F.lit(DAY))
    assert same_rows(staged, expected.select(*staged.columns))


def test_failed_rebuild_leaves_the_old_core_and_mart(spark, small_dir):
    lines = tables.landing_files(spark, small_dir).where(
        landing.delivery_day().isNull() | (landing.delivery_day() <= F.lit(dt.date(2025, 3, 20))))
    live = f"live_{T.unique_suffix()}"
    wh = rebuild.rebuild(spark, lines, live)
    before = {t: spark.table(f"{live}.{t}").count() for t in rebuild.LIVE}
    assert all(before.values())
    broken = lines.withColumn("line", F.when(F.col("line_no") == 9, F.raise_error(F.lit("read")))
                              .otherwise(F.col("line")))
    with pytest.raises(Exception):
        rebuild.rebuild(spark, broken, live)
    assert {t: spark.table(f"{live}.{t}").count() for t in rebuild.LIVE} == before

    # another copy of a file under a new name changes nothing but the list of copies
    name = lines.where(landing.routed_to(T.TRANSACTIONS)).select(F.min("file_name")).first()[0]
    copy = lines.where(F.col("file_name") == name).withColumn("file_name",
                                                              F.lit("transactions_zz.csv"))
    again = rebuild.rebuild(spark, lines.unionByName(copy), live)
    assert {t: spark.table(f"{live}.{t}").count() for t in rebuild.LIVE} == before
    skipped = [{r.file_name for r in spark.table(f"{w.core}.{rebuild.SKIPPED}").collect()}
               for w in (wh, again)]
    assert skipped[1] == skipped[0] | {"transactions_zz.csv"}


def test_archive_is_checked_and_takes_late_rows(spark, small_dir, monkeypatch):
    wh = daily.new_warehouse(spark)
    payments = tables.payments(spark, small_dir)
    daily.load_core(spark, wh, payments, tables.fx_rates(spark, small_dir))
    core = wh.table("core", T.TRANSACTIONS)
    cutoff = dt.date(2025, 3, 8)
    old = payments.where(F.col("transaction_dt") < F.lit(cutoff).cast("timestamp_ntz"))
    columns = payments.columns

    # a copy that lost rows on the way must not empty core
    real, calls = archive._contents, []

    def lossy(rows, *keys):
        calls.append(keys)
        return real(rows.limit(10) if len(keys) > 1 else rows, *keys)

    with monkeypatch.context() as patch:
        patch.setattr(archive, "_contents", lossy)
        with pytest.raises(RuntimeError):
            archive.archive_before(spark, wh, cutoff)
    assert spark.table(core).count() == payments.count()

    # the next run finds the whole copy and only has to remove the days
    assert len(archive.archive_before(spark, wh, cutoff)) == 7
    stored = spark.table(archive.archive_table(wh)).select(*columns)
    assert same_rows(stored, old) and stored.count() == old.count()
    assert spark.table(core).count() == payments.count() - old.count()
    assert archive.archive_before(spark, wh, cutoff) == []

    late = old.limit(3)
    T.replace_partitions(spark, late.withColumn(T.PART, F.col("transaction_dt").cast("date")),
                         core, [cutoff - dt.timedelta(days=k) for k in range(1, 8)])
    archive.archive_before(spark, wh, cutoff)
    spark.catalog.refreshTable(archive.archive_table(wh))
    assert spark.table(archive.archive_table(wh)).count() == old.count() + 3


def test_recovered_lines_leave_the_quarantine_and_are_added_once(spark, small_dir):
    wh, lines = daily.new_warehouse(spark), tables.landing_files(spark, small_dir)
    # made-up lines: a quoted comma, a quote that ends too early, and a rate with a pointed date
    more = spark.createDataFrame(
        [("transactions_q.csv", 1, 'a,1,2,420,"x, y",done,t,5,01.04.2025 10:30'),
         ("transactions_q.csv", 2, 'b,1,2,420,"x"y,done,t,5,2025-04-01T10:30:00Z'),
         ("transactions_q.csv", 3, ',1,2,420,"",done,t,5,2025-04-01T10:30:00Z\r'),
         ("transactions_q.csv", 4, "d,1,2,420,x,done,t,5,31.02.2025 10:30"),
         ("currencies_q.csv", 2, "430,420,02.04.2025,1.5")], lines.schema)
    lines = lines.unionByName(more)
    deliveries.load_new_files(spark, wh, lines)
    before = _stored(spark, wh)
    size, bad = before.count(), deliveries.rejected(spark, wh, T.TRANSACTIONS).count()
    deliveries.recover_lines(spark, wh, lines)
    added = landing.repaired_transactions(lines)
    rows = {r.line_no: r for r in added.where("file_name = 'transactions_q.csv'").collect()}
    assert set(rows) == {1, 3} and rows[1].country == "x, y"
    assert rows[1].transaction_dt == dt.datetime(2025, 4, 1, 10, 30)
    assert rows[3].country is None and rows[3].operation_id is None
    now = _stored(spark, wh)
    assert now.count() == size + added.count()
    rejects = deliveries.rejected(spark, wh, T.TRANSACTIONS)
    assert rejects.count() == bad - added.where("line_no > 1").count()
    rates = deliveries.delivered(spark, wh, T.CURRENCIES).where("file_name = 'currencies_q.csv'")
    assert [r.date_update for r in rates.collect()] == [dt.datetime(2025, 4, 2)]

    deliveries.recover_lines(spark, wh, lines)
    assert _stored(spark, wh).count() == size + added.count()
