"""Pending steps from the run log, and rerunning them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paymart import schemas
from paymart.plans import daily, runs
from paymart.plans import tables as T
from paymart.sources import tables


def _log(spark, rows):
    """A made-up scheduler log for the test."""
    t = dt.datetime(2025, 4, 11, 1)
    return spark.createDataFrame(
        [(i, d, table, step, attempt, state, t, None if state == "running" else t)
         for i, (d, table, step, attempt, state) in enumerate(rows)], schemas.IMPORT_RUNS)


def test_pending_steps(spark):
    d1, d2, d3 = dt.date(2025, 4, 9), dt.date(2025, 4, 10), dt.date(2025, 4, 11)
    log = _log(spark, [
        (d1, "currencies", "stage", 1, "success"), (d1, "currencies", "promote", 1, "success"),
        (d1, "transactions", "stage", 1, "failed"), (d1, "transactions", "stage", 2, "success"),
        (d1, "transactions", "promote", 1, "running"),
        (d1, "global_metrics", "refresh", 1, "success"),
        (d3, "currencies", "stage", 2, "failed"), (d3, "currencies", "stage", 1, "success"),
    ])
    got = {(r.logical_date, r.target_table, r.step): (r.last_state, r.attempts)
           for r in runs.pending_steps(log).collect()}
    assert got[(d1, "transactions", "promote")] == ("running", 1)
    assert got[(d3, "currencies", "stage")] == ("failed", 2)
    assert got[(d2, "global_metrics", "refresh")] == (None, 0)
    assert (d1, "transactions", "stage") not in got
    assert len([k for k in got if k[0] == d2]) == 5


def test_rerun_orders_stage_before_promote_and_refreshes_once(spark, small_dir):
    d = dt.date(2025, 4, 10)
    log = _log(spark, [(d, "transactions", "stage", 1, "failed"),
                       (d, "currencies", "stage", 1, "success"),
                       (d, "currencies", "promote", 1, "failed"),
                       (d, "global_metrics", "refresh", 1, "success")])
    wh = daily.new_warehouse(spark)
    lines = tables.landing_files(spark, small_dir)
    daily.stage_day(spark, wh, lines, T.CURRENCIES, d)
    ran = runs.rerun_pending(spark, wh, lines, runs.pending_steps(log))
    assert ran == [(d, "currencies", "promote"), (d, "transactions", "stage"),
                   (d, "transactions", "promote"), (None, "global_metrics", "refresh")]
    staged = T.read_partition(spark, wh.table("staging", T.TRANSACTIONS), d).count()
    assert staged > 0
    assert T.read_partition(spark, wh.table("core", T.TRANSACTIONS), d).count() == staged
    assert T.read_mart(spark, wh).where(F.col("date_update") == F.lit(d)).count() > 0
    again = runs.rerun_pending(spark, wh, lines, runs.pending_steps(log))
    assert again == ran
    assert T.read_partition(spark, wh.table("core", T.TRANSACTIONS), d).count() == staged
