"""Erased account numbers are gone from every table, and the mart stays as it was."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paymart import schemas
from paymart.plans import daily, erasure
from paymart.plans import tables as T
from tests.test_plans import plan_of

ACCOUNTS = [900000001, 900000002]


@pytest.fixture
def core(spark):
    """A core table with a repeated row, missing accounts and a missing time; all made up."""
    day = dt.datetime(2025, 4, 10, 12)
    rows = [("a", ACCOUNTS[0], 5, "new", day), ("a", ACCOUNTS[0], 5, "new", day),
            ("b", None, ACCOUNTS[1], "done", day), ("c", None, None, None, day),
            ("d", ACCOUNTS[1], ACCOUNTS[0], "done", None), ("e", 6, 7, "done", None),
            ("f", 6, 7, "done", day + dt.timedelta(days=1))]
    payments = spark.createDataFrame(rows, "operation_id string, account_number_from long, "
                                           "account_number_to long, status string, "
                                           "transaction_dt timestamp_ntz")
    missing = {f.name: F.lit(None).cast(f.dataType) for f in schemas.TRANSACTIONS.fields
               if f.name not in payments.columns}
    table = daily.new_warehouse(spark).table("core", T.TRANSACTIONS)
    daily.rewrite_table(spark, payments.withColumns(missing), table, T.TRANSACTIONS)
    return table


def test_odd_rows(spark, core):
    one, two = 11, 12  # held by no row
    before = spark.table(core).replace({ACCOUNTS[0]: one, ACCOUNTS[1]: two},
                                       subset=erasure.ACCOUNTS).collect()
    untouched = {f for f in spark.table(core).inputFiles() if "2025-04-11" in f}
    changed = erasure.erase_in(spark, core, dict(zip(ACCOUNTS, [one, two])))
    assert {tuple(r) for r in changed.collect()} == {(dt.date(2025, 4, 10), 3), (None, 1)}
    assert sorted(map(str, spark.table(core).collect())) == sorted(map(str, before))
    assert untouched and untouched <= set(spark.table(core).inputFiles())


def test_scan_skips_blocks_without_the_accounts(spark, core):
    rows = spark.table(core)
    plan = plan_of(erasure.numbers_in(rows.where(erasure.may_hold(rows, ACCOUNTS))))
    assert all(f"In({c}, " in plan.split("PushedFilters")[1] for c in erasure.ACCOUNTS)
    held = rows.where(erasure.may_hold(rows, ACCOUNTS)).groupBy("operation_id").count()
    assert {tuple(r) for r in held.collect()} == {("a", 2), ("b", 1), ("d", 1)}
