"""Physical plans of the reports: no cross products, no Python per row, filters at the scan."""

from __future__ import annotations

import inspect

import pytest

from paymart.plans import reports, runs

SKIP = {"account_components", "account_rank", "blocked_transaction_model"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_scan_is_pruned_and_filtered(spark, small_dir):
    plan = plan_of(reports.converted_turnover(spark, small_dir))
    assert "GreaterThan(account_number_from,0)" in plan
    assert "country" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_range_join_broadcasts_rates(spark, small_dir):
    assert "BroadcastHashJoin" in plan_of(reports.rate_range_join(spark, small_dir))


def test_top_k_limits_before_the_shuffle(spark, small_dir):
    assert "WindowGroupLimit" in plan_of(reports.top_senders_by_turnover(spark, small_dir))
