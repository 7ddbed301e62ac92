"""Read-only reports over the stored tables.

Each function takes a session and the folder holding the tables, and returns
a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paymart.operators import (activity, balances, disputes, graph, history, mart, operations,
                               quality, rates, risk, senders, sketches)
from paymart.sources import tables


def global_metrics_latest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart converting each day's turnover with only the latest known rate."""
    return mart.global_metrics_latest_rate(tables.payments(spark, data_dir),
                                           tables.fx_rates(spark, data_dir))


def converted_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and currency: turnover converted into 420 with the cumulative rate rule."""
    return mart.converted_turnover(tables.payments(spark, data_dir),
                                   tables.fx_rates(spark, data_dir))


def distinct_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and currency of valid payments: distinct operations."""
    return mart.distinct_operations(tables.payments(spark, data_dir))


def operations_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and currency: distinct operations per distinct sender, 3 decimals."""
    return mart.operations_per_account(tables.payments(spark, data_dir))


def completed_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and currency: senders with a completed payment row."""
    return mart.completed_senders(tables.payments(spark, data_dir))


def rate_range_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid payment paired with every earlier rate of its currency into 420."""
    return mart.rate_range_join(tables.payments(spark, data_dir),
                                tables.fx_rates(spark, data_dir))


def dropped_metric_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day and currency groups the mart leaves out for lack of a rate."""
    return mart.dropped_metric_groups(tables.payments(spark, data_dir),
                                      tables.fx_rates(spark, data_dir))


def currency_share_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each currency's share of its day's converted mart turnover."""
    fresh = mart.global_metrics(tables.payments(spark, data_dir),
                                tables.fx_rates(spark, data_dir))
    return mart.currency_share_of_day(fresh)


def mart_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the stored mart's declared key."""
    return quality.mart_key_check(tables.mart_snapshot(spark, data_dir))


def mart_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys added, removed or changed between a fresh mart and the stored one."""
    fresh = mart.global_metrics(tables.payments(spark, data_dir),
                                tables.fx_rates(spark, data_dir))
    return quality.mart_reconcile(fresh, tables.mart_snapshot(spark, data_dir))


def account_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and day: operations and rows sent and received."""
    return activity.account_daily_activity(tables.payments(spark, data_dir))


def counterparty_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ordered account pair: operations, rows, first and last event time."""
    return activity.counterparty_pairs(tables.payments(spark, data_dir))


def country_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and stored country: rows, distinct operations and senders."""
    return activity.country_daily_activity(tables.payments(spark, data_dir))


def monthly_currency_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and currency: distinct operations, senders and completed senders."""
    return activity.monthly_currency_metrics(tables.payments(spark, data_dir))


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute turnover and operations by day and currency, currency, day and total."""
    return activity.turnover_rollup(tables.payments(spark, data_dir))


def rolling_7day_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency and day: distinct operations over the trailing week and the day."""
    return activity.rolling_7day_operations(tables.payments(spark, data_dir))


def new_senders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: first-time senders and the running total."""
    return activity.new_senders_by_day(tables.payments(spark, data_dir))


def top_senders_by_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency: the ten senders with the largest completed turnover, ties kept."""
    return activity.top_senders_by_turnover(tables.payments(spark, data_dir))


def invalid_account_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the account rule drops, per day and reason."""
    return activity.invalid_account_rows(tables.payments(spark, data_dir))


def operation_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per operation: latest status, first and latest times, rows."""
    return operations.operation_latest_status(tables.payments(spark, data_dir))


def operation_settlement_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per completed operation: seconds from first event to first completion."""
    return operations.operation_settlement_time(tables.payments(spark, data_dir))


def inconsistent_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operations whose rows disagree on accounts, currency or amount."""
    return operations.inconsistent_operations(tables.payments(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of moves between consecutive statuses of an operation."""
    return operations.status_transitions(tables.payments(spark, data_dir))


def duplicate_transaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows stored more than once, with their number of copies."""
    return operations.duplicate_transaction_rows(tables.payments(spark, data_dir))


def overlong_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values longer than their declared column length."""
    return operations.overlong_text_values(tables.payments(spark, data_dir))


def fx_rate_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency pair and day: the latest known non-NULL rate."""
    return rates.fx_rate_as_of(tables.fx_rates(spark, data_dir))


def rate_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a currency has no usable rate into 420."""
    return rates.rate_coverage_gaps(tables.fx_rates(spark, data_dir))


def duplicate_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency pairs with more than one rate row on a day."""
    return rates.duplicate_rates(tables.fx_rates(spark, data_dir))


def rate_inverse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency and day: rate into 420 times the rate back."""
    return rates.rate_inverse_check(tables.fx_rates(spark, data_dir))


def approx_distinct_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and currency: estimated distinct operations."""
    return sketches.approx_distinct_operations(tables.payments(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency: approximate median, p90 and p99 of absolute amounts."""
    return sketches.approx_amount_quantiles(tables.payments(spark, data_dir))


def approx_top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency: senders holding at least 1% of its valid rows."""
    return sketches.approx_top_senders(tables.payments(spark, data_dir))


def account_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the transfer graph: each account's smallest linked account."""
    return graph.connected_components(tables.payments(spark, data_dir))


def account_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of accounts over transfers weighted by distinct operations."""
    return graph.pagerank(tables.payments(spark, data_dir))


def blocked_transaction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk scores of operations starting on or after the cutoff day, from a model
    trained on earlier operations."""
    return risk.blocked_scores(tables.payments(spark, data_dir))


def rate_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross rates compared with the product of their two legs through 420."""
    return rates.rate_cross_check(tables.fx_rates(spark, data_dir))


def account_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, currency and day: money received and sent, and the running balance."""
    return balances.daily_balance(tables.payments(spark, data_dir))


def trace_disputed_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charged-back transfers and the later ones that their money may have moved on by."""
    return disputes.trace_disputed(spark, tables.payments(spark, data_dir))


def mart_day_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publish and mart key: the metrics then stored, and what the publish changed."""
    return history.mart_history(tables.mart_publishes(spark, data_dir),
                                tables.mart_published_rows(spark, data_dir))


def sender_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week of first payment: how many senders pay again in each later week."""
    return senders.weekly_retention(tables.payments(spark, data_dir))


def double_charged_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed payments repeated within minutes under another operation id."""
    return senders.double_charges(tables.payments(spark, data_dir))


def sender_peak_outflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender, the most money sent within any 24 hours, in currency 420."""
    return senders.peak_outflow(tables.payments(spark, data_dir), tables.fx_rates(spark, data_dir))
