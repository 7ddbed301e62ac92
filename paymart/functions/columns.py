"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

from paymart import constants


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_accounts(sender="account_number_from", receiver="account_number_to") -> Column:
    """The mart's account rule: sender and receiver both above zero; NULL fails.

    A plain comparison (NULL when an account is NULL), so a filter on it is pushed
    to the Parquet scan; ``where`` and ``when`` both treat NULL as false.
    """
    return (col(sender) > 0) & (col(receiver) > 0)


def day_of(ts="transaction_dt") -> Column:
    """Calendar day of a zone-less timestamp (never shifted by a session zone)."""
    return col(ts).cast("date")


def currency_key(code="currency_code") -> Column:
    """Currency code as the mart's integer key."""
    return col(code).cast("bigint")


def is_completed(status="status", completed: str = constants.COMPLETED_STATUS) -> Column:
    """The exact completed status; case variants are not. NULL for a NULL status,
    which ``where`` and ``when`` treat as false, and which keeps it pushable."""
    return col(status) == F.lit(completed)


def abs_amount(amount="amount") -> Column:
    """Absolute amount as an exact decimal, so sums and abs never overflow."""
    return F.abs(col(amount).cast("decimal(20,0)"))


def ratio_half_up(numerator: str, denominator: str, scale: int = constants.RATIO_SCALE,
                  precision: int = 17) -> Column:
    """numerator / denominator rounded half away from zero to ``scale`` decimals.

    Exact for a non-negative numerator and a positive denominator: the rounded
    quotient is floor((2 * 10^scale * n + d) / (2 * d)) / 10^scale, computed with
    integer division, so no floating-point or intermediate decimal rounding can
    move a tie.
    """
    f = 10 ** scale
    scaled = F.expr(
        f"(CAST(`{numerator}` AS DECIMAL(38,0)) * {2 * f} + `{denominator}`)"
        f" div (CAST(`{denominator}` AS DECIMAL(38,0)) * 2)")
    return (scaled.cast("decimal(38,0)") / F.lit(f).cast("decimal(38,0)")).cast(
        f"decimal({precision},{scale})")


def round_half_up_decimal(value: Column, precision: int = 17) -> Column:
    """Round a double half away from zero to an integer-valued decimal."""
    return F.round(value, 0).cast(f"decimal({precision},0)")


def epoch_micros(ts="transaction_dt") -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            col(ts))


def null_as_value_count(c) -> Column:
    """Distinct values of ``c`` in a group, counting NULL as one more value."""
    return F.count_distinct(col(c)) + F.max(col(c).isNull().cast("int"))


def _midnight(day: dt.date) -> Column:
    """Midnight of ``day`` as a zone-less timestamp (a date cast never shifts by zone)."""
    return F.lit(day).cast("timestamp_ntz")


def on_day(ts, day: dt.date) -> Column:
    """``ts`` falls on ``day``, as a range on the timestamp itself.

    Equivalent to ``day_of(ts) == day`` but pushable to the Parquet scan, whose
    row-group statistics then skip every group outside that day.
    """
    return (col(ts) >= _midnight(day)) & (col(ts) < _midnight(day + dt.timedelta(days=1)))


def up_to_day(ts, day: dt.date) -> Column:
    """The day of ``ts`` is on or before ``day``, as a pushable range."""
    return col(ts) < _midnight(day + dt.timedelta(days=1))
