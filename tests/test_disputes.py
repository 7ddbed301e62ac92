"""Tracing disputed money: chains, time limits and ties on made-up transfers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from paymart import schemas
from paymart.operators import disputes

START = dt.datetime(2025, 4, 1, 12)


def _rows(spark, given):
    return spark.createDataFrame(
        [(f"op{i}", a, b, Decimal(cur), "x", status, "p2p", 1, START + dt.timedelta(**after))
         for i, (a, b, cur, status, after) in enumerate(given)], schemas.TRANSACTIONS)


def _hops(spark, given):
    return {r.operation_id: r.hops for r in
            disputes.trace_disputed(spark, _rows(spark, given)).collect()}


def test_steps_need_the_account_currency_order_and_time(spark):
    got = _hops(spark, [
        (1, 2, 643, "chargeback", {}),
        (2, 3, 643, "done", {"hours": 24}),                      # exactly 24 hours later
        (2, 4, 643, "done", {"hours": 24, "microseconds": 1}),   # too late
        (2, 5, 643, "done", {}),                                 # at the same time, not later
        (2, 6, 410, "done", {"hours": 1}),                       # another currency
        (2, 7, 643, "queued", {"hours": 1}),                     # never completed
        (3, 8, 643, "done", {"hours": 25}),
        (3, 2, 643, "done", {"hours": 26}),                      # back to an earlier account
        (2, 9, 643, "done", {"hours": 27}),
        (9, 9, 643, "chargeback", {"hours": 40}),
        (9, 10, 643, "done", {"hours": 41}),                     # closer to the second dispute
        (0, 2, 643, "chargeback", {}),                           # not a valid account
    ])
    assert got == {"op0": 0, "op1": 1, "op6": 2, "op7": 2, "op8": 3, "op9": 0, "op10": 1}


def test_long_chains_are_followed_to_their_end(spark):
    chain = [(k, k + 1, 643, "chargeback" if k == 1 else "done", {"hours": 20 * k})
             for k in range(1, 31)]
    assert _hops(spark, chain) == {f"op{k}": k for k in range(30)}


def test_no_dispute_gives_no_rows(spark):
    assert _hops(spark, [(1, 2, 643, "done", {})]) == {}
    assert _hops(spark, []) == {}
