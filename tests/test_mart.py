"""The metrics mart and its parts against an independent SQL statement of them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paymart import schemas


def _golden(spark):
    """Hand-made rows covering the mart's edge cases (invented for this test)."""
    ts = dt.datetime.fromisoformat
    tx = [
        ("a", 1, 2, 410, "queued", 100, "2022-10-01 09:00:00"),
        ("a", 1, 2, 410, "done", 100, "2022-10-01 09:00:01.500"),
        ("b", 1, 3, 410, "done", -40, "2022-10-01 10:00:00"),
        ("c", 2, 3, 410, "queued", 60, "2022-10-01 23:59:59.999"),
        ("c", 2, 3, 410, "done", 60, "2022-10-02 00:00:00"),
        ("d", -1, 3, 410, "done", 999, "2022-10-01 11:00:00"),
        ("e", 1, 0, 410, "done", 999, "2022-10-01 11:00:00"),
        ("f", None, 3, 410, "done", 999, "2022-10-01 11:00:00"),
        ("g", 4, 5, 430, "done", 70, "2022-10-01 12:00:00"),
        ("h", 4, 5, 430, "blocked", 1, "2022-10-02 12:00:00"),
        ("i", 6, 7, 420, "done", 500, "2022-10-01 13:00:00"),
        ("j", 8, 9, 440, "done", 10, "2022-10-01 14:00:00"),
        ("k", 3000000000, 2, 410, "DONE", 8, "2022-10-03 08:00:00"),
        (None, 3, 2, 410, "done", 4, "2022-10-03 09:00:00"),
        ("m", 3, 2, None, "done", 999, "2022-10-03 10:00:00"),
    ]
    payments = spark.createDataFrame(
        [(o, a, b, None if c is None else Decimal(c), "north", s, "transfer", amt, ts(t))
         for o, a, b, c, s, amt, t in tx], schemas.TRANSACTIONS)
    rates = [(410, 420, "2022-10-01", 0.5), (410, 420, "2022-10-02", 0.25),
             (410, 420, "2022-10-04", 4.0), (410, 430, "2022-10-01", 9.0),
             (420, 410, "2022-10-01", 2.0), (430, 420, "2022-10-02", 0.125),
             (440, 420, "2022-10-01", None)]
    fx = spark.createDataFrame([(a, b, ts(d + " 00:00:00"), r) for a, b, d, r in rates],
                               schemas.CURRENCIES)
    return payments, fx


def test_ratio_tie_rounds_up(spark):
    from paymart.functions.columns import ratio_half_up
    df = spark.createDataFrame([(323, 80), (1, 3), (2, 3), (1, 2000)], "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up("n", "d").alias("r")).collect()]
    assert got == [Decimal("4.038"), Decimal("0.333"), Decimal("0.667"), Decimal("0.001")]
