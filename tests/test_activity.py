"""Activity reports on hand-made rows, checked against brute force."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from paymart import schemas
from paymart.operators import activity


def test_trailing_operations_hold_each_operation_day_once(spark):
    rng = random.Random(3)
    first = dt.datetime(2025, 3, 1, 12)
    rows = [(rng.choice(["a", "b", "c", "d", None]), 1, rng.choice([2, 2, 2, 0]),
             Decimal(rng.choice([410, 420])), "x", "done", "t", 1,
             first + dt.timedelta(days=rng.randrange(60))) for _ in range(90)]
    # a day on which the only operation has no id
    rows.append((None, 1, 2, Decimal(430), "x", "done", "t", 1, first))
    seen = {}
    for r in rows:
        if r[2] > 0:
            seen.setdefault((int(r[3]), r[8].date()), set()).update({r[0]} - {None})
    want = {(c, d, len(set().union(*(seen.get((c, d - dt.timedelta(days=k)), set())
                                     for k in range(7)))), len(ops))
            for (c, d), ops in seen.items()}
    df = activity.rolling_7day_operations(spark.createDataFrame(rows, schemas.TRANSACTIONS))
    assert {(int(r[0]), *r[1:]) for r in df.collect()} == want
    assert "sequence(" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_rollup_counts_operations_before_the_cube(spark):
    rng = random.Random(5)
    first = dt.datetime(2025, 3, 1, 12)
    rows = [(rng.choice(["a", "b", "c", "d", "e", None]), rng.choice([1, 1, 1, None]),
             rng.choice([2, 2, 2, 0]), rng.choice([Decimal(410), Decimal(420), None]), "x", "done",
             "t", rng.choice([-5, 7, None]),
             rng.choice([None, *[first + dt.timedelta(days=n) for n in range(4)]]))
            for _ in range(60)]
    # a repeated row, and a currency whose only row has neither an operation nor an amount
    rows += [rows[0], (None, 1, 2, Decimal(430), "x", "done", "t", None, first)]
    groups = {}
    for r in rows:
        if r[1] and r[2] and r[8]:
            day, code = r[8].date(), r[3]
            for key in (("day_currency", day, code), ("day", day, None), ("currency", None, code),
                        ("total", None, None)):
                groups.setdefault(key, []).append(r)
    want = {(*key, sum(abs(a) for a in amounts) if amounts else None,
             len({r[0] for r in found} - {None}), len(found))
            for key, found in groups.items()
            for amounts in [[r[7] for r in found if r[7] is not None]]}
    df = activity.turnover_rollup(spark.createDataFrame(rows, schemas.TRANSACTIONS))
    got = [tuple(r) for r in df.collect()]
    assert set(got) == want and len(got) == len(want)
    assert activity.turnover_rollup(spark.createDataFrame([], schemas.TRANSACTIONS)).isEmpty()
    # the levels are made from sums per day and currency, not from copies of the payments
    below = df._jdf.queryExecution().optimizedPlan().toString().split("Expand")[1]
    assert "Aggregate [date_update" in below and "Aggregate [operation_id" in below
