"""Per-operation reports on hand-made rows, checked against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from paymart import schemas
from paymart.operators import operations


def _brute_transitions(rows):
    distinct = sorted(set(rows), key=lambda r: (r[0], r[8], (r[5] is not None, r[5] or "")))
    by_op = {}
    for r in distinct:
        by_op.setdefault(r[0], []).append(r)
    transitions, ops = Counter(), {}
    for op, seq in by_op.items():
        for a, b in zip(seq, seq[1:]):
            transitions[(a[5], b[5])] += 1
            ops.setdefault((a[5], b[5]), set()).add(op)
    return {k: (v, len(ops[k])) for k, v in transitions.items()}


def test_transitions_with_a_hot_operation(spark):
    rng = random.Random(7)
    base = dt.datetime(2025, 3, 1)
    statuses = ["queued", "in_progress", "done", None, "DONE"]
    rows = []
    # a made-up operation holding most rows, spread over many hours with tied times
    for i in range(400):
        t = base + dt.timedelta(minutes=rng.randrange(0, 60 * 30))
        rows.append(("hot", 1, 2, Decimal(410), "x", rng.choice(statuses), "t", i % 7, t))
    for j in range(60):
        t = base + dt.timedelta(hours=rng.randrange(0, 40))
        for s in rng.sample(statuses, 2):
            rows.append((f"op{j}", 3, 4, Decimal(420), "y", s, "t", 5, t))
    rows += rows[:20]
    got = {(r.from_status, r.to_status): (r.transitions, r.operations) for r in
           operations.status_transitions(spark.createDataFrame(rows, schemas.TRANSACTIONS))
           .collect()}
    assert got == _brute_transitions(rows)


def test_rate_reports_on_an_empty_rate_table(spark):
    from paymart.operators import rates
    empty = spark.createDataFrame([], schemas.CURRENCIES)
    assert rates.fx_rate_as_of(empty).isEmpty()
    assert rates.rate_coverage_gaps(empty).isEmpty()
    assert rates.rate_inverse_check(empty).isEmpty()
    assert rates.rate_cross_check(empty).isEmpty()


def test_values_are_counted_only_for_operations_that_disagree(spark):
    t = dt.datetime(2025, 3, 1)

    def row(op, sender=1, receiver=2, currency=410, amount=5):
        return (op, sender, receiver, currency and Decimal(currency), "x", "done", "t", amount, t)

    rows = [row("same"), row("same"), row("none", None), row("none", None), row(None, 1), row(None, 2),
            row("null", None), row("null", 7), row("three", amount=5), row("three", amount=6),
            row("three", amount=7), row("three", amount=7), row("code", currency=None), row("code")]
    df = operations.inconsistent_operations(spark.createDataFrame(rows, schemas.TRANSACTIONS))
    assert {tuple(r) for r in df.collect()} == {
        ("null", 2, 2, 1, 1, 1), ("three", 4, 1, 1, 1, 3), ("code", 2, 1, 1, 2, 1)}
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Expand") < plan.index("LeftSemi")  # rows are multiplied after the choice
