"""Peak outflow against every stretch of 24 hours, one by one."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from paymart.operators import senders
from paymart.operators.rates import fx_rate_as_of
from paymart.sources import tables


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_peak_outflow(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    payments, fx = tables.payments(spark, data_dir), tables.fx_rates(spark, data_dir)
    rates = {(r.currency_code, r.day): r.rate for r in fx_rate_as_of(fx).where(
        "currency_code_with = 420").collect()}
    last = max(r.date_update for r in fx.dropna(subset=["date_update"]).collect()).date()
    sent, unrated = defaultdict(list), defaultdict(int)
    for p in set(payments.where("status = 'done' AND account_number_from > 0 AND "
                                "account_number_to > 0").collect()):
        if None in (p.currency_code, p.amount, p.transaction_dt):
            continue
        rate = 1.0 if p.currency_code == 420 else rates.get(
            (int(p.currency_code), min(last, p.transaction_dt.date())))
        unrated[p.account_number_from] += rate is None
        if rate is not None:
            sent[p.account_number_from].append((p.transaction_dt, abs(p.amount) * rate))

    def total(sender, start):
        return sum(v for t, v in sent[sender] if start <= t < start + dt.timedelta(hours=24))

    got = senders.peak_outflow(payments, fx).collect()
    assert {r.account_number: r.unrated_rows for r in got} == unrated and len(got) == len(unrated)
    for r in got:
        peak = max((total(r.account_number, t) for t, _ in sent[r.account_number]), default=None)
        if peak is None:
            assert r.peak_total is None and r.peak_from is None
        else:
            assert r.peak_total == pytest.approx(peak, rel=1e-9)
            assert total(r.account_number, r.peak_from) == pytest.approx(peak, rel=1e-9)


def test_payments_a_day_apart_share_no_stretch(spark):
    start = dt.datetime(2025, 3, 1, 23, 0)
    gaps = [(0, 5), (24, 7), (47, 2)]  # hours after the start, amount
    rows = [(f"o{h}", 1, 2, 420, "x", "done", "t", a, start + dt.timedelta(hours=h))
            for h, a in gaps]
    payments = spark.createDataFrame(
        rows, "operation_id string, account_number_from long, account_number_to long, "
        "currency_code int, country string, status string, transaction_type string, amount long, "
        "transaction_dt timestamp_ntz")
    none = spark.createDataFrame([], "currency_code long, currency_code_with long, "
                                 "date_update timestamp_ntz, currency_with_div double")
    assert [tuple(r) for r in senders.peak_outflow(payments, none).collect()] == [
        (1, 9.0, start + dt.timedelta(hours=24), 0)]
