"""Delivered CSV lines -> staging -> core -> published mart, on hand-made files."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from paymart.plans import daily
from paymart.plans import tables as T

# Made-up delivery files for the test.
TRANSACTIONS = """operation_id,account_number_from,account_number_to,currency_code,country,status,transaction_type,amount,transaction_dt
a,1,2,410,north,queued,transfer,100,2022-10-01 09:00:00
a,1,2,410,north,done,transfer,100,2022-10-01 09:00:01.500
b,1,3,410,north,done,refund,-40,2022-10-01 10:00:00
c,2,3,410,north,queued,transfer,60,2022-10-01 23:59:59.999
c,2,3,410,north,done,transfer,60,2022-10-02 00:00:00
d,-1,3,410,north,done,transfer,999,2022-10-01 11:00:00
e,1,0,410,north,done,transfer,999,2022-10-01 11:00:00
f,,3,410,north,done,transfer,999,2022-10-01 11:00:00
g,4,5,430,south,done,transfer,70,2022-10-01 12:00:00
h,4,5,430,south,blocked,transfer,1,2022-10-02 12:00:00
i,6,7,420,west,done,transfer,500,2022-10-01 13:00:00
j,8,9,440,east,done,transfer,10,2022-10-01 14:00:00
k,3000000000,2,410,north,DONE,transfer,8,2022-10-03 08:00:00
,3,2,410,north,done,transfer,4,2022-10-03 09:00:00
m,3,2,,north,done,transfer,999,2022-10-03 10:00:00"""

RATES = """currency_code,currency_code_with,date_update,currency_with_div
410,420,2022-10-01,0.5
410,420,2022-10-02,0.25
410,420,2022-10-04,4.0
410,430,2022-10-01,9.0
420,410,2022-10-01,2.0
430,420,2022-10-02,0.125
440,420,2022-10-01,"""


def _lines(spark):
    rows = [("transactions_1.csv", i + 1, t) for i, t in enumerate(TRANSACTIONS.split("\n"))]
    rows += [("currencies_history.csv", i + 1, t) for i, t in enumerate(RATES.split("\n"))]
    rows += [("notes.csv", 1, "ignored"), ("Transactions_2.csv", 2, "a,1,2,410,x,done,t,1,"
                                                                 "2022-10-01 00:00:00")]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_files_to_published_mart(spark):
    wh = daily.new_warehouse(spark)
    days = daily.run_days(spark, wh, _lines(spark), dt.date(2022, 10, 1), dt.date(2022, 10, 4))
    assert len(days) == 4
    counts = {(r.table_name, r.part_date.day): r.row_count
              for r in daily.day_counts(spark, wh, ["core"], days).collect()}
    assert counts[("transactions", 1)] == 10 and counts[("currencies", 1)] == 4
    assert counts[("transactions", 4)] == 0 and counts[("currencies", 4)] == 1
    daily.refresh_mart(spark, wh)
    got = sorted(tuple(r) for r in T.read_mart(spark, wh).collect())
    d = dt.date
    assert got == [
        (d(2022, 10, 1), 410, Decimal(15000), 3, Decimal("1.500"), 1),
        (d(2022, 10, 1), 440, None, 1, Decimal("1.000"), 1),
        (d(2022, 10, 2), 410, Decimal(4500), 1, Decimal("1.000"), 1),
        (d(2022, 10, 2), 430, Decimal(13), 1, Decimal("1.000"), 0),
        (d(2022, 10, 3), 410, Decimal(900), 1, Decimal("0.500"), 1),
    ]
    # a rerun of one day leaves every table as it was
    daily.run_day(spark, wh, _lines(spark), dt.date(2022, 10, 2))
    daily.refresh_mart(spark, wh)
    assert sorted(tuple(r) for r in T.read_mart(spark, wh).collect()) == got
