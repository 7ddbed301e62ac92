"""The landing-line parser on hand-made lines, including malformed ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paymart.sources import landing

# Made-up delivery lines for the test; each bad line breaks one rule.
TX_FILE = "transactions_20250410_x.csv"
TX_LINES = [
    "operation_id,account_number_from,account_number_to,currency_code,country,status,"
    "transaction_type,amount,transaction_dt",
    "a,1,2,410,Türkiye,done,card_payment,-5,2025-04-10 10:00:00.1239",
    "b,,2,410,,in_progress,p2p,,2025-04-10 10:00:00",
    "c,1,2,410,x,done,t,12abc,2025-04-10 10:00:00",
    "d,1,2,410,x,done,t,5",
    "e,1,2,410,x,done,t,5,2025-04-10 10:00:00,extra",
    "f,1,2,1000,x,done,t,5,2025-04-10 10:00:00",
    "g,1,2,USD,x,done,t,5,2025-04-10 10:00:00",
    "h,99999999999999999999,2,410,x,done,t,5,2025-04-10 10:00:00",
    "i,1,2,410,x,done,t,5,10.04.2025 10:00",
    "j,1,2,410,x,done,t,5,2025-04-10T10:00:00Z",
    "k,1,2,410,x,done,t,5,2025-02-30 10:00:00",
    "l,1,2,410,x,done,t,5,2025-04-10 10:00:00\r",
    "",
    "\r",
    "m,1,2,410,x,done,t,5,2025-04-10 10:00:00\r\r",
]
CUR_FILE = "currencies_history.csv"
CUR_LINES = [
    "currency_code,currency_code_with,date_update,currency_with_div",
    "410,420,2025-04-10,0.5",
    "410,420,10.04.2025,0.5",
    "410,420,2025-04-10,abc",
    "410,420,2025-04-10,",
    "410,420",
    "410,420,2025-04-10,+1.25",
]


def _lines(spark):
    rows = [(TX_FILE, i + 1, t) for i, t in enumerate(TX_LINES)]
    rows += [(CUR_FILE, i + 1, t) for i, t in enumerate(CUR_LINES)]
    rows += [("Transactions_20250410.csv", 2, TX_LINES[1]), ("notes.csv", 2, "x")]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_transaction_rules(spark):
    lines = _lines(spark)
    good = {r.line_no: r for r in landing.load_transactions(lines).collect()}
    assert sorted(good) == [2, 3, 13]
    a = good[2]
    assert a.country == "Türkiye" and a.amount == -5 and a.currency_code == Decimal(410)
    assert a.transaction_dt == dt.datetime(2025, 4, 10, 10, 0, 0, 123000)
    b = good[3]
    assert b.account_number_from is None and b.country is None and b.amount is None
    assert b.status == "in_progres"
    reasons = {r.line_no: r.reason for r in landing.parse_transaction_lines(lines)
               .where(~F.col("good")).collect()}
    assert reasons == {4: "amount", 5: "field_count", 6: "field_count", 7: "currency_code",
                       8: "currency_code", 9: "account_number_from", 10: "transaction_dt",
                       11: "transaction_dt", 12: "transaction_dt", 16: "transaction_dt"}


def test_rate_rules_and_routing(spark):
    lines = _lines(spark)
    good = {r.line_no: r for r in landing.load_currencies(lines).collect()}
    assert sorted(good) == [2, 5, 7]
    assert good[2].date_update == dt.datetime(2025, 4, 10)
    assert good[5].currency_with_div is None and good[7].currency_with_div == 1.25
    routes = {r.file_name: r.target_table for r in landing.file_routing(lines).collect()}
    assert routes == {TX_FILE: "transactions", CUR_FILE: "currencies",
                      "Transactions_20250410.csv": None, "notes.csv": None}


def test_every_considered_line_is_good_or_bad(spark):
    lines = _lines(spark)
    audit = {r.file_name: r for r in landing.file_audit(lines).collect()}
    assert set(audit) == {TX_FILE, CUR_FILE}
    for r in audit.values():
        assert 1 + r.good_rows + r.bad_rows + r.blank_lines == r.line_count
    assert audit[TX_FILE].blank_lines == 2
    reasons = {(r.target_table, r.reason): r.bad_lines
               for r in landing.reject_reasons(lines).collect()}
    assert sum(reasons.values()) == landing.bad_lines(lines).count()
    assert reasons[("currencies", "date_update")] == 1


def test_delivery_day_of_names(spark):
    names = [("transactions_20250305_n004_0.csv",), ("old_transactions_20250399_x.txt",),
             ("transactions_123456789_20250301.csv",), ("transactions_x.csv",)]
    got = [r[0] for r in spark.createDataFrame(names, "file_name string")
           .select(landing.delivery_day()).collect()]
    assert got == [dt.date(2025, 3, 5), None, dt.date(2025, 3, 1), None]


def test_read_landing_folder_numbers_lines_and_filters_names(spark, tmp_path):
    # made-up delivered files for the test
    (tmp_path / "transactions_20250410_a.csv").write_text("h\nx,1\n\ny\n")
    (tmp_path / "currencies_history.csv").write_text("h\r\n410,420,2025-04-10,0.5\r\n")
    (tmp_path / "notes.txt").write_text("n\n")
    lines = landing.read_landing_folder(spark, str(tmp_path))
    got = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    assert got == [("currencies_history.csv", 1, "h\r"),
                   ("currencies_history.csv", 2, "410,420,2025-04-10,0.5\r"),
                   ("notes.txt", 1, "n"),
                   ("transactions_20250410_a.csv", 1, "h"), ("transactions_20250410_a.csv", 2, "x,1"),
                   ("transactions_20250410_a.csv", 3, ""), ("transactions_20250410_a.csv", 4, "y")]
    only = landing.read_landing_folder(spark, str(tmp_path), glob="*transactions*")
    assert {r.file_name for r in only.collect()} == {"transactions_20250410_a.csv"}
    assert [r.currency_with_div for r in landing.load_currencies(lines).collect()] == [0.5]


def test_read_landing_folder_across_many_splits(spark, tmp_path):
    # a made-up delivery large enough to be read in several splits
    text = "".join(f"op{i},{i},{i + 1},410,x,done,t,{i},2025-04-10 10:00:00\r\n" for i in range(3000))
    (tmp_path / "transactions_20250410_big.csv").write_text("header\n" + text)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 4
        lines = landing.read_landing_folder(spark, str(tmp_path))
        got = {r.line_no: r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(got) == list(range(1, 3002))
    assert got[1] == "header"
    assert all(got[i + 2] == f"op{i},{i},{i + 1},410,x,done,t,{i},2025-04-10 10:00:00\r"
               for i in range(3000))
