"""The landing parser against a plain-Python statement of the line rules, on random lines."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings, strategies as st

from paymart.sources import landing

INT_OK = ["1", "-1", "0", "007", "9223372036854775807", "-9223372036854775808"]
INT_BAD = ["9223372036854775808", "1.5", "abc", " 1", "+1", "1e3"]
CUR_OK = ["410", "-5", "42", "0"]
CUR_BAD = ["1000", "USD", "41.5", "4 1"]
TS_OK = ["2025-04-10 10:00:00", "2025-04-10 10:00:00.1", "2025-04-10 23:59:59.123456",
         "2024-02-29 00:00:00.9999"]
TS_BAD = ["2025-02-30 10:00:00", "10.04.2025 10:00", "2025-04-10T10:00:00Z",
          "2025-04-10 24:00:00", "2025-04-10 10:00:00.1234567", "2025-4-10 10:00:00"]
TEXT = ["", "x", "Türkiye", "in_progress", "canceled_by_client", "a" * 120]


def field(ok, bad):
    return st.sampled_from(ok + bad + [""])


line_fields = st.tuples(
    st.sampled_from(TEXT), field(INT_OK, INT_BAD), field(INT_OK, INT_BAD),
    field(CUR_OK, CUR_BAD), st.sampled_from(TEXT), st.sampled_from(TEXT), st.sampled_from(TEXT),
    field(INT_OK, INT_BAD), field(TS_OK, TS_BAD))
lines = st.lists(st.tuples(line_fields, st.sampled_from([0, 0, 0, -1, 1]),
                           st.sampled_from(["", "", "\r", "\r\r"])), min_size=1, max_size=30)


def _int(text):
    if text == "":
        return True, None
    ok = re.fullmatch(r"-?[0-9]+", text) is not None and -2**63 <= int(text) < 2**63
    return ok, int(text) if ok else None


def _ts(text):
    if text == "":
        return True, None
    m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,6}))?",
                     text)
    if not m:
        return False, None
    try:
        base = dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return False, None
    millis = int((m.group(2) or "0").ljust(6, "0")[:3])
    return True, base.replace(microsecond=millis * 1000)


def _text(value, limit):
    return None if value == "" else value[:limit]


def expected(line):
    """Plain-Python statement of the rules: None for an ignored line, else (reason, values)."""
    clean = line[:-1] if line.endswith("\r") else line
    if clean == "":
        return None
    f = clean.split(",")
    if len(f) != 9:
        return "field_count", None
    checks = {}
    checks["account_number_from"] = _int(f[1])
    checks["account_number_to"] = _int(f[2])
    cur_ok = f[3] == "" or re.fullmatch(r"-?[0-9]{1,3}", f[3]) is not None
    checks["currency_code"] = (cur_ok, None if f[3] == "" or not cur_ok else Decimal(int(f[3])))
    checks["amount"] = _int(f[7])
    checks["transaction_dt"] = _ts(f[8])
    for name in ["account_number_from", "account_number_to", "currency_code", "amount",
                 "transaction_dt"]:
        if not checks[name][0]:
            return name, None
    return None, (_text(f[0], 100), checks["account_number_from"][1],
                  checks["account_number_to"][1], checks["currency_code"][1], _text(f[4], 100),
                  _text(f[5], 10), _text(f[6], 100), checks["amount"][1], checks["transaction_dt"][1])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines)
def test_parser_matches_plain_rules(spark, generated):
    rows, want = [("transactions_x.csv", 1, "header")], {}
    for i, (fields, extra, ending) in enumerate(generated):
        parts = list(fields)
        if extra < 0:
            parts = parts[:-1]
        elif extra > 0:
            parts.append("x")
        line = ",".join(parts) + ending
        rows.append(("transactions_x.csv", i + 2, line))
        result = expected(line)
        if result is not None:
            want[i + 2] = result
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r.line_no: (r.reason, None if not r.good else tuple(r)[5:])
           for r in landing.parse_transaction_lines(df).collect()}
    assert got == want


DATE_OK = ["2025-04-10", "2024-02-29", "2025-12-31"]
DATE_BAD = ["2025-02-29", "10.04.2025", "2025-4-10", "2025-04-10 00:00:00", "20250410"]
RATE_OK = ["0.5", "1", "+1.25", "-0.125", "007.50"]
RATE_BAD = ["abc", "1.", ".5", "1e3", "1,5", " 1"]
rate_lines = st.lists(st.tuples(
    st.tuples(field(INT_OK, INT_BAD), field(INT_OK, INT_BAD), field(DATE_OK, DATE_BAD),
              field(RATE_OK, RATE_BAD)),
    st.sampled_from([0, 0, -1, 1]), st.sampled_from(["", "\r"])), min_size=1, max_size=30)


def expected_rate(line):
    clean = line[:-1] if line.endswith("\r") else line
    if clean == "":
        return None
    f = clean.split(",")
    if len(f) != 4:
        return "field_count", None
    code, code_with = _int(f[0]), _int(f[1])
    if not code[0]:
        return "currency_code", None
    if not code_with[0]:
        return "currency_code_with", None
    day = None
    if f[2] != "":
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", f[2]) is None:
            return "date_update", None
        try:
            day = dt.datetime.strptime(f[2], "%Y-%m-%d")
        except ValueError:
            return "date_update", None
    rate = None
    if f[3] != "":
        if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", f[3]) is None:
            return "currency_with_div", None
        rate = float(f[3])
    return None, (code[1], code_with[1], day, rate)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rate_lines)
def test_rate_parser_matches_plain_rules(spark, generated):
    rows, want = [("currencies_history.csv", 1, "header")], {}
    for i, (fields, extra, ending) in enumerate(generated):
        parts = list(fields)
        if extra < 0:
            parts = parts[:-1]
        elif extra > 0:
            parts.append("x")
        line = ",".join(parts) + ending
        rows.append(("currencies_history.csv", i + 2, line))
        result = expected_rate(line)
        if result is not None:
            want[i + 2] = result
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r.line_no: (r.reason, None if not r.good else tuple(r)[5:])
           for r in landing.parse_currency_lines(df).collect()}
    assert got == want
