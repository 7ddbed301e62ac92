"""Shared fixtures: a local Spark session, the test tables and a DuckDB runner."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

PROJECT_TABLES = ["payments", "fx_rates", "landing_files", "mart_snapshot", "import_runs",
                  "file_deliveries", "mart_publishes", "mart_published_rows",
                  "import_run_counts"]

#: The days that the SQL statements of jobs are written for.
DAY = dt.date(2025, 4, 10)
DAY_JOBS = {"stage_transactions_day", "stage_currencies_day", "promote_transactions_day",
            "promote_currencies_day", "import_day", "daily_import_and_mart",
            "global_metrics_day_upsert"}


def job_days(name: str) -> dict[str, dt.date]:
    """The day arguments of a job, for comparison with its SQL statement."""
    if name == "backfill_day_range":
        return {"first": dt.date(2025, 3, 1), "last": dt.date(2025, 5, 31)}
    if name == "retire_old_data":
        return {"cutoff": dt.date(2025, 4, 1)}
    if name == "erase_account_numbers":
        return {"accounts": [900000001, 900000002]}
    return {"day": DAY} if name in DAY_JOBS else {}


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; taken from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .appName("paymart-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="paymart-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with the project tables of ``data_dir`` as views."""
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    return v


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def values_close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
        fa, fb = float(a), float(b)
        if isinstance(a, Decimal) and isinstance(b, Decimal) and a.as_tuple().exponent == 0:
            return abs(a - b) <= max(Decimal(1), Decimal(abs(fb) * rel))
        return abs(fa - fb) <= max(abs(fb) * rel, 1e-12)
    return a == b


def assert_rows_equal(actual: list[tuple], expected: list[tuple], rel: float = 1e-9):
    """Order-free comparison of row multisets, with a relative tolerance on numbers."""
    actual = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    expected = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        assert all(values_close(x, y, rel) for x, y in zip(a, e)), f"{a} != {e}"
