"""Streaming jobs: final state equals the batch result, across restarts and replays."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from paymart import schemas
from paymart.plans import streams
from paymart.session import unique_location
from paymart.sources import landing, tables
from paymart.streaming import payments as payment_stream
from paymart.streaming import stuck


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _split(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in arrival order, one folder per delivery."""
    with_id = df.withColumn("_n", F.monotonically_increasing_id())
    bounds = with_id.agg(F.min("_n"), F.max("_n")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    paths = []
    for i in range(parts):
        lo = bounds[0] + i * step
        path = f"{folder}/part{i}"
        (with_id.where((F.col("_n") >= lo) & (F.col("_n") < lo + step)).drop("_n")
         .coalesce(1).write.parquet(path))
        paths.append(path)
    return paths


def test_stream_staging_equals_batch_load_and_quarantine(spark, small_dir):
    lines = tables.landing_files(spark, small_dir)
    work = tempfile.mkdtemp(prefix="paymart-stage-")
    _split(spark, lines.orderBy("file_name"), f"{work}/in", 2)
    stream = streams.landing_stream.line_stream_from_table(spark, f"{work}/in/part*", 1)
    staging, quarantine = streams.stage_transactions(spark, stream, f"{work}/out")
    loaded = landing.load_transactions(lines).withColumn(
        "part_date", F.col("transaction_dt").cast("date"))
    assert same_rows(staging, loaded)
    bad = landing.bad_lines(lines).where(F.col("target_table") == "transactions")
    assert same_rows(quarantine.select(*bad.columns), bad)
    # running again over the same deliveries adds nothing
    stream = streams.landing_stream.line_stream_from_table(spark, f"{work}/in/part*", 1)
    staging, _ = streams.stage_transactions(spark, stream, f"{work}/out")
    assert staging.count() == loaded.count()


def test_raw_files_stream_into_numbered_lines(spark):
    folder = tempfile.mkdtemp(prefix="paymart-raw-")
    # made-up delivery files for the test
    with open(f"{folder}/transactions_20250301_a.csv", "w") as f:
        f.write("header\nop1,1,2,410,x,done,t,5,2025-03-01 10:00:00.1234\nbad,line\n")
    with open(f"{folder}/transactions_20250302_b.csv", "w") as f:
        f.write("header\r\nop2,3,4,420,y,queued,t,-7,2025-03-02 11:00:00\r\n")
    stream = streams.landing_stream.line_stream_from_files(spark, folder)
    staging, quarantine = streams.stage_transactions(spark, stream, f"{folder}-out")
    got = {(r.file_name, r.line_no, r.operation_id, str(r.transaction_dt))
           for r in staging.collect()}
    assert got == {("transactions_20250301_a.csv", 2, "op1", "2025-03-01 10:00:00.123000"),
                   ("transactions_20250302_b.csv", 2, "op2", "2025-03-02 11:00:00")}
    assert [(r.file_name, r.line_no) for r in quarantine.collect()] == \
        [("transactions_20250301_a.csv", 3)]


def test_streams_without_any_good_row_return_empty_tables(spark):
    """Made-up input: only payments with invalid accounts, and only bad lines."""
    work = unique_location(spark, "empty-streams")
    spark.createDataFrame([("x", 0, 2, None, None, "done", "t", 5, None)],
                          schemas.TRANSACTIONS).write.parquet(f"{work}/payments")
    got = streams.daily_operations(spark, f"{work}/payments", f"{work}/a")
    assert got.columns == streams.OPERATIONS_COLUMNS and got.isEmpty()
    rates = spark.createDataFrame([], schemas.CURRENCIES)
    got = streams.global_metrics(spark, f"{work}/payments", rates, f"{work}/b")
    assert got.schema.names == schemas.GLOBAL_METRICS.names and got.isEmpty()

    spark.createDataFrame([("transactions_1.csv", k, "bad") for k in (1, 2)],
                          schemas.LANDING_LINES).write.parquet(f"{work}/landing_files.parquet")
    staged = streams.stream_stage_transactions(spark, work)
    assert staged.columns[:2] == ["file_name", "line_no"] and staged.isEmpty()


def test_stuck_operations_over_restarts_merges_and_replays(spark, odd_dir):
    payments = tables.payments(spark, odd_dir)
    folder = tempfile.mkdtemp(prefix="paymart-stuck-")
    _split(spark, payments, f"{folder}/landing", 5)
    sink = stuck.OperationsSink(spark, f"{folder}/work", merge_every=2)
    assert sink.read().isEmpty()
    for parts in ("[01]", "[0-4]"):  # the second run finds three more deliveries
        payment_stream.run_to_end(
            payment_stream.payment_stream(spark, f"{folder}/landing/part{parts}", 1), sink,
            f"{folder}/work/checkpoint")
    expected = stuck.stuck(stuck.summarise(payments))
    assert same_rows(sink.read(), expected) and not expected.isEmpty()
    sink(spark.read.parquet(f"{folder}/landing/part3"), 3)
    assert same_rows(sink.read(), expected)
