"""Per-operation reports and row-level data checks on payments.

An operation is the set of status rows sharing an operation_id. Per-operation
results are single aggregations, so even an operation id repeated on a large
share of the rows is reduced map-side before the shuffle. The sequence report
(status transitions) orders rows only within (operation, hour) buckets and
stitches buckets together from per-bucket summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from paymart import constants, schemas
from paymart.functions import columns as C


def operation_latest_status(payments: DataFrame) -> DataFrame:
    """Per operation with a timed row: status at its latest time, first and latest
    times, and all its rows.

    Among rows sharing the latest time the smallest non-NULL status wins. That is
    one MIN over (-time, status is NULL, status), so the choice is made by the
    aggregation itself, map-side first.
    """
    pick = F.when(F.col("transaction_dt").isNotNull(),
                  F.struct((-C.epoch_micros("transaction_dt")).alias("neg_t"),
                           F.col("status").isNull().alias("no_status"),
                           F.col("status").alias("status")))
    agg = (payments.where(F.col("operation_id").isNotNull())
           .groupBy("operation_id")
           .agg(F.min(pick).alias("latest"),
                F.min("transaction_dt").alias("first_dt"),
                F.max("transaction_dt").alias("latest_dt"),
                F.count(F.lit(1)).alias("row_count")))
    return (agg.where(F.col("latest_dt").isNotNull())
            .select("operation_id", F.col("latest.status").alias("status"),
                    "first_dt", "latest_dt", "row_count"))


def operation_settlement_time(payments: DataFrame,
                              completed: str = constants.COMPLETED_STATUS) -> DataFrame:
    """Per operation with a timed completed row: seconds from its first event to
    its first completed event."""
    done_dt = F.min(F.when(C.is_completed("status", completed), F.col("transaction_dt")))
    agg = (payments.where(F.col("operation_id").isNotNull())
           .groupBy("operation_id")
           .agg(F.min("transaction_dt").alias("first_dt"), done_dt.alias("done_dt")))
    seconds = F.timestamp_diff("MICROSECOND", F.col("first_dt"), F.col("done_dt")) / F.lit(1e6)
    return (agg.where(F.col("done_dt").isNotNull())
            .select("operation_id", "first_dt", "done_dt", seconds.cast("double").alias("seconds")))


def inconsistent_operations(payments: DataFrame) -> DataFrame:
    """Operations whose rows disagree on sender, receiver, currency or amount
    (NULL counted as one value).

    Least and greatest values, kept in one pass, tell which operations disagree at all;
    distinct values are then counted over the rows of those operations only.
    """
    rows = payments.where(F.col("operation_id").isNotNull()).select(
        "operation_id", "account_number_from", "account_number_to", "currency_code", "amount")
    differing = F.lit(False)
    for name in rows.columns[1:]:
        some_null = F.count(name).between(1, F.count(F.lit(1)) - 1)
        differing = differing | some_null | F.coalesce(F.min(name) != F.max(name), F.lit(False))
    suspects = (rows.groupBy("operation_id").agg(differing.alias("differing"))
                .where("differing").select("operation_id"))
    return (rows.join(suspects, "operation_id", "left_semi")
            .groupBy("operation_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 C.null_as_value_count("account_number_from").alias("senders"),
                 C.null_as_value_count("account_number_to").alias("receivers"),
                 C.null_as_value_count("currency_code").alias("currencies"),
                 C.null_as_value_count("amount").alias("amounts")))


def status_transitions(payments: DataFrame, bucket_micros: int = 3_600_000_000) -> DataFrame:
    """How operations move between statuses: each pair of consecutive rows.

    Exact repeated rows count once. Rows are ordered by time, then status with
    NULL first; a NULL status is a value of its own.

    No step holds a whole operation, so an operation id repeated on a large share
    of the rows is still split over many tasks:

    * rows equal in (operation, time, status) are collapsed with their count k;
      whatever their order, they add k - 1 transitions status -> status;
    * consecutive keys inside one (operation, hour) bucket pair up with a window
      partitioned by (operation, bucket);
    * each bucket's first and last key are summarised per (operation, bucket), and
      a window over those summaries (one row per hour that has rows) pairs a
      bucket's first key with the previous bucket's last key.
    """
    rows = (payments.where(F.col("operation_id").isNotNull()
                           & F.col("transaction_dt").isNotNull())
            .dropDuplicates())
    keys = (rows.groupBy("operation_id", "transaction_dt", "status")
            .agg(F.count(F.lit(1)).alias("k"))
            .withColumn("bucket", F.floor(C.epoch_micros("transaction_dt") / F.lit(bucket_micros))))
    order = [F.col("transaction_dt").asc(), F.col("status").asc_nulls_first()]
    inner_w = Window.partitionBy("operation_id", "bucket").orderBy(*order)
    inner = (keys.select("operation_id", F.col("status").alias("to_status"),
                         F.lag("status").over(inner_w).alias("from_status"),
                         F.row_number().over(inner_w).alias("n"))
             .where(F.col("n") > 1)
             .select("operation_id", "from_status", "to_status", F.lit(1).alias("times")))
    repeats = (keys.where(F.col("k") > 1)
               .select("operation_id", F.col("status").alias("from_status"),
                       F.col("status").alias("to_status"), (F.col("k") - 1).alias("times")))
    sort_key = F.struct("transaction_dt", F.col("status").isNotNull().alias("has"), "status")
    edges = (keys.groupBy("operation_id", "bucket")
             .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last")))
    outer_w = Window.partitionBy("operation_id").orderBy("bucket")
    across = (edges.select("operation_id", F.col("first.status").alias("to_status"),
                           F.lag("last").over(outer_w).alias("prev"))
              .where(F.col("prev").isNotNull())
              .select("operation_id", F.col("prev.status").alias("from_status"), "to_status",
                      F.lit(1).alias("times")))
    pairs = inner.unionByName(repeats).unionByName(across)
    return (pairs.groupBy("from_status", "to_status")
            .agg(F.sum("times").cast("bigint").alias("transitions"),
                 F.count_distinct("operation_id").alias("operations")))


def duplicate_transaction_rows(payments: DataFrame) -> DataFrame:
    """Rows stored more than once with all nine values equal (NULL equal to NULL)."""
    cols = [f.name for f in schemas.TRANSACTIONS.fields]
    return (payments.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def overlong_text_values(payments: DataFrame,
                         lengths: dict[str, int] | None = None) -> DataFrame:
    """Distinct text values longer than their column's declared length (in code
    points), with how many rows hold each."""
    lengths = lengths or constants.TEXT_LENGTHS
    cells = payments.select(F.explode(F.array(*[
        F.when(F.length(name) > limit, F.struct(F.lit(name).alias("column_name"),
                                                F.col(name).alias("value")))
        for name, limit in lengths.items()])).alias("cell")).where(F.col("cell").isNotNull())
    return (cells.groupBy(F.col("cell.column_name").alias("column_name"),
                          F.col("cell.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select("column_name", "value", F.length("value").cast("int").alias("length"),
                    "row_count"))


def clean_operations(payments: DataFrame) -> DataFrame:
    """One row per operation, each column filled on its own from the operation's events.

    A column takes its latest usable value, the smallest one if several rows share that time;
    events without a time come before all others. Country, status and type are compared
    without outer spaces and in lower case. All columns are found in one aggregation.
    """
    texts = {c: F.nullif(F.lower(F.trim(c)), F.lit(""))
             for c in ("country", "status", "transaction_type")}
    accounts = {c: F.when(F.col(c) > 0, F.col(c))
                for c in ("account_number_from", "account_number_to")}
    columns = ["account_number_from", "account_number_to", "currency_code", "country", "status",
               "transaction_type", "amount"]
    rows = payments.where(F.col("operation_id").isNotNull()).withColumns(texts | accounts)
    age = F.coalesce(-C.epoch_micros("transaction_dt"), F.lit(2 ** 63 - 1))
    latest = [F.min(F.when(F.col(c).isNotNull(), F.struct(age.alias("age"), F.col(c).alias("value"))))
              .getField("value").alias(c) for c in columns]
    return rows.groupBy("operation_id").agg(
        *latest, F.min("transaction_dt").alias("first_dt"),
        F.max("transaction_dt").alias("last_dt"))
