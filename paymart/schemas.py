"""Typed schemas of the stored tables and the mart."""

from pyspark.sql import functions as F, types as T

TRANSACTIONS = T.StructType([
    T.StructField("operation_id", T.StringType()),
    T.StructField("account_number_from", T.LongType()),
    T.StructField("account_number_to", T.LongType()),
    T.StructField("currency_code", T.DecimalType(3, 0)),
    T.StructField("country", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("amount", T.LongType()),
    T.StructField("transaction_dt", T.TimestampNTZType()),
])

CURRENCIES = T.StructType([
    T.StructField("currency_code", T.LongType()),
    T.StructField("currency_code_with", T.LongType()),
    T.StructField("date_update", T.TimestampNTZType()),
    T.StructField("currency_with_div", T.DoubleType()),
])

GLOBAL_METRICS = T.StructType([
    T.StructField("date_update", T.DateType()),
    T.StructField("currency_from", T.LongType()),
    T.StructField("amount_total", T.DecimalType(17, 0)),
    T.StructField("cnt_transactions", T.LongType()),
    T.StructField("avg_transactions_per_account", T.DecimalType(17, 3)),
    T.StructField("cnt_account_make_transactions", T.LongType()),
])

LANDING_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

IMPORT_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("logical_date", T.DateType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("step", T.StringType()),
    T.StructField("attempt", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
])

FILE_DELIVERIES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

MART_PUBLISHES = T.StructType([
    T.StructField("publish_id", T.LongType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("replaced_day", T.DateType()),
])

MART_PUBLISHED_ROWS = T.StructType([T.StructField("publish_id", T.LongType()),
                                    *GLOBAL_METRICS.fields])

# Name of the stored day-partition column of staging and core tables.
PART_COLUMN = "part_date"


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL, e.g. for CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def conform(df, schema: T.StructType):
    """Select the schema's columns in its order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
