"""paymart: a Spark-native batch and streaming engine for payment transactions.

It loads delivered CSV lines into typed, day-partitioned staging and core tables,
replaces and promotes single days repeatably, and builds the daily per-currency
metrics mart (converted turnover, distinct operations, operations per sender and
senders with a completed payment), plus the data-quality, rate and activity
reports a payments data team runs around that mart.

Layout:
    sources/    typed readers for stored tables and the landing-line parser
    functions/  reusable column expressions (validity rules, exact rounding)
    operators/  DataFrame -> DataFrame building blocks
    plans/      jobs: catalog tables, day staging and promotion, reports
    streaming/  Structured Streaming variants of the incremental jobs
"""

__version__ = "0.1.0"
