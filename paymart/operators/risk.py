"""Risk of a payment operation ending blocked.

Operations are labelled by their final status (as in the latest-status
report): 1 for exactly 'blocked', 0 for exactly 'done'. A logistic regression
is trained on operations that started before a cutoff day and scores every
operation that started on or after it. Status never enters the features.

Features are built per operation with one aggregation over its rows (the
values of its earliest row: type, country, currency, amount, account ranges);
no feature is derived from any status. Training runs on Spark ML (L-BFGS over
distributed partial gradients), so no operation passes through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from paymart.functions import columns as C
from paymart.operators.operations import operation_latest_status
from paymart.session import checkpoint_root

DEFAULT_CUTOFF = dt.date(2025, 5, 10)
BLOCKED = "blocked"
COMPLETED = "done"
CATEGORIES = ["transaction_type", "country", "currency"]
LARGE_ACCOUNT = 2 ** 31


def operation_features(payments: DataFrame) -> DataFrame:
    """Per operation with a timed row: first_dt, label (or NULL) and raw features."""
    latest = operation_latest_status(payments)
    first_row = (payments.where(F.col("operation_id").isNotNull()
                                & F.col("transaction_dt").isNotNull())
                 .groupBy("operation_id")
                 .agg(F.min_by(F.struct(
                     "account_number_from", "account_number_to", "currency_code", "country",
                     "transaction_type", "amount"), "transaction_dt").alias("r")))
    label = (F.when(F.col("status") == BLOCKED, 1.0)
             .when(F.col("status") == COMPLETED, 0.0))
    return latest.join(first_row, "operation_id").select(
        "operation_id", F.col("first_dt"), label.alias("label"),
        F.col("r.account_number_from").alias("sender"),
        F.lower(F.trim(F.coalesce(F.col("r.transaction_type"), F.lit("?"))))
        .alias("transaction_type"),
        F.lower(F.trim(F.coalesce(F.col("r.country"), F.lit("?")))).alias("country"),
        F.coalesce(F.col("r.currency_code").cast("string"), F.lit("?")).alias("currency"),
        F.coalesce(F.log1p(C.abs_amount(F.col("r.amount")).cast("double")), F.lit(0.0))
        .alias("log_amount"),
        F.coalesce(F.col("r.amount") < 0, F.lit(False)).cast("double").alias("negative"),
        F.coalesce(F.col("r.amount").isNull(), F.lit(True)).cast("double").alias("no_amount"),
        F.coalesce(F.col("r.account_number_from") > LARGE_ACCOUNT, F.lit(False)).cast("double")
        .alias("large_sender"),
        F.coalesce(F.col("r.account_number_to") > LARGE_ACCOUNT, F.lit(False)).cast("double")
        .alias("large_receiver"),
        F.coalesce(F.col("r.account_number_from") <= 0, F.lit(True)).cast("double")
        .alias("bad_sender"),
    )


def blocked_scores(payments: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF,
                   max_iter: int = 50) -> DataFrame:
    """Score every operation starting on or after ``cutoff``; higher is riskier."""
    checkpoint_root(payments.sparkSession)
    # features feed several passes (indexers, optimizer, scoring): compute them once
    ops = operation_features(payments).checkpoint()
    before = F.col("first_dt") < F.lit(cutoff).cast("timestamp_ntz")
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
                for c in CATEGORIES]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORIES],
                            outputCols=[f"{c}_vec" for c in CATEGORIES], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORIES]
        + ["log_amount", "negative", "no_amount", "large_sender", "large_receiver",
           "bad_sender"],
        outputCol="features")
    model = Pipeline(stages=[*indexers, encoder, assembler,
                             LogisticRegression(maxIter=max_iter, regParam=0.001)]) \
        .fit(ops.where(before & F.col("label").isNotNull()))
    scored = model.transform(ops.where(~before))
    return scored.select("operation_id",
                         vector_to_array("probability")[1].alias("score"))
