"""The blocked-operation model scores later operations better than chance."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from paymart.operators import risk
from paymart.sources import tables


def test_held_out_auc(spark, odd_dir):
    payments = tables.payments(spark, odd_dir)
    scores = risk.blocked_scores(payments)
    ops = risk.operation_features(payments)
    later = ops.where(F.col("first_dt") >= F.lit(risk.DEFAULT_CUTOFF).cast("timestamp_ntz"))
    assert scores.count() == later.count()
    assert scores.select("operation_id").distinct().count() == scores.count()
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).isEmpty()
    labelled = scores.join(ops.select("operation_id", "label"), "operation_id") \
        .where(F.col("label").isNotNull())
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label") \
        .evaluate(labelled)
    assert auc >= 0.65
