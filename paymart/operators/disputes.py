"""Follow disputed money through later payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from paymart import constants
from paymart.functions import columns as C
from paymart.session import unique_location

KEY = ["operation_id", "account_number_from", "account_number_to", "currency_code"]
DISPUTED_STATUS = "chargeback"


def transfers(payments: DataFrame) -> DataFrame:
    """One row per transfer of valid payment rows: when it started and whether it was ever
    disputed or completed."""
    ever = {"disputed": DISPUTED_STATUS, "completed": constants.COMPLETED_STATUS}
    return (payments.where(C.valid_accounts()).dropna(subset=["operation_id", "currency_code",
                                                              "transaction_dt"])
            .groupBy(*KEY).agg(F.min("transaction_dt").alias("started_at"), *(
                F.coalesce(F.max(F.col("status") == s), F.lit(False)).alias(n)
                for n, s in ever.items())))


def next_transfers(sent: DataFrame, received: DataFrame, hours: int = 24) -> DataFrame:
    """The transfers of ``sent`` whose sender received one of ``received`` in the same currency
    earlier, by at most ``hours``.

    Both are laid along time per account, currency and stretch of ``hours``; what was received
    counts in its own stretch and the next one. So even the busiest account is dealt over as
    many tasks as there are stretches, and no pairs are built.
    """
    length = hours * 3_600_000_000
    place = ["account", "currency_code", "stretch"]
    stretch = F.floor(C.epoch_micros("started_at") / F.lit(length))
    out = sent.select("*", F.col("account_number_from").alias("account"),
                      stretch.alias("stretch"))
    came = (received.select(F.col("account_number_to").alias("account"), "currency_code",
                            F.col("started_at").alias("came_at"),
                            F.explode(F.array(stretch, stretch + 1)).alias("stretch")).distinct())
    out = out.join(came.select(*place).distinct(), place, "left_semi")
    # at equal times what is sent comes first, so it does not follow from what is received
    before = Window.partitionBy(*place).orderBy(
        F.coalesce("came_at", "started_at"), F.col("came_at").isNotNull())
    latest = F.max("came_at").over(before)
    return (out.unionByName(came, allowMissingColumns=True)
            .select(*sent.columns, "came_at", latest.alias("latest"))
            .where(F.col("came_at").isNull() & (F.timestamp_diff(
                "MICROSECOND", F.col("latest"), F.col("started_at")) <= length))
            .select(*sent.columns))


def trace_disputed(spark: SparkSession, payments: DataFrame, hours: int = 24) -> DataFrame:
    """Disputed transfers (``hops`` 0) and every completed transfer that their money may have
    moved on by: each was sent within ``hours`` after its sender received a traced one.

    Each round adds one hop and goes on until a round adds nothing, however long the chains.
    Rounds are stored in the shared folder, so a lost executor repeats one round at most.
    """
    folder = unique_location(spark, "disputes")
    transfers(payments).withColumn("id", F.monotonically_increasing_id()).write.parquet(
        f"{folder}/transfers")
    every = spark.read.parquet(f"{folder}/transfers")
    completed = every.where("completed AND NOT disputed")
    every.where("disputed").write.parquet(f"{folder}/traced/hops=0")
    hops = 0
    while True:
        traced = spark.read.schema(every.schema).parquet(
            *(f"{folder}/traced/hops={k}" for k in range(hops + 1)))
        last = spark.read.schema(every.schema).parquet(f"{folder}/traced/hops={hops}")
        if last.isEmpty():
            break
        hops += 1
        open_ones = completed.join(traced.select("id"), "id", "left_anti")
        next_transfers(open_ones, last, hours).write.parquet(f"{folder}/traced/hops={hops}")
    schema = StructType([*every.schema.fields, StructField("hops", IntegerType())])
    return spark.read.schema(schema).parquet(f"{folder}/traced").select(*KEY, "started_at", "hops")
