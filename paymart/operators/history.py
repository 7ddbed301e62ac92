"""What the mart held after each of its publishes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

KEY = ["date_update", "currency_from"]
METRICS = ["amount_total", "cnt_transactions", "avg_transactions_per_account",
           "cnt_account_make_transactions"]


def stored_after_each(publishes: DataFrame, rows: DataFrame) -> DataFrame:
    """Mart rows with the number ``n`` of every publish after which they were stored.

    A row stays until the next publish of its day or of the whole mart. That span follows from
    the order of publishes of each day, so nothing is replayed one publish after another.
    """
    order = Window.orderBy("publish_id")
    later = order.rowsBetween(1, Window.unboundedFollowing)
    publishes = publishes.select("publish_id", "replaced_day", F.row_number().over(order).alias("n"))
    publishes = publishes.select("*", F.coalesce(
        F.min(F.when(F.col("replaced_day").isNull(), F.col("n"))).over(later),
        F.max("n").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        + 1).alias("next_full"))
    written = (rows.join(F.broadcast(publishes), "publish_id")
               .where("replaced_day IS NULL OR replaced_day = date_update"))
    one_day = publishes.where("replaced_day IS NOT NULL").select(
        F.col("replaced_day").alias("date_update"), "n")
    days = written.select("date_update", "n").unionByName(one_day).distinct()
    following = F.lead("n").over(Window.partitionBy("date_update").orderBy("n"))
    spans = written.join(days.select("date_update", "n", following.alias("next_day")),
                         ["date_update", "n"])
    return spans.select(*KEY, *METRICS, F.explode(F.sequence(
        "n", F.least("next_day", "next_full") - 1)).alias("n"))


def mart_history(publishes: DataFrame, rows: DataFrame) -> DataFrame:
    """Per publish and mart key, the stored metrics and whether the publish added, changed,
    removed or kept them. A removed key has no metrics."""
    stored = stored_after_each(publishes, rows)
    line = Window.partitionBy(*KEY).orderBy("n")
    values = F.struct(*METRICS)
    stored = stored.select(
        "*", F.when(F.lag("n").over(line) != F.col("n") - 1, "added")
        .when(F.lag("n").over(line).isNull(), "added")
        .when(~F.lag(values).over(line).eqNullSafe(values), "changed").otherwise("same")
        .alias("change"),
        (F.coalesce(F.lead("n").over(line), F.lit(0)) != F.col("n") + 1).alias("ends"))
    gone = stored.where("ends").select(
        *KEY, *(F.lit(None).cast(stored.schema[m].dataType).alias(m) for m in METRICS),
        (F.col("n") + 1).alias("n"), F.lit("removed").alias("change"))
    numbered = publishes.select("publish_id", "published_at", F.row_number().over(
        Window.orderBy("publish_id")).alias("n"))
    # the last publish has no successor at which its keys could be missing
    return (stored.drop("ends").unionByName(gone).join(F.broadcast(numbered), "n")
            .select("publish_id", "published_at", *KEY, *METRICS, "change"))
