"""Bounded samples of labelled rows, for fitting a model in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def sample_each(rows: DataFrame, label: str, key: list[str], size: int) -> DataFrame:
    """At most ``size`` rows of each label, chosen by the hash of ``key``.

    The labels are counted first. A row's hash then tells on the spot whether it can be among
    the chosen, so only about that many rows of a label move, however many it has. Rows equal
    in ``key`` share their hash; give an id to tell copies apart.
    """
    counts = rows.groupBy(F.col(label).alias("_label")).agg(F.count(F.lit(1)).alias("_rows"))
    place = F.xxhash64(*key)
    # enough to hold the smallest ``size`` hashes in all but one of a billion cases
    reach = (size + 6 * size ** 0.5 + 20) / F.col("_rows")
    near = (rows.join(F.broadcast(counts), F.col(label) == F.col("_label"))
            .where(F.shiftrightunsigned(place, 11) / F.lit(2.0 ** 53) < reach)
            .withColumn("_place", F.shiftrightunsigned(place, 1)))
    order = Window.partitionBy(label).orderBy("_place")
    return (near.withColumn("_turn", F.row_number().over(order)).where(F.col("_turn") <= size)
            .select(*rows.columns))
