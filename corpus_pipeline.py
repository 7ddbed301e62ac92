"""Prepare a corpus for training: five stages over the ``documents`` table.

Each stage reads what the one before it kept and is written as Parquet before the next
begins, so a lost executor or a restart repeats one stage only. All stages but the last
return the columns of ``documents``; the last returns the training mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from paymart.llm import decontamination, language, line_dedup, mixing, simhash
from paymart.session import unique_location


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language is recognised: no letters, or no better guess
    than chance between the two likeliest. Null and empty texts go; repeated rows stay."""
    columns = [c for c in ("doc_id", "text", "lang") if c in docs.columns]
    model = language.fit_languages(docs.select(*columns))
    if model is None:
        return docs
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = language.identify_languages(rows, model)
    return found.where("lang_pred <> 'und' AND score >= 0.5").select("row.*")


def _keyed(docs: DataFrame) -> DataFrame:
    """The stored rows with a ``_row`` key of their own, as ids may be null or repeated."""
    return docs.withColumn("_row", F.monotonically_increasing_id())


def unique_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that a document stored earlier has; the documents stay."""
    rows = _keyed(docs).withColumnRenamed("doc_id", "_id").withColumnRenamed("_row", "doc_id")
    kept = line_dedup.drop_repeated_lines(rows).drop("doc_id").withColumnRenamed("_id", "doc_id")
    return (kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the smallest doc_id, nulls last."""
    rows = _keyed(docs)
    groups = (simhash.near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"))
              .select(F.col("doc_id").alias("_row"), "component_id"))
    first = (groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row"))
                  .alias("first")).select("first._row"))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows = _keyed(docs)
    leaks = decontamination.find_benchmark_items(
        rows.select(F.col("_row").alias("doc_id"), "text"), benchmark)
    return (rows.join(leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti")
            .select(*docs.columns))


def training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' words in training order, sources mixed to their target weights.
    Null and empty texts give none; rows with one id, or without, each count."""
    rows = docs.withColumnRenamed("doc_id", "_id").withColumn("doc_id",
                                                              F.monotonically_increasing_id())
    return mixing.mixed_texts(rows, mixing.mix_sources(rows), "_id")


STAGES = [("known_language", known_language), ("unique_lines", unique_lines),
          ("one_of_each_group", one_of_each_group), ("without_benchmarks", without_benchmarks),
          ("training_mix", training_mix)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = unique_location(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
