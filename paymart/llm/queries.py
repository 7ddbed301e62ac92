"""The corpus operators as jobs over the stored ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from paymart.llm import (byte_dedup, decontamination, language, line_dedup, mixing, outliers,
                         secrets, simhash, substring_dedup, toxicity)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words a mix of all sources by weight takes."""
    taken = mixing.words_taken(mixing.mix_sources(_table(spark, data_dir, "documents")))
    return taken.select("doc_id", "size", "source_size",
                        F.col("share").alias("target"), "taken", "source")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words left without passages of 13 words that an earlier one has."""
    kept = substring_dedup.drop_repeated_passages(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its counts and whether the quality rules keep it."""
    return outliers.judge_quality(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the group of near duplicates it is in."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many secrets of each known form it has and where all secrets are."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id", *(_count(kind) for kind in ("assign", "access", "hex")),
        F.sha2(secrets.span_list(known), 256).alias("base_sha256"),
        secrets.span_list(F.col("spans")).alias("spans"))


def _count(kind: str):
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its predicted language; a quarter of the documents is never learnt from."""
    documents = _table(spark, data_dir, "documents")
    learn = language.learnable("doc_id", 4, 2)
    model = language.fit_languages(documents.where(learn).select("doc_id", "text", "lang"))
    return (language.identify_languages(documents.select("doc_id", "text"), model)
            .select("doc_id", (~learn).alias("held_out"), "lang_pred", "score"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the bytes left without strings of 400 bytes that occur elsewhere."""
    kept = byte_dedup.drop_repeated_strings(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its toxicity; a fifth of the labelled documents is never learnt from."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    learn = language.learnable("doc_id", 5, 0)
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    weights = toxicity.fit_toxicity(documents, labels.where(learn))
    scored = toxicity.score_toxicity(documents, weights)
    return scored.select("doc_id", (~learn).alias("held_out"),
                         F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its score and overlaps."""
    return decontamination.find_benchmark_items(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")).drop("id")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its text without lines that an earlier place has, near copies included."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(documents)
