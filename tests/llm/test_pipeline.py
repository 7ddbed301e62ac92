"""Stages of the corpus pipeline on rows whose ids are null or repeated."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.conftest import sentence


def test_stages_decide_by_row(spark, tmp_path):
    rng = random.Random(4)
    a, b, c, d, e = (sentence(rng, 40) for _ in range(5))
    rows = [(None, a), (None, a), (7, b), (7, b), (3, c), (None, d), (9, e), (4, e), (7, None)]
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(path)
    docs = spark.read.parquet(path)
    kept = corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path)).collect()
    expected = [(None, a), (7, b), (3, c), (None, d), (4, e), (7, None)]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, expected))

    spark.createDataFrame([(1, a), (2, b)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, clean))) == sorted(map(str, rows[4:]))


def test_lines_of_documents_with_one_id_are_kept_apart(spark, tmp_path):
    rng = random.Random(6)
    a, b, c = (sentence(rng, 20) for _ in range(3))
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame([(5, f"{a}\n{b}", 0), (5, f"{c}\n{a}", 0), (None, b, 0)],
                          "doc_id long, text string, n_chars long").coalesce(1).write.parquet(path)
    got = corpus_pipeline.unique_lines(spark, spark.read.parquet(path), str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (5, f"{a}\n{b}", len(a) + len(b) + 1), (5, c, len(c)), (None, "", 0)]))


def test_language_stage_keeps_a_score_column_of_the_documents(spark, tmp_path):
    rng = random.Random(7)
    rows = [(k, sentence(rng, 30) if k % 9 else "12 3", "en" if k % 2 else "xx", 7, "p")
            for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score long, "
                                       "lang_pred string")
    kept = corpus_pipeline.known_language(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    found = kept.collect()
    assert found and {(r.score, r.lang_pred) for r in found} == {(7, "p")}
    assert all(r.doc_id % 9 for r in found)


def test_training_mix_takes_every_row_of_one_id(spark, tmp_path):
    rows = [(5, "a b c", "s"), (5, "d e f", "s"), (None, "g h i", "s"), (None, None, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "d"))
    mix = corpus_pipeline.training_mix(spark, spark.read.parquet(str(tmp_path / "d")), "")
    assert sorted((str(r.doc_id), r.text) for r in mix.collect()) == [
        ("5", "a b c"), ("5", "d e f"), ("None", "g h i")]
