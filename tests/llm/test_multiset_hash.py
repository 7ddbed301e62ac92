"""Multiset fingerprints: order, edits and likeness."""

from __future__ import annotations

import random

from paymart.llm.multiset_hash import edited, fingerprint, likeness
from tests.llm.conftest import sentence


def test_order_of_paragraphs_does_not_matter(spark):
    rows = [("a b\nc d e f g h\na b", "a b\na b\nc d e f g h"), ("x", "x"), (None, ""),
            ("a\nb", "a b"), ("a\na", "a"), ("a\n", "a"), (" ", ""), ("é", "e")]
    got = spark.createDataFrame(rows, "l string, r string").select(
        fingerprint("l").alias("l"), fingerprint("r").alias("r")).select(
        "l", "r", likeness("l", "r").alias("near")).collect()
    assert [r.l == r.r for r in got] == [True] * 3 + [False] * 5
    # all words in common, though one text has an empty paragraph more
    assert [r.near == 1 for r in got] == [True] * 3 + [False, False, True, False, False]


def test_edits_follow_without_the_rest_of_the_text(spark):
    rng = random.Random(5)
    p = [sentence(rng, rng.randint(1, 40)) for _ in range(9)]
    df = spark.createDataFrame([("\n".join(p[:6]), "\n".join(p[6:]), p[2], "\n".join(
        [p[8], *p[:2], *p[3:8]]))], "old string, added string, removed string, new string")
    row = df.select(*(fingerprint(c).alias(c) for c in df.columns)).select(
        edited("old", "added", "removed").alias("followed"), "new",
        edited("old", "removed", "removed").alias("same"), "old").first()
    assert row.followed == row.new != row.old == row.same


def test_likeness_estimates_the_shared_part(spark):
    rng = random.Random(6)
    rows = []
    for k in range(200):
        lines = [sentence(rng, 20) for _ in range(20)]
        kept = k % 21
        rows.append((kept / 20, "\n".join(lines), "\n".join(
            lines[:kept] + [sentence(rng, 20) for _ in range(20 - kept)])))
    got = spark.createDataFrame(rows, "share double, l string, r string").select(
        "share", likeness(fingerprint("l"), fingerprint("r")).alias("near")).collect()
    assert max(abs(r.near - r.share) for r in got) < 0.25
    assert sum(abs(r.near - r.share) for r in got) / len(got) < 0.06


def test_odd_rows(corpus, corpus_rows, no_documents):
    got = corpus.select("text", fingerprint("text").alias("f")).collect()
    assert len({r.f for r in got}) == len({r[1] or "" for r in corpus_rows})
    assert no_documents.select(fingerprint("text")).collect() == []
