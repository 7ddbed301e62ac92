"""Periodic runs of words against a search over every period."""

from __future__ import annotations

import random

import numpy as np

from paymart.llm import periodic


def _runs(words: list) -> list[tuple[int, int, int]]:
    """All runs of four periods and six words, smallest periods first, by definition."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                length = i - start + q
                if length >= max(6, 4 * q) and not any(
                        a <= start and start + length <= a + n and q % p == 0
                        for a, n, p in found):
                    found.append((start, length, q))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_lyndon_lengths_equal_comparison_of_suffixes():
    rng = random.Random(1)
    for _ in range(500):
        s = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(25))]
        expected = [next((j for j in range(i + 1, len(s)) if s[j:] < s[i:]), len(s)) - i
                    for i in range(len(s))]
        assert periodic.lyndon_lengths(np.array(s, np.int64)).tolist() == expected


def test_runs_of_random_texts(spark):
    rng = random.Random(2)
    texts = []
    for k in range(300):
        words = rng.choices("abc", k=rng.randrange(40)) if k % 3 else rng.choices("ab", k=15)
        root = rng.choices("abcd", k=rng.randint(1, 6))
        at = rng.randint(0, len(words))
        words[at:at] = (root * 9)[:rng.randint(0, 9 * len(root))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in periodic.find_runs(df).collect():
        words = texts[r.doc_id].split()
        runs = _runs(words)
        gone = {i for a, n, q in runs for i in range(a + q, a + n)}
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), runs)
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_odd_rows(spark, corpus, corpus_rows, no_documents):
    got = periodic.find_runs(corpus.withColumnRenamed("starts", "runs"))
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "runs", "n_words",
                           "collapsed"]
    expected = sorted((str(r[0]), [(0, 600, 2)] if r[1] == "ab cd " * 300 else
                       [(0, 120, 3)] if "東" in (r[1] or "") else []) for r in corpus_rows)
    assert sorted((str(r.doc_id), [tuple(x) for x in r.runs]) for r in got.collect()) == expected
    assert periodic.find_runs(no_documents).collect() == []
