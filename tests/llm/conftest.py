"""A small corpus with the odd rows that every corpus operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, starts string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def corpus_rows():
    """Copies, near copies, shared passages, repeated lines, periodic, long, empty and null
    texts, null ids and sources, a repeated row, and a column named like an internal one.
    All text is made up for the tests."""
    rng = random.Random(11)
    shared = sentence(rng, 60)
    texts = [sentence(rng, rng.randint(1, 200)) for _ in range(30)]
    texts += [texts[3], texts[3], texts[5] + " tail", f"{texts[6]}\n{shared}\nend",
              f"start\n{shared}\t{texts[7]}", "ab cd " * 300, "", None, " \n\t ", "x",
              sentence(rng, 6000), f"{texts[8]}\n{texts[8]}\n{texts[8]}", "één øre 東京 " * 40]
    texts.append(texts[12].replace(" ", " zz ", 1))
    rows = [(i, t, "en", None if i % 9 == 0 else f"s{i % 3}", len(t or ""), "x")
            for i, t in enumerate(texts)]
    return [*rows, rows[4], (None, texts[9], None, None, 1, None), (None, None, None, None, None,
                                                                    None)]


@pytest.fixture(scope="session")
def corpus(spark, corpus_rows):
    return spark.createDataFrame(corpus_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
