"""Deduplication of passages, strings, lines and documents against brute force."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash

from paymart.llm import byte_dedup, line_dedup, simhash, substring_dedup
from paymart.llm.run_index import longest_matches

LAST = 1 << 62


def _covered(length: int, starts, width: int) -> list[bool]:
    cover = [False] * length
    for s in starts:
        cover[s:s + width] = [True] * width
    return cover


def test_passages_of_earlier_documents_go(corpus, corpus_rows):
    width = 13
    docs = [(LAST if r[0] is None else r[0], (r[1] or "").encode().split()) for r in corpus_rows]
    first = {}
    for i, w in docs:
        for k in range(len(w) - width + 1):
            key = tuple(w[k:k + width])
            first[key] = min(first.get(key, i), i)
    expected = Counter()
    for (i, w), row in zip(docs, corpus_rows):
        cover = _covered(len(w), [k for k in range(len(w) - width + 1)
                                  if first[tuple(w[k:k + width])] < i], width)
        kept = b" ".join(x for x, c in zip(w, cover) if not c).decode()
        expected[row[0], len(w), sum(cover), kept] += 1
    got = Counter(map(tuple, substring_dedup.drop_repeated_passages(corpus, width).collect()))
    assert got == expected


def test_strings_that_stand_elsewhere_go(corpus, corpus_rows):
    width = 150
    docs = [(r[1] or "").encode() for r in corpus_rows]
    seen = Counter(t[k:k + width] for t in docs for k in range(len(t) - width + 1))
    expected = Counter()
    for row, t in zip(corpus_rows, docs):
        cover = _covered(len(t), [k for k in range(len(t) - width + 1)
                                  if seen[t[k:k + width]] > 1], width)
        runs = sum(c and (k == 0 or not cover[k - 1]) for k, c in enumerate(cover))
        expected[row[0], len(t), sum(cover), runs,
                 bytes(b for b, c in zip(t, cover) if not c)] += 1
    got = Counter((*r[:4], bytes(r[4])) for r in
                  byte_dedup.drop_repeated_strings(corpus, width).collect())
    assert got == expected


def test_matching_statistics_equal_pairwise_comparison():
    rng = random.Random(3)
    for _ in range(60):
        base = "".join(rng.choices("ab", k=30))
        parts = [base[a:a + rng.randint(0, 20)].encode() for a in rng.choices(range(25), k=4)]
        suffixes = [(i, j, p[j:]) for i, p in enumerate(parts) for j in range(len(p))]
        expected = [max([len(os.path.commonprefix([x[2], y[2]])) for y in suffixes
                         if y[:2] != x[:2]] or [0]) for x in suffixes]
        offsets = np.cumsum([0] + [len(p) for p in parts])
        got = longest_matches(np.frombuffer(b"".join(parts), np.uint8), offsets)
        assert got.tolist() == expected


def _fingerprint(text) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 3]), 42)
              for k in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_all_pairs(corpus, corpus_rows):
    codes = [_fingerprint(r[1]) for r in corpus_rows]
    group = list(range(len(codes)))
    for i, a in enumerate(codes):
        for j, b in enumerate(codes[:i]):
            if (a ^ b).bit_count() <= 3:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    name = {g: min((r[0] for r, h in zip(corpus_rows, group) if h == g and r[0] is not None),
                   default=None) for g in group}
    expected = Counter((r[0], f"{c:016x}", name[g]) for r, c, g in zip(corpus_rows, codes, group))
    assert Counter(map(tuple, simhash.near_duplicate_groups(corpus).collect())) == expected


def test_gray_index_finds_every_near_code():
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (2, 4000)).astype(np.uint64)
    codes = np.unique(np.resize(centres, 4000) ^ flips[0] ^ flips[1])
    index = simhash.GrayIndex(codes)
    assert len(index.levels) > 1
    who, other = index.within(index.codes[:200], 3)
    near = np.bitwise_count(index.codes[:200, None] ^ index.codes) <= 3
    assert set(zip(who.tolist(), other.tolist())) == set(zip(*(x.tolist() for x in near.nonzero())))


def test_edit_distance():
    assert line_dedup.edit_distance("kitten", "sitting") == 3
    assert line_dedup.edit_distance("", "abc") == line_dedup.edit_distance("abc", "") == 3
    assert line_dedup.alike("abcdefghij", "abcdefghiX", 0.9)


def test_many_edit_distances_at_once():
    rng = random.Random(2)
    for _ in range(200):
        text, *others = ("".join(rng.choices("abé東", k=rng.randint(0, 40))) for _ in range(12))
        assert line_dedup.edit_distances(text, others).tolist() == [
            line_dedup.edit_distance(text, o) for o in others]
        assert line_dedup.alike_lines(text, others, 0.6).tolist() == [
            line_dedup.alike(text, o, 0.6) for o in others]


def test_copies_of_a_line_are_neither_sent_nor_compared_again():
    text = "seven words that stand in every text"
    batch = pa.RecordBatch.from_pydict({"text": [text] * 500})
    sent = list(line_dedup._filed(5)(iter([batch, batch])))
    assert sum(b.num_rows for b in sent) == 5
    runs = pa.Table.from_batches([*sent, *sent]).sort_by("run")
    assert sum(b.num_rows for b in line_dedup._near(40)(iter(runs.to_batches()))) == 0


def test_repeated_lines_keep_their_first_place(spark):
    long = "the quick brown fox jumps over the lazy dog near the old river bank " * 4
    rows = [(1, f"{long}\nshort line\nonly here in this one document"), (2, f"a\n{long.upper()}!"),
            (3, f"{long}\n{long}"), (4, None), (5, ""), (6, "short line")]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.n_removed) for r in got.collect()} == {
        1: (rows[0][1], 0), 2: ("a", 1), 3: ("", 2), 4: (None, 0), 5: ("", 0),
        6: ("short line", 0)}


def test_lines_with_a_small_edit_are_joined(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(400)]
    line = " ".join(words)
    edited = " ".join([*words[:-1], "changed"])
    df = spark.createDataFrame([(1, line), (2, edited), (3, " ".join(reversed(words)))],
                               "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in line_dedup.drop_repeated_lines(df, distance=8).collect()}
    assert got == {1: 0, 2: 1, 3: got[3]} and got[3] in (0, 1)


def test_lines_with_one_edited_word_are_joined_at_every_length(spark):
    rng = random.Random(3)
    lines, edited = [], []
    for k in range(530):
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(8 + k % 53)]
        at, new = rng.randrange(len(words)), "".join(rng.choices("klmnop", k=5))
        lines.append(" ".join(words))
        edited.append(" ".join(words[:at] + [[new], [], [words[at], new]][k % 3] + words[at + 1:]))
    expected = [max(len(a), len(b)) * 0.2 >= line_dedup.edit_distance(a, b)
                for a, b in zip(lines, edited)]
    df = spark.createDataFrame([*enumerate(lines), *enumerate(edited, len(lines))],
                               "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in line_dedup.drop_repeated_lines(df).collect()}
    assert not any(got[i] for i in range(len(lines)))
    assert sum(expected) > 500
    assert [got[i + len(lines)] == 1 for i in range(len(lines))] == expected


def test_bound_of_edits_is_never_below_the_distance():
    rng = random.Random(5)
    for _ in range(2000):
        a, b = (" ".join(rng.choices(["a", "bc", "def", "bd"], k=rng.randint(0, 7))) for _ in "ab")
        assert line_dedup._most_edits(a, b) >= line_dedup.edit_distance(a, b)


def test_short_lines_and_lines_without_spaces_are_deduplicated(spark):
    # made-up boilerplate
    chinese, thai = "版权所有未经许可不得转载本站内容", "สงวนลิขสิทธิ์ห้ามคัดลอกเนื้อหา"
    rows = [(1, f"{chinese}\n{thai}\nAlle Rechte vorbehalten\nRead on"),
            (2, f"{thai}\nnew\n{chinese}\nAlle Rechte vorbehalten.\nRead on"),
            (3, chinese.replace("许", "准"))]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.n_removed) for r in got.collect()} == {
        1: (rows[0][1], 0), 2: ("new\nRead on", 3), 3: ("", 1)}


def test_odd_rows_and_empty_tables(corpus, corpus_rows, no_documents):
    lines = line_dedup.drop_repeated_lines(corpus)
    assert lines.columns == [*corpus.columns, "n_removed"] and lines.count() == len(corpus_rows)
    for run in (substring_dedup.drop_repeated_passages, byte_dedup.drop_repeated_strings,
                simhash.near_duplicate_groups, line_dedup.drop_repeated_lines):
        assert run(no_documents).collect() == []


def test_lines_with_several_edited_words_are_nearly_all_joined(spark):
    rng = random.Random(9)
    lines, edited = [], []
    for k in range(600):
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(15 + k % 26)]
        other = list(words)
        for at in rng.sample(range(len(words)), 1 + k % 4):
            other[at] = "".join(rng.choices("klmnop", k=5))
        lines.append(" ".join(words))
        edited.append(" ".join(other))
    alike = [i for i, (a, b) in enumerate(zip(lines, edited)) if line_dedup.alike(a, b, 0.8)]
    df = spark.createDataFrame([*enumerate(lines), *enumerate(edited, len(lines))],
                               "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in line_dedup.drop_repeated_lines(df).collect()}
    assert sum(got[i + len(lines)] for i in alike) > 0.97 * len(alike) > 500
    assert sum(got.values()) == sum(got[i + len(lines)] for i in alike)
