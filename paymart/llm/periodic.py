"""Stretches of text that repeat with a period, such as a phrase stuck in a loop.

A run is a maximal stretch of words in which words one period apart are equal. Every
run holds its root as a Lyndon word: one that is smaller than all its own endings. Under
some order of the words, or the reverse one, that root is the longest Lyndon word that
starts at its place. The first phase of grouping suffixes into a suffix array yields
these longest words directly, for both orders, without finishing the sort. Each is then
extended to both sides for as long as the words keep the period.

Most prose has no such stretch. A run of four periods or more holds each of its
three-word windows three times at least, so only places where all windows do are searched.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from paymart.llm import tokens

WINDOW, REPEATS = 3, 3
#: A run has at least this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def lyndon_lengths(letters: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place of ``letters``.

    Suffixes are grouped by a common beginning, at first their first letter. From the
    highest group down, each suffix passes its beginning on to the closest earlier suffix
    of a lower group, whose own beginning grows by it and whose group splits. A suffix
    whose group has had its turn has the longest Lyndon word as its beginning.
    """
    values, first = np.unique(letters, return_inverse=True)
    order = np.argsort(first, kind="stable")
    members = [part.tolist() for part in
               np.split(order, np.cumsum(np.bincount(first, minlength=len(values)))[:-1])]
    group, size = first.tolist(), [1] * len(values)
    lower, upper = list(range(-1, len(values) - 1)), list(range(1, len(values) + 1))
    upper[-1:] = [-1] * bool(upper)
    before, done = [-1] * len(group), [False] * len(group)
    at = len(values) - 1
    while at >= 0:
        here = [i for i in members[at] if group[i] == at]
        for i in here:
            done[i] = True
        times: dict[int, int] = {}
        for i in here:
            p = i - 1
            while p >= 0 and done[p]:
                p = before[p]
            before[i] = p
            if p >= 0:
                times[p] = times.get(p, 0) + 1
        split: dict[tuple[int, int], list[int]] = {}
        for p, n in times.items():
            split.setdefault((n, group[p]), []).append(p)
        for n, old in sorted(split, reverse=True):
            new, above = len(members), upper[old]
            members.append(split[n, old])
            size.append(size[old] + n * size[at])
            for p in members[new]:
                group[p] = new
            lower.append(old)
            upper.append(above)
            lower[above], upper[old] = new, new
        at = lower[at]
    return np.array(size, np.int64)[np.array(group, np.int64)]


def _common(spans: tokens.Spans, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How far the symbols at ``a`` and at ``b`` > ``a`` agree: from there on (``step`` 1), or
    right before and backwards (``step`` -1)."""
    room = spans.n - b if step > 0 else a
    same = np.zeros(len(a), np.int64)
    for bit in range(int(room.max(initial=0)).bit_length() - 1, -1, -1):
        width = 1 << bit
        fits = np.flatnonzero(same + width <= room)
        x, y = a[fits] + step * same[fits], b[fits] + step * same[fits]
        if step < 0:
            x, y = x - width, y - width
        equal = spans.between(x, x + width) == spans.between(y, y + width)
        same[fits[equal]] += width
    return same


def runs_of(symbols: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in ``symbols`` that stays within its part.

    ``parts`` holds where each part begins; the last symbol of a part must occur nowhere else.
    """
    letters = np.unique(symbols, return_inverse=True)[1] + len(parts)
    ends = np.append(parts[1:], len(symbols)) - 1
    letters[ends] = np.arange(len(parts))[::-1]
    opposite = letters.max(initial=0) + len(parts) - letters
    opposite[ends] = letters[ends]
    spans, found = tokens.Spans(symbols), []
    for order in (letters, opposite):
        period = lyndon_lengths(order)
        at = np.flatnonzero(np.arange(len(symbols)) + 2 * period <= len(symbols))
        q = period[at]
        again = spans.between(at, at + q) == spans.between(at + q, at + 2 * q)
        at, q = at[again], q[again]
        back = _common(spans, at, at + q, -1)
        found.append(np.stack([at - back, back + q + _common(spans, at, at + q, 1), q], 1))
    runs = np.unique(np.concatenate(found), axis=0)
    start, length, period = runs[runs[:, 1] >= np.maximum(LEAST_WORDS,
                                                          LEAST_PERIODS * runs[:, 2])].T
    return start, length, period


def _text_runs(words: tokens.Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, runs): of each run its text, then its start, length and period in words."""
    rows = words.rows
    windows = tokens.Spans(words.hashes).windows(WINDOW)
    inside = rows[:len(windows)] == rows[WINDOW - 1:]
    _, which, count = np.unique(windows + tokens.mix(rows[:len(windows)].astype(np.uint64)),
                                return_inverse=True, return_counts=True)
    often = np.zeros(len(windows) + 2, bool)
    often[1:-1] = inside & (count[which] >= REPEATS)
    # a text's last window and the next text's first one are never neighbours: the windows
    # between them cross the border
    turns = np.flatnonzero(often[1:] != often[:-1])
    begins, sizes = turns[::2], turns[1::2] - turns[::2] + WINDOW - 1
    begins, sizes = begins[sizes >= LEAST_WORDS], sizes[sizes >= LEAST_WORDS]
    if not len(begins):
        return np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
    parts = np.cumsum(sizes + 1) - sizes - 1
    source = np.arange(parts[-1] + sizes[-1] + 1) + np.repeat(begins - parts, sizes + 1)
    last = parts + sizes
    symbols = words.hashes[np.minimum(source, len(words.hashes) - 1)]
    symbols[last] = tokens.mix(np.arange(1, len(last) + 1, dtype=np.uint64) << np.uint64(40))
    start, length, period = runs_of(symbols, parts)
    text = rows[source[start]]
    return text, np.stack([source[start] - words.first[text], length, period], 1)


def _collapsed(text: bytes, runs: np.ndarray) -> str:
    words = text.split()
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [w for w, n in zip(words, np.cumsum(change).tolist()) if not n]
    return b" ".join(words).decode()


def _search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in batches:
        parts = []
        for batch in tokens.slices(iter([pa.RecordBatch.from_arrays([column], ["text"])])):
            data, offsets = tokens.raw(batch.column("text"))
            words = tokens.words(data, offsets)
            text, runs = _text_runs(words)
            order = np.lexsort((runs[:, 2], runs[:, 0], text))
            text, runs = text[order], runs[order]
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
            plain = data.tobytes()
            kept = [_collapsed(plain[offsets[i]:offsets[i + 1]], runs[cuts[i]:cuts[i + 1]])
                    for i in range(batch.num_rows)]
            parts.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(words.first).astype(np.int64)),
                 pa.ListArray.from_arrays(cuts.astype(np.int32), pa.StructArray.from_arrays(
                     [pa.array(np.ascontiguousarray(c)) for c in runs.T],
                     ["start", "length", "period"])),
                 pa.array(kept, pa.string())], ["n_words", "runs", "collapsed"]))
        yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
            [("n_words", pa.int64()),
             ("runs", pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length",
                                                                    "period")]))),
             ("collapsed", pa.string())]))


def find_runs(documents: DataFrame) -> DataFrame:
    """All columns of the documents, then ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` lists start, length and period, in words from 0, of every stretch with at least
    four periods and six words, by start, then period. ``collapsed`` is the text without the
    words that a run holds after its first period, joined by one space. A null or empty text
    has no words and no runs. Rows are judged on their own, so ids may be null or repeated.
    Columns of the input named like the new ones are replaced.
    """
    found = f"found_{uuid.uuid4().hex}"
    search = F.arrow_udf(_search, f"n_words bigint, runs {RUNS}, collapsed string")
    return (documents.withColumn(found, search("text"))
            .withColumns({c: F.col(f"{found}.{c}") for c in ("n_words", "runs", "collapsed")})
            .drop(found))
