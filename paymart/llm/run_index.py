"""A run-length index of a set of byte strings: which of their windows repeat.

The Burrows-Wheeler transform lists, in the order of the sorted suffixes, the byte
before each suffix. In repetitive text it has few runs, and only suffixes at a
run's ends carry new information: inside a run the longest match of a suffix is
one byte shorter than that of the suffix one byte earlier. So matches are measured
at the run ends only, and the matching statistics of all other positions are
streamed from these samples in text order.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Suffix order by prefix doubling; only suffixes that still tie are sorted again.
    The last symbol of every string must occur once."""
    n, base = len(symbols), int(symbols.max()) + 1
    depth, top, key = 1, base, symbols.astype(np.int64)
    while top * base < 1 << 62 and depth < min(8, n):
        shifted = np.zeros(n, np.int64)
        shifted[:n - depth] = symbols[depth:]
        key, top, depth = key * base + shifted, top * base, depth + 1
    order, rank = np.zeros(n, np.int64), np.zeros(n, np.int64)
    todo = np.arange(n)
    while len(todo):
        by = np.argsort(key)
        todo, key = todo[by], key[by]
        index = np.arange(len(todo))
        group = np.ones(len(todo), bool)
        group[1:] = rank[todo][1:] != rank[todo][:-1]
        slot = rank[todo] + index - np.maximum.accumulate(np.where(group, index, 0))
        head = np.ones(len(todo) + 1, bool)
        head[1:-1] = key[1:] != key[:-1]
        order[slot] = todo
        rank[todo] = slot[np.maximum.accumulate(np.where(head[:-1], index, 0))]
        todo = todo[~(head[:-1] & head[1:])]
        after = todo + depth
        key = rank[todo] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        depth *= 2
    return order


def _common(packed: np.ndarray, rest: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common start of the suffixes at a and b, within their strings."""
    length = np.zeros(len(a), np.int64)
    limit = np.minimum(rest[a], rest[b])
    open_ = np.arange(len(a))
    while len(open_):
        at = length[open_]
        differ = packed[a[open_] + at] ^ packed[b[open_] + at]
        first = differ & (~differ + np.uint64(1))
        same = np.where(differ == 0, 8, np.log2(np.maximum(first, 1).astype(float)) // 8)
        length[open_] += same.astype(np.int64)
        open_ = open_[(differ == 0) & (length[open_] < limit[open_])]
    return np.minimum(length, limit)


def longest_matches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte of the strings laid end to end: how long the text from there on, up
    to its string's end, also stands elsewhere in the strings."""
    count, sizes = len(offsets) - 1, np.diff(offsets)
    if not len(data):
        return np.zeros(0, np.int64)
    place = np.arange(len(data)) + np.repeat(np.arange(count), sizes)
    n = len(data) + count
    symbols = np.zeros(n, np.int64)
    symbols[place] = data.astype(np.int64) + count
    ends = offsets[1:] + np.arange(count)
    symbols[ends] = np.arange(count)
    rest = np.repeat(ends, sizes + 1) - np.arange(n)

    order = suffix_array(symbols)
    before = symbols[order - 1]
    run_head = np.flatnonzero(before[1:] != before[:-1]) + 1
    padded = np.zeros(n + 16, np.uint64)
    padded[place] = data
    packed = padded[:n + 8].copy()
    for k in range(1, 8):
        packed |= padded[k:n + 8 + k] << np.uint64(8 * k)
    samples = _common(packed, rest, order[run_head], order[run_head - 1])
    best = np.zeros(n, np.int64)
    for sampled in (order[run_head], order[run_head - 1]):
        # a match reaches as far as the sample's does until the next sample begins
        reach = np.full(n, -1, np.int64)
        reach[sampled] = np.arange(len(sampled))
        last = np.maximum.accumulate(np.where(reach >= 0, np.arange(n), -1))
        length = np.where(last >= 0, samples[reach[last]] - (np.arange(n) - last), 0)
        np.maximum(best, length, out=best)
    return best[place]
