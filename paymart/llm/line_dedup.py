"""Remove lines that say the same as a line elsewhere, small edits aside.

Lines are compared in lower case without ASCII punctuation. Equal ones count as one
line. An edited copy still has most runs of three words, so each line is filed under a
few of its runs, chosen by hash and preferring long words, which are rare. Lines filed
under one run are compared by SimHash fingerprints of their words and pairs of words.
Only lines with a near neighbour fetch their text, and their edit similarity decides.
Linked lines form groups; of each group the first line in document order stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from paymart.llm import tokens
from paymart.llm.simhash import root_of
from paymart.operators.graph import component_roots
from paymart.session import stored

#: Words in a run, and the number of runs that a line is filed under.
RUN_WORDS, RUNS = 3, 6
#: Up to this many pairs are compared one by one, and at most so many lines at once.
FEW, TOGETHER = 4, 512
#: After so many characters it is checked whether two lines can still be alike.
CHECKED = 32
#: A task remembers about this many lines whose runs it has sent.
REMEMBERED = 1 << 20
#: Words of at least this many bytes are rare and weigh more in a fingerprint: otherwise long
#: lines of one language look alike by their articles and prepositions.
HEAVY_BYTES, WEIGHT = 5, 1
#: The bits of a byte as eight counters of one byte.
_COUNTERS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64)[:, 0]


def line_codes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               heavy: np.ndarray | None = None) -> np.ndarray:
    """SimHash of each range of hashes. Those marked ``heavy`` count ``WEIGHT`` more times."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    weight = np.ones(len(hashes), np.uint64)
    if heavy is not None:
        weight[heavy] += np.uint64(WEIGHT)
    # stretches so short that no counter of one byte overflows
    most = 255 // (1 + WEIGHT)
    parts = np.maximum((ends - starts + most - 1) // most, 1)
    first = np.cumsum(parts) - parts
    low = np.repeat(starts - most * first, parts) + most * np.arange(parts.sum())
    high = np.minimum(low + most, np.repeat(ends, parts))
    total = np.append(0, np.cumsum(weight.view(np.int64)))
    total = (total[ends] - total[starts])[:, None]
    codes = np.zeros((len(starts), 8), np.uint8)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    for k, octets in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        np.cumsum(_COUNTERS[octets] * weight, out=sums[1:])
        ones = (sums[high] - sums[low]).view(np.uint8).reshape(-1, 8)
        if len(ones) > len(starts):
            ones = np.add.reduceat(ones, first, axis=0, dtype=np.int64)
        codes[:, k] = np.packbits(2 * ones.astype(np.int64) > total, axis=1)[:, 0]
    return codes.view(np.uint64)[:, 0]


def _runs(words: tokens.Words, spans: tokens.Spans, starts: np.ndarray, ends: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of up to ``RUNS`` runs of words of each line, and the line of each. Which
    ones depends on the runs alone, so lines that share most runs choose mostly the same."""
    counts = np.maximum(ends - starts - RUN_WORDS + 1, 0)
    first = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(starts)), counts)
    at = np.arange(len(owner)) + np.repeat(starts - first, counts)
    hashes = spans.windows(RUN_WORDS)[at]
    letters = (words.ends[at + RUN_WORDS - 1] - words.starts[at]).astype(float)
    order = np.argsort(owner + tokens.mix(hashes) / 2.0 ** 64 / letters ** 3)
    chosen = order[np.arange(len(order)) - first[owner] < RUNS]
    return hashes[chosen], owner[chosen]


@dataclass
class Lines:
    """The long enough lines of several texts: the text, number and hash of each line, and
    the range of its words."""

    words: tokens.Words
    spans: tokens.Spans
    rows: np.ndarray
    numbers: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _split(column: pa.Array, least_words: int, least_bytes: int) -> Lines:
    data, offsets = tokens.raw(column)
    words = tokens.words(tokens.FOLD[data], offsets, wide=True)
    breaks = np.append(0, np.cumsum(data == 10))
    rows, line = words.rows, breaks[words.starts]
    new = np.ones(len(rows) + 1, bool)
    new[1:-1] = (rows[1:] != rows[:-1]) | (line[1:] != line[:-1])
    cuts = np.flatnonzero(new)
    size = np.diff(np.append(0, np.cumsum(words.ends - words.starts))[cuts])
    long = (np.diff(cuts) >= least_words) | (size >= least_bytes)
    start, end = cuts[:-1][long], cuts[1:][long]
    spans = tokens.Spans(words.hashes)
    return Lines(words, spans, rows[start], line[start] - breaks[offsets[rows[start]]],
                 spans.between(start, end), start, end)


def _places(least_words: int, least_bytes: int) -> Callable:
    """Where every line that is long enough stands, and its hash."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches, limit=1 << 20):
            found = _split(batch.column("text"), least_words, least_bytes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(found.rows)),
                 pa.array(found.numbers.astype(np.int32)), pa.array(found.hashes.view(np.int64))],
                ["id", "line", "hash"])
    return find


def _filed(least_words: int) -> Callable:
    """The lines with ``least_words`` words or more under each of their runs, with their
    fingerprints. Most copies that a task meets again are left out."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros(REMEMBERED, np.uint64)
        for batch in tokens.slices(batches, limit=1 << 20):
            found = _split(batch.column("text"), least_words, 1 << 62)
            hashes, new = np.unique(found.hashes, return_index=True)
            slot = hashes % np.uint64(REMEMBERED)
            new = new[met[slot] != hashes]
            met[slot] = hashes
            words, hashes = found.words, found.hashes[new]
            start, end = found.starts[new], found.ends[new]
            pairs = tokens.mix(words.hashes + np.uint64(3) * np.roll(words.hashes, -1))
            pairs[end - 1] = words.hashes[end - 1]
            codes = line_codes(words.hashes, start, end, words.ends - words.starts >= HEAVY_BYTES)
            runs, owner = _runs(words, found.spans, start, end)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x.view(np.int64)) for x in
                 (runs, hashes[owner], codes[owner], line_codes(pairs, start, end)[owner])],
                ["run", "hash", "words", "pairs"])
    return find


def _near(distance: int) -> Callable:
    """Clusters of the lines of each run whose fingerprints differ in ``distance`` bits or less.

    Rows come sorted by run and line. Each is compared with the next one, then the one after
    it, and so on while the run lasts, for all runs of a block of rows at once. A cluster is
    named by its smallest line, so the same lines meeting under several runs make one cluster.
    """
    def link(rows: np.ndarray) -> pa.RecordBatch:
        same = np.zeros(len(rows), bool)
        same[1:] = (rows[1:, :2] == rows[:-1, :2]).all(axis=1)
        rows = rows[~same]
        runs, lines, codes = rows[:, 0].copy(), rows[:, 1], rows[:, 2:].copy().view(np.uint64)
        parent, at, gap = np.arange(len(runs)), np.arange(len(runs)), 1
        while len(at := at[at + gap < len(runs)]):
            at = at[runs[at] == runs[at + gap]]
            close = at[np.bitwise_count(codes[at] ^ codes[at + gap]).sum(axis=1) <= distance]
            low, high = close, close + gap
            while len(low):
                a, b = root_of(parent, low), root_of(parent, high)
                low, high = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
                np.minimum.at(parent, high, low)
            gap += 1
        # the root is the first row of its cluster, thus the smallest line
        root = root_of(parent, np.arange(len(runs)))
        some = np.bincount(root, minlength=len(runs))[root] > 1
        return pa.RecordBatch.from_arrays(
            [pa.array(lines[root[some]]), *(pa.array(rows[some, k]) for k in (1, 2, 3))],
            ["cluster", "hash", "words", "pairs"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 4), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([np.asarray(batch.column(n)) for n in
                                                   ("run", "hash", "words", "pairs")], 1)])
            whole = int(np.searchsorted(held[:, 0], held[-1, 0])) if len(held) else 0
            if whole:
                yield link(held[:whole])
                held = held[whole:]
        yield link(held)
    return search


def _normal(line: str) -> str:
    return b" ".join(line.encode().translate(tokens.FOLD.tobytes()).split()).decode()


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The normalised text of the wanted lines of each document."""
    for batch in tokens.slices(batches):
        found = []
        for text, wanted in zip(batch.column("text").to_pylist(),
                                batch.column("wanted").to_pylist()):
            lines = text.split("\n")
            bodies = {k: _normal(lines[k]) for k in {w["line"] for w in wanted}}
            found += [(w["cluster"], w["hash"], w["words"], w["pairs"], bodies[w["line"]])
                      for w in wanted]
        columns = list(zip(*found)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(),) * 4 + (pa.string(),))],
            ["cluster", "hash", "words", "pairs", "body"])


def edit_distance(a: str, b: str, most: int | None = None) -> int:
    """Levenshtein distance, a whole column of the table at a time in the bits of integers.
    Once it is sure to exceed ``most``, some value above that is returned."""
    most = max(len(a), len(b)) if most is None else most
    if not a:
        return len(b)
    masks: dict[str, int] = {}
    for i, c in enumerate(a):
        masks[c] = masks.get(c, 0) | 1 << i
    full = (1 << len(a)) - 1
    up, down = full, 0
    for start in range(0, len(b), CHECKED):
        part = b[start:start + CHECKED]
        for c in part:
            same = masks.get(c, 0)
            diagonal = (((same & up) + up ^ up) | same | down) & full
            right = (down | full ^ (diagonal | up)) << 1 & full | 1
            up, down = (up & diagonal) << 1 & full | full ^ (diagonal | right), right & diagonal
        done = start + len(part)
        # every further character can lower the distance by one at most
        if done + up.bit_count() - down.bit_count() - (len(b) - done) > most:
            return most + 1
    return len(b) + up.bit_count() - down.bit_count()


def edit_distances(text: str, others: list[str]) -> np.ndarray:
    """Levenshtein distance of ``text`` to each of many lines at once. The lines stand side by
    side in the bits of the same integers, one free bit between them."""
    codes = np.frombuffer("\0".join([*others, ""]).encode("utf-32-le"), np.uint32)
    sizes = np.array([len(o) for o in others])
    starts = np.cumsum(sizes + 1) - sizes - 1

    def bits(where: np.ndarray) -> int:
        return int.from_bytes(np.packbits(where, bitorder="little").tobytes(), "little")

    full = bits(codes != 0)
    heads = np.zeros(len(codes), bool)
    heads[starts[sizes > 0]] = True
    first, up, down = bits(heads), full, 0
    masks = {c: bits(codes == ord(c)) for c in set(text)}
    for c in text:
        same = masks[c]
        diagonal = (((same & up) + up ^ up) | same | down) & full
        right = ((down | full ^ (diagonal | up)) << 1 | first) & full
        up, down = (up & diagonal) << 1 & full | full ^ (diagonal | right), right & diagonal

    def sums(value: int) -> np.ndarray:
        found = np.frombuffer(value.to_bytes(len(codes) // 8 + 1, "little"), np.uint8)
        found = np.append(0, np.cumsum(np.unpackbits(found, bitorder="little")))
        return found[starts + sizes] - found[starts]

    # down the last column, each line's distance follows from the steps up and down
    return len(text) + sums(up) - sums(down)


def _most_edits(a: str, b: str) -> int:
    """An upper bound of the edit distance: words are matched in order, and where they differ
    the next word tells whether one was replaced, left out or put in."""
    x, y = [*a.split(" "), None], [*b.split(" "), None]
    i = j = edits = 0
    while i < len(x) - 1 and j < len(y) - 1:
        if x[i] != y[j]:
            if x[i + 1] != y[j + 1] and x[i + 1] == y[j]:
                edits, i = edits + len(x[i]) + 1, i + 1
                continue
            if x[i + 1] != y[j + 1] and x[i] == y[j + 1]:
                edits, j = edits + len(y[j]) + 1, j + 1
                continue
            edits += max(len(x[i]), len(y[j]))
        i, j = i + 1, j + 1
    return edits + sum(len(w) + 1 for w in x[i:-1] + y[j:-1])


def alike(a: str, b: str, similarity: float) -> bool:
    """Whether the edit distance is at most 1 - similarity of the longer text.

    Bounds settle most pairs.
    """
    size = max(len(a), len(b))
    if size - abs(len(a) - len(b)) < similarity * size:
        return False
    if size - _most_edits(a, b) >= similarity * size:
        return True
    # what both begin and end with costs no edit
    start = len(commonprefix([a, b]))
    a, b = a[start:], b[start:]
    end = len(commonprefix([a[::-1], b[::-1]]))
    a, b = a[:len(a) - end], b[:len(b) - end]
    return size - edit_distance(a, b, int((1 - similarity) * size) + 1) >= similarity * size


def line_distances(text: str, others: list[str]) -> np.ndarray:
    """Levenshtein distance of ``text`` to each of any number of lines, at least one."""
    return np.concatenate([edit_distances(text, others[i:i + TOGETHER])
                           for i in range(0, len(others), TOGETHER)])


def alike_lines(text: str, others: list[str], similarity: float) -> np.ndarray:
    """Which of many lines are alike to ``text``; see ``alike``."""
    if len(others) <= FEW:
        return np.array([alike(text, o, similarity) for o in others], bool)
    longer = np.maximum([len(o) for o in others], len(text))
    return longer - line_distances(text, others) >= similarity * longer


def _verify(distance: int, similarity: float) -> Callable:
    """Per cluster of near fingerprints: links from lines to the first whose text is alike by
    steps. A line that is reached leaves the search and is then compared with those still
    left, so a cluster of variants of one line soon has few to compare. Edit distances obey
    the triangle inequality: those to the first line rule out most of the later pairs."""

    def groups(rows: list[tuple[int, int, int, str]]) -> Iterator[tuple[int, int]]:
        if len(rows) == 2:  # only near ones make a cluster
            if alike(rows[0][3], rows[1][3], similarity):
                yield rows[1][0], rows[0][0]
            return
        codes = np.array([r[1:3] for r in rows], np.int64).reshape(-1, 2).view(np.uint64)
        sizes = np.array([len(r[3]) for r in rows])
        left, free = np.arange(len(rows)), np.ones(len(rows), bool)
        while len(left) > 1:
            root, left = int(left[0]), left[1:]
            # bounds of each line's edit distance to the root
            least, most = np.zeros(len(rows)), np.full(len(rows), np.inf)
            most[root], reached = 0, [root]
            while reached and len(left):
                i = reached.pop()
                longer = np.maximum(sizes[left], sizes[i])
                apart = np.maximum(np.abs(sizes[left] - sizes[i]), least[left] - most[i])
                near = left[(longer - apart >= similarity * longer)
                            & (np.bitwise_count(codes[left] ^ codes[i]).sum(axis=1) <= distance)]
                others = [rows[k][3] for k in near]
                if i == root and len(near) > FEW:
                    found = line_distances(rows[i][3], others)
                    least[near] = most[near] = found
                    longer = np.maximum(sizes[near], sizes[i])
                    near = near[longer - found >= similarity * longer]
                else:
                    near = near[alike_lines(rows[i][3], others, similarity)]
                free[near] = False
                left = left[free[left]]
                reached += near.tolist()
                yield from ((rows[k][0], rows[root][0]) for k in near)

    def links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["src", "dst"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cluster, held = None, []
        for batch in batches:
            found = []
            for c, *row in zip(*(batch.column(n).to_pylist() for n in
                                 ("cluster", "hash", "words", "pairs", "body"))):
                if c != cluster:
                    found += groups(held)
                    cluster, held = c, []
                held.append(tuple(row))
            yield links(found)
        yield links(list(groups(held)))
    return verify


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the lines to drop out of the texts; texts without any pass as they are."""
    for batch in batches:
        texts, drops = batch.column("text"), batch.column("drop")
        some = drops.is_valid()
        kept = []
        for text, drop in zip(texts.filter(some).to_pylist(), drops.filter(some).to_pylist()):
            gone = set(drop)
            kept.append("\n".join(line for k, line in enumerate(text.split("\n"))
                                  if k not in gone))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pc.replace_with_mask(texts, some, pa.array(kept, texts.type)),
             pc.list_value_length(drops).fill_null(0).cast(pa.int64())],
            ["row", "text", "n_removed"])


def drop_repeated_lines(documents: DataFrame, least_words: int = 5, distance: int = 40,
                        similarity: float = 0.8, least_bytes: int = 16) -> DataFrame:
    """The documents with their repeated lines taken out of ``text``, and ``n_removed``.

    Lines with fewer than ``least_words`` words stay unless they have ``least_bytes`` bytes
    without spaces and equal another line. Characters of scripts such as Chinese or Thai
    count as words. Lines are compared in full if at most ``distance`` of the 128 bits of
    their fingerprints differ. Every document stays, even if no line of it does; the first
    line of a group is the one with the smallest doc_id, then line number. Null texts stay
    null. Rows without an id come last; equal rows with one id are treated as one document
    and keep the same lines. Other columns pass through, but for those named n_removed,
    which is replaced.
    """
    others = [c for c in documents.columns if c not in ("text", "n_removed")]
    texts = documents.select(tokens.document_key().alias("id"), "text",
                             F.struct(*others).alias("row"))

    # hashes of lines are few bytes beside the texts: taking them twice is cheaper than storing
    # the runs and fingerprints of all lines
    lines = stored(texts.select("id", "text").mapInArrow(
        _places(least_words, least_bytes), "id long, line int, hash long"), "lines")
    distinct = stored(lines.groupBy("hash").agg(F.min(F.struct("id", "line")).alias("first"),
                                                F.count(F.lit(1)).alias("n")), "distinct")

    clusters = (texts.select("text").mapInArrow(
        _filed(least_words), "run long, hash long, words long, pairs long")
        .repartition("run").sortWithinPartitions("run", "hash")
        .mapInArrow(_near(distance), "cluster long, hash long, words long, pairs long").distinct())
    wanted = (distinct.join(clusters, "hash")
              .groupBy(F.col("first.id").alias("id"))
              .agg(F.collect_list(F.struct(F.col("first.line").alias("line"), "hash",
                                           "words", "pairs", "cluster")).alias("wanted")))
    # both joins read the same columns of the texts: one shuffle
    links = (texts.join(wanted, "id").select("text", "row", "wanted")
             .mapInArrow(_fetch, "cluster long, hash long, words long, pairs long, body string")
             .repartition("cluster").sortWithinPartitions("cluster")
             .mapInArrow(_verify(distance, similarity), "src long, dst long"))
    roots = component_roots(links)
    group = Window.partitionBy("leader")
    repeated = (distinct.join(roots, distinct.hash == roots.v, "left")
                .withColumn("leader", F.coalesce("root", "hash"))
                .select("hash", F.min("first").over(group).alias("kept"),
                        F.sum("n").over(group).alias("total")).where("total > 1"))
    drop = (lines.select("id", "line", "hash").join(repeated, "hash")
            .where("id <> kept.id OR line <> kept.line")
            .groupBy("id").agg(F.collect_set("line").alias("drop")))
    cut = texts.join(drop, "id", "left").select("row", "text", "drop")
    schema = cut.drop("drop").schema.add("n_removed", "long")
    return cut.mapInArrow(_cut, schema).select(
        *("text" if c == "text" else f"row.`{c}`" for c in documents.columns
          if c != "n_removed"), "n_removed")
