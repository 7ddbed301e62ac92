"""Remove long byte strings that occur more than once, with run-length indexes.

Texts are compared as UTF-8 bytes. ``anchors`` first drops every part whose
content-chosen gram occurs once. What is left travels as short segments under
their anchor, so all copies of a repeated string meet in one task. Segments equal
as a whole settle each other; only the distinct ones go into a run-length
Burrows-Wheeler index (``run_index``), whose matching statistics mark the windows
that stand in another segment too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from paymart.llm import tokens
from paymart.llm.anchors import Runs, chosen_windows, repeated_runs, runs
from paymart.llm.run_index import longest_matches

GRAM = 128
INDEX_BYTES = 1 << 20
_SEGMENT = pa.schema([("anchor", pa.int64()), ("id", pa.int64()), ("at", pa.int32()),
                      ("windows", pa.int32()), ("known", pa.bool_()), ("part", pa.binary())])


def _runs(data: np.ndarray, offsets: np.ndarray, width: int) -> Runs:
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return runs(tokens.byte_spans(data), row, offsets, width, GRAM)


def _segments(width: int) -> Callable:
    """The text under each run of windows that may repeat. Of segments that a task holds
    several times, one is sent with its text and the rest as known repeats."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches):
            data, offsets = tokens.raw(batch.column("text"))
            found = _runs(data, offsets, width)
            anchor, row, first = found.anchor, found.row, found.first
            chosen = chosen_windows(found, batch.column("starts"))
            at = found.begin[chosen[found.begin]]
            stop = np.flatnonzero(np.diff(np.append(chosen, False).astype(np.int8)) == -1) + 1
            stop = np.minimum(stop[np.searchsorted(stop, at, "right")] if len(at) else at,
                              np.append(at[1:], len(anchor)))
            content = tokens.byte_spans(data).between(at, stop + width - 1)
            _, lead, same, count = np.unique(content, return_index=True, return_inverse=True,
                                             return_counts=True)
            known = count[same] > 1
            follows = known & (lead[same] != np.arange(len(at)))
            ids = np.asarray(batch.column("id"))[row[at]]
            key = np.where(follows, tokens.mix(content + ids.astype(np.uint64)), anchor[at])
            whole = data.tobytes()
            parts = [None if skip else whole[a:b] for skip, a, b in
                     zip(follows.tolist(), at.tolist(), (stop + width - 1).tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(ids),
                 pa.array((at - first[row[at]]).astype(np.int32)),
                 pa.array((stop - at).astype(np.int32)), pa.array(known),
                 pa.array(parts, pa.binary())], schema=_SEGMENT)
    return find


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by anchor, regrouped so that no anchor is split and each group holds
    about ``INDEX_BYTES`` of segments, or one anchor."""
    held = _SEGMENT.empty_table()
    for batch in batches:
        held = pa.concat_tables([held, pa.Table.from_batches([batch]).cast(_SEGMENT)])
        held = held.combine_chunks()
        anchor = np.asarray(held["anchor"])
        cuts = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
        sizes = np.append(0, np.cumsum([len(x.as_buffer() or b"") if x.is_valid else 0
                                        for x in held["part"]]))
        begin = 0
        for cut in cuts.tolist():
            if sizes[cut] - sizes[begin] >= INDEX_BYTES:
                yield held.slice(begin, cut - begin)
                begin = cut
        held = held.slice(begin)
    if len(held):
        yield held


def _repeats(width: int) -> Callable:
    """Runs of window starts (id, at, more) whose string stands in several places."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_anchors(batches):
            parts = pa.concat_arrays(group["part"].chunks).cast(pa.large_binary())
            _, offsets, data = parts.buffers()
            offsets = np.frombuffer(offsets, np.int64)[parts.offset:][:len(parts) + 1]
            data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
            data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
            anchor, known = np.asarray(group["anchor"]), np.asarray(group["known"]).copy()
            ids, start = np.asarray(group["id"]), np.asarray(group["at"])
            windows = np.asarray(group["windows"])
            content = tokens.byte_spans(data).between(offsets[:-1], offsets[1:])
            sent = np.diff(offsets) > 0
            _, lead, same, count = np.unique(content, return_index=True, return_inverse=True,
                                             return_counts=True)
            known |= sent & (count[same] > 1)
            found = [(ids[known], start[known], windows[known] - 1)]

            distinct = sent & (lead[same] == np.arange(len(ids)))
            _, place = np.unique(anchor, return_inverse=True)
            several = np.bincount(place[distinct], minlength=len(anchor))[place] > 1
            unsettled = np.bincount(place[distinct & ~known], minlength=len(anchor))[place] > 0
            pick = np.flatnonzero(distinct & several & unsettled)
            if len(pick):
                sizes = np.diff(offsets)[pick]
                ends = np.cumsum(sizes)
                take = np.repeat(offsets[pick] - (ends - sizes), sizes) + np.arange(ends[-1])
                long = longest_matches(data[take], np.append(0, ends)) >= width
                owner = np.repeat(pick, sizes)
                long &= ~known[owner]
                edge = np.diff(np.concatenate([[0], long.astype(np.int8), [0]]))
                a, b = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
                at = take[a] - offsets[owner[a]]
                found.append((ids[owner[a]], start[owner[a]] + at, b - a - 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x).astype(t)) for x, t in
                 zip(zip(*found), (np.int64, np.int32, np.int32))], ["id", "at", "more"])
    return mark


def _keep(width: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches):
            sizes, removed, runs, kept = [], [], [], []
            for text, spans in zip(batch.column("text").to_pylist(),
                                   batch.column("spans").to_pylist()):
                data = (text or "").encode()
                sizes.append(len(data))
                parts, end, count = [], 0, 0
                for span in sorted((s["at"], s["at"] + s["more"] + width) for s in spans or ()):
                    if span[0] > end or not count:
                        parts.append(data[end:span[0]])
                        count += 1
                    end = max(end, span[1])
                kept.append(b"".join([*parts, data[end:]]))
                removed.append(len(data) - len(kept[-1]))
                runs.append(count)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
                 pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return cut


def drop_repeated_strings(documents: DataFrame, width: int = 400) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and the
    remaining bytes (``kept``, which may cut a character in two).

    A byte goes if a string of ``width`` bytes around it starts anywhere else, in the
    same document or another; all copies go, overlapping ones too, judged on the input
    texts. Null texts are empty; texts shorter than ``width`` stay whole; equal rows
    are copies of each other. Other columns are ignored.
    """
    texts = documents.select(tokens.document_key().alias("id"),
                             F.col("doc_id").cast("long").alias("doc_id"), "text")
    repeated = repeated_runs(texts.select("id", "text"),
                             lambda data, offsets: _runs(data, offsets, width))
    # both joins read the same columns of the texts: one shuffle
    spans = (texts.join(repeated, "id").select("id", "doc_id", "text", "starts")
             .mapInArrow(_segments(width), "anchor long, id long, at int, windows int, "
                                           "known boolean, part binary")
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_repeats(width), "id long, at int, more int")
             .groupBy("id").agg(F.collect_list(F.struct("at", "more")).alias("spans")))
    return (texts.join(spans, "id", "left").select("doc_id", "text", "spans")
            .mapInArrow(_keep(width), "doc_id long, n_bytes long, n_removed long, "
                                      "n_spans long, kept binary"))
