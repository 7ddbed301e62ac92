"""Find the parts of texts that may repeat elsewhere, without shipping the texts.

Every window of a fixed width is named by its anchor: the smallest hash among the
short grams inside it. Equal windows have equal anchors wherever they stand, and
neighbouring windows mostly share theirs, so a text is described by one row for
each run of windows with one anchor. A run whose anchor occurs nowhere else holds
no repeated window and is left out of all later work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from paymart.llm import tokens



@dataclass
class Runs:
    """Windows of several texts in a row, cut into runs that share one anchor.

    ``anchor`` and ``row`` (the window's text, -1 where no whole window fits) are per
    window start, ``first`` is the first position of each text, ``begin`` lists where a
    run begins. A run also ends where its anchor's gram is left behind, even if an equal
    gram follows, so two equal windows never share a run.
    """

    anchor: np.ndarray
    row: np.ndarray
    first: np.ndarray
    begin: np.ndarray


def runs(symbols: tokens.Spans, row: np.ndarray, first: np.ndarray, width: int,
         gram: int) -> Runs:
    """The runs of all windows of ``width`` symbols; ``row`` is the text of each symbol."""
    gram = min(gram, width)
    grams = symbols.windows(gram)
    anchor = tokens.sliding_min(grams, width - gram + 1)
    n = len(anchor)
    row = np.where(row[:n] == row[width - 1:], row[:n], -1)
    new = np.ones(n, bool)
    new[1:] = ((anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
               | (grams[:n] == anchor)[:-1])
    return Runs(anchor, row, first, np.flatnonzero(new & (row >= 0)))


def repeated_runs(texts: DataFrame, find_runs: Callable[[np.ndarray, np.ndarray], Runs]) -> DataFrame:
    """Per text (id, text) with such runs: id and ``starts`` of the runs of windows whose
    anchor occurs more than once in all texts.

    Anchors that a task meets several times are known to repeat: only one of them
    is sent under its own key, the others travel under scattered keys. A passage
    that a third of all texts hold therefore sends a few rows for each task to one
    place, not one for each text.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches):
            found = find_runs(*tokens.raw(batch.column("text")))
            at = found.begin
            key, row = found.anchor[at], found.row[at]
            ids = np.asarray(batch.column("id"))[row]
            start = at - found.first[row]
            _, lead, same, count = np.unique(key, return_index=True, return_inverse=True,
                                             return_counts=True)
            known = count[same] > 1
            follows = known & (lead[same] != np.arange(len(key)))
            scattered = tokens.mix(key + ids.astype(np.uint64) * np.uint64(31)
                                   + start.astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(start.astype(np.int32)),
                 pa.array(np.where(follows, scattered, key).view(np.int64)), pa.array(known)],
                ["id", "start", "anchor", "known"])

    rows = texts.mapInArrow(find, "id long, start int, anchor long, known boolean")
    seen = F.count(F.lit(1)).over(Window.partitionBy("anchor"))
    return (rows.withColumn("seen", seen).where("known OR seen > 1")
            .groupBy("id").agg(F.collect_list("start").alias("starts")))


def chosen_windows(found: Runs, starts: pa.ListArray) -> np.ndarray:
    """Mark the windows of the runs that begin at the given starts of each text."""
    chosen = np.zeros(len(found.anchor), bool)
    counts = np.diff(np.asarray(starts.offsets))
    chosen[np.asarray(starts.flatten()) + np.repeat(found.first[:-1], counts)] = True
    out, at = np.zeros(len(chosen), bool), found.begin
    if len(at):
        out[at[0]:] = np.repeat(chosen[at], np.diff(np.append(at, len(out))))
    return out & (found.row >= 0)
