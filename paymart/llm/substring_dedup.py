"""Remove passages that an earlier document holds, with suffix trees split by prefix.

A suffix starts at each word. Sorted suffixes are a suffix tree read from left to
right, and a node ``width`` words deep with leaves in several documents is a
repeated passage. One tree over a corpus fits no machine, so:

* suffixes travel in runs of neighbours that share a content-chosen gram (``anchors``),
  as hashes. A run whose gram occurs nowhere else has no deep node in common with any
  other and is dropped; a run that an earlier document holds as a whole is settled;
* the suffixes of the runs that are left are dealt out by ranges of their sorted
  prefixes. Spark samples them and cuts where the groups are equally large, so a
  frequent prefix is cut after more words than a rare one and every group of subtrees
  fits a task;
* within a group the suffixes are sorted, so each deep node is one run of rows,
  and every leaf in a later document than the node's first one is removed.

A task first settles what repeats within its own texts and ships each such passage
once, so one held by very many documents does not pile up in one group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from paymart.llm import tokens
from paymart.llm.anchors import Runs, chosen_windows, runs

GRAM = 5
#: States of a run: to be compared, sure to share its gram with another, settled.
NEW, SHARED, SETTLED = 0, 1, 2
PREFIX_WORDS = 4


def _runs(words: tokens.Words, width: int) -> Runs:
    return runs(tokens.Spans(words.hashes), words.rows, words.first, width, GRAM)


def _later(key: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which entries have the key of an entry with a smaller id."""
    order = np.lexsort((ids, key))
    index = np.arange(len(key))
    same = np.zeros(len(key), bool)
    same[1:] = key[order][1:] == key[order][:-1]
    lead = np.maximum.accumulate(np.where(same, 0, index))
    later = np.zeros(len(key), bool)
    later[order] = ids[order] > ids[order][lead]
    return later


def _described(width: int) -> Callable:
    """Every run of suffixes: anchor, hash of all its words, id, start, number of suffixes and
    state. Settled runs, and all but one of the texts that follow one anchor within a task,
    travel under scattered anchors."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches):
            words = tokens.words(*tokens.raw(batch.column("text")))
            found = _runs(words, width)
            at, anchor = found.begin, found.anchor[found.begin]
            whole = np.cumsum(found.row >= 0)
            count = whole[np.append(at[1:], len(found.row))[:len(at)] - 1] - whole[at] + 1
            content = tokens.Spans(words.hashes).between(at, at + count + width - 1)
            ids = np.asarray(batch.column("id"))[found.row[at]]
            start = at - found.first[found.row[at]]
            state = np.where(_later(content, ids), SETTLED, NEW)
            left = np.flatnonzero(state == NEW)
            _, lead, group = np.unique(anchor[left], return_index=True, return_inverse=True)
            other = content[left] != content[left][lead][group]
            several = np.bincount(group, other, minlength=len(lead)) > 0
            state[left[several[group]]] = SHARED
            scattered = state == SETTLED
            scattered[left[other]] = True
            key = np.where(scattered, tokens.mix(content ^ ids.astype(np.uint64)), anchor)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(content.view(np.int64)), pa.array(ids),
                 pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)),
                 pa.array(state.astype(np.int8))],
                ["anchor", "content", "id", "start", "suffixes", "state"])
    return describe


def _suffixes(width: int) -> Callable:
    """Suffixes that may repeat: sort key (prefix, node), id, word position, and how many
    further suffixes in a row are known to repeat (-1: not known)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches):
            words = tokens.words(*tokens.raw(batch.column("text")))
            found = _runs(words, width)
            row, first = found.row, found.first
            at = np.flatnonzero(chosen_windows(found, batch.column("starts")))
            node = tokens.Spans(words.hashes).between(at, at + width)
            prefix = np.zeros(len(at), np.uint64)
            for k in range(min(PREFIX_WORDS, width)):
                prefix = (prefix << np.uint64(16)) | (words.hashes[at + k] >> np.uint64(48))
            ids = np.asarray(batch.column("id"))[row[at]]
            later = _later(node, ids)
            begin = later.copy()
            begin[1:] &= ~(later[:-1] & (np.diff(at) == 1) & (np.diff(row[at]) == 0))
            head, single = np.flatnonzero(begin), np.flatnonzero(~later)
            more = np.diff(np.append(np.cumsum(later)[head] - 1, later.sum())) - 1
            take = np.concatenate([single, head])
            scatter = tokens.mix(node[head] + ids[head].astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([prefix[single], scatter]).view(np.int64)),
                 pa.array(np.concatenate([node[single], scatter]).view(np.int64)),
                 pa.array(ids[take]), pa.array((at - first[row[at]])[take].astype(np.int32)),
                 pa.array(np.concatenate([np.full(len(single), -1), more]).astype(np.int32))],
                ["prefix", "node", "id", "at", "more"])
    return find


def _keep(width: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches):
            counts, removed, texts = [], [], []
            for text, spans in zip(batch.column("text").to_pylist(),
                                   batch.column("spans").to_pylist()):
                words = (text or "").encode().split()
                counts.append(len(words))
                if spans:
                    cover = np.zeros(len(words) + 1, np.int64)
                    np.add.at(cover, [s["at"] for s in spans], 1)
                    np.add.at(cover, [s["at"] + s["more"] + width for s in spans], -1)
                    words = [w for w, c in zip(words, np.cumsum(cover)) if c == 0]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "text"])
    return cut


def drop_repeated_passages(documents: DataFrame, width: int = 13) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and the kept words joined by one space.

    A word goes if any ``width`` consecutive words around it also start in a document
    with a smaller doc_id, judged on the input texts. Null and empty texts have no
    words; texts shorter than ``width`` words stay whole. Equal rows get equal
    results and do not remove each other; rows without an id count as later than all
    others. Other columns are ignored.
    """
    texts = documents.select(tokens.document_key().alias("id"),
                             F.col("doc_id").cast("long").alias("doc_id"), "text")
    same = Window.partitionBy("anchor", "content")
    near = (Window.partitionBy("anchor").orderBy("content")
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    described = (texts.select("id", "text")
        .mapInArrow(_described(width), "anchor long, content long, id long, start int, "
                                       "suffixes int, state byte")
        .repartition("anchor")
        .withColumn("earliest", F.min("id").over(same))
        .withColumn("shared", (F.min("content").over(near) != F.max("content").over(near))
                    | (F.max("state").over(near) == SHARED))
        .withColumn("settled", (F.col("state") == SETTLED) | (F.col("earliest") < F.col("id"))))
    # both uses of the runs, and both of the texts, read the same columns: one shuffle each
    whole = described.where("settled").select(
        "id", F.struct(F.col("start").alias("at"), (F.col("suffixes") - 1).alias("more")).alias("s"))
    open_ = (described.where("shared AND NOT settled AND suffixes > 0").groupBy("id")
             .agg(F.collect_list("start").alias("starts")))
    leaves = Window.partitionBy("prefix", "node")
    parts = (texts.join(open_, "id").select("id", "doc_id", "text", "starts")
             .mapInArrow(_suffixes(width), "prefix long, node long, id long, at int, more int")
             .repartitionByRange("prefix", "node")
             .withColumn("earliest", F.min("id").over(leaves))
             .where("more >= 0 OR earliest < id")
             .select("id", F.struct("at", F.greatest("more", F.lit(0)).alias("more")).alias("s")))
    spans = whole.union(parts).groupBy("id").agg(F.collect_list("s").alias("spans"))
    return (texts.join(spans, "id", "left").select("doc_id", "text", "spans")
            .mapInArrow(_keep(width), "doc_id long, n_words long, n_removed long, text string"))
