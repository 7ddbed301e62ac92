"""Mix sources to target weights with a low-discrepancy schedule of equal blocks.

Each slot of the schedule gets a point of the golden-ratio sequence, and the point
falls into one source's share of the cumulative weights. Such points fill every
interval evenly, so any stretch of the schedule, not only the whole, holds the
sources in their target proportions. The k-th slot of a source takes the k-th block
of that source's words, read in a shuffled order of its documents, from the start
again when all are used.

The driver reads one short row per source. Documents and slots are numbered with
sums over parts of about the square root of their number, so the largest source
needs no single task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from paymart.llm import tokens
from paymart.session import checkpoint_root

GOLDEN = 0.6180339887498949
WORD = r"[^\x20\x09-\x0D]+"


@dataclass
class Mix:
    """``documents``: doc_id, source, size, source_size, the source's exact ``share`` and the
    whole words of it to take (``target``), and the row's ``place`` among its source's words.
    ``pieces``: slot, doc_id, source, place, from_word and words, in training order by
    (slot, position)."""

    documents: DataFrame
    pieces: DataFrame


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = (1, 2, 3),
                   max_repeats: int = 3) -> dict[str | None, float]:
    """Exact share of words to take of each source. Sources by code point, null last, take the weights in
    turn and share the total size by them. No target exceeds ``max_repeats`` times its
    source's size; what is over goes to the other sources by weight."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    left, targets = sum(sizes.values()), dict.fromkeys(names, 0)
    open_ = sorted(names, key=lambda s: max_repeats * sizes[s] / weight[s])
    share = sum(weight.values())
    for k, s in enumerate(open_):
        level = left / share
        if max_repeats * sizes[s] > level * weight[s]:
            return targets | {t: level * weight[t] for t in open_[k:]}
        targets[s] = max_repeats * sizes[s]
        left, share = left - targets[s], share - weight[s]
    return targets


def _before(rows: DataFrame, group: str, part: str, order: list[str], value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over earlier rows of the group. Rows are summed
    within parts first; ``part`` must rise with ``order``."""
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy(group, part).agg(F.sum(value).alias("subtotal"))
             .select(group, part, F.coalesce(F.sum("subtotal").over(earlier), F.lit(0))
                     .alias("base")))
    within = (Window.partitionBy(group, part).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.join(parts, [group, part])
            .withColumn("before", F.col("base") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("base", part))


def _slots(spark, count: int, upto: np.ndarray) -> DataFrame:
    """(slot, rank): the source whose share of the cumulative weights holds the slot's point."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = np.asarray(batch.column("id"))
            rank = np.searchsorted(upto, (slot * GOLDEN) % 1.0, "right")
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.minimum(rank, len(upto) - 1).astype(np.int32))],
                ["slot", "rank"])
    return spark.range(count).mapInArrow(place, "slot long, rank int")


def mix_sources(documents: DataFrame, weights: Sequence[float] = (1, 2, 3),
                max_repeats: int = 3, block: int = 2048, seed: int = 7) -> Mix:
    """Plan a mix of all documents; see ``source_targets`` for the shares.

    Slots hold about ``block`` words; a source's blocks are equally long and end exactly at
    its target. A source too small to meet a point gets one slot at the end. Null and empty
    texts have size 0 and no piece; a null source is a source of its own. Reruns agree.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    sized = documents.select(
        tokens.document_key().alias("id"), F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    ).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("n"),
                                         F.count(F.lit(1)).alias("docs")).collect()
    sizes = {r.source: r.n for r in totals}
    shares = source_targets(sizes, weights, max_repeats)
    targets = {s: round(share) for s, share in shares.items()}
    names = list(targets)
    upto = np.cumsum([targets[s] for s in names], dtype=float)
    total = int(upto[-1]) if names else 0
    count = -(-total // block)
    slots = _slots(spark, count, upto / max(total, 1))
    turns = {r.rank: r["count"] for r in slots.groupBy("rank").count().collect()}
    missed = [k for k, s in enumerate(names) if targets[s] and k not in turns]
    extra = spark.createDataFrame([(count + i, k) for i, k in enumerate(missed)],
                                  "slot long, rank int")
    side = max(1, int(count ** 0.5))
    slots = _before(slots.unionByName(extra).withColumn("part", F.floor(F.col("slot") / side))
                    .withColumn("one", F.lit(1)), "rank", "part", ["slot"], "one")

    docs = {r.source: r.docs for r in totals}
    sources = spark.createDataFrame(
        [(s, k, sizes[s], float(shares[s]), targets[s], max(1, turns.get(k, 0)),
          int(docs[s] ** 0.5) + 1)
         for k, s in enumerate(names)],
        "source string, rank int, source_size long, share double, target long, turns long, "
        "parts long")
    shuffled = F.xxhash64("id", F.lit(seed))
    placed = _before(
        sized.join(sources.withColumnRenamed("source", "name"),
                   F.col("source").eqNullSafe(F.col("name"))).drop("name")
        .withColumn("order", shuffled)
        .withColumn("part", F.floor(F.shiftrightunsigned("order", 32) / F.lit(float(1 << 32))
                                    * F.col("parts")))
        .withColumn("order", F.shiftrightunsigned("order", 1)),
        "rank", "part", ["order", "id", "size"], "size").withColumnRenamed("before", "place")
    placed = placed.checkpoint()

    length = F.col("target") / F.col("turns")

    def bound(turn):
        return F.when(turn >= F.col("turns"), F.col("target")).otherwise(F.ceil(turn * length))

    passes = F.sequence(F.lit(0).cast("long"), F.lit(max_repeats - 1).cast("long"))
    spans = (placed.where("size > 0").withColumn("pass", F.explode(passes))
             .withColumn("start", F.col("pass") * F.col("source_size") + F.col("place"))
             .withColumn("end", F.least(F.col("start") + F.col("size"), "target"))
             .where("start < end")
             .withColumn("turn", F.explode(F.sequence(
                 F.greatest(F.lit(0), F.floor(F.col("start") / length) - 1),
                 F.least(F.col("turns") - 1, F.floor(F.col("end") / length) + 1))))
             .withColumn("a", F.greatest("start", bound(F.col("turn"))))
             .withColumn("b", F.least("end", bound(F.col("turn") + 1))).where("a < b"))
    pieces = (spans.join(slots.withColumnRenamed("before", "turn"), ["rank", "turn"])
              .select("slot", "doc_id", "id", "source", "place", F.col("a").alias("position"),
                      (F.col("a") - F.col("start")).alias("from_word"),
                      (F.col("b") - F.col("a")).alias("words"), "size"))
    return Mix(placed.select("doc_id", "id", "source", "size", "source_size", "share", "target",
                             "place"), pieces)


def words_taken(mix: Mix) -> DataFrame:
    """Per document, the words the mix takes of it, repeats counted (``taken``)."""
    taken = mix.pieces.groupBy("id", "place").agg(F.sum("words").alias("taken"))
    return (mix.documents.join(taken, ["id", "place"], "left")
            .select("doc_id", "source", "size", "source_size", "share", "target",
                    F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(F.lit(0))
                    .alias("taken")))


def mixed_texts(documents: DataFrame, mix: Mix, name: str = "doc_id") -> DataFrame:
    """The mix itself: (slot, position, doc_id, source, words, text), to be read in that
    order. A document cut by the end of a block keeps its white space on both sides. Rows are
    told apart by ``doc_id``; the column ``name`` is what the result calls them."""
    texts = documents.select(tokens.document_key().alias("id"), F.col(name).alias("doc_id"),
                             "text").dropDuplicates(["id"])
    pieces = mix.pieces.drop("doc_id").join(texts, "id")
    words = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    tail = F.when(F.col("from_word") + F.col("words") == F.col("size"), F.lit(1)).otherwise(0)
    cut = F.array_join(F.slice(words, (F.col("from_word") + 1).cast("int"),
                               (F.col("words") + tail).cast("int")), "")
    return pieces.select("slot", "position", "doc_id", "source", "words",
                         F.when(F.col("words") == F.col("size"), F.col("text")).otherwise(cut)
                         .alias("text"))
