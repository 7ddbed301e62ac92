"""Find secrets in texts: known forms, and strings too random to be words.

Known forms are patterns for assignments, access keys and long hexadecimal numbers.
Beside them, every long mixed string is read through a sliding window. The window's
Shannon entropy follows from the counts of its characters, and moving on by one
character changes two counts. Strings of hexadecimal digits, of letters alone and of other
characters have their own thresholds, as their alphabets differ in size and letters alone
may be words. Harmless strings of known shape are on an allow-list.

All of it is built-in expressions: the text between matches gives their positions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

WINDOW = 20
HEX_BITS, MIXED_BITS, LETTER_BITS = 3.0, 3.6, 3.9
#: Kind, pattern, and the group whose length must reach a minimum.
KINDS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
#: A run of 20 or more such characters with a letter and a digit, or with letters of both cases.
CANDIDATE = (r"(?<![A-Za-z0-9+/_=-])(?:(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])"
             r"|(?=[a-z+/_=-]*[A-Z])(?=[A-Z+/_=-]*[a-z]))[A-Za-z0-9+/_=-]{20,}")
#: Identifiers in 8-4-4-4-12 form, dates and times, numbered names in words, and paths.
ALLOWED = [r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
           r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T_-]?[0-9-]*Z?$",
           r"^[A-Za-z]+([-_/][A-Za-z]+)*[-_/]?[0-9]{1,4}$",
           r"^/?([A-Za-z]+[0-9]{0,2}/)+[A-Za-z]*[0-9]{0,4}$"]


def _spans(between: Column, matches: Column) -> Column:
    """Start and end of each match, from the pieces of text between the matches."""
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def step(state: Column, i: Column) -> Column:
        start = state["at"] + F.length(between[i])
        end = start + F.length(matches[i])
        return F.struct(end.alias("at"), F.array_append(
            state["out"], F.struct(start.alias("start"), end.alias("end"))).alias("out"))

    places = F.when(F.size(matches) > 0, F.sequence(F.lit(0), F.size(matches) - 1)).otherwise(
        F.array().cast("array<int>"))
    return F.aggregate(places, F.struct(F.lit(0).alias("at"), empty.alias("out")), step,
                       lambda s: s["out"])


def _weight(count: int) -> float:
    return count * math.log2(count) if count > 1 else 0.0


def _random_part(codes: Column, least: Column, window: int) -> Column:
    """First and last window start in ``codes`` with at least ``least`` bits of entropy.

    The state holds the window itself and the sum of n log n over its characters' counts, so a
    step costs the same at any place of a string of any length.
    """
    comes = F.array(*(F.lit(_weight(n + 1) - _weight(n)) for n in range(window + 1)))
    goes = F.array(*(F.lit(_weight(n - 1) - _weight(n) if n else 0.0) for n in range(window + 1)))

    def step(state: Column, code: Column) -> Column:
        recent, full = state["recent"], state["at"] >= window

        def count(value: Column) -> Column:
            return F.size(F.filter(recent, lambda x: x == value))

        change = F.when(~full, F.get(comes, count(code))).when(
            recent[0] == code, F.lit(0.0)).otherwise(
            F.get(comes, count(code)) + F.get(goes, count(recent[0])))
        total = state["total"] + change
        entropy = F.log2(F.lit(float(window))) - total / window
        start = state["at"] - window + 1
        hit = (start >= 0) & (entropy >= least)
        return F.struct(
            F.concat(F.slice(recent, F.when(full, 2).otherwise(1), window), F.array(code))
            .alias("recent"), total.alias("total"), (state["at"] + 1).alias("at"),
            F.when(hit & (state["first"] < 0), start).otherwise(state["first"]).alias("first"),
            F.when(hit, start).otherwise(state["last"]).alias("last"))

    return F.aggregate(
        codes, F.struct(F.array().cast("array<int>").alias("recent"), F.lit(0.0).alias("total"),
                        F.lit(0).alias("at"), F.lit(-1).alias("first"), F.lit(-1).alias("last")),
        step, lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last")))


def find_secrets(documents: DataFrame, window: int = WINDOW, hex_bits: float = HEX_BITS,
                 mixed_bits: float = MIXED_BITS, letter_bits: float = LETTER_BITS,
                 allowed: list[str] | None = None) -> DataFrame:
    """Per document: doc_id and ``spans``, sorted: start, rank, end and kind of each secret.

    Positions are code points, the end exclusive. Kinds are assign, access, hex and entropy;
    matches of one kind do not overlap. A null or empty text has no spans. Repeated rows are
    searched each on their own.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = [(k, p) for k, p, _, _ in KINDS] + [("entropy", CANDIDATE)]
    none = F.array().cast("array<string>")
    found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    found = found.select("*", *(F.col("text").rlike(p).alias(f"has_{k}") for k, p in patterns))

    def when(kind: str, value: Column) -> Column:
        return F.when(F.col(f"has_{kind}"), value).otherwise(none)

    found = found.select("doc_id", *(c for k, p in patterns for c in (
        when(k, F.split("text", p, -1)).alias(f"between_{k}"),
        when(k, F.regexp_extract_all("text", F.lit(p), F.lit(0))).alias(f"match_{k}"))),
        when("assign", F.regexp_extract_all("text", F.lit(KINDS[0][1]), F.lit(2)))
        .alias("value_assign"))
    found = found.select(
        "*", *(_spans(F.col(f"between_{k}"), F.col(f"match_{k}")).alias(f"at_{k}")
               for k, _ in patterns),
        F.transform("match_entropy", lambda s: F.transform(
            F.filter(F.split(s, ""), lambda c: c != ""), F.ascii)).alias("codes"))

    def known(rank: int, kind: str, group: int, least: int) -> Column:
        sized = F.col(f"value_{kind}" if group else f"match_{kind}")
        long = F.filter(f"at_{kind}", lambda s, i: F.length(sized[i]) >= least)
        return F.transform(long, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
            F.lit(kind).alias("kind")))

    match = F.col("match_entropy")
    least = F.transform(match, lambda m: F.when(m.rlike("^[0-9a-fA-F]+$"), hex_bits).when(
        m.rlike("[0-9]"), mixed_bits).otherwise(letter_bits))
    found = found.withColumn("least", least)
    parts = F.transform("codes", lambda c, i: _random_part(c, F.col("least")[i], window))
    found = found.select("*", parts.alias("parts"))
    names = ALLOWED if allowed is None else allowed

    def harmless(s: Column) -> Column:
        out = F.lit(False)
        for pattern in names:
            out = out | s.rlike(pattern)
        return out

    random = F.filter(F.transform("at_entropy", lambda s, i: F.struct(
        (s["start"] + F.col("parts")[i]["first"]).alias("start"), F.lit(len(KINDS)).alias("rank"),
        F.when((F.col("parts")[i]["first"] >= 0) & ~harmless(match[i]),
               s["start"] + F.col("parts")[i]["last"] + window).alias("end"),
        F.lit("entropy").alias("kind"))), lambda s: s["end"].isNotNull())
    return found.select("doc_id", F.sort_array(F.concat(
        *(known(rank, *kind) for rank, kind in enumerate((k, g, n) for k, _, g, n in KINDS)), random)).alias("spans"))


def span_list(spans: Column) -> Column:
    """The spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"],
                                                                 s["end"])), ",")
