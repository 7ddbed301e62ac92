"""Landing files: routing by name, typed parsing of lines, and quarantine.

Delivered files arrive as comma-separated text. The engine works on one row
per line, (file_name, line_no, line), either read from a landing folder with
:func:`read_landing_folder` or given as a stored table. Parsing is a pure
column expression over that frame (split, regular expressions, ``try_cast``),
so every executor parses its share of lines inside generated code, and a bad
line never fails the load: it is flagged and kept for the quarantine output.

Rules shared by both targets:
  * a file feeds ``transactions`` if its name contains that substring, else
    ``currencies`` if it contains that one (case-sensitive, any extension);
  * line 1 of every file is skipped, whatever it holds;
  * one trailing carriage return is dropped; lines then empty are ignored;
  * fields split on every comma (no quoting); an empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from paymart import constants, schemas

TRANSACTIONS = "transactions"
CURRENCIES = "currencies"

# Field patterns, anchored at the very end of the text (\z, not $, so a stray
# line terminator never passes).
INTEGER = r"^-?[0-9]+\z"
CURRENCY_CODE = r"^-?[0-9]{1,3}\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def read_landing_folder(spark: SparkSession, uri: str, glob: str | None = None) -> DataFrame:
    """Read every file under ``uri`` (any Hadoop file system) into
    (file_name, line_no, line) rows.

    Files are read line by line in ordinary splits, so a large file is spread
    over many tasks. Lines split on ``\\n`` only; a trailing carriage return
    stays in the line for the parser to drop. A line's number is its position
    within its split (splits are read in order) plus the lines of the file's
    earlier splits, found with a window over the splits of each file.
    ``glob`` restricts file names (e.g. ``"*transactions*"``). Spark skips names
    starting with ``_`` or ``.``.
    """
    reader = spark.read.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(uri).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line"))
    in_block = F.row_number().over(Window.partitionBy("path", "block").orderBy("seq"))
    numbered = raw.select("path", "file_name", "block", "line", in_block.alias("pos"))
    blocks = numbered.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("block")
                             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.select("path", "block", F.coalesce(before, F.lit(0)).alias("offset"))
    return (numbered.join(offsets, ["path", "block"])
            .select("file_name", (F.col("offset") + F.col("pos")).cast("bigint").alias("line_no"),
                    "line"))


def route(file_name: Column | str = "file_name",
          transactions_mask: str = constants.TRANSACTIONS_MASK,
          currencies_mask: str = constants.CURRENCIES_MASK) -> Column:
    """Target table of a file by case-sensitive substring of its name, or NULL."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    return (F.when(name.contains(transactions_mask), F.lit(TRANSACTIONS))
            .when(name.contains(currencies_mask), F.lit(CURRENCIES)))


def file_routing(lines: DataFrame) -> DataFrame:
    """One row per file: its target table (NULL when no mask matches) and line count."""
    return (lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("line_count"))
            .select("file_name", route().alias("target_table"), "line_count"))


def _clean_line() -> Column:
    line = F.col("line")
    return F.when(line.endswith("\r"), F.expr("substr(line, 1, length(line) - 1)")).otherwise(line)


def routed_to(target: str, file_name: str = "file_name",
              transactions_mask: str = constants.TRANSACTIONS_MASK,
              currencies_mask: str = constants.CURRENCIES_MASK) -> Column:
    """``route(file_name) == target`` as plain substring tests, which the Parquet
    scan can take as pushed filters."""
    name = F.col(file_name)
    if target == TRANSACTIONS:
        return name.contains(transactions_mask)
    return name.contains(currencies_mask) & ~name.contains(transactions_mask)


def considered_lines(lines: DataFrame, target: str) -> DataFrame:
    """Lines of files routed to ``target`` that the load inspects: not line 1, not
    empty after dropping one trailing carriage return. Adds ``fields``."""
    return (lines.where(routed_to(target))
            .where(F.col("line_no") != 1)
            .withColumn("clean", _clean_line())
            .where(F.col("clean") != "")
            .withColumn("fields", F.split(F.col("clean"), ",", -1)))


def _text(i: int, limit: int | None = None) -> Column:
    """Field ``i`` (0-based) of the line, NULL when empty or missing."""
    text = F.nullif(F.get(F.col("fields"), i), F.lit(""))
    return F.substring(text, 1, limit) if limit else text


def _typed(parsed: DataFrame, specs: dict[str, tuple[int, str, str, Column | None]],
           texts: dict[str, tuple[int, int]], expected_fields: int) -> DataFrame:
    """Type the fields of ``parsed`` in three projections.

    1. each field's text once; 2. its typed value and its pattern test, each
    computed once; 3. the first failing rule as ``reason`` (NULL for a good
    line) and ``good``. Keeping the stages apart lets Spark evaluate every cast
    and regular expression once per line rather than once per use.
    """
    stage1 = parsed.select(
        "file_name", "line_no", "line", F.size("fields").alias("_n"),
        *[_text(i).alias(f"_t_{name}") for name, (i, _, _, _) in specs.items()],
        *[_text(i, limit).alias(name) for name, (i, limit) in texts.items()])
    stage2 = stage1.select(
        "file_name", "line_no", "line", "_n", *texts,
        *[(F.col(f"_t_{name}") if pre is None else pre(F.col(f"_t_{name}")))
          .try_cast(dtype).alias(name) for name, (_, dtype, _, pre) in specs.items()],
        *[F.col(f"_t_{name}").alias(f"_t_{name}") for name in specs],
        *[F.col(f"_t_{name}").rlike(pattern).alias(f"_m_{name}")
          for name, (_, _, pattern, _) in specs.items()])
    reason = F.when(F.col("_n") != expected_fields, "field_count")
    for name in specs:
        ok = F.col(f"_t_{name}").isNull() | (F.col(f"_m_{name}") & F.col(name).isNotNull())
        reason = reason.when(~ok, name)
    stage3 = stage2.select("*", reason.alias("reason"))
    # Emit each parsed line through a one-row generator: a later filter on ``good``
    # then applies to the parsed values instead of being pushed below the parse,
    # where it would re-split and re-check every line once per rule.
    return (stage3.select(F.inline(F.array(F.struct(*stage3.columns))))
            .withColumn("good", F.col("reason").isNull()))


def _cut_to_millis(text: Column) -> Column:
    return F.regexp_replace(text, r"^(.{19}\.[0-9]{3})[0-9]+\z", "$1")


# Field rules of a transaction line: position, type, pattern, text rewrite before the cast.
TRANSACTION_FIELDS = {
    "account_number_from": (1, "bigint", INTEGER, None),
    "account_number_to": (2, "bigint", INTEGER, None),
    "currency_code": (3, "decimal(3,0)", CURRENCY_CODE, None),
    "amount": (7, "bigint", INTEGER, None),
    "transaction_dt": (8, "timestamp_ntz", TIMESTAMP_TEXT, _cut_to_millis),
}
TRANSACTION_TEXTS = {
    "operation_id": (0, constants.TEXT_LENGTHS["operation_id"]),
    "country": (4, constants.TEXT_LENGTHS["country"]),
    "status": (5, constants.TEXT_LENGTHS["status"]),
    "transaction_type": (6, constants.TEXT_LENGTHS["transaction_type"]),
}
# Field rules of a rate line; the date is read as a date, then as its midnight.
CURRENCY_FIELDS = {
    "currency_code": (0, "bigint", INTEGER, None),
    "currency_code_with": (1, "bigint", INTEGER, None),
    "date_update": (2, "date", DATE_TEXT, None),
    "currency_with_div": (3, "double", DECIMAL_TEXT, None),
}


def parse_transaction_lines(lines: DataFrame) -> DataFrame:
    """Considered transaction lines with typed payment columns, a ``good`` flag and,
    for a bad line, the ``reason``: the first failing rule (field count, then the
    fields in order).

    Fields bind by position in payments column order; exactly nine are required.
    Accounts and amount: optional minus and digits fitting 64 bits; currency:
    optional minus and 1-3 digits; time: ``yyyy-MM-dd HH:mm:ss[.f{1,6}]``, a valid
    time, cut (not rounded) to milliseconds; text is kept as is and cut to its
    declared length.
    """
    typed = _typed(considered_lines(lines, TRANSACTIONS), TRANSACTION_FIELDS,
                   TRANSACTION_TEXTS, 9)
    return typed.select("file_name", "line_no", "line", "good", "reason",
                        *[f.name for f in schemas.TRANSACTIONS.fields])


def parse_currency_lines(lines: DataFrame) -> DataFrame:
    """Considered rate lines with typed rate columns, a ``good`` flag and, for a bad
    line, the ``reason`` (first failing rule).

    Exactly four fields in the explicit order currency_code, currency_code_with,
    date_update (exactly ``yyyy-MM-dd``, a valid date, read as its midnight),
    currency_with_div (optional sign, digits, optional point and digits).
    """
    typed = _typed(considered_lines(lines, CURRENCIES), CURRENCY_FIELDS, {}, 4)
    return typed.select("file_name", "line_no", "line", "good", "reason",
                        "currency_code", "currency_code_with",
                        F.col("date_update").cast("timestamp_ntz").alias("date_update"),
                        "currency_with_div")


TRANSACTION_COLUMNS = [f.name for f in schemas.TRANSACTIONS.fields]
CURRENCY_COLUMNS = [f.name for f in schemas.CURRENCIES.fields]


def load_transactions(lines: DataFrame) -> DataFrame:
    """Good transaction lines as typed rows with their file name and line number."""
    return (parse_transaction_lines(lines).where(F.col("good"))
            .select("file_name", "line_no", *TRANSACTION_COLUMNS))


def load_currencies(lines: DataFrame) -> DataFrame:
    """Good rate lines as typed rows with their file name and line number."""
    return (parse_currency_lines(lines).where(F.col("good"))
            .select("file_name", "line_no", *CURRENCY_COLUMNS))


def bad_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: every considered line of a routed file that its load rejects."""
    tx = (parse_transaction_lines(lines).where(~F.col("good"))
          .select("file_name", "line_no", F.lit(TRANSACTIONS).alias("target_table"), "line"))
    cur = (parse_currency_lines(lines).where(~F.col("good"))
           .select("file_name", "line_no", F.lit(CURRENCIES).alias("target_table"), "line"))
    return tx.unionByName(cur)


def reject_reasons(lines: DataFrame) -> DataFrame:
    """Per target table and first failing rule: rejected lines and the files holding them."""
    tx = parse_transaction_lines(lines).select(F.lit(TRANSACTIONS).alias("target_table"),
                                               "reason", "file_name")
    cur = parse_currency_lines(lines).select(F.lit(CURRENCIES).alias("target_table"),
                                             "reason", "file_name")
    return (tx.unionByName(cur).where(F.col("reason").isNotNull())
            .groupBy("target_table", "reason")
            .agg(F.count(F.lit(1)).alias("bad_lines"),
                 F.count_distinct("file_name").alias("files")))


# One field behind its comma: quoted up to the next quote, or not beginning with a quote.
QUOTABLE_FIELD = r',("[^"]*"|(?!")[^,]*)'
SHORT_TIME = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"
UTC_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})Z\z"
POINTED_DATE = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z"


def _known_time(text: Column) -> Column:
    text = F.regexp_replace(_cut_to_millis(text), SHORT_TIME, "$3-$2-$1 $4:00")
    return F.regexp_replace(text, UTC_TIME, "$1 $2")


def repaired_transactions(lines: DataFrame) -> DataFrame:
    """Payments that the load loses but that can be read: rejected lines, and first lines that
    hold a payment where a header belongs.

    Beside the load's own rules, a field may stand in double quotes, commas included, and the
    time may be ``dd.MM.yyyy HH:mm`` or ``yyyy-MM-ddTHH:mm:ssZ``, its digits taken as they are.
    """
    columns = ["file_name", "line_no", "line"]
    first = lines.where(routed_to(TRANSACTIONS) & (F.col("line_no") == 1)).select(*columns)
    lost = first.unionByName(parse_transaction_lines(lines).where(~F.col("good")).select(*columns))
    text = F.concat(F.lit(","), _clean_line())
    fields = F.transform(F.regexp_extract_all(text, F.lit(QUOTABLE_FIELD), F.lit(1)),
                         lambda f: F.regexp_replace(f, r'^"([^"]*)"\z', "$1"))
    whole = text.rlike(f"^(?:{QUOTABLE_FIELD}){{9}}\\z")
    times = "|".join([TIMESTAMP_TEXT, SHORT_TIME, UTC_TIME])
    typed = _typed(lost.where(whole).withColumn("fields", fields),
                   TRANSACTION_FIELDS | {"transaction_dt": (8, "timestamp_ntz", times, _known_time)},
                   TRANSACTION_TEXTS, 9)
    return typed.where(F.col("good")).select("file_name", "line_no", *TRANSACTION_COLUMNS)


def repaired_currencies(lines: DataFrame) -> DataFrame:
    """Rates that the load rejects only because their date is written ``dd.MM.yyyy``."""
    rejected = parse_currency_lines(lines).where(~F.col("good")).select("file_name", "line_no",
                                                                        "line")
    date = (2, "date", POINTED_DATE, lambda t: F.regexp_replace(t, POINTED_DATE, "$3-$2-$1"))
    typed = _typed(rejected.withColumn("fields", F.split(_clean_line(), ",", -1)),
                   CURRENCY_FIELDS | {"date_update": date}, {}, 4)
    return (typed.where(F.col("good"))
            .withColumn("date_update", F.col("date_update").cast("timestamp_ntz"))
            .select("file_name", "line_no", *CURRENCY_COLUMNS))


def file_audit(lines: DataFrame) -> DataFrame:
    """Per routed file: lines, good, bad and blank lines, and the days its good rows cover.

    For a file with at least one line, 1 + good_rows + bad_rows + blank_lines
    equals line_count.
    """
    tx = parse_transaction_lines(lines).select(
        "file_name", "good", _day("transaction_dt").alias("day"))
    cur = parse_currency_lines(lines).select(
        "file_name", "good", _day("date_update").alias("day"))
    parsed = (tx.unionByName(cur).groupBy("file_name")
              .agg(F.count(F.when(F.col("good"), 1)).alias("good_rows"),
                   F.count(F.when(~F.col("good"), 1)).alias("bad_rows"),
                   F.min(F.when(F.col("good"), F.col("day"))).alias("min_day"),
                   F.max(F.when(F.col("good"), F.col("day"))).alias("max_day")))
    files = (lines.withColumn("target_table", route()).where(F.col("target_table").isNotNull())
             .groupBy("file_name", "target_table")
             .agg(F.count(F.lit(1)).alias("line_count"),
                  F.count(F.when((F.col("line_no") != 1)
                                 & (F.col("line").isin("", "\r")), 1)).alias("blank_lines")))
    return (files.join(parsed, "file_name", "left")
            .select("file_name", "target_table", "line_count",
                    F.coalesce("good_rows", F.lit(0)).alias("good_rows"),
                    F.coalesce("bad_rows", F.lit(0)).alias("bad_rows"),
                    "blank_lines", "min_day", "max_day"))


def _day(c: str) -> Column:
    return F.col(c).cast("date")


def delivery_day(file_name: Column | str = "file_name") -> Column:
    """Day in a file name: its first maximal run of exactly 8 digits, as yyyyMMdd.

    NULL when there is no such run or it is not a valid date.
    """
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    digits = F.regexp_extract(name, r"(?<![0-9])([0-9]{8})(?![0-9])", 1)
    iso = F.concat_ws("-", F.substring(digits, 1, 4), F.substring(digits, 5, 2),
                      F.substring(digits, 7, 2))
    return F.when(F.length(digits) == 8, iso.try_cast("date"))


def late_rows(lines: DataFrame) -> DataFrame:
    """Good transaction rows delivered in a file dated after their own day, counted
    per (delivery day, transaction day)."""
    rows = (load_transactions(lines)
            .select(delivery_day().alias("delivery_day"),
                    _day("transaction_dt").alias("transaction_day"))
            .where(F.col("delivery_day").isNotNull() & F.col("transaction_day").isNotNull()
                   & (F.col("transaction_day") < F.col("delivery_day"))))
    return (rows.groupBy("delivery_day", "transaction_day")
            .agg(F.count(F.lit(1)).alias("late_rows"))
            .select("delivery_day", "transaction_day", "late_rows",
                    F.datediff("delivery_day", "transaction_day").cast("int").alias("days_late")))


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Routed files delivered more than once with identical content.

    Each file gets a content fingerprint: its line count and two independent
    64-bit hashes of (line_no, line) summed over its lines. Files sharing a
    fingerprint are then checked line by line against the group's first file
    (smallest name), a join on (that file, line_no) that touches every line
    once, so a hash collision can never merge different files.
    """
    routed = lines.where(route().isNotNull()).select("file_name", "line_no", "line")
    h1 = F.xxhash64("line_no", "line").cast("decimal(38,0)")
    h2 = F.hash("line", "line_no").cast("decimal(38,0)")
    prints = routed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2"))
    groups = (prints.groupBy("line_count", "h1", "h2")
              .agg(F.min("file_name").alias("content_group"), F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1))
    candidates = prints.join(groups, ["line_count", "h1", "h2"]).select(
        "file_name", "content_group", "line_count")
    mine = routed.join(candidates, "file_name")
    # only the lines of files with a copy are shuffled
    first = (routed.withColumnRenamed("file_name", "content_group")
             .join(groups.select("content_group"), "content_group", "left_semi")
             .select("content_group", "line_no", F.col("line").alias("first_line")))
    mismatches = (mine.join(first, ["content_group", "line_no"], "left")
                  .groupBy("file_name", "content_group", "line_count")
                  .agg(F.count(F.when(~F.col("line").eqNullSafe(F.col("first_line")), 1))
                       .alias("bad")))
    confirmed = mismatches.where(F.col("bad") == 0).drop("bad")
    sizes = confirmed.groupBy("content_group").agg(F.count(F.lit(1)).alias("group_size"))
    return (confirmed.join(sizes, "content_group").where(F.col("group_size") > 1)
            .select("file_name", "content_group", "group_size", "line_count"))
