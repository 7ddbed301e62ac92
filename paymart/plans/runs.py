"""The scheduler's run log: which (logical date, step) pairs still need a run, and
rerunning them in a safe order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from paymart.sources import tables

# The steps of one logical date, as (target_table, step), in the order they run.
STEPS = [
    ("currencies", "stage"),
    ("currencies", "promote"),
    ("transactions", "stage"),
    ("transactions", "promote"),
    ("global_metrics", "refresh"),
]


def pending_steps(runs: DataFrame, steps: list[tuple[str, str]] | None = None) -> DataFrame:
    """Every (logical_date, target_table, step) whose latest attempt did not succeed
    or that never ran, over all days from the first to the last logical date.

    The latest attempt is the greatest attempt, then the greatest run_id; any
    state but exactly 'success' (a 'running' one included) needs a rerun. The
    calendar and step list are generated from the log itself, so nothing is
    collected to the driver.
    """
    steps = steps or STEPS
    step_list = F.array(*[F.struct(F.lit(t).alias("target_table"), F.lit(s).alias("step"))
                          for t, s in steps])
    calendar = (runs.agg(F.min("logical_date").alias("lo"), F.max("logical_date").alias("hi"))
                .where(F.col("lo").isNotNull())
                .select(F.explode(F.sequence("lo", "hi")).alias("logical_date"))
                .select("logical_date", F.explode(step_list).alias("s"))
                .select("logical_date", "s.target_table", "s.step"))
    latest = (runs.groupBy("logical_date", "target_table", "step")
              .agg(F.max(F.struct("attempt", "run_id", "state")).alias("last"),
                   F.count(F.lit(1)).alias("attempts")))
    joined = calendar.join(latest, ["logical_date", "target_table", "step"], "left")
    return (joined.where(F.col("last").isNull()
                         | ~F.coalesce(F.col("last.state") == F.lit("success"), F.lit(False)))
            .select("logical_date", "target_table", "step",
                    F.col("last.state").alias("last_state"),
                    F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts")))


def rerun_pending(spark: SparkSession, wh, lines: DataFrame, pending: DataFrame) -> list:
    """Rerun the pending steps of ``pending`` (as returned by :func:`pending_steps`).

    Per table, every date whose stage step is pending is staged again from one
    parse of the landing lines; then every date whose stage or promote step is
    pending is promoted (a restaged day is always promoted after its stage);
    finally the mart is refreshed once if any step ran or a refresh is pending.
    Every step replaces whole days, so running this twice is harmless. The
    pending list has at most one row per date and step, so it is read on the
    driver to order the work. Returns the steps that ran, in order.
    """
    from paymart.plans import daily

    todo = {(r.target_table, r.step): set() for r in pending.select("target_table", "step")
            .distinct().collect()}
    for r in pending.select("logical_date", "target_table", "step").collect():
        todo[(r.target_table, r.step)].add(r.logical_date)
    ran = []
    for table in ("currencies", "transactions"):
        restage = sorted(todo.get((table, "stage"), set()))
        repromote = sorted(set(restage) | todo.get((table, "promote"), set()))
        if restage:
            daily.stage_days(spark, wh, lines, table, restage)
            ran += [(d, table, "stage") for d in restage]
        if repromote:
            daily.promote_days(spark, wh, table, repromote)
            ran += [(d, table, "promote") for d in repromote]
    if ran or todo.get(("global_metrics", "refresh")):
        daily.refresh_mart(spark, wh)
        ran.append((None, "global_metrics", "refresh"))
    return ran


def resume_failed_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (date, step) pairs to rerun after a stop, from the stored run log."""
    return pending_steps(tables.import_runs(spark, data_dir))


def volume_findings(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """Days whose last successful staging loaded nothing, or whose promotion wrote another
    number of rows than was staged, with the median of the seven days before."""
    last = (runs.where("state = 'success' AND step IN ('stage', 'promote') "
                       "AND target_table IN ('transactions', 'currencies')")
            .groupBy("logical_date", "target_table")
            .agg(*(F.max(F.when(F.col("step") == s, F.col("run_id"))).alias(s)
                   for s in ("stage", "promote"))))
    for step, rows in (("stage", "staged_rows"), ("promote", "promoted_rows")):
        last = last.join(counts.select(F.col("run_id").alias(step), F.col("row_count").alias(rows)),
                         step, "left")
    week = (Window.partitionBy("target_table").orderBy(F.unix_date("logical_date"))
            .rangeBetween(-7, -1))
    # at most seven values; median() itself takes no window frame
    recent = F.sort_array(F.collect_list(F.when(F.col("staged_rows") > 0, F.col("staged_rows")))
                          .over(week))
    usual = (F.get("recent", F.expr("(size(recent) - 1) div 2"))
             + F.get("recent", F.expr("size(recent) div 2"))) / 2
    finding = F.when(F.col("staged_rows") == 0, "empty").when(
        F.col("staged_rows") != F.col("promoted_rows"), "mismatch")
    return (last.withColumn("recent", recent)
            .select("logical_date", "target_table", finding.alias("finding"), "staged_rows",
                    "promoted_rows", usual.alias("usual_rows"))
            .where(F.col("finding").isNotNull()))


def import_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imports that loaded nothing or promoted other row counts than were staged."""
    return volume_findings(tables.import_runs(spark, data_dir),
                           tables.read_table(spark, data_dir, "import_run_counts"))
