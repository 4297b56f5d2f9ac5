"""Scheduler runs of the jobs: health, missing slots, cutoffs and the refresh gate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickboard.functions import coded_cutoff_ms, previous_day_cutoff_ms, refresh_due
from tickboard.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from tickboard.operators.sequence import with_running_max

# Schedule step of each periodic job, in milliseconds.
JOB_STEPS_MS = {"hourly_job": HOUR_MS, "minute_job": MINUTE_MS}

BOARD_JOBS = ["hourly_job", "minute_job"]


def with_logical_ms(runs: DataFrame) -> DataFrame:
    """Runs with ``logical_ms``, the logical time in epoch ms."""
    return runs.withColumn("logical_ms", F.unix_millis("logical_time"))


def run_outcomes(runs: DataFrame) -> DataFrame:
    """Per job and state: runs, retried runs, largest try, ended runs and their mean duration."""
    ended = F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
    duration_s = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1_000_000.0)
    return runs.groupBy("job", "state").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("try_number") > 1, 1)).alias("retried"),
        F.max("try_number").alias("max_try"),
        F.count(F.when(ended, 1)).alias("ended"),
        F.avg(F.when(ended, duration_s)).alias("avg_duration_s"),
    )


def missed_slots(runs: DataFrame, steps_ms: dict[str, int] = JOB_STEPS_MS) -> DataFrame:
    """Schedule slots with no run at all, per periodic job.

    The slots of a job are the multiples of its step between its first and
    last scheduled logical times; any run of the job at a slot fills it.
    """
    timed = with_logical_ms(runs)
    step = F.element_at(F.create_map(*[x for j, s in steps_ms.items() for x in (F.lit(j), F.lit(s))]), F.col("job"))
    spans = (
        timed.filter(F.col("run_name").startswith("scheduled__") & F.col("job").isin(*steps_ms))
        .groupBy("job")
        .agg(F.min("logical_ms").alias("_lo"), F.max("logical_ms").alias("_hi"))
        .withColumn("_step", step.cast("bigint"))
    )
    first = F.ceil(F.col("_lo") / F.col("_step")).cast("bigint") * F.col("_step")
    last = F.floor(F.col("_hi") / F.col("_step")).cast("bigint") * F.col("_step")
    slots = spans.filter(first <= last).select("job", F.explode(F.sequence(first, last, F.col("_step"))).alias("slot_ms"))
    filled = timed.select("job", F.col("logical_ms").alias("slot_ms"))
    return slots.join(filled, ["job", "slot_ms"], "left_anti")


def run_cutoffs(runs: DataFrame) -> DataFrame:
    """Per run: logical time in ms, the 17:00 New York cutoff of the previous day, and the coded one."""
    timed = with_logical_ms(runs)
    return timed.select(
        "run_id",
        "logical_ms",
        previous_day_cutoff_ms(F.col("logical_ms")).alias("cutoff_ms"),
        coded_cutoff_ms(F.col("logical_ms")).alias("coded_cutoff_ms"),
    )


def due_runs(runs: DataFrame) -> DataFrame:
    """Per run: whether the coded gate (UTC hour 21 or minute 0) lets its refresh run."""
    return with_logical_ms(runs).select("run_id", "job", refresh_due(F.col("logical_ms")).alias("due"))


def baseline_in_force(runs: DataFrame, jobs=BOARD_JOBS) -> DataFrame:
    """For each successful board run, the cutoff of the baseline in force when it ran.

    Only due runs rebuild the baseline, so the one in force is the cutoff of
    the latest due run at or before the run. Cutoffs never decrease with
    logical time, so that is a running maximum over due runs' cutoffs,
    computed by a bucketed scan (one bucket per day).
    """
    timed = with_logical_ms(runs).filter((F.col("state") == "success") & F.col("job").isin(*jobs))
    marked = timed.select(
        "run_id",
        "job",
        "logical_ms",
        refresh_due(F.col("logical_ms")).alias("due"),
        previous_day_cutoff_ms(F.col("logical_ms")).alias("_cutoff"),
    ).withColumn("_due_cutoff", F.when(F.col("due"), F.col("_cutoff")))
    # Runs sharing a logical time share its due flag and cutoff, so ties need no order.
    placed = with_running_max(marked, [], "logical_ms", "_due_cutoff", DAY_MS, "in_force_cutoff_ms")
    return placed.select("run_id", "job", "logical_ms", "due", "in_force_cutoff_ms")


def failed_hourly_instants(runs: DataFrame, job: str = "hourly_job") -> DataFrame:
    """Logical times of a job that failed and never succeeded, once each."""
    timed = with_logical_ms(runs).filter(F.col("job") == job)
    failed = timed.filter(F.col("state").isin("failed", "upstream_failed")).select("logical_ms").distinct()
    succeeded = timed.filter(F.col("state") == "success").select("logical_ms")
    return failed.join(succeeded, "logical_ms", "left_anti").select(F.col("logical_ms").alias("as_of_ms"))


def successful_instants(runs: DataFrame, job: str = "minute_job") -> DataFrame:
    """Distinct logical times of a job's successful runs."""
    return (
        with_logical_ms(runs)
        .filter((F.col("job") == job) & (F.col("state") == "success"))
        .select(F.col("logical_ms").alias("as_of_ms"))
        .distinct()
    )
