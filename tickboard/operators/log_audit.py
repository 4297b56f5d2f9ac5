"""Reports over the stored tick log: dirty codes and rates, replays, gaps, activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickboard.functions import is_standard_code, is_valid_rate, pair_label, utc_date
from tickboard.operators.ranking import pick_per_key, valid_ticks
from tickboard.operators.rate_series import stretch_start
from tickboard.operators.sequence import steps_between_buckets, with_previous, with_running_max
from tickboard.schemas import TICK_COLUMNS


def future_ticks(ticks: DataFrame, as_of_ms: int) -> DataFrame:
    """Ticks dated after ``as_of_ms``, with how far ahead they are."""
    return ticks.filter(F.col("event_time") > F.lit(as_of_ms)).select(
        *TICK_COLUMNS, (F.col("event_time") - F.lit(as_of_ms)).alias("ahead_ms")
    )


def nonpositive_rate_counts(ticks: DataFrame) -> DataFrame:
    """Per pair: all ticks, zero-rate ticks and negative-rate ticks."""
    return ticks.groupBy("ccy_couple").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count(F.when(F.col("rate") == 0, 1)).alias("zero"),
        F.count(F.when(F.col("rate") < 0, 1)).alias("negative"),
    )


def pair_code_stats(ticks: DataFrame) -> DataFrame:
    """Per exact code: label, validity, row count and first event time."""
    return ticks.groupBy("ccy_couple").agg(
        F.count(F.lit(1)).alias("ticks"), F.min("event_time").alias("first_event_time")
    ).select(
        "ccy_couple",
        pair_label("ccy_couple").alias("label"),
        F.coalesce(is_standard_code("ccy_couple"), F.lit(False)).alias("valid"),
        "ticks",
        "first_event_time",
    )


def nonstandard_codes(ticks: DataFrame) -> DataFrame:
    """Codes that are not six upper-case letters, which the board shows as pairs of their own."""
    return (
        pair_code_stats(ticks)
        .filter(~F.col("valid"))
        .select("ccy_couple", F.col("ticks").alias("rows"), "first_event_time")
    )


def pair_labels(ticks: DataFrame) -> DataFrame:
    """Label, validity and tick count of every stored code."""
    return pair_code_stats(ticks).select("ccy_couple", "label", "valid", "ticks")


def _replay_rate():
    # -0.0 and 0.0 are one value when replays are matched.
    return F.when(F.col("rate") == 0, F.lit(0.0)).otherwise(F.col("rate"))


def replayed_tick_groups(ticks: DataFrame) -> DataFrame:
    """Ticks stored more than once under different ids: equal time, code and rate."""
    return (
        ticks.withColumn("rate", _replay_rate())
        .groupBy("event_time", "ccy_couple", "rate")
        .agg(
            F.count(F.lit(1)).alias("n_ids"),
            F.min("event_id").alias("min_event_id"),
            F.max("event_id").alias("max_event_id"),
        )
        .filter(F.col("n_ids") > 1)
    )


def compact_replayed_ticks(ticks: DataFrame) -> DataFrame:
    """One row per distinct tick: the smallest id of each group of replays, unchanged."""
    keyed = ticks.withColumn("_rate_key", _replay_rate())
    kept = pick_per_key(
        keyed, ["event_time", "ccy_couple", "_rate_key"], ["event_id"], largest=False, columns=["event_id", "rate"]
    )
    return kept.select(*TICK_COLUMNS)


def tick_gaps(ticks: DataFrame, start_ms: int, end_ms: int, min_gap_ms: int = 900_000) -> DataFrame:
    """Silences longer than ``min_gap_ms`` between consecutive distinct tick times of a pair.

    Two times less than a stretch apart leave no such silence between them, so the first and the
    last time of each pair and stretch are enough to find all.
    """
    times = ticks.filter(F.col("event_time").between(start_ms, end_ms)).select("ccy_couple", "event_time")
    gap = F.col("until") - F.col("since")
    return (
        steps_between_buckets(times, ["ccy_couple"], "event_time", width=max(min_gap_ms, 0) + 1)
        .filter(gap > min_gap_ms)
        .select("ccy_couple", F.col("since").alias("gap_start"), F.col("until").alias("gap_end"), gap.alias("gap_ms"))
    )


def presence_intervals(ticks: DataFrame, window_ms: int = 30_000, width: int = 3_600_000) -> DataFrame:
    """Per pair, the maximal intervals during which a bounded board shows it.

    Each valid tick at ``t`` keeps its pair on the board over ``[t, t + window_ms]``;
    touching or overlapping covers merge. Ticks in one stretch of no more than ``window_ms``
    always share an interval, so each task first reduces them to the stretch's first and last
    time and their number. A stretch starts an interval when the previous one ended more than
    ``window_ms`` earlier; every stretch then belongs to the latest start at or before it.
    """
    stretch = stretch_start("event_time", max(window_ms, 0) + 1)
    stretches = valid_ticks(ticks).groupBy("ccy_couple", stretch.alias("stretch")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("n")
    ).drop("stretch")
    # All columns are carried, so that every step reads the same shuffled rows and the ticks are reduced once.
    flagged = with_previous(stretches, ["ccy_couple"], "first", ["last", "n"], width, keep_bucket=True).withColumn(
        "_start", F.when(F.col("prev").isNull() | (F.col("first") - F.col("prev.last") > window_ms), F.col("first"))
    )
    placed = with_running_max(flagged, ["ccy_couple"], "first", "_start", width, "start_ms")
    return placed.groupBy("ccy_couple", "start_ms").agg(
        (F.max("last") + window_ms).alias("end_ms"), F.sum("n").cast("bigint").alias("ticks")
    )


def tick_counts_per_pair_day(ticks: DataFrame) -> DataFrame:
    """Per pair and UTC date: ticks, valid ticks, first and last event time."""
    return (
        ticks.withColumn("event_date", utc_date("event_time"))
        .groupBy("ccy_couple", "event_date")
        .agg(
            F.count(F.lit(1)).alias("ticks"),
            F.count(F.when(is_valid_rate("rate"), 1)).alias("positive"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def with_event_date(ticks: DataFrame) -> DataFrame:
    """The log with its UTC event date, the partition column of the stored layout."""
    return ticks.select(*TICK_COLUMNS, utc_date("event_time").alias("event_date"))


def approx_rate_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of valid rates per pair.

    ``percentile_approx`` keeps a bounded sketch per pair and merges partial
    sketches after the shuffle; its rank error is at most n / ``accuracy``.
    """
    q = F.percentile_approx("rate", [0.05, 0.5, 0.95], accuracy)
    return (
        valid_ticks(ticks)
        .groupBy("ccy_couple")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("ccy_couple", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))
    )


def approx_active_pairs_per_minute(ticks: DataFrame, start_ms: int, end_ms: int, rsd: float = 0.01) -> DataFrame:
    """Per minute in ``[start_ms, end_ms)``: exact valid tick count and approximate distinct pairs."""
    return (
        valid_ticks(ticks)
        .filter((F.col("event_time") >= start_ms) & (F.col("event_time") < end_ms))
        .withColumn("minute_ms", F.col("event_time") - F.pmod(F.col("event_time"), F.lit(60_000)))
        .groupBy("minute_ms")
        .agg(F.count(F.lit(1)).alias("ticks"), F.approx_count_distinct("ccy_couple", rsd).alias("pairs"))
    )
