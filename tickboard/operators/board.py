"""The rate board and the baseline it compares against.

The board shows, for every active pair, its newest valid tick and the percent
change from the pair's baseline. The baseline is the first valid tick after the
previous day's cutoff. Both selections are per-pair aggregates, so each reduces
the log to one row per pair before any join; the join then meets two small,
identically partitioned sides.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickboard.functions import board_change, is_valid_rate, pair_label
from tickboard.operators.ranking import (
    first_tick_per_pair,
    latest_baseline_per_pair,
    latest_tick_per_pair,
    valid_ticks,
)
from tickboard.schemas import BOARD_COLUMNS, TICK_COLUMNS

DEFAULT_WINDOW_MS = 30_000


def baseline_rates(ticks: DataFrame, cutoff_ms: int) -> DataFrame:
    """Per pair, the first valid tick strictly after ``cutoff_ms``.

    There is no upper bound: a pair silent for days after the cutoff takes its
    next tick, however late. Ties on time go to the smallest id.
    """
    after = valid_ticks(ticks).filter(F.col("event_time") > F.lit(cutoff_ms))
    return first_tick_per_pair(after)


def active_ticks(ticks: DataFrame, as_of_ms: int, window_ms: int = DEFAULT_WINDOW_MS, bounded: bool = False) -> DataFrame:
    """Valid ticks no older than ``window_ms`` before ``as_of_ms``.

    The lower bound is inclusive. Future-dated ticks count unless ``bounded``,
    which adds ``event_time <= as_of_ms`` for replaying a past instant.
    """
    cond = is_valid_rate("rate") & (F.col("event_time") >= F.lit(as_of_ms - window_ms))
    if bounded:
        cond = cond & (F.col("event_time") <= F.lit(as_of_ms))
    return ticks.filter(cond)


def current_ticks(ticks: DataFrame, as_of_ms: int, window_ms: int = DEFAULT_WINDOW_MS, bounded: bool = False) -> DataFrame:
    """The newest active tick per pair, ties to the largest id."""
    return latest_tick_per_pair(active_ticks(ticks, as_of_ms, window_ms, bounded))


def board_from_current(current: DataFrame, baseline: DataFrame) -> DataFrame:
    """Join current ticks to the newest baseline row per pair and format the board.

    A left join on the exact pair code: a pair without a baseline keeps a null
    change; baseline-only pairs are absent.
    """
    base = latest_baseline_per_pair(baseline).select("ccy_couple", F.col("rate").alias("_base_rate"))
    return current.join(base, "ccy_couple", "left").select(
        F.col("event_id").alias("id"),
        pair_label("ccy_couple").alias("ccy_couple"),
        F.col("rate"),
        board_change("_base_rate", "rate").alias("change"),
    )


def rate_board(
    ticks: DataFrame,
    baseline: DataFrame,
    as_of_ms: int,
    window_ms: int = DEFAULT_WINDOW_MS,
    bounded: bool = False,
) -> DataFrame:
    """The board: current rate and change of every pair with a fresh valid tick.

    ``change = (baseline - current) / baseline * 100``, rounded to 3 decimals
    half away from zero; it is positive when the rate fell, and null without a
    baseline or when the baseline rate is 0.
    """
    return board_from_current(current_ticks(ticks, as_of_ms, window_ms, bounded), baseline).select(*BOARD_COLUMNS)


def stale_pairs(ticks: DataFrame, baseline: DataFrame, as_of_ms: int, window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Pairs with a baseline but no current tick, with the time of their last valid tick."""
    current = current_ticks(ticks, as_of_ms, window_ms).select("ccy_couple")
    based = baseline.select("ccy_couple").distinct()
    last = valid_ticks(ticks).groupBy("ccy_couple").agg(F.max("event_time").alias("last_event_time"))
    return based.join(current, "ccy_couple", "left_anti").join(last, "ccy_couple", "left").select(
        "ccy_couple", "last_event_time"
    )


def baseline_changes_all_pairs(ticks: DataFrame, baseline: DataFrame) -> DataFrame:
    """Every pair's newest valid tick against its newest baseline, active or not."""
    cur = latest_tick_per_pair(valid_ticks(ticks)).select(
        "ccy_couple", F.col("event_id").alias("current_id"), F.col("rate").alias("current_rate")
    )
    base = latest_baseline_per_pair(baseline).select(
        "ccy_couple", F.col("event_id").alias("baseline_id"), F.col("rate").alias("baseline_rate")
    )
    return cur.join(base, "ccy_couple", "full").select(
        "ccy_couple",
        "current_id",
        "current_rate",
        "baseline_id",
        "baseline_rate",
        board_change("baseline_rate", "current_rate").alias("change"),
    )


def baseline_refresh_diff(ticks: DataFrame, baseline: DataFrame, cutoff_ms: int) -> DataFrame:
    """How a rebuilt baseline differs, pair by pair, from the stored one it would replace."""
    stored = latest_baseline_per_pair(baseline).select(
        "ccy_couple", F.col("event_id").alias("stored_id"), F.col("rate").alias("stored_rate")
    )
    rebuilt = baseline_rates(ticks, cutoff_ms).select(
        "ccy_couple", F.col("event_id").alias("rebuilt_id"), F.col("rate").alias("rebuilt_rate")
    )
    status = (
        F.when(F.col("stored_id").isNull(), "missing_stored")
        .when(F.col("rebuilt_id").isNull(), "dropped")
        .when(F.col("stored_id") == F.col("rebuilt_id"), "same")
        .otherwise("changed")
    )
    return stored.join(rebuilt, "ccy_couple", "full").select(
        "ccy_couple", "stored_id", "stored_rate", "rebuilt_id", "rebuilt_rate", status.alias("status")
    )


__all__ = [
    "DEFAULT_WINDOW_MS",
    "TICK_COLUMNS",
    "active_ticks",
    "baseline_changes_all_pairs",
    "baseline_rates",
    "baseline_refresh_diff",
    "board_from_current",
    "current_ticks",
    "rate_board",
    "stale_pairs",
]
