"""Per-pair selection of one tick, or of the newest few.

Top-1 per key is a ``max_by``/``min_by`` aggregate over a struct: Spark computes
it partially before the shuffle, so only one row per key and partition crosses
the network and a hot pair costs no more than any other. Top-k uses
``row_number`` with a literal bound, which plans as a partial ``WindowGroupLimit``
on both sides of the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickboard.functions import is_valid_rate
from tickboard.schemas import TICK_COLUMNS


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    largest: bool = True,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the largest (or smallest) ``order`` tuple.

    ``order`` should make the choice total (end it with a unique column).
    Returns ``keys`` followed by ``columns`` (default: every other column).
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    pick = F.max_by if largest else F.min_by
    row = F.struct(*[F.col(c) for c in columns])
    ordering: Column = F.struct(*[F.col(c) for c in order])
    return df.groupBy(*keys).agg(pick(row, ordering).alias("_picked")).select(
        *keys, *[F.col(f"_picked.{c}").alias(c) for c in columns]
    )


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks the board may use: rate > 0 and not NaN."""
    return ticks.filter(is_valid_rate("rate"))


def latest_tick_per_pair(ticks: DataFrame) -> DataFrame:
    """Newest tick per exact pair code, ties to the largest id; no validity filter."""
    return pick_per_key(ticks, ["ccy_couple"], ["event_time", "event_id"], largest=True).select(*TICK_COLUMNS)


def first_tick_per_pair(ticks: DataFrame) -> DataFrame:
    """Earliest tick per exact pair code, ties to the smallest id; no validity filter."""
    return pick_per_key(ticks, ["ccy_couple"], ["event_time", "event_id"], largest=False).select(*TICK_COLUMNS)


def latest_valid_tick_per_pair(ticks: DataFrame) -> DataFrame:
    """Newest valid tick of every pair, future-dated ticks included."""
    return latest_tick_per_pair(valid_ticks(ticks))


def latest_baseline_per_pair(baseline: DataFrame) -> DataFrame:
    """The stored baseline reduced to its newest row per pair, whatever its rate.

    A refresh leaves one row per pair, but older snapshots can hold several;
    this keeps the board join one-to-one.
    """
    return latest_tick_per_pair(baseline)


def last_ticks_per_pair(ticks: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` newest valid ticks of each pair, numbered from 1, newest first."""
    w = Window.partitionBy("ccy_couple").orderBy(F.col("event_time").desc(), F.col("event_id").desc())
    return (
        valid_ticks(ticks)
        .withColumn("rn", F.row_number().over(w))
        .filter(F.col("rn") <= k)
        .select("ccy_couple", "rn", "event_id", "event_time", "rate")
    )
