"""Rates by stretch of time: bars, cross rates, moves of currencies and correlations.

All start from one aggregation per pair and stretch, which every task does for its own ticks
before anything is shuffled. What follows works on those summaries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickboard.functions import is_standard_code
from tickboard.functions.times import HOUR_MS, MINUTE_MS
from tickboard.operators.ranking import valid_ticks

BAR_SCHEMA = (
    "ccy_couple string, bar_ms bigint, first struct<event_time:bigint,event_id:bigint,rate:double>, "
    "last struct<event_time:bigint,event_id:bigint,rate:double>, high_rate double, low_rate double, ticks bigint"
)


def stretch_start(ms: str, width_ms: int) -> Column:
    """``ms`` rounded down to a multiple of ``width_ms``, or null where that is below the 64-bit range."""
    return F.try_subtract(F.col(ms), F.pmod(F.col(ms), F.lit(width_ms)))


def rate_bars(ticks: DataFrame, width_ms: int = MINUTE_MS) -> DataFrame:
    """Per pair and stretch of ``width_ms``: its first and last valid tick, the largest and smallest rate, and the number of ticks.

    Columns are those of ``BAR_SCHEMA``; ``bar_ms`` is the stretch's start. Ties on time go to the
    smaller id for the first and the larger id for the last tick. Stretches without a tick have no row.
    """
    tick = F.struct("event_time", "event_id", "rate")
    return valid_ticks(ticks).groupBy("ccy_couple", stretch_start("event_time", width_ms).alias("bar_ms")).agg(
        F.min(tick).alias("first"), F.max(tick).alias("last"), F.max("rate").alias("high_rate"), F.min("rate").alias("low_rate"), F.count(F.lit(1)).alias("ticks")
    )


def merged_bars(bars: DataFrame) -> DataFrame:
    """One bar for each pair and stretch of ``bars``, as if made from all their ticks at once."""
    return bars.groupBy("ccy_couple", "bar_ms").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high_rate").alias("high_rate"), F.min("low_rate").alias("low_rate"), F.sum("ticks").alias("ticks")
    )


def closes(ticks: DataFrame, width_ms: int) -> DataFrame:
    """(ccy_couple, bar_ms, close): the rate of each stretch's last valid tick."""
    return rate_bars(ticks, width_ms).select("ccy_couple", "bar_ms", F.col("last.rate").alias("close"))


def cross_rates(ticks: DataFrame, width_ms: int = MINUTE_MS, common: str = "USD") -> DataFrame:
    """Rates of pairs without the ``common`` currency, beside the rate that their two pairs with it imply.

    Per stretch, a currency's value is the close of its pair against ``common``, or one divided by the
    close of the pair the other way round. Returns minute_ms, ccy_couple, quoted_rate,
    implied_rate and ratio for pairs of standard codes whose two currencies have a value in that stretch.

    Values of a stretch are gathered into one row, at most one for each currency, so each
    quote finds both of its own by one join.
    """
    closed = closes(ticks.where(is_standard_code()), width_ms)
    base, quote = F.substring("ccy_couple", 1, 3), F.substring("ccy_couple", 4, 3)
    crosses = closed.where((base != common) & (quote != common))

    def gathered(currency: Column, wanted: Column) -> Column:
        return F.map_from_entries(F.collect_list(F.when(wanted, F.struct(currency, "close"))))

    values = closed.groupBy(F.col("bar_ms").alias("of_ms")).agg(
        gathered(base, (quote == common) & (base != common)).alias("direct"), gathered(quote, (base == common) & (quote != common)).alias("inverse")
    )

    def value(currency: Column) -> Column:
        return F.coalesce(F.try_element_at("direct", currency), 1 / F.try_element_at("inverse", currency))

    found = crosses.join(values, F.col("bar_ms") == F.col("of_ms")).select(
        F.col("bar_ms").alias("minute_ms"), "ccy_couple", F.col("close").alias("quoted_rate"), F.try_divide(value(base), value(quote)).alias("implied_rate")
    )
    found = found.where(F.col("implied_rate").isNotNull())
    return found.withColumn("ratio", F.try_divide("quoted_rate", "implied_rate"))


def return_correlations(ticks: DataFrame, start_ms: int, end_ms: int, width_ms: int = HOUR_MS, least_common: int = 24) -> DataFrame:
    """How the moves of every two pairs go together from ``start_ms`` to before ``end_ms``.

    A pair's return is the logarithm of its close over that of the stretch before. One row for two pairs
    with returns in ``least_common`` common stretches or more: pair_a, pair_b, hours (common
    stretches) and Pearson's correlation, null if one pair's returns are all equal.
    """
    finite = ticks.where(F.col("event_time").between(start_ms, end_ms - 1) & (F.col("rate") < float("inf")))
    closed = closes(finite, width_ms)
    earlier = closed.select("ccy_couple", (F.col("bar_ms") + width_ms).alias("bar_ms"), F.col("close").alias("before"))
    returns = closed.join(earlier, ["ccy_couple", "bar_ms"]).select("ccy_couple", "bar_ms", (F.ln("close") - F.ln("before")).alias("move"))
    a = returns.select("bar_ms", F.col("ccy_couple").alias("pair_a"), F.col("move").alias("a"))
    b = returns.select("bar_ms", F.col("ccy_couple").alias("pair_b"), F.col("move").alias("b"))
    varied = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    # Spark's own corr() divides by zero, an error, where all returns are equal.
    correlation = F.try_divide(F.expr("regr_sxy(a, b)"), F.sqrt(F.expr("regr_sxx(a, b)")) * F.sqrt(F.expr("regr_syy(a, b)")))
    both = a.join(b, "bar_ms").where("pair_a < pair_b").groupBy("pair_a", "pair_b").agg(
        F.count(F.lit(1)).alias("hours"), F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation")
    )
    return both.where(F.col("hours") >= least_common)


def currency_moves(ticks: DataFrame, cutoffs_ms: list[int], end_ms: int) -> DataFrame:
    """One gain or loss for each currency and day that best explains the day's changes of all pairs.

    Days begin after each of ``cutoffs_ms`` and end with the next one, the last with ``end_ms``. The values'
    logarithms are the least-squares solution of one equation a pair; among currencies
    that pairs link, they add up to zero. Returns cutoff_ms, currency, value_ratio and pairs.

    Spark reduces the log to one move a pair and day; each day's small system is then solved by itself.
    """
    cutoffs = F.array(*[F.lit(c) for c in cutoffs_ms])
    halves = (F.substring("ccy_couple", 1, 3), F.substring("ccy_couple", 4, 3))
    usable = is_standard_code() & (halves[0] != halves[1]) & (F.col("rate") < float("inf"))
    inside = valid_ticks(ticks).where(usable & (F.col("event_time") > min(cutoffs_ms)) & (F.col("event_time") <= end_ms))
    tick = F.struct("event_time", "event_id", "rate")
    moves = inside.groupBy(F.array_max(F.filter(cutoffs, lambda c: c < F.col("event_time"))).alias("cutoff_ms"), "ccy_couple").agg(
        (F.ln(F.max(tick)["rate"]) - F.ln(F.min(tick)["rate"])).alias("move")
    )

    def solved(day: pd.DataFrame) -> pd.DataFrame:
        sides = [day["ccy_couple"].str[:3], day["ccy_couple"].str[3:]]
        names = sorted(set(sides[0]) | set(sides[1]))
        place = {n: i for i, n in enumerate(names)}
        equations = np.zeros((len(day), len(names)))
        for side, sign in zip(sides, (1, -1), strict=True):
            equations[np.arange(len(day)), side.map(place)] = sign
        # The shortest solution has no part that is the same for all linked currencies.
        values = np.linalg.lstsq(equations, day["move"].to_numpy(), rcond=None)[0]
        return pd.DataFrame({"cutoff_ms": day["cutoff_ms"].iloc[0], "currency": names, "value_ratio": np.exp(values), "pairs": np.abs(equations).sum(axis=0).astype(int)})

    return moves.groupBy("cutoff_ms").applyInPandas(solved, "cutoff_ms bigint, currency string, value_ratio double, pairs bigint")
