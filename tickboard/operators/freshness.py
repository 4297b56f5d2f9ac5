"""How fresh pairs are: days without a tick, time on the board, and the way from a file to the board."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickboard.functions.times import HOUR_MS
from tickboard.operators.ranking import valid_ticks
from tickboard.operators.sequence import steps_between_buckets, steps_within_buckets, with_running_max


def cutoff_audit(ticks: DataFrame, cutoffs_ms: list[int], end_ms: int) -> DataFrame:
    """Per day, the pairs with a valid tick in it, and those whose ticks are all from before it.

    Days begin after each of ``cutoffs_ms``, ascending, and end with the next one, the last with ``end_ms``.
    Returns cutoff_ms, fresh_pairs and stale_pairs, one row for each day whatever the log holds.
    """
    ends = [*cutoffs_ms[1:], end_ms]
    time = F.col("event_time")
    pairs = valid_ticks(ticks).groupBy("ccy_couple").agg(
        F.min("event_time").alias("first"), *[F.max((time > a) & (time <= b)).alias(f"in_{i}") for i, (a, b) in enumerate(zip(cutoffs_ms, ends, strict=True))]
    )
    days = []
    for i, cutoff in enumerate(cutoffs_ms):
        here = F.col(f"in_{i}")
        days.append(F.struct(F.lit(cutoff).cast("bigint").alias("cutoff_ms"), F.count_if(here).alias("fresh_pairs"), F.count_if(~here & (F.col("first") <= cutoff)).alias("stale_pairs")))
    return pairs.agg(F.array(*days).alias("days")).select(F.inline("days"))


def freshness_windows(ticks: DataFrame, open_ms: list[tuple[int, int]], share: float = 0.95, window_ms: int = 30_000) -> DataFrame:
    """Per pair, the freshness window that would show it for ``share`` of the time, and its share with ``window_ms``.

    ``open_ms`` lists the stretches [start, end) that count, in milliseconds. At each of these a pair's
    age is the time since its last valid tick. Returns ccy_couple, window_ms (the
    smallest sufficient one; null if the pair has no age for so long) and shown_share.

    Between two ticks the age grows steadily, so each gap is one range of ages. Ranges are counted by
    their ends, of which there are few, and the counts are added up in order of age.
    """
    total = sum(end - start for start, end in open_ms)
    needed = -(-int(round(share * 10**9)) * total // 10**9)
    times = valid_ticks(ticks).where(F.col("event_time") >= 0).select("ccy_couple", "event_time")
    pairs = times.select("ccy_couple").distinct()
    last = max(end for _, end in open_ms)
    # The last tick's gap ends with the last stretch.
    closing = pairs.select("ccy_couple", F.lit(last).cast("bigint").alias("event_time"))
    ends = times.where(F.col("event_time") < last).unionAll(closing)
    gaps = steps_within_buckets(ends, ["ccy_couple"], "event_time", HOUR_MS).unionAll(steps_between_buckets(ends, ["ccy_couple"], "event_time", HOUR_MS))
    since, until = F.col("since"), F.col("until")
    parts = F.array(*[F.struct(F.greatest(since, F.lit(a)).alias("start"), F.least(until, F.lit(b)).alias("end")) for a, b in open_ms])
    ranges = gaps.select("ccy_couple", "since", F.inline(parts)).where("start < end")
    # One more instant has each age from the range's first on, and one less from its end on.
    turns = F.array(F.struct((F.col("start") - F.col("since")).alias("age"), F.lit(1).alias("turn")), F.struct((F.col("end") - F.col("since")).alias("age"), F.lit(-1).alias("turn")))
    counted = ranges.select("ccy_couple", F.inline(turns)).groupBy("ccy_couple", "age").agg(F.sum("turn").alias("turn"))
    by_age = Window.partitionBy("ccy_couple").orderBy("age")
    steps = counted.select("ccy_couple", "age", F.sum("turn").over(by_age).alias("rate"), F.lead("age").over(by_age).alias("next"))
    steps = steps.withColumn("held", F.coalesce(F.col("rate") * (F.col("next") - F.col("age")), F.lit(0)))
    steps = steps.withColumn("before", F.sum("held").over(by_age) - F.col("held"))
    reached = (F.col("before") < needed) & (F.col("before") + F.col("held") >= needed)
    window = F.col("age") + F.ceil((needed - F.col("before")) / F.col("rate")) - 1
    shown = F.col("rate") * F.greatest(F.least(F.coalesce("next", "age"), F.lit(window_ms + 1)) - F.col("age"), F.lit(0))
    found = steps.groupBy("ccy_couple").agg(F.min(F.when(reached, window)).alias("window_ms"), F.sum(shown).alias("shown"))
    return pairs.join(found, "ccy_couple", "left").select("ccy_couple", "window_ms", (F.coalesce("shown", F.lit(0)) / F.lit(total)).alias("shown_share"))


def board_delays(ticks: DataFrame, runs: DataFrame, window_ms: int = 30_000) -> DataFrame:
    """Per pair, how long landed ticks take to the board of the run that reads them.

    ``ticks`` are ticks with ``landed_at``; ``runs`` have run_id, start_time and end_time. A tick is read by the
    first run that starts when it has landed or later. Returns ccy_couple, ticks, unread, fresh (on the board within
    ``window_ms`` of their event) and median_delay_ms, the lower one of an even number.
    """
    run = F.struct(F.bitwise_not(F.unix_micros("start_time")).alias("not_start"), F.bitwise_not("run_id").alias("not_id"), F.unix_millis("end_time").alias("end_ms"))
    # In order of falling time, the run met last is the next one of a landing; runs come first at equal times.
    starts = runs.groupBy("start_time").agg(F.max(run).alias("run")).select((-2 * F.unix_micros("start_time")).alias("at"), "run", F.lit(None).cast("timestamp").alias("landed"))
    landings = ticks.select("landed_at").distinct().select((1 - 2 * F.unix_micros("landed_at")).alias("at"), F.lit(None).cast(starts.schema["run"].dataType).alias("run"), F.col("landed_at").alias("landed"))
    met = with_running_max(starts.unionAll(landings), [], "at", "run", 48 * HOUR_MS * 1000, "reader").where(F.col("landed").isNotNull())
    delayed = ticks.join(met.select("landed", F.col("reader.end_ms").alias("end_ms")), F.col("landed_at") == F.col("landed"))
    delay = F.col("end_ms") - F.col("event_time")
    return delayed.withColumn("delay_ms", delay).groupBy("ccy_couple").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(F.col("delay_ms").isNull()).alias("unread"),
        F.count_if(F.col("delay_ms") <= window_ms).alias("fresh"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay_ms)").cast("bigint").alias("median_delay_ms"),
    )
