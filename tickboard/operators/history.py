"""The board and the baseline replayed over history.

A board at instant ``A`` uses the valid ticks in ``[A - window, A]`` and the
baseline its day would use: the first valid tick after 17:00 New York on the
calendar day before A, among ticks up to A.

Neither side is computed by crossing ticks with instants. Instants are put
in buckets of the window's width, and each tick probes the two buckets its
cover ``[t, t + window]`` can reach: an equi-join against the (small,
broadcastable) instant table, followed by a range filter. Baselines are
computed once per cutoff day, not per instant: ticks are assigned to the latest
cutoff before them and reduced to the first of each pair and day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickboard.functions import board_change, is_valid_rate, pair_label
from tickboard.functions.times import DAY_MS, HOUR_MS, NEW_YORK, local_day, local_time_on_day_ms, local_wallclock_ms
from tickboard.operators.ranking import valid_ticks
from tickboard.schemas import TICK_COLUMNS


def _ny_date(ms: Column) -> Column:
    return F.date_from_unix_date(local_day(ms, NEW_YORK).cast("int"))


def cutoff_ms_of_date(day: Column, hour: int = 17) -> Column:
    """``hour``:00 New York time on the calendar date ``day``, in epoch ms."""
    return local_time_on_day_ms(F.unix_date(day).cast("bigint"), hour, NEW_YORK)


def cutoff_date_before(ms: Column, hour: int = 17) -> Column:
    """Date of the latest ``hour``:00 New York cutoff strictly before ``ms``.

    On the local clock, ``t`` is after day D's cutoff exactly when
    ``t - hour`` is after D's midnight, so D is the date of the local time
    less ``hour`` hours less one millisecond.
    """
    shifted = local_wallclock_ms(ms, NEW_YORK) - hour * HOUR_MS - 1
    return F.date_from_unix_date(F.floor(shifted / DAY_MS).cast("int"))


def baselines_of_days(days: DataFrame, ticks: DataFrame, hour: int = 17) -> DataFrame:
    """For each ``days`` row (ccy_couple, cutoff_date), the pair's first valid tick after that day's ``hour``:00 New York.

    A day with no tick of its own takes the next day that has one, since a baseline
    has no upper bound. Output: cutoff_date and the four tick columns, one row per pair
    and wanted day that some tick follows. Ticks whose time is no date have no day.

    Ticks are reduced to the first of each pair and day before they meet the days, so no
    far-dated tick makes more than one row.
    """
    tick = F.struct(*[F.col(c) for c in TICK_COLUMNS])
    firsts = (
        valid_ticks(ticks)
        .withColumn("cutoff_date", cutoff_date_before(F.col("event_time"), hour))
        .where(F.col("cutoff_date").isNotNull())
        .groupBy("ccy_couple", "cutoff_date")
        .agg(F.min_by(tick, F.struct("event_time", "event_id")).alias("_t"))
    )
    wanted = days.select("ccy_couple", "cutoff_date").distinct().withColumn("_wanted", F.lit(True))
    onward = Window.partitionBy("ccy_couple").orderBy("cutoff_date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    met = firsts.join(wanted, ["ccy_couple", "cutoff_date"], "full").withColumn("_next", F.first("_t", ignorenulls=True).over(onward))
    found = met.where(F.col("_wanted") & F.col("_next").isNotNull())
    return found.select("cutoff_date", *[F.col(f"_next.{c}").alias(c) for c in TICK_COLUMNS])


def attach_baselines(rows: DataFrame, ticks: DataFrame, hour: int = 17) -> DataFrame:
    """Add ``base_time`` and ``base_rate`` to rows keyed by ``cutoff_date`` and ``ccy_couple``."""
    base = baselines_of_days(rows, ticks, hour).select(
        "cutoff_date", "ccy_couple", F.col("event_time").alias("base_time"), F.col("rate").alias("base_rate")
    )
    return rows.join(base, ["cutoff_date", "ccy_couple"], "left")


def instant_boards(ticks: DataFrame, instants: DataFrame, window_ms: int = 30_000, hour: int = 17) -> DataFrame:
    """The bounded board at every instant of ``instants`` (column ``as_of_ms``).

    One row per instant and pair with a valid tick in ``[A - window_ms, A]``:
    as_of_ms, id, ccy_couple (label), rate, change; ties on time go to the
    larger id. The baseline is the pair's first valid tick after the previous
    New York day's cutoff, provided it is not after A.
    """
    inst = instants.select(F.col("as_of_ms").cast("bigint").alias("as_of_ms")).distinct().withColumn(
        "_b", F.floor(F.col("as_of_ms") / F.lit(window_ms)).cast("bigint")
    )
    span = instants.agg(F.min("as_of_ms").alias("from"), F.max("as_of_ms").alias("to")).first()
    from_ms, to_ms = (0, -1) if span["from"] is None else (span["from"] - window_ms, span["to"])
    valid = valid_ticks(ticks).where(F.col("event_time").between(from_ms, to_ms)).select(*TICK_COLUMNS)
    probes = valid.withColumn(
        "_b", F.explode(F.array(F.floor(F.col("event_time") / F.lit(window_ms)).cast("bigint"),
                                F.floor(F.col("event_time") / F.lit(window_ms)).cast("bigint") + 1))
    )
    matched = probes.join(inst, "_b").filter(
        (F.col("event_time") <= F.col("as_of_ms")) & (F.col("event_time") >= F.col("as_of_ms") - window_ms)
    )
    current = matched.groupBy("as_of_ms", "ccy_couple").agg(
        F.max_by(F.struct("event_id", "rate"), F.struct("event_time", "event_id")).alias("_c")
    ).withColumn("cutoff_date", F.date_sub(_ny_date(F.col("as_of_ms")), 1))
    joined = attach_baselines(current, ticks, hour)
    base_rate = F.when(F.col("base_time") <= F.col("as_of_ms"), F.col("base_rate"))
    return joined.select(
        "as_of_ms",
        F.col("_c.event_id").alias("id"),
        pair_label("ccy_couple").alias("ccy_couple"),
        F.col("_c.rate").alias("rate"),
        board_change(base_rate, F.col("_c.rate")).alias("change"),
        F.col("ccy_couple").alias("code"),
    )


def hourly_instants(spark, start_ms: int, end_ms: int, step_ms: int) -> DataFrame:
    """Instants ``start_ms + k * step_ms`` up to ``end_ms``, generated by Spark."""
    return spark.range(start_ms, end_ms + 1, step_ms).select(F.col("id").alias("as_of_ms"))


def board_turnover(boards: DataFrame, start_ms: int, end_ms: int, step_ms: int) -> DataFrame:
    """Pairs that joined or left the board between consecutive instants of a regular series.

    ``boards`` holds as_of_ms and code (the stored pair code).
    """
    shown = boards.select("as_of_ms", F.col("code").alias("ccy_couple")).distinct()
    shown_before = shown.select((F.col("as_of_ms") + step_ms).alias("as_of_ms"), "ccy_couple")
    joined = (
        shown.filter(F.col("as_of_ms") > start_ms)
        .join(shown_before, ["as_of_ms", "ccy_couple"], "left_anti")
        .withColumn("change", F.lit("joined"))
    )
    left = (
        shown_before.filter(F.col("as_of_ms") <= end_ms)
        .join(shown, ["as_of_ms", "ccy_couple"], "left_anti")
        .withColumn("change", F.lit("left"))
    )
    return joined.unionByName(left)


def trading_day_summary(ticks: DataFrame, hour: int = 17) -> DataFrame:
    """Per New York trading day and pair: tick counts, the opening and closing valid ticks, and the change.

    Trading day D runs from just after ``hour``:00 New York on D-1 up to and
    including ``hour``:00 on D, so its opening tick is the baseline that boards
    on D+1 compare against and its closing tick is the last rate a board on D
    can show. ``change`` is the board's change of the close against the open.
    Output: trade_date, ccy_couple, ticks (all stored), valid_ticks, open_id,
    open_time, open_rate, close_id, close_time, close_rate, change. Open and
    close are null on a day with no valid tick; ties on time go to the smaller
    id for the open and the larger id for the close. Ticks whose time is no date have no day.

    One aggregation with a map-side partial step: a pair holding most ticks
    is reduced inside every task before the shuffle.
    """
    valid = is_valid_rate("rate")
    order = F.when(valid, F.struct("event_time", "event_id"))
    tick = F.struct("event_id", "event_time", "rate")
    days = ticks.select(
        F.date_add(cutoff_date_before(F.col("event_time"), hour), 1).alias("trade_date"), *TICK_COLUMNS
    ).where(F.col("trade_date").isNotNull())
    summary = days.groupBy("trade_date", "ccy_couple").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count(F.when(valid, 1)).alias("valid_ticks"),
        F.min_by(tick, order).alias("_open"),
        F.max_by(tick, order).alias("_close"),
    )
    return summary.select(
        "trade_date",
        "ccy_couple",
        "ticks",
        "valid_ticks",
        F.col("_open.event_id").alias("open_id"),
        F.col("_open.event_time").alias("open_time"),
        F.col("_open.rate").alias("open_rate"),
        F.col("_close.event_id").alias("close_id"),
        F.col("_close.event_time").alias("close_time"),
        F.col("_close.rate").alias("close_rate"),
        board_change(F.col("_open.rate"), F.col("_close.rate")).alias("change"),
    )

