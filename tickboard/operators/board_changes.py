"""The board after every single message, told by its changes.

Rebuilding the board for each message would read the log as often as there are
messages. A board row changes only in three cases: a tick of its pair arrives, its tick grows too old,
or the day turns and with it the baseline. Each of these is an event at
the place of one message, so the number of events grows with the ticks, not with ticks times
messages. The state of a pair at an event is the newest tick known by then and
the first tick after the day's cutoff. Both are running extremes over the pair's events, carried from
one stretch of messages to the next, so no task holds a whole pair.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickboard.functions import board_change, pair_label, previous_day_cutoff_ms
from tickboard.operators.messages import ARRIVAL_ORDER
from tickboard.operators.ranking import pick_per_key, valid_ticks
from tickboard.operators.sequence import numbered, with_previous, with_running_max

# Messages or events of a pair that one task orders.
STRETCH = 1_000_000
# Messages are numbered by stretches of time.
NUMBERED_MS = 60_000


def _newest() -> Column:
    return F.struct("event_time", "event_id", "rate")


def _earliest() -> Column:
    """Larger for an earlier tick: a complement turns the order of whole numbers round."""
    return F.struct(F.bitwise_not("event_time").alias("not_time"), F.bitwise_not("event_id").alias("not_id"), "rate")


def first_arrivals(ticks: DataFrame, log: DataFrame) -> DataFrame:
    """The ticks that ingest appends to ``log``, with their arrival: the first of each id that the log lacks."""
    return pick_per_key(ticks, ["event_id"], ARRIVAL_ORDER, largest=False).join(log.select("event_id"), "event_id", "left_anti")


def expiries(ticks: DataFrame, messages: DataFrame, window_ms: int) -> DataFrame:
    """``ticks`` (ccy_couple, event_time) with ``place``, that of the first message more than ``window_ms`` after them.

    Ticks still fresh at the last message are left out.
    """
    last = F.broadcast(messages.agg(F.max("as_of_ms").alias("last_ms")))
    ending = ticks.join(last, F.col("event_time") < F.col("last_ms") - window_ms).select("ccy_couple", (F.col("event_time") + window_ms).alias("ms"))
    # The place before the expiry is that of the last message up to then; messages come before expiries of their time.
    marks = messages.groupBy("as_of_ms").agg(F.max("place").alias("place")).select(F.lit(None).cast("string").alias("ccy_couple"), (2 * F.col("as_of_ms")).alias("at"), "place")
    ends = ending.distinct().select("ccy_couple", (2 * F.greatest("ms", F.lit(-1)) + 1).alias("at"), F.lit(None).cast("bigint").alias("place"))
    found = with_running_max(marks.unionAll(ends), [], "at", "place", 2 * NUMBERED_MS, "before")
    return found.where(F.col("at") % 2 == 1).select("ccy_couple", (F.coalesce("before", F.lit(0)) + 1).alias("place"))


def board_changes(messages: DataFrame, log: DataFrame, window_ms: int = 30_000, stage: Callable[[str, DataFrame], DataFrame] = lambda _, df: df) -> DataFrame:
    """Per message and pair, the board row that appeared, changed or vanished with it.

    ``messages`` are decoded ticks with their arrival (broker_time, msg_partition, msg_offset),
    redeliveries included. After each, the board is that of its broker time, over ``log``
    and the ticks appended until then. Returns msg_partition, msg_offset, as_of_ms,
    ccy_couple (label), id, event_time, rate and change; the last four are null if the pair left the
    board. The first message is compared with an empty board. Messages without a broker time are ignored.
    ``stage`` may write a table under a name and return it read back; it gets those that are used several times.
    """
    timed = messages.where(F.col("broker_time").isNotNull()).withColumn("as_of_ms", F.unix_millis("broker_time"))
    placed = numbered(timed.select(*ARRIVAL_ORDER, "as_of_ms").distinct(), "as_of_ms", ARRIVAL_ORDER, NUMBERED_MS, "place")
    placed = stage("placed_messages", placed.withColumn("cutoff_ms", previous_day_cutoff_ms("as_of_ms")))
    # One row for each day with messages.
    days = placed.groupBy("cutoff_ms").agg(F.min("place").alias("start")).orderBy("cutoff_ms").collect()
    if not days:
        return _changes(placed.limit(0).select(F.lit("").alias("ccy_couple"), "place", F.lit(None).cast("struct<event_id:bigint,event_time:bigint,rate:double,change:double>").alias("shown")), placed)
    cutoffs = F.array(*[F.lit(d.cutoff_ms) for d in days])
    starts = F.array(*[F.lit(d.start) for d in days])

    new = valid_ticks(first_arrivals(timed, log)).join(placed.select(*ARRIVAL_ORDER, "place"), ARRIVAL_ORDER)
    new = new.select("ccy_couple", "event_id", "event_time", "rate", "place", F.size(F.filter(starts, lambda s: s <= F.col("place"))).alias("day"))
    new = stage("new_ticks", new)

    def last_day(time: Column) -> Column:
        return F.size(F.filter(cutoffs, lambda c: c < time))

    # All that is needed of the log: each pair's last and first tick of each day.
    log_days = valid_ticks(log).groupBy("ccy_couple", last_day(F.col("event_time")).alias("last_day"))
    old = stage("log_days", log_days.agg(F.max(_newest()).alias("newest"), F.max(_earliest()).alias("first")).withColumn("day", F.lit(0)))
    newest = old.groupBy("ccy_couple").agg(F.max("newest").alias("newest"))
    # What is known when a day begins: per pair, the first tick after its cutoff that came before that day.
    early = new.groupBy("ccy_couple", "day", last_day(F.col("event_time")).alias("last_day")).agg(F.max(_earliest()).alias("first"))
    carried = old.select(*early.columns).unionAll(early).where(F.col("last_day") > F.col("day"))
    carried = carried.select("ccy_couple", "first", F.explode(F.sequence(F.col("day") + 1, F.col("last_day"))).alias("day"))
    pairs = old.select("ccy_couple").unionAll(new.select("ccy_couple")).distinct()

    none = [F.lit(None).cast("struct<event_time:bigint,event_id:bigint,rate:double>").alias("newest"), F.lit(None).cast("struct<not_time:bigint,not_id:bigint,rate:double>").alias("first")]
    first_place = F.lit(days[0].start)
    events = [
        pairs.select("ccy_couple", F.explode(starts).alias("place"), *none),
        newest.select("ccy_couple", first_place.alias("place"), "newest", none[1]),
        carried.select("ccy_couple", F.get(starts, F.col("day") - 1).alias("place"), none[0], "first"),
        new.select("ccy_couple", "place", _newest().alias("newest"), F.when(last_day(F.col("event_time")) >= F.col("day"), _earliest()).alias("first")),
        expiries(newest.select("ccy_couple", "newest.event_time").unionAll(new.select("ccy_couple", "event_time")), placed, window_ms).select("ccy_couple", "place", *none),
    ]
    at_place = events[0]
    for more in events[1:]:
        at_place = at_place.unionAll(more)
    at_place = stage("events", at_place.groupBy("ccy_couple", "place").agg(F.max("newest").alias("newest"), F.max("first").alias("first")))
    at_place = at_place.withColumn("day", F.size(F.filter(starts, lambda s: s <= F.col("place"))))
    known = with_running_max(at_place, ["ccy_couple"], "place", "newest", STRETCH, "current", keep_bucket=True)
    known = with_running_max(known, ["ccy_couple", "day"], "place", "first", STRETCH, "base")
    known = known.join(placed.select("place", "as_of_ms"), "place")
    row = F.struct("current.event_id", "current.event_time", "current.rate", board_change(F.col("base.rate"), F.col("current.rate")).alias("change"))
    shown = known.select("ccy_couple", "place", F.when(F.col("current.event_time") >= F.col("as_of_ms") - window_ms, row).alias("shown"))
    return _changes(shown, placed)


def _changes(shown: DataFrame, placed: DataFrame) -> DataFrame:
    """The rows of ``shown`` (ccy_couple, place, shown) that differ from the pair's row before, with their message."""
    compared = with_previous(shown, ["ccy_couple"], "place", ["shown"], STRETCH)
    changed = compared.where(~F.col("shown").eqNullSafe(F.col("prev.shown")))
    return changed.join(placed, "place").select(
        "msg_partition",
        "msg_offset",
        "as_of_ms",
        pair_label("ccy_couple").alias("ccy_couple"),
        F.col("shown.event_id").alias("id"),
        "shown.event_time",
        "shown.rate",
        "shown.change",
    )


def restated_boards(ticks: DataFrame, start_ms: int, end_ms: int, step_ms: int = 60_000, window_ms: int = 30_000) -> DataFrame:
    """Past boards that ticks known only later prove wrong.

    ``ticks`` are the four tick columns and ``known_ms``, when each became known, with a fraction.
    Boards are those of the instants from ``start_ms`` to ``end_ms``, ``step_ms`` apart. The published
    one knows the ticks known by its instant, the restated one knows all. One row for each instant and
    pair where the two show different ticks: as_of_ms, ccy_couple, published_id, published_rate (null if
    the pair was missing), restated_id, restated_rate.

    A tick meets only the instants at which it is fresh, and each task reduces them to one
    tick a pair and instant before they are shuffled.
    """
    near = valid_ticks(ticks).where(F.col("event_time").between(start_ms - window_ms, end_ms))
    since_start = F.greatest(F.col("event_time") - start_ms, F.lit(0))
    first = start_ms + F.ceil(since_start / step_ms) * step_ms
    count = F.floor((F.least(F.col("event_time") + window_ms, F.lit(end_ms)) - first) / step_ms) + 1
    met = near.withColumn("first", first).where(count > 0).select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), count - 1)).alias("n"))
    met = met.withColumn("as_of_ms", F.col("first") + F.col("n") * step_ms)
    boards = met.groupBy("as_of_ms", "ccy_couple").agg(
        F.max(F.when(F.col("known_ms") <= F.col("as_of_ms"), _newest())).alias("published"), F.max(_newest()).alias("restated")
    )
    return boards.where(~F.col("published.event_id").eqNullSafe(F.col("restated.event_id"))).select(
        "as_of_ms",
        "ccy_couple",
        F.col("published.event_id").alias("published_id"),
        F.col("published.rate").alias("published_rate"),
        F.col("restated.event_id").alias("restated_id"),
        F.col("restated.rate").alias("restated_rate"),
    )
