"""Streaming ingest, deduplication and running selections.

Two patterns are used.

* **State in the log.** Ingest runs each micro-batch through ``foreachBatch``:
  decode, quarantine, keep the first arrival per id within the batch, then
  insert-or-ignore into the store's log. The log itself is the dedup state,
  so no id is ever forgotten, a retried batch appends nothing twice, and a
  restart resumes from the checkpointed offsets.
* **Streaming aggregation.** Running selections (first arrival per id, latest
  tick per pair, first post-cutoff tick per pair) are ``groupBy().agg(min_by
  / max_by)`` in update mode. Each batch's changed rows are written under
  their batch id (overwritten on retry), and the current answer is the same
  selection over all written rows, so it never depends on how the stream was
  split into batches.

Every query uses ``trigger(availableNow=True)`` when run as a job, so it
consumes what is there and stops; a long-running deployment passes its own
trigger.
"""

from __future__ import annotations

import time as clock
from collections.abc import Callable
from datetime import datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tickboard.functions import is_valid_rate
from tickboard.functions.times import NEW_YORK
from tickboard.operators import file_ingest as FI
from tickboard.operators import messages as M
from tickboard.operators.ranking import pick_per_key
from tickboard.schemas import FILE_LINE_SCHEMA, TICK_COLUMNS
from tickboard.sources.store import TickStore

BatchHandler = Callable[[DataFrame, int], None]


def run_stream(stream: DataFrame, handler: BatchHandler, checkpoint: str, trigger: dict | None = None, output_mode: str = "append"):
    """Run ``handler`` on every micro-batch; with the default trigger, until the input is consumed."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode(output_mode)
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if not trigger or "availableNow" in trigger:
        query.awaitTermination()
    return query


# ---- state in the log ------------------------------------------------------


def ingest_message_batch(store: TickStore, batch: DataFrame, time_unit: str = "s") -> None:
    """Quarantine undecodable messages and insert-or-ignore the first arrival of each new id.

    Decoded messages are written once and read back by column, in pieces whose size doesn't grow with the batch.
    """
    decoded = M.decode_messages(batch, time_unit).drop("key").withColumn("value", F.when(~F.col("parsed"), F.col("value")))
    decoded = store.stage("decoded", decoded)
    store.quarantine("messages", M.undecodable(decoded), keys=M.QUARANTINE_KEYS)
    store.append_new(M.first_per_id(M.fill_defaults(decoded)))


def new_york_cutoff_ms(as_of_ms: int) -> int:
    """5 PM New York on the calendar day before ``as_of_ms``, in epoch milliseconds."""
    zone = ZoneInfo(NEW_YORK)
    day = datetime.fromtimestamp(as_of_ms / 1000, zone).date() - timedelta(days=1)
    return int(datetime.combine(day, time(17), zone).timestamp() * 1000)


def refresh_tables(store: TickStore, cutoff_ms: int | None = None, as_of_ms: int | None = None, window_ms: int = 30_000) -> None:
    """Rebuild the baseline from the log, then publish the board.

    Without ``as_of_ms`` the board is that of the present; without ``cutoff_ms`` the baseline
    is that of the board's day.
    """
    from tickboard.operators import board as B

    now = clock.time_ns() // 1_000_000 if as_of_ms is None else as_of_ms
    cutoff = new_york_cutoff_ms(now) if cutoff_ms is None else cutoff_ms
    store.replace_baseline(B.baseline_rates(store.log(cutoff), cutoff))
    store.replace_board(B.rate_board(store.log(now - window_ms), store.baseline(), now, window_ms))


def stream_ingest(
    store: TickStore, messages: DataFrame, name: str = "ingest", refresh: dict | None = None, trigger=None, time_unit: str = "s"
):
    """Append decoded ticks from a message stream to the log; optionally refresh baseline and board per batch.

    ``refresh`` holds the arguments of :func:`refresh_tables`: an empty dict keeps a live board,
    fixed instants replay a past one.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_message_batch(store, batch, time_unit)
        if refresh is not None:
            refresh_tables(store, **refresh)

    return run_stream(messages, handle, store.path("checkpoints", name), trigger)


def stream_file_ingest(store: TickStore, lines: DataFrame, name: str = "file_ingest", trigger=None):
    """Append new ticks from a stream of landed lines, in whatever pieces the files arrive.

    Header lines are kept in the store, so lines that arrive in a later batch than their
    file's header are parsed by it. Lines that arrive before it wait in the store until the
    batch that brings it. Repeated lines change nothing, since ids are inserted once. Both
    tables are written by batch id, so a retried batch rewrites its own files.
    """
    root = store.path("stream", name)

    def written(table: str, batch_id: int) -> list[str]:
        return [f"{root}/{table}/{v}" for v in store.children(f"{root}/{table}") if int(v[1:]) < batch_id]

    def read(paths: list[str]) -> DataFrame:
        if not paths:
            return store.spark.createDataFrame([], FILE_LINE_SCHEMA)
        return store.spark.read.schema(FILE_LINE_SCHEMA).parquet(*paths)

    def handle(batch: DataFrame, batch_id: int) -> None:
        columns, version = FILE_LINE_SCHEMA.names, f"v{batch_id:09d}"
        batch = batch.select(*columns).persist()
        try:
            batch.where("line_no = 1").write.mode("overwrite").parquet(f"{root}/headers/{version}")
            headers = read([*written("headers", batch_id), f"{root}/headers/{version}"]).dropDuplicates(["file_name"])
            waiting = read(written("waiting", batch_id)[-1:])
            records = batch.where("line_no > 1").unionByName(waiting)
            records.join(headers, "file_name", "left_anti").select(*columns).write.mode("overwrite").parquet(f"{root}/waiting/{version}")
            ready = records.join(headers.select("file_name"), "file_name", "left_semi").select(*columns)
            parsed = store.stage("streamed_records", FI.parse_records(ready.unionByName(headers)))
            store.quarantine("file_lines", FI.rejected_records(parsed), keys=["file_name", "line_no"])
            store.append_new(FI.first_wins(FI.valid_records(parsed)))
        finally:
            batch.unpersist()

    return run_stream(lines, handle, store.path("checkpoints", name), trigger)


# ---- replication through a topic ---------------------------------------------


def stream_publish(store: TickStore, ticks: DataFrame, folder: str, name: str = "publish", trigger=None):
    """Publish a stream of ticks as messages with times in milliseconds, into ``folder`` in the message layout.

    Progress is saved with each batch, and a batch has a folder of its own that a retry replaces, so a
    publication stopped on the way goes on where it was. A rate that JSON can't hold (NaN or
    infinite) puts its tick into the quarantine table ``unsendable_ticks``. Such ticks are counted while the
    others are written, so a batch without any is read once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        sendable = F.coalesce(~F.isnan("rate") & (F.abs("rate") < float("inf")), F.lit(True))
        seen = Observation()
        counted = batch.observe(seen, F.count_if(~sendable).alias("unsendable"))
        # The row's number leaves room for 2 to the power of 17 batches.
        offset = F.lit(batch_id << 46).cast("bigint") + F.monotonically_increasing_id()
        messages = M.encode_messages(counted.where(sendable)).select(
            F.lit(name).alias("topic"), F.lit(0).alias("msg_partition"), offset.alias("msg_offset"), F.current_timestamp().alias("broker_time"), "key", "value"
        )
        messages.write.mode("overwrite").parquet(f"{folder}/b{batch_id:09d}")
        unsendable = batch.where(~sendable) if seen.get["unsendable"] else batch.limit(0)
        store.quarantine("unsendable_ticks", unsendable, keys=["event_id"])

    return run_stream(ticks, handle, store.path("checkpoints", name), trigger)


# ---- streaming aggregations --------------------------------------------------


def _aggregate_to_store(store: TickStore, agg: DataFrame, name: str, trigger=None):
    out = store.path("stream", name, "updates")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return run_stream(agg, handle, store.path("checkpoints", name), trigger, output_mode="update")


def _order_struct(cols):
    return F.struct(*[F.col(c) for c in cols])


def stream_first_per_id(store: TickStore, messages: DataFrame, name: str = "dedup", trigger=None) -> DataFrame:
    """Running first arrival per event_id, with no horizon: a repeat is dropped however late."""
    ticks = M.message_ticks(messages)
    agg = ticks.groupBy("event_id").agg(
        F.min_by(F.struct("event_time", "ccy_couple", "rate", *M.ARRIVAL_ORDER), _order_struct(M.ARRIVAL_ORDER)).alias("_t")
    ).select("event_id", "_t.*")
    _aggregate_to_store(store, agg, name, trigger)
    return reduce_updates(store, name, ["event_id"], M.ARRIVAL_ORDER, largest=False).select(*TICK_COLUMNS)


def stream_latest_per_pair(store: TickStore, messages: DataFrame, name: str = "latest", trigger=None) -> DataFrame:
    """Running newest valid tick per pair by event time, ties to the larger id; arrival order plays no part."""
    ticks = M.message_ticks(messages).filter(is_valid_rate("rate"))
    agg = ticks.groupBy("ccy_couple").agg(
        F.max_by(F.struct("event_id", "event_time", "rate"), F.struct("event_time", "event_id")).alias("_t")
    ).select("ccy_couple", "_t.*")
    _aggregate_to_store(store, agg, name, trigger)
    return reduce_updates(store, name, ["ccy_couple"], ["event_time", "event_id"], largest=True).select(
        "ccy_couple", "event_id", "event_time", "rate"
    )


def stream_first_after_cutoff(store: TickStore, messages: DataFrame, cutoff_ms: int, name: str = "late_baseline", trigger=None) -> DataFrame:
    """Running baseline per pair: the first valid tick after ``cutoff_ms``, however late it arrives."""
    ticks = M.message_ticks(messages).filter(is_valid_rate("rate") & (F.col("event_time") > cutoff_ms))
    agg = ticks.groupBy("ccy_couple").agg(
        F.min_by(F.struct("event_id", "event_time", "rate"), F.struct("event_time", "event_id")).alias("_t")
    ).select("ccy_couple", "_t.*")
    _aggregate_to_store(store, agg, name, trigger)
    return reduce_updates(store, name, ["ccy_couple"], ["event_time", "event_id"], largest=False).select(
        "ccy_couple", "event_id", "event_time", "rate"
    )


def reduce_updates(store: TickStore, name: str, keys, order, largest: bool) -> DataFrame:
    """The current answer of a streaming selection: the same selection over every written update."""
    path = store.path("stream", name, "updates")
    if not store.path_exists(path):
        return store.spark.createDataFrame([], "event_id bigint, event_time bigint, ccy_couple string, rate double")
    updates = store.spark.read.parquet(path).drop("batch")
    return pick_per_key(updates, keys, order, largest=largest)


# ---- bounded dedup -----------------------------------------------------------


def stream_dedup_within_horizon(store: TickStore, messages: DataFrame, horizon_ms: int, name: str = "dedup_horizon", trigger=None) -> DataFrame:
    """Deduplicate ids within a horizon, with state that forgets old ids and never drops a first arrival.

    The state is a table of (event_id, first_event_time) plus the largest
    event time seen, versioned by batch id. A batch keeps its first arrival
    per id unless the id is in the state; then ids whose first event time is
    more than twice the horizon behind the largest event time are forgotten.
    So a repeat can reappear only after a tick more than ``2 * horizon_ms``
    newer than its first arrival was seen, and a late first arrival is kept,
    not dropped. Batch ids name every output, so a retried batch rewrites
    the same files.
    """
    root = store.path("stream", name)
    span = 2 * horizon_ms

    def previous(batch_id: int) -> str | None:
        done = [
            v
            for v in store.children(f"{root}/state")
            if int(v[1:]) < batch_id and store.path_exists(f"{root}/state/{v}/mark/_SUCCESS")
        ]
        return f"{root}/state/{done[-1]}" if done else None

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = pick_per_key(M.message_ticks(batch), ["event_id"], M.ARRIVAL_ORDER, largest=False).persist()
        try:
            prev = previous(batch_id)
            if prev:
                ids = spark.read.parquet(f"{prev}/ids")
                prev_max = spark.read.parquet(f"{prev}/mark").first()["max_seen"]
                kept = firsts.join(ids.select("event_id"), "event_id", "left_anti")
            else:
                ids, prev_max, kept = None, None, firsts
            kept.select(*TICK_COLUMNS).write.mode("overwrite").parquet(f"{root}/out/batch={batch_id}")
            batch_max = firsts.agg(F.max("event_time")).first()[0]
            seen = max([m for m in (prev_max, batch_max) if m is not None], default=None)
            rows = kept.select("event_id", F.col("event_time").alias("first_event_time"))
            if ids is not None:
                rows = ids.select("event_id", "first_event_time").unionByName(rows)
            if seen is not None:
                rows = rows.filter(F.col("first_event_time") >= F.lit(seen - span))
            here = f"{root}/state/v{batch_id:09d}"
            rows.write.mode("overwrite").parquet(f"{here}/ids")
            spark.createDataFrame([(seen,)], "max_seen bigint").write.mode("overwrite").parquet(f"{here}/mark")
        finally:
            firsts.unpersist()

    run_stream(messages, handle, store.path("checkpoints", name), trigger)
    out = f"{root}/out"
    if not store.path_exists(out):
        return store.spark.createDataFrame([], "event_id bigint, event_time bigint, ccy_couple string, rate double")
    return store.spark.read.parquet(out).select(*TICK_COLUMNS)
