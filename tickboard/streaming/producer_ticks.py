"""Ingest from independent producers, whose own tick ids collide.

A tick is known by its topic, the id its producer gave it and its pair; a message without
an id is a tick of its own. In the log every tick has an id that no other tick has. Messages
of one tick are its versions, and the last to arrive holds, whatever batch it came in.

What a batch learns is kept beside the log as a table of deliveries, one folder a batch: for
each tick that the batch touches, its log id and every different message of it with its first
arrival. A message equal to an earlier one therefore changes nothing, also when an older
version is sent again after its correction. The folder is written before the log, so a batch
that is repeated after a stop finds the ids it gave. Every ``MERGE_EVERY`` batches a folder
takes over all earlier ones, which are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickboard.operators import messages as M
from tickboard.schemas import TICK_COLUMNS
from tickboard.sources.store import TickStore
from tickboard.streaming.jobs import run_stream

MERGE_EVERY = 32

# Log ids are taken from a range of so many bits in which the log has no id yet.
ID_RANGE_BITS = 50

DELIVERY_SCHEMA = """tick string, message string, arrival struct<broker_time: timestamp, msg_partition: int, msg_offset: bigint>,
    topic string, source_id bigint, event_time bigint, ccy_couple string, rate double, log_id bigint, known boolean, batch bigint"""
DELIVERY_FIELDS = ["topic", "source_id", "event_time", "ccy_couple", "rate"]


def deliveries_of(decoded: DataFrame) -> DataFrame:
    """Every different message among decoded ones, with its tick and its first arrival."""
    message = F.sha2(F.to_json(F.struct(F.base64("key").alias("key"), F.base64("value").alias("value"))), 256)
    named = M.fill_defaults(decoded.withColumn("source_id", F.col("event_id"))).withColumn("message", message)
    lone = F.when(F.col("source_id").isNull(), F.col("message")).alias("lone")
    return (
        named.withColumn("tick", F.to_json(F.struct("topic", "source_id", "ccy_couple", lone)))
        .groupBy("tick", "message")
        .agg(F.min(F.struct(*M.ARRIVAL_ORDER)).alias("arrival"), *[F.first(c).alias(c) for c in DELIVERY_FIELDS])
    )


def free_id(store: TickStore) -> int:
    """The first id of the lowest range that holds none of the log's ids."""
    ranges = store.known_ids().select(F.shiftright("event_id", ID_RANGE_BITS).alias("range")).distinct()
    taken = {r.range for r in ranges.collect()}
    return min(set(range(1, 1 << (63 - ID_RANGE_BITS))) - taken) << ID_RANGE_BITS


def numbered(rows: DataFrame, store: TickStore, start: int) -> DataFrame:
    """``rows`` with ``number``, counted from ``start`` without gaps, in no special order."""
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    placed = store.stage("numbered", rows.select("*", F.spark_partition_id().alias("part"), row.alias("row")))
    # One row for each task that wrote.
    counts = placed.groupBy(F.col("part").alias("of_part")).agg(F.count(F.lit(1)).alias("n"))
    before = counts.select("of_part", (F.sum("n").over(Window.orderBy("of_part")) - F.col("n")).alias("before"))
    joined = placed.join(F.broadcast(before), F.col("part") == F.col("of_part"))
    return joined.select(*rows.columns, (F.lit(start) + F.col("before") + F.col("row")).alias("number"))


class ProducerTicks:
    """The deliveries of one topic stream, kept in ``store`` under ``name``."""

    def __init__(self, store: TickStore, name: str = "producers"):
        self.store, self.name = store, name
        self.root = store.path("stream", name, "deliveries")

    def _read(self, versions: list[str]) -> DataFrame:
        if not versions:
            return self.store.spark.createDataFrame([], DELIVERY_SCHEMA)
        return self.store.spark.read.schema(DELIVERY_SCHEMA).parquet(*[f"{self.root}/{v}" for v in versions])

    def deliveries(self, before: int | None = None) -> DataFrame:
        """All deliveries, or those of batches earlier than ``before``; a tick's newest batch has all of it."""
        versions = [v for v in self.store.children(self.root) if before is None or int(v[1:]) < before]
        merged = [i for i, v in enumerate(versions) if int(v[1:]) % MERGE_EVERY == 0]
        return self._read(versions[merged[-1] if merged else 0 :])

    def _learn(self, batch: DataFrame, batch_id: int) -> None:
        """Write the deliveries of the ticks that ``batch`` touches, each tick with its log id."""
        store = self.store
        decoded = store.stage("decoded", M.decode_messages(batch))
        store.quarantine("producer_messages", M.undecodable(decoded), keys=M.QUARANTINE_KEYS)
        fresh = store.stage("deliveries", deliveries_of(decoded))
        before = self.deliveries(before=batch_id)
        touched = store.stage("touched", before.join(fresh.select("tick"), "tick", "left_semi"))

        last = before.agg(F.max("log_id")).first()[0]
        new = fresh.select("tick").distinct().join(touched, "tick", "left_anti")
        ids = numbered(new, store, free_id(store) if last is None else last + 1).select("tick", F.col("number").alias("log_id"), F.lit(False).alias("known"))
        ids = ids.unionByName(touched.select("tick", "log_id", F.lit(True).alias("known")).distinct())

        columns = ["tick", "message", "arrival", *DELIVERY_FIELDS]
        both = fresh.select(*columns).unionByName(touched.select(*columns))
        first = both.groupBy("tick", "message").agg(F.min("arrival").alias("arrival"), *[F.first(c).alias(c) for c in DELIVERY_FIELDS])
        rows = first.join(ids, "tick").withColumn("batch", F.lit(batch_id).cast("bigint"))
        if batch_id % MERGE_EVERY == 0:
            rows = rows.unionByName(before.join(fresh.select("tick"), "tick", "left_anti"))
        rows.write.mode("overwrite").parquet(f"{self.root}/v{batch_id:09d}")

    def ingest(self, batch: DataFrame, batch_id: int) -> None:
        """Bring the log up to date with a batch of messages; a repeated batch changes nothing."""
        version = f"v{batch_id:09d}"
        if not self.store.path_exists(f"{self.root}/{version}/_SUCCESS"):
            self._learn(batch, batch_id)
        ticks = holding(self._read([version]).where(F.col("batch") == batch_id))
        self.store.append_new(ticks.where(~F.col("known")).select(*TICK_COLUMNS))
        self.store.correct_rows(ticks.where("known").select(*TICK_COLUMNS), f"{self.name}-{version}", batch_id)

    def ticks(self) -> DataFrame:
        """Every tick as the log has it, with the place of the message that holds and the id its producer gave it."""
        places = holding(self.deliveries()).select("topic", "arrival.msg_partition", "arrival.msg_offset", "event_id", "source_id")
        return places.join(self.store.log(), "event_id").select(
            "topic", "msg_partition", "msg_offset", "event_id", "source_id", "event_time", "ccy_couple", "rate"
        )


def holding(deliveries: DataFrame) -> DataFrame:
    """One row per tick: the delivery that arrived last, by the tick's newest batch."""
    order = F.struct("batch", "arrival")
    held = deliveries.groupBy("tick").agg(F.max_by(F.struct("arrival", *DELIVERY_FIELDS, "log_id", "known"), order).alias("held"))
    return held.select("held.*").withColumnRenamed("log_id", "event_id")


def stream_producer_ticks(store: TickStore, messages: DataFrame, name: str = "producers", trigger=None) -> ProducerTicks:
    """Ingest a stream of producers' messages into the log; called again after a stop, it goes on where it was."""
    ticks = ProducerTicks(store, name)
    run_stream(messages, ticks.ingest, store.path("checkpoints", name), trigger)
    return ticks
