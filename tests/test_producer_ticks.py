"""Ticks of independent producers: ids that collide, corrections, copies, batches in any order, and stops."""

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest

from tests.helpers import rows_of, sql_rows
from tickboard.plans.stream_jobs import PRODUCER_TICKS_SQL, ingest_producer_topic
from tickboard.schemas import TICK_SCHEMA
from tickboard.sources import topic
from tickboard.sources.store import TickStore
from tickboard.sources.tables import read_table
from tickboard.streaming import producer_ticks as P

PLACED = ["topic", "msg_partition", "msg_offset", "source_id", "event_time", "ccy_couple", "rate"]
START = datetime(2024, 3, 12, tzinfo=timezone.utc)
MESSAGE_SCHEMA = "topic string, msg_partition int, msg_offset bigint, broker_time timestamp, key binary, value binary"


def scratch(prefix):
    return tempfile.mkdtemp(prefix=prefix, dir=os.environ.get("TMPDIR", "/tmp"))


def message(second, key, value):
    return ("t", 0, second, START + timedelta(seconds=second), key, value)


def tick(tick_id, pair, rate):
    return f'{{"event_id": {tick_id}, "event_time": 5, "ccy_couple": "{pair}", "rate": {rate}}}'.encode()


# Made up for the test: an id that two pairs share, a correction, an old version sent again, ticks without an id, and garbage.
MESSAGES = [
    message(0, b"1", tick(7, "EURUSD", 1.1)),
    message(1, b"2", tick(7, "USDJPY", 150)),
    message(2, b"3", tick(7, "EURUSD", 1.2)),
    message(3, b"1", tick(7, "EURUSD", 1.1)),
    message(4, b"4", tick("null", "EURUSD", 1.3)),
    message(5, b"5", tick("null", "EURUSD", 1.3)),
    message(6, b"5", tick("null", "EURUSD", 1.3)),
    message(7, None, b'{"event_id": 7'),
    message(8, None, None),
]
WANTED = {("EURUSD", 7, 2, 1.2), ("USDJPY", 7, 1, 150.0), ("EURUSD", None, 4, 1.3), ("EURUSD", None, 5, 1.3)}


def test_batches_in_any_order_and_repeated_ones_give_the_right_log(spark, monkeypatch):
    monkeypatch.setattr(P, "MERGE_EVERY", 2)
    seed = scratch("seed-") + "/log"
    spark.createDataFrame([(7, 1, "GBPUSD", 1.5), (1 << 50, 2, "GBPUSD", 1.6)], TICK_SCHEMA).write.parquet(seed)
    store = TickStore(spark, scratch("producers-"), seed_log=seed)
    ticks, ids = P.ProducerTicks(store), {}
    for batch_id, at in enumerate([[3, 0, 8, 6], [2, 5, 1], [7, 4]]):
        batch = spark.createDataFrame([MESSAGES[i] for i in at], MESSAGE_SCHEMA)
        ticks.ingest(batch, batch_id)
        if batch_id == 1:
            ticks.ingest(batch, batch_id)
        known = {(r.source_id, r.ccy_couple): r.event_id for r in ticks.ticks().collect() if r.source_id is not None}
        assert ids.items() <= known.items()
        ids = known
    rows = ticks.ticks().collect()
    assert {(r.ccy_couple, r.source_id, r.msg_offset, r.rate) for r in rows} == WANTED
    log = [r.event_id for r in store.log().collect()]
    assert len(rows) == 4 and len(log) == 6 == len(set(log))
    assert store.quarantined("producer_messages").count() == 2
    recent = {(r.ccy_couple, r.rate) for r in store.log(since_ms=5000).collect()}
    assert ("EURUSD", 1.2) in recent and ("EURUSD", 1.1) not in recent


def test_a_stopped_stream_goes_on_where_it_was(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    folder = scratch("topic-")
    store = TickStore(spark, scratch("producers-"))
    for k, part in enumerate(read_table(spark, tables, "producer_messages").randomSplit([0.5, 0.5], seed=1)):
        part.coalesce(1).write.parquet(f"{folder}/{k}")
        ticks = P.stream_producer_ticks(store, topic.read_message_stream(spark, f"{folder}/*/", files_per_trigger=1))
    assert rows_of(ticks.ticks(), PLACED) == sql_rows(tables, PRODUCER_TICKS_SQL, PLACED)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_producer_ticks_match_sql(spark, data_dir, tables):
    tables = os.path.join(data_dir, tables)
    found = ingest_producer_topic(spark, tables)
    assert rows_of(found, PLACED) == sql_rows(tables, PRODUCER_TICKS_SQL, PLACED)
    ids = found.select("event_id")
    assert ids.distinct().count() == found.count()
    assert ids.join(read_table(spark, tables, "rate_event"), "event_id").isEmpty()
