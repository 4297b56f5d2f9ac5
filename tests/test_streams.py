"""Streaming jobs: batch splits, restarts, bounded dedup, and the topic round trip."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import rows_of, sql_rows
from tickboard.operators import messages as M
from tickboard.plans.message_jobs import MESSAGES_CTE
from tickboard.plans.stream_jobs import STREAM_INGEST_LOG_SQL, STREAM_LATEST_RATES_SQL, in_pieces
from tickboard.schemas import MESSAGE_SCHEMA, TICK_SCHEMA
from tickboard.sources import topic
from tickboard.sources.store import TickStore
from tickboard.sources.tables import read_table, table_path
from tickboard.streaming import jobs as J


def scratch(prefix):
    return tempfile.mkdtemp(prefix=prefix, dir=os.environ.get("TMPDIR", "/tmp"))


def split_topic(spark, tables, parts):
    """Write the message table as ``parts`` files in broker-time order, the way a topic delivers it."""
    folder = scratch("topic-")
    msgs = read_table(spark, tables, "tick_messages").withColumn(
        "_part", F.ntile(parts).over(Window.orderBy("broker_time", "msg_partition", "msg_offset"))
    )
    for p in range(1, parts + 1):
        msgs.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/batch_{p:03d}")
    return folder


def store_over(spark, tables):
    return TickStore(spark, scratch("store-"), seed_log=table_path(tables, "rate_event"))


def test_stream_ingest_is_independent_of_batch_split_and_restart(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    folder = split_topic(spark, tables, 4)
    store = store_over(spark, tables)
    # First run sees only the first two files, then stops; the restart picks up the rest.
    first = scratch("topic-part-")
    for name in sorted(os.listdir(folder))[:2]:
        os.rename(os.path.join(folder, name), os.path.join(first, name))
    J.stream_ingest(store, topic.read_message_stream(spark, first + "/*/", files_per_trigger=1))
    for name in sorted(os.listdir(folder)):
        os.rename(os.path.join(folder, name), os.path.join(first, name))
    J.stream_ingest(store, topic.read_message_stream(spark, first + "/*/", files_per_trigger=1))
    got = rows_of(store.appended(), ["event_id", "event_time", "ccy_couple", "rate"])
    want = sql_rows(tables, STREAM_INGEST_LOG_SQL, ["event_id", "event_time", "ccy_couple", "rate"])
    assert got == want and got


def test_streaming_latest_rate_follows_event_time(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    folder = split_topic(spark, tables, 3)
    store = store_over(spark, tables)
    got_df = J.stream_latest_per_pair(store, topic.read_message_stream(spark, folder + "/*/", files_per_trigger=1))
    cols = ["ccy_couple", "event_id", "event_time", "rate"]
    assert rows_of(got_df, cols) == sql_rows(tables, STREAM_LATEST_RATES_SQL, cols)


def test_bounded_dedup_keeps_every_first_arrival_and_repeats_only_after_the_horizon(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    horizon = 600_000
    folder = split_topic(spark, tables, 5)
    store = store_over(spark, tables)
    kept = J.stream_dedup_within_horizon(
        store, topic.read_message_stream(spark, folder + "/*/", files_per_trigger=1), horizon
    ).collect()
    firsts = {r[0]: tuple(r) for r in sql_rows(tables, MESSAGES_CTE + "SELECT event_id, event_time, ccy_couple, rate FROM msg_first", ["event_id", "event_time", "ccy_couple", "rate"])}
    kept_set = {tuple(r) for r in kept}
    assert set(firsts.values()) <= kept_set
    assert {r.event_id for r in kept} == set(firsts)
    # Any repeat needs an earlier arrival more than two horizons newer than the first one.
    ticks = M.message_ticks(read_table(spark, tables, "tick_messages")).orderBy(*M.ARRIVAL_ORDER).collect()
    running_max, allowed = None, set()
    for t in ticks:
        first = firsts[t.event_id]
        if running_max is not None and running_max - first[1] > 2 * horizon:
            allowed.add(t.event_id)
        running_max = t.event_time if running_max is None else max(running_max, t.event_time)
    counts = {}
    for r in kept:
        counts[r.event_id] = counts.get(r.event_id, 0) + 1
    assert all(eid in allowed for eid, n in counts.items() if n > 1)


def test_published_messages_decode_back_to_the_ticks(spark):
    # Made-up ticks, including ids above 2**53 and a code that needs JSON escaping.
    rows = [(288230383844000001, 1710198000123, "EURUSD", 1.0842), (2**62 + 1, 0, 'Q"X\\Y', -0.5), (7, 5, "AB", 0.0)]
    ticks = spark.createDataFrame(rows, TICK_SCHEMA)
    folder = scratch("published-")
    topic.publish(M.encode_messages(ticks), path=folder)
    back = spark.read.parquet(folder)
    parsed = back.select(
        F.get_json_object(F.col("value").cast("string"), "$.event_id").cast("bigint").alias("event_id"),
        F.get_json_object(F.col("value").cast("string"), "$.event_time").cast("bigint").alias("event_time"),
        F.get_json_object(F.col("value").cast("string"), "$.ccy_couple").alias("ccy_couple"),
        F.get_json_object(F.col("value").cast("string"), "$.rate").cast("double").alias("rate"),
        F.col("key").cast("string").cast("bigint").alias("key"),
    ).collect()
    assert sorted((r.event_id, r.event_time, r.ccy_couple, r.rate) for r in parsed) == sorted(rows)
    assert all(r.key == r.event_id for r in parsed)


def test_decoder_kinds_and_seconds(spark):
    # Made-up message values covering each decoding rule.
    values = [
        '{"event_id": 288237922342141964, "event_time": 1710199800.2228, "ccy_couple": "EURUSD", "rate": 1.1}',
        '{"event_id": 1, "event_time": 1708466370.25, "ccy_couple": "EURUSD", "rate": "1.25", "source": "x"}',
        '{"event_id": 2, "event_time": 1708466370, "ccy_couple": "EURUSD"}',
        '{"event_id": null, "event_time": 1, "ccy_couple": null, "rate": null}',
        '{"event_id": "3", "event_time": 1, "ccy_couple": "EURUSD", "rate": 1}',
        '{"event_id": 4, "event_time": 1, "ccy_couple": "EURUSD", "rate": "abc"}',
        '{"event_id": 5, "event_time": 1',
        "not json",
        None,
    ]
    msgs = spark.createDataFrame(
        [("t", 0, i, None, None, None if v is None else bytearray(v.encode())) for i, v in enumerate(values)],
        "topic string, msg_partition int, msg_offset bigint, broker_time timestamp, key binary, value binary",
    )
    got = {r.msg_offset: r for r in M.decode_messages(msgs).collect()}
    assert got[0].event_id == 288237922342141964 and got[0].event_time == 1710199800222
    assert got[1].event_time == 1708466370250 and got[1].rate == 1.25
    assert got[2].parsed and got[2].rate is None
    assert got[3].parsed and got[3].event_id is None
    assert [got[i].reason for i in (4, 5, 6, 7, 8)] == ["bad_field", "bad_field", "bad_json", "bad_json", "null_value"]
    filled = {r.msg_offset: r for r in M.fill_defaults(M.decode_messages(msgs)).collect()}
    assert (filled[3].event_id, filled[3].ccy_couple, filled[3].rate) == (0, "Undefined!", 0.0)
    assert filled[2].rate == 0.0 and set(filled) == {0, 1, 2, 3}


def test_each_micro_batch_publishes_the_board_of_the_log_so_far(spark, data_dir):
    from tickboard.operators import board as B
    from tickboard.operators.ranking import pick_per_key
    from tickboard.plans.board_jobs import BASELINE_CUTOFF_MS
    from tickboard.plans.message_jobs import CYCLE_AS_OF_MS

    tables = os.path.join(data_dir, "sf0.001")
    folder = split_topic(spark, tables, 3)
    store = store_over(spark, tables)
    refresh = {"cutoff_ms": BASELINE_CUTOFF_MS, "as_of_ms": CYCLE_AS_OF_MS}
    J.stream_ingest(store, topic.read_message_stream(spark, folder + "/*/", files_per_trigger=1), refresh=refresh)
    history = store.board_history()
    # One board version per micro-batch; a board with no fresh pair is an empty version.
    assert store.children(store.path("display_rate")) == ["v000001", "v000002", "v000003"]
    assert history.count() > 0

    seed = read_table(spark, tables, "rate_event").select("event_id", "event_time", "ccy_couple", "rate")
    parts = sorted(os.listdir(folder))
    cols = ["id", "ccy_couple", "rate", "change"]
    for k in range(1, 4):
        msgs = spark.read.parquet(*[os.path.join(folder, p) for p in parts[:k]])
        firsts = pick_per_key(M.message_ticks(msgs), ["event_id"], M.ARRIVAL_ORDER, largest=False)
        log = seed.unionByName(firsts.select(*seed.columns).join(seed.select("event_id"), "event_id", "left_anti"))
        want = B.rate_board(log, B.baseline_rates(log, BASELINE_CUTOFF_MS), CYCLE_AS_OF_MS)
        assert rows_of(history.filter(F.col("version") == k), cols) == rows_of(want, cols)


def test_pieces_of_a_topic_follow_the_brokers_time(spark):
    rows = [(i, None if i == 3 else i * 37 % 100) for i in range(100)]
    messages = spark.createDataFrame(rows, "id int, s long").selectExpr("id", "timestamp_seconds(s) AS broker_time", "s")
    pieces = [[-1 if r.s is None else r.s for r in p.collect()] for p in in_pieces(messages, 4)]
    assert len(pieces) == 4 and all(20 <= len(p) <= 30 for p in pieces)
    assert all(max(a) < min(b) for a, b in zip(pieces, pieces[1:]))
    assert sum(map(len, pieces)) == 100
    assert in_pieces(messages.where("id < 0"), 4) == []


def test_an_ingest_holds_no_batch_in_memory(spark, monkeypatch):
    def refused(self, *args):
        raise AssertionError("a batch was cached")

    monkeypatch.setattr("pyspark.sql.classic.dataframe.DataFrame.persist", refused)
    store = TickStore(spark, scratch("uncached"))
    # Two messages made up for this test, one of them broken.
    values = [b'{"event_id": 5, "event_time": 7, "ccy_couple": "EURUSD", "rate": 1.5}', b"{"]
    batch = spark.createDataFrame([("t", 0, i, None, b"k", v) for i, v in enumerate(values)], MESSAGE_SCHEMA)
    J.ingest_message_batch(store, batch, "ms")
    assert [tuple(r) for r in store.log().collect()] == [(5, 7, "EURUSD", 1.5)]
    assert [(r.msg_offset, bytes(r.value)) for r in store.quarantined("messages").collect()] == [(1, b"{")]
