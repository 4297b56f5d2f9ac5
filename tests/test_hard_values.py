"""Values and batches made up for the tests that once stopped a job or lost rows."""

import os
import tempfile

import pytest

from tickboard.functions import is_standard_code
from tickboard.operators import file_ingest as FI
from tickboard.operators import messages as M
from tickboard.plans import schedule_jobs as S
from tickboard.schemas import FILE_LINE_SCHEMA, MESSAGE_SCHEMA, TICK_SCHEMA
from tickboard.sources.store import TickStore
from tickboard.streaming import jobs as J

NANOSECONDS = 1710198600000000000


def fresh_store(spark, **seeds):
    return TickStore(spark, tempfile.mkdtemp(prefix="store-"), **seeds)


def messages(spark, values, topic="ticks", key=b"1"):
    rows = [(topic, 0, i, None, key, v if v is None else v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def lines(spark, name, texts, first=1):
    return spark.createDataFrame([(name, first + i, t, None) for i, t in enumerate(texts)], FILE_LINE_SCHEMA)


def test_store_survives_empty_appends(spark):
    store = fresh_store(spark)
    none = spark.createDataFrame([], TICK_SCHEMA)
    ticks = spark.createDataFrame([(1, 5, "EURUSD", 1.0)], TICK_SCHEMA)
    store.append_rows(none)
    assert store.log().count() == 0 and store.appended().count() == 0
    store.append_new(none)
    store.append_new(ticks)
    store.append_new(ticks)
    assert store.log().count() == 1
    store.rewrite_log(store.log())
    store.append_rows(none)
    store.append_new(ticks)
    assert store.log().count() == 1


def test_one_time_out_of_range_leaves_the_other_ticks_loaded(spark):
    store = fresh_store(spark)
    records = FI.parse_records(lines(spark, "f.csv", ["event_id,event_time,ccy_couple,rate", f"1,{NANOSECONDS},EURUSD,1.5", "2,1710198600000,EURUSD,1.5"]))
    store.append_new(FI.first_wins(FI.valid_records(records)))
    assert sorted(r.event_id for r in store.log().collect()) == [1, 2]


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        ('{"event_id": 1}', None),
        (' {"event_id": 1}\n', None),
        ('{"event_id": 1} garbage', "bad_json"),
        ('{"event_id": 1}{"event_id": 2}', "bad_json"),
        ('{"event_id": 1}}', "bad_json"),
        ('{"event_id": 1},{"event_id": 2}', "bad_json"),
        ('{"event_id": 1}] x', "bad_json"),
        (f'{{"event_time": {NANOSECONDS}}}', "bad_field"),
        ('{"event_time": 1e30}', "bad_field"),
        (None, "null_value"),
    ],
)
def test_reasons_of_undecodable_messages(spark, text, reason):
    assert M.decode_messages(messages(spark, [text])).first().reason == reason


def test_published_ticks_are_read_back_unchanged(spark):
    ticks = spark.createDataFrame([(1, 1710198600123, "EURUSD", 1.5)], TICK_SCHEMA)
    sent = M.encode_messages(ticks).selectExpr("'t' topic", "0 msg_partition", "0L msg_offset", "current_timestamp() broker_time", "key", "value")
    assert M.decode_messages(sent, "ms").select(*ticks.columns).collect() == ticks.collect()


def test_each_message_is_parsed_once(spark):
    plan = M.decode_messages(messages(spark, ["{}"]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1


def test_bad_messages_of_two_topics_are_both_quarantined(spark):
    store = fresh_store(spark)
    for name in ("a", "b", "b"):
        J.ingest_message_batch(store, messages(spark, ["no json"], topic=name))
    assert sorted(r.topic for r in store.quarantined("messages").collect()) == ["a", "b"]


def test_a_key_restart_on_a_null_value_is_found(spark):
    rows = [("t", 0, i, None, str(k).encode(), v) for i, (k, v) in enumerate([(1, b"x"), (2, b"y"), (1, None)])]
    restarts = M.key_restarts(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()
    assert [(r.msg_offset, r.prev_key) for r in restarts] == [(2, 2)]


def test_text_ends_where_it_ends(spark):
    df = spark.createDataFrame([("EURUSD",), ("EURUSD\n",)], "ccy_couple string")
    assert [r[0] for r in df.select(is_standard_code()).collect()] == [True, False]
    record = FI.parse_records(lines(spark, "f.csv", ["event_id,rate,event_time,ccy_couple", "1,1,1,A", "7\r\r", "8,1.5\r\r"])).orderBy("line_no").collect()
    assert record[1].event_id is None and record[2].rate is None


def test_an_impossible_date_in_a_file_name_gives_null(spark):
    names = spark.createDataFrame([("x_20241399_2300.csv",), ("x_20240311_2300.csv",)], "file_name string")
    assert [r[0] for r in names.select(FI.file_minute_ms()).collect()] == [None, 1710198000000]


def test_files_may_arrive_in_pieces(spark):
    """Lines before their header, after it, and after a restart all reach the log."""
    folder, store = tempfile.mkdtemp(prefix="lines-"), fresh_store(spark)
    header, pieces = ["event_id,event_time,ccy_couple,rate"], [([f"{i},5,EURUSD,1.0"], i + 1) for i in range(1, 5)]
    for texts, first in [pieces[0], (header, 1), pieces[1], pieces[2], pieces[3]]:
        lines(spark, "f.csv", texts, first).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(FILE_LINE_SCHEMA).parquet(folder)
        J.stream_file_ingest(store, stream)
    assert sorted(r.event_id for r in store.log().collect()) == [1, 2, 3, 4]


def test_a_live_board_drops_pairs_that_went_stale(spark, monkeypatch):
    store = fresh_store(spark)
    now = 1710198600000
    store.append_rows(spark.createDataFrame([(1, now, "EURUSD", 1.0)], TICK_SCHEMA))
    for later, shown in ((1_000, 1), (60_000, 0)):
        monkeypatch.setattr(J.clock, "time_ns", lambda later=later: (now + later) * 1_000_000)
        J.refresh_tables(store)
        assert store.board().count() == shown
    assert J.new_york_cutoff_ms(now) == 1710104400000


def test_a_bounded_log_reads_only_the_days_needed(spark):
    store = fresh_store(spark)
    day = 86_400_000
    store.append_rows(spark.createDataFrame([(i, i * day, "EURUSD", 1.0) for i in range(5)] + [(9, NANOSECONDS, "EURUSD", 1.0)], TICK_SCHEMA))
    recent = store.log(3 * day + 5)
    assert sorted(r.event_id for r in recent.collect()) == [3, 4, 9]
    assert len(recent.inputFiles()) and "PartitionFilters: [(isnull(event_date" in recent._jdf.queryExecution().executedPlan().toString()


def test_times_that_are_no_date_or_far_off_leave_the_history_as_it_is(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    folder = tempfile.mkdtemp(prefix="tables-")
    for table in ("job_runs", "comparable_rate"):
        os.symlink(f"{tables}/{table}.parquet", f"{folder}/{table}.parquet")
    far = [(7, NANOSECONDS, "EURUSD", 1.5), (8, NANOSECONDS // 1000, "EURUSD", 1.5), (9, -NANOSECONDS, "EURUSD", 1.5)]
    log = spark.read.parquet(f"{tables}/rate_event.parquet")
    log.unionAll(spark.createDataFrame(far, TICK_SCHEMA)).coalesce(1).write.parquet(f"{folder}/rate_event.parquet")
    for job in (S.daily_baseline_history, S.hourly_board_series, S.board_series_minute_runs, S.failed_run_backfill, S.trading_day_summary):
        rows, wanted = (sorted(map(tuple, job(spark, d).collect()), key=repr) for d in (folder, tables))
        assert rows == wanted, job.__name__
