"""Landed-file ingest on made-up files: parsing, quarantine, insert-or-ignore, strict mode and the minute job."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tickboard.operators import file_ingest as FI
from tickboard.plans.ingest_jobs import InsertRejected, ingest_files, strict_append
from tickboard.schemas import FILE_LINE_SCHEMA, TICK_SCHEMA
from tickboard.sources.landing import read_landed_csv
from tickboard.sources.store import TickStore

T0 = dt.datetime(2024, 3, 11, 23, 1, 0, tzinfo=dt.timezone.utc)


def lines_df(spark, files):
    """files: {name: (minutes after T0 it landed, [lines])}"""
    rows = []
    for name, (late, lines) in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((name, i, line, T0 + dt.timedelta(minutes=late)))
    return spark.createDataFrame(rows, FILE_LINE_SCHEMA)


def fresh_store(spark, seed_rows=()):
    root = tempfile.mkdtemp(prefix="store-", dir=os.environ.get("TMPDIR", "/tmp"))
    seed = os.path.join(root, "seed")
    spark.createDataFrame(list(seed_rows), TICK_SCHEMA).write.parquet(seed)
    return TickStore(spark, os.path.join(root, "store"), seed_log=seed)


# Made-up landed files with the layouts and faults a feed produces.
FILES = {
    "in/feed_a/rates_20240311_2300.csv": (0, [
        "event_id,event_time,ccy_couple,rate",
        "288230000000000010,1710198000100,EURUSD,1.08",
        '288230000000000012,1710198000200,"GBPUSD",1.27',
        "288230000000000014,1710198000300.0,eurusd,0.000000e+00",
        "288230000000000016,1710198000400, USDJPY,-1",
        "288230000000000018,,EURUSD,1.1",
        "288230000000000020,1710198000500,EURUSD,NaN",
        "288230000000000022,1710198000600,EURUSD,NA",
        "x1,1710198000700,EURUSD,1.1",
        "288230000000000024,1710198000800,,1.1",
        "288230000000000010,1710198000100,EURUSD,1.08",
    ]),
    "in/feed_a/rates_20240311_2301.csv": (1, [
        "ccy_couple,rate,event_id,event_time\r",
        "AUDUSD,0.65,288230000000000030,1710198060000\r",
        "AUDUSD,0.66,288230000000000010,1710198060001\r",
    ]),
    "in/feed_b/rates_20240311_2301.csv": (2, [
        "event_id,event_time,ccy_couple,rate,venue",
        "288230000000000040,1710198000000,NZDUSD,0.61,LP1",
        "288230000000000042,1710198070000,NZDUSD",
    ]),
    "in/feed_b/rates_20240311_2302.csv": (3, ["event_id,event_time,ccy_couple,rate"]),
}


def test_parsing_binds_by_header_and_nulls_bad_values(spark):
    got = {(r.file_name, r.line_no): r for r in FI.parse_records(lines_df(spark, FILES)).collect()}
    a = "in/feed_a/rates_20240311_2300.csv"
    assert got[(a, 2)].event_id == 288230000000000010 and got[(a, 2)].rate == 1.08
    assert got[(a, 3)].ccy_couple == "GBPUSD"
    assert got[(a, 4)].event_time == 1710198000300 and got[(a, 4)].ccy_couple == "eurusd" and got[(a, 4)].rate == 0.0
    assert got[(a, 5)].ccy_couple == " USDJPY" and got[(a, 5)].rate == -1.0
    assert got[(a, 6)].event_time is None
    assert got[(a, 7)].rate != got[(a, 7)].rate
    assert got[(a, 8)].rate is None and got[(a, 9)].event_id is None and got[(a, 10)].ccy_couple is None
    crlf = [r for k, r in got.items() if r.file_name.startswith("in/feed_a/rates_20240311_2301")]
    assert sorted(r.event_id for r in crlf) == [288230000000000010, 288230000000000030]
    assert all(r.event_time is not None for r in crlf)
    short = [r for r in got.values() if r.event_id == 288230000000000042][0]
    assert short.rate is None
    assert not [r for r in got.values() if r.file_name.endswith("2302.csv")]


def test_quarantine_reasons_and_first_row_wins(spark):
    records = FI.parse_records(lines_df(spark, FILES))
    reasons = sorted(r.reason for r in FI.rejected_records(records).collect())
    assert reasons == ["bad_ccy_couple", "bad_event_id", "bad_event_time", "bad_rate", "bad_rate", "bad_rate"]
    batch = {r.event_id: r for r in FI.first_wins(FI.valid_records(records)).collect()}
    assert batch[288230000000000010].rate == 1.08 and batch[288230000000000010].line_no == 2
    assert 288230000000000014 in batch and 288230000000000016 in batch


def test_append_is_insert_or_ignore_and_idempotent(spark):
    stored = (288230000000000012, 1, "XXXYYY", 9.9)
    store = fresh_store(spark, [stored])
    lines = lines_df(spark, FILES)
    ingest_files(store, lines)
    first = sorted(store.log().collect())
    ingest_files(store, lines)
    assert sorted(store.log().collect()) == first
    log = {r.event_id: r for r in first}
    assert tuple(log[288230000000000012]) == stored
    assert len(log) == len(first)
    assert store.quarantined("file_lines").count() == 6


def test_strict_insert_fails_whole_and_leaves_log(spark):
    store = fresh_store(spark, [(1, 1, "AAABBB", 1.0)])
    with pytest.raises(InsertRejected) as failed:
        strict_append(store, lines_df(spark, FILES))
    assert {r.first_null for r in failed.value.failures.collect()} == {"event_id", "event_time", "ccy_couple", "rate"}
    assert store.log().count() == 1
    clean = {"in/f/rates_20240311_2300.csv": (0, ["event_id,event_time,ccy_couple,rate", "5,6,AAABBB,NaN"])}
    strict_append(store, lines_df(spark, clean))
    assert store.log().count() == 2


def _sequential_minute_runs(records, stored_ids):
    """Brute force: run the coded minute job run after run, exactly as scheduled."""
    log = set(stored_ids)
    appended, dropped = {}, {}
    runs = sorted({r.file_name[-8:-4] for r in records})
    for run in runs:
        mm = int(run[-2:])
        batch = sorted((r for r in records if r.file_name[-8:-4] == run), key=lambda r: (r.landed_at, r.file_name, r.line_no))
        start = set(log)
        seen = set()
        for r in batch:
            sid = r.event_id + mm
            if sid in start:
                dropped[(r.file_name, r.line_no)] = "stored"
            elif sid in seen:
                dropped[(r.file_name, r.line_no)] = "batch"
            else:
                seen.add(sid)
                appended[sid] = (r.event_time, r.ccy_couple, r.rate)
        log |= seen
    return appended, dropped


def test_minute_runs_equal_running_each_run_in_turn(spark):
    files = {
        "f/rates_20240311_2300.csv": (0, ["event_id,event_time,ccy_couple,rate", "10,1,AAABBB,1", "14,2,AAABBB,2", "10,3,CCCDDD,3"]),
        "f/rates_20240311_2304.csv": (4, ["event_id,event_time,ccy_couple,rate", "10,4,AAABBB,4", "14,5,AAABBB,5", "6,6,EEEFFF,6"]),
        "g/rates_20240311_2304.csv": (5, ["event_id,event_time,ccy_couple,rate", "14,7,GGGHHH,7"]),
        "f/rates_20240311_2302.csv": (2, ["event_id,event_time,ccy_couple,rate", "12,8,IIIJJJ,8", "99,9,KKKLLL,9"]),
    }
    stored = [(101, 0, "ZZZZZZ", 1.0)]
    valid = FI.valid_records(FI.parse_records(lines_df(spark, files)))
    outcome = FI.minute_runs_outcome(valid, spark.createDataFrame(stored, TICK_SCHEMA)).collect()
    want_app, want_drop = _sequential_minute_runs(valid.collect(), [s[0] for s in stored])
    got_app = {r.shifted_id: (r.event_time, r.ccy_couple, r.rate) for r in outcome if r.outcome == "appended"}
    got_drop = {(r.file_name, r.line_no): r.outcome for r in outcome if r.outcome != "appended"}
    assert got_app == want_app
    assert got_drop == want_drop
    assert {10, 14, 18} <= set(got_app)


def test_landed_csv_folder_reads_as_lines(spark):
    root = tempfile.mkdtemp(prefix="landing-", dir=os.environ.get("TMPDIR", "/tmp"))
    with open(os.path.join(root, "rates_20240311_2300.csv"), "w", newline="") as f:
        f.write("rate,event_id,event_time,ccy_couple\r\n1.5,288230383844000001,1710198000000,EURUSD\r\n")
    lines = read_landed_csv(spark, root)
    got = FI.valid_records(FI.parse_records(lines)).collect()
    assert [(r.event_id, r.event_time, r.ccy_couple, r.rate) for r in got] == [
        (288230383844000001, 1710198000000, "EURUSD", 1.5)
    ]
    assert lines.filter(F.col("line_no") == 1).count() == 1
