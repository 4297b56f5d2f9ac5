"""Jobs without an exact SQL statement, checked against plain-Python versions on the small tables.

The minute cycle is replayed run by run with Python sets, the approximate
aggregates are held to their error bounds against exact counts, and published
topic messages are decoded back into the ticks they came from.
"""

import json
import math
import os
import re
from collections import defaultdict

import pandas as pd
import pytest

from tickboard.operators import file_ingest as FI
from tickboard.plans import ingest_jobs as IJ
from tickboard.plans import log_jobs as LJ
from tickboard.plans import message_jobs as MJ
from tickboard.sources.tables import read_table

SCALES = ["sf0.001", "odd"]
SPAN_START_MS, SPAN_END_MS = 1709769600000, 1710201600000
RUN_NAME = re.compile(r"_(\d{8})_(\d{2})(\d{2})(?:_retry)?\.csv$")


def _ticks(tables):
    return pd.read_parquet(os.path.join(tables, "rate_event.parquet"))


def _valid(ticks):
    return ticks[(ticks["rate"] > 0) & ticks["rate"].notna()]


def _minute_runs_by_hand(spark, tables):
    """Each record's fate when the minute runs append one after another."""
    lines = read_table(spark, tables, "tick_file_lines")
    valid = (
        FI.valid_records(FI.parse_records(lines))
        .select("file_name", "line_no", "landed_at", "event_id", "event_time", "ccy_couple", "rate")
        .toPandas()
    )
    runs = defaultdict(list)
    for rec in valid.itertuples(index=False):
        day, hh, mm = RUN_NAME.search(rec.file_name).groups()
        runs[(day, hh, mm)].append(rec)
    log = set(_ticks(tables)["event_id"].tolist())
    appended, dropped = {}, {}
    for day, hh, mm in sorted(runs):
        taken = set()
        for rec in sorted(runs[(day, hh, mm)], key=lambda r: (r.landed_at, r.file_name, r.line_no)):
            sid = rec.event_id + int(mm)
            if sid in log:
                dropped[(rec.file_name, rec.line_no)] = (rec.event_id, sid, "stored")
            elif sid in taken:
                dropped[(rec.file_name, rec.line_no)] = (rec.event_id, sid, "batch")
            else:
                taken.add(sid)
                appended[sid] = (rec.event_time, rec.ccy_couple, rec.rate)
        log |= taken
    return appended, dropped, len(valid)


@pytest.mark.parametrize("scale", SCALES)
def test_minute_cycle_matches_runs_appended_one_by_one(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    want_appended, want_dropped, n_valid = _minute_runs_by_hand(spark, tables)

    got_dropped = {
        (r.file_name, r.line_no): (r.event_id, r.shifted_id, r.reason)
        for r in IJ.minute_run_dropped_ticks(spark, tables).collect()
    }
    assert got_dropped == want_dropped

    got = IJ.minute_file_cycle(spark, tables).collect()
    got_appended = {r.event_id: (r.event_time, r.ccy_couple, r.rate) for r in got}
    assert len(got) == len(got_appended), "a shifted id was appended twice"
    assert got_appended == want_appended
    # Every valid record is appended or listed as dropped, never both.
    assert len(got_appended) + len(got_dropped) == n_valid


@pytest.mark.parametrize("scale", SCALES)
def test_approx_rate_quantiles_stay_within_rank_tolerance(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    exact = {code: sorted(g["rate"].tolist()) for code, g in _valid(_ticks(tables)).groupby("ccy_couple")}
    got = {r.ccy_couple: r for r in LJ.approx_rate_quantiles_per_pair(spark, tables).collect()}
    assert set(got) == set(exact)
    for code, rates in exact.items():
        row, n = got[code], len(rates)
        assert row.n == n
        assert row.p05 <= row.p50 <= row.p95
        slack = max(1.0, 0.01 * n)
        for q, value in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, r in enumerate(rates) if r == value]
            assert ranks, (code, q, value)
            assert min(abs(k - target) for k in ranks) <= slack, (code, q, value)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_active_pairs_stay_within_five_percent(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    ticks = _valid(_ticks(tables))
    ticks = ticks[(ticks["event_time"] >= SPAN_START_MS) & (ticks["event_time"] < SPAN_END_MS)]
    minute = ticks["event_time"] - ticks["event_time"] % 60000
    exact = ticks.assign(minute_ms=minute).groupby("minute_ms").agg(ticks=("rate", "size"), pairs=("ccy_couple", "nunique"))
    got = {r.minute_ms: r for r in LJ.approx_active_pairs_per_minute(spark, tables).collect()}
    assert set(got) == set(exact.index)
    for minute_ms, want in exact.iterrows():
        row = got[minute_ms]
        assert row.ticks == want["ticks"]
        assert abs(row.pairs - want["pairs"]) <= max(1, 0.05 * want["pairs"])


@pytest.mark.parametrize("scale", SCALES)
def test_published_messages_decode_back_to_the_stored_ticks(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    messages = MJ.publish_ticks_to_topic(spark, tables).collect()
    ticks = _ticks(tables)
    assert len(messages) == len(ticks)
    decoded = {}
    for m in messages:
        body = json.loads(bytes(m.value).decode("utf-8"))
        assert set(body) == {"event_id", "event_time", "ccy_couple", "rate"}
        assert json.loads(bytes(m.key).decode("utf-8")) == body["event_id"]
        decoded[body["event_id"]] = (body["event_time"], body["ccy_couple"], body["rate"])
    for t in ticks.itertuples(index=False):
        time, code, rate = decoded[int(t.event_id)]
        assert time == int(t.event_time) and code == t.ccy_couple
        assert rate == t.rate or (math.isnan(t.rate) and rate != rate)
