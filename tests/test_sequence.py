"""Ordered scans within a key across time buckets, against plain Python."""

import random

import pytest

from tickboard.operators import sequence
from tickboard.operators.log_audit import presence_intervals, tick_gaps
from tickboard.operators.sequence import steps_between_buckets, steps_within_buckets, with_previous, with_running_max
from tickboard.schemas import TICK_SCHEMA


def _by_hand_previous(rows):
    prev, last = {}, {}
    for key, t, _ in sorted(rows, key=lambda r: (str(r[0]), r[1])):
        prev[(key, t)] = last.get(key)
        last[key] = t
    return prev


def test_previous_row_crosses_buckets_and_keeps_null_keys_together(spark):
    # Made-up rows: a null key, keys spanning several buckets, and an empty bucket between ticks.
    rows = [("A", 5, 1), ("A", 17, None), ("A", 42, 3), (None, 3, 4), (None, 25, 5), ("B", 11, 6), ("A", 12, 7)]
    df = spark.createDataFrame(rows, "k string, t bigint, v int")
    got = {(r.k, r.t): (r.prev.t if r.prev else None) for r in with_previous(df, ["k"], "t", [], width=10).collect()}
    assert got == _by_hand_previous(rows)


def test_distinct_scan_and_running_max_share_the_bucket_column(spark):
    rows = [("A", 5, 1), ("A", 5, 1), ("A", 17, None), ("A", 42, 3), (None, 3, 4), (None, 25, 5), ("A", 12, 7)]
    df = spark.createDataFrame(rows, "k string, t bigint, v int").select("k", "t")
    scanned = with_previous(df, ["k"], "t", [], width=10, distinct=True, keep_bucket=True)
    assert scanned.count() == 6
    flagged = scanned.selectExpr("k", "t", "_bucket", "CASE WHEN t % 2 = 1 THEN t END AS odd")
    got = {(r.k, r.t): r.best for r in with_running_max(flagged, ["k"], "t", "odd", 10, "best").collect()}
    want, best = {}, {}
    for k, t in sorted({(k, t) for k, t, _ in rows}, key=lambda r: (str(r[0]), r[1])):
        if t % 2 == 1:
            best[k] = max(best.get(k, t), t)
        want[(k, t)] = best.get(k)
    assert got == want


def _steps(rows):
    times = {}
    for key, t in rows:
        times.setdefault(key, set()).add(t)
    return {(k, a, b) for k, ts in times.items() for a, b in zip(sorted(ts), sorted(ts)[1:])}


def test_steps_between_buckets_shuffle_only_the_ends(spark):
    rows = [(random.Random(i).choice(["A", "B", None]), random.Random(-i).randrange(-40, 200)) for i in range(1, 120)]
    found = steps_between_buckets(spark.createDataFrame(rows, "k string, t bigint"), ["k"], "t", 10)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted((s for s in _steps(rows) if s[1] // 10 != s[2] // 10), key=repr)
    gaps = tick_gaps(spark.createDataFrame([(i, t, k, 1.0) for i, (k, t) in enumerate(rows)], TICK_SCHEMA), 0, 150, 3)
    within = [(k, t) for k, t in rows if 0 <= t <= 150]
    assert sorted(((g.ccy_couple, g.gap_start, g.gap_end) for g in gaps.collect()), key=repr) == sorted((s for s in _steps(within) if s[2] - s[1] > 3), key=repr)
    plan = gaps._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan and "REPARTITION" not in plan


def test_steps_within_buckets_are_dealt_over_more_tasks_as_rows_grow(spark, monkeypatch):
    monkeypatch.setattr(sequence, "ROWS_PER_TASK", 5)
    rows = [(random.Random(i).choice(["A", "B", None]), random.Random(-i).randrange(-40, 200)) for i in range(1, 120)]
    found = steps_within_buckets(spark.createDataFrame(rows, "k string, t bigint"), ["k"], "t", 30)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted((s for s in _steps(rows) if s[1] // 30 == s[2] // 30), key=repr)
    assert found.rdd.getNumPartitions() == 24


@pytest.mark.parametrize("window", [-1, 0, 3, 12])
def test_presence_of_made_up_ticks_with_null_codes_and_times(spark, window):
    rng = random.Random(window)
    times = [None, 2**61, -(2**61), *range(-60, 300)]
    ticks = [(i, rng.choice(times), rng.choice(["A", "", None]), rng.choice([1.0, 1.0, 0.0, None, float("nan")])) for i in range(400)]
    wanted = []
    for code in ("A", "", None):
        valid = [t for _, t, k, rate in ticks if k == code and rate == 1.0]
        if None in valid:
            wanted.append((code, None, None, valid.count(None)))
        last = None
        for t in sorted(t for t in valid if t is not None):
            if last == t or (last is not None and t - last <= window):
                start, _, n = wanted.pop()[1:]
                wanted.append((code, start, t + window, n + 1))
            else:
                wanted.append((code, t, t + window, 1))
            last = t
    found = presence_intervals(spark.createDataFrame(ticks, TICK_SCHEMA), window, width=40)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(wanted, key=repr)
