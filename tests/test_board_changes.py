"""Board changes and restated boards against plain replays of made-up messages."""

import random
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tickboard.operators import board_changes as C
from tickboard.schemas import TICK_SCHEMA
from tickboard.session import new_work_dir
from tickboard.sources.store import TickStore
from tickboard.streaming.jobs import new_york_cutoff_ms

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MESSAGES = "broker_time timestamp, msg_partition int, msg_offset long, event_id long, event_time long, ccy_couple string, rate double"
START = 1710215970000  # shortly before midnight in New York


def made_up(seed, n=120):
    """Messages made up for the test, over two days, with repeated ids, late, future and invalid ticks."""
    rng = random.Random(seed)
    log = [(i, START - rng.choice([5, 20_000, 40_000, 10**8, -20_000, -(10**9)]), rng.choice(["EURUSD", "USDJPY", "OLDONE"]), rng.choice([0.0, 1.5, 2.0, 3.0])) for i in range(12)]
    at, messages = START * 1000, []
    for offset in range(n):
        at += rng.choice([0, 0, 400, 1_000_000, 9_000_000, 31_000_000])
        time = at // 1000 - rng.choice([0, 100, 10_000, 29_000, 30_000, 30_001, 90_000, 10**7, -5000, -(10**8)])
        tick = (rng.randrange(0, 90), time, rng.choice(["EURUSD", "USDJPY", "eurusd", "AB"]), rng.choice([0.0, -1.0, 1.0, 1.1, 1.2, float("nan")]))
        messages.append((EPOCH + timedelta(microseconds=at), rng.randrange(3), offset, *tick))
    return log, messages


def plain_board(log, as_of_ms):
    cutoff, board = new_york_cutoff_ms(as_of_ms), {}
    valid = [t for t in log if t[3] > 0]
    for code in {t[2] for t in valid}:
        current = max((t for t in valid if t[2] == code), key=lambda t: (t[1], t[0]))
        if current[1] >= as_of_ms - 30_000:
            base = min((t for t in valid if t[2] == code and t[1] > cutoff), key=lambda t: (t[1], t[0]), default=None)
            change = base and float(Decimal(repr((base[3] - current[3]) / base[3] * 100)).quantize(Decimal("0.001"), ROUND_HALF_UP))
            board[f"{code[:3]}/{code[3:]}"] = (current[0], current[1], current[3], change)
    return board


def plain_changes(log, messages):
    log, shown, rows = list(log), {}, []
    for time, partition, offset, *tick in sorted(messages, key=lambda m: m[:3]):
        as_of_ms = (time - EPOCH) // timedelta(milliseconds=1)
        if tick[0] not in {t[0] for t in log}:
            log.append(tuple(tick))
        board = plain_board(log, as_of_ms)
        rows += [(partition, offset, as_of_ms, p, *board.get(p, (None,) * 4)) for p in board.keys() | shown.keys() if board.get(p) != shown.get(p)]
        shown = board
    return rows


@pytest.mark.parametrize(("seed", "stretch"), [(1, 1_000_000), (2, 7), (3, 1)])
def test_changes_are_those_of_a_board_rebuilt_per_message(spark, monkeypatch, seed, stretch):
    monkeypatch.setattr(C, "STRETCH", stretch)
    monkeypatch.setattr(C, "NUMBERED_MS", 10_000)
    log, messages = made_up(seed)
    found = C.board_changes(spark.createDataFrame(messages, MESSAGES).repartition(3), spark.createDataFrame(log, TICK_SCHEMA))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(plain_changes(log, messages), key=repr)


def test_changes_are_told_from_written_tables_without_the_log(spark):
    log, messages = made_up(4)
    store = TickStore(spark, new_work_dir(spark, "changes-test"))
    # The log gets ticks without a time or a pair, made up for the test.
    stored = store.stage("log", spark.createDataFrame([*log, (500, None, "EURUSD", 1.0), (501, START, None, 1.0)], TICK_SCHEMA))
    found = C.board_changes(spark.createDataFrame(messages, MESSAGES), stored, stage=store.stage)
    assert not set(found.inputFiles()) & set(stored.inputFiles())
    known = found.where("ccy_couple IS NOT NULL").collect()
    assert sorted(map(tuple, known), key=repr) == sorted(plain_changes(log, messages), key=repr)


def test_no_messages_change_nothing(spark):
    log = spark.createDataFrame(made_up(1)[0], TICK_SCHEMA)
    assert C.board_changes(spark.createDataFrame([], MESSAGES), log).count() == 0


@pytest.mark.parametrize(("step", "window"), [(60_000, 30_000), (10_000, 30_000)])
def test_restated_boards_are_those_of_all_ticks(spark, step, window):
    rng = random.Random(step)
    ticks = [(i, START + rng.randrange(300_000), rng.choice(["EURUSD", "USDJPY"]), rng.choice([0.0, 1.0, 2.0])) for i in range(150)]
    ticks += [(900, 2**62, "EURUSD", 1.0), (901, -(2**62), "EURUSD", 1.0)]
    ticks = [(*t, float(t[1]) + rng.choice([0, 0, 0.4, 5000, 70_000])) for t in ticks]
    wanted = []
    for as_of in range(START, START + 240_001, step):
        for code in ("EURUSD", "USDJPY"):
            fresh = [t for t in ticks if t[2] == code and t[3] > 0 and as_of - window <= t[1] <= as_of]
            now = max(fresh, key=lambda t: (t[1], t[0]), default=None)
            then = max((t for t in fresh if t[4] <= as_of), key=lambda t: (t[1], t[0]), default=None)
            if now != then:
                wanted.append((as_of, code, then and then[0], then and then[3], now[0], now[3]))
    df = spark.createDataFrame(ticks, "event_id long, event_time long, ccy_couple string, rate double, known_ms double")
    assert sorted(map(tuple, C.restated_boards(df, START, START + 240_000, step, window).collect()), key=repr) == sorted(wanted, key=repr)
    assert wanted
