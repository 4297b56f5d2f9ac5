"""Retiring, correcting, summarising and replicating the log, with stops on the way. Ticks are made up for the tests."""

import random
import tempfile

import pytest

from tickboard.operators import rate_series as R
from tickboard.plans.ingest_jobs import correct_resent_ticks
from tickboard.plans.stream_jobs import replicate_log
from tickboard.schemas import FILE_LINE_SCHEMA, TICK_SCHEMA
from tickboard.sources.store import TickStore
from tickboard.streaming.jobs import stream_publish

DAY = 86_400_000


def fresh_store(spark, ticks=()):
    store = TickStore(spark, tempfile.mkdtemp(prefix="store-"))
    if ticks:
        store.append_rows(spark.createDataFrame(ticks, TICK_SCHEMA))
    return store


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


TICKS = [(0, 0, "Undefined!", 0.0), (1, DAY, "EURUSD", 1.0), (2, 5 * DAY, "EURUSD", 1.1), (3, 5 * DAY + 1, "EURUSD", -1.0), (4, 2**62, "USDJPY", 2.0)]


def test_retired_ticks_leave_the_log_and_stay_refused(spark):
    store = fresh_store(spark, TICKS)
    store.retire(5 * DAY)
    assert rows(store.log()) == TICKS[3:] and rows(store.archive()) == TICKS[:3]
    versions = store.children(store.path("rate_event"))
    store.retire(5 * DAY)
    assert rows(store.archive()) == TICKS[:3] and store.children(store.path("rate_event")) == versions
    again = [(0, 9 * DAY, "EURUSD", 5.0), (2, 9 * DAY, "EURUSD", 5.0), (9, 9 * DAY, "EURUSD", 5.0)]
    store.append_new(spark.createDataFrame(again, TICK_SCHEMA))
    assert rows(store.log()) == sorted([*TICKS[3:], again[2]], key=repr)
    store.retire(9 * DAY)
    assert rows(store.archive()) == [*TICKS[:4], again[2]]


@pytest.mark.parametrize("stop", ["ids", "ticks", "log"])
def test_a_retirement_stopped_on_the_way_is_finished_by_the_next(spark, monkeypatch, stop):
    store = fresh_store(spark, TICKS)

    def stopped(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as m:
        if stop == "log":
            m.setattr(store, "rewrite_log", stopped)
        else:
            versions, table = store._next_version, f"archive/{stop}"
            m.setattr(store, "_next_version", lambda name, prefix="v": stopped() if name == table else versions(name, prefix))
        with pytest.raises(RuntimeError):
            store.retire(5 * DAY)
    assert rows(store.log()) == TICKS
    store.retire(5 * DAY)
    assert rows(store.log()) == TICKS[3:] and rows(store.archive()) == TICKS[:3]


def test_bars_of_appended_ticks_equal_bars_of_all(spark):
    rng = random.Random(4)
    ticks = [(i, rng.randrange(3 * DAY) // 60_000_000 * 60_000_000 + rng.randrange(60_000), rng.choice(["EURUSD", "USDJPY"]), rng.choice([0.0, 1.0, 2.0, 3.0])) for i in range(300)]
    ticks.append((900, 2**62, "EURUSD", 1.0))
    store = fresh_store(spark)
    for part in (ticks[:100], ticks[100:250], ticks[250:], []):
        store.add_to_bars(spark.createDataFrame(part, TICK_SCHEMA))
    assert rows(store.bars()) == rows(R.rate_bars(spark.createDataFrame(ticks, TICK_SCHEMA)).select(*store.bars().columns))


def test_corrections_hold_in_log_and_baseline(spark):
    store = fresh_store(spark, TICKS)
    store.replace_baseline(spark.createDataFrame(TICKS[1:2], TICK_SCHEMA))
    sent = ["event_id,event_time,ccy_couple,rate", f"1,{DAY},EURUSD,7", f"1,{DAY},EURUSD,8", f"1,{DAY},EURUSD,0", f"2,{DAY},EURUSD,9", f"3,{5 * DAY + 1},EURUSD,3", "5,1,EURUSD,1"]
    lines = spark.createDataFrame([("f.csv", i + 1, t, None) for i, t in enumerate(sent)], FILE_LINE_SCHEMA)
    wanted = [TICKS[0], (1, DAY, "EURUSD", 8.0), TICKS[2], (3, 5 * DAY + 1, "EURUSD", 3.0), TICKS[4]]
    for _ in range(2):
        correct_resent_ticks(store, lines)
        assert rows(store.log()) == wanted and rows(store.baseline()) == wanted[1:2]


def test_replication_goes_on_after_a_stop_and_alters_nothing(spark, monkeypatch):
    odd = [(2**60 + 1, -5, "Ünï \"code\" \n", 0.1 + 0.2), (-3, 2**62, "", -1e-300), (7, 7, " eurusd", 1e300), (8, 8, "EURUSD", float("nan")), (9, 9, "EURUSD", float("inf"))]
    folder = tempfile.mkdtemp(prefix="ticks-")
    for part in (TICKS[:2], TICKS[2:], odd):
        spark.createDataFrame(part, TICK_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    source, copy = fresh_store(spark), fresh_store(spark)

    def ticks():
        return spark.readStream.schema(TICK_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)

    def stopping(work, at_call):
        """``work``, whose call number ``at_call`` stops once it has done its part."""
        calls = []

        def called(*args, **named):
            calls.append(1)
            work(*args, **named)
            if len(calls) == at_call:
                raise RuntimeError("stopped for the test")

        return called

    # The first run stops while it publishes its second batch, the second one after it has appended the messages.
    monkeypatch.setattr(source, "quarantine", stopping(source.quarantine, 2))
    monkeypatch.setattr(copy, "append_new", stopping(copy.append_new, 1))
    for _ in range(2):
        with pytest.raises(Exception, match="stopped for the test"):
            replicate_log(source, copy, ticks())
    replicate_log(source, copy, ticks())
    replicate_log(source, copy, ticks())
    replicate_log(source, copy, ticks())
    assert rows(copy.log()) == sorted([*TICKS, *odd[:3]], key=repr)
    assert source.quarantined("unsendable_ticks").count() == 2


def test_ticks_that_can_all_be_sent_are_read_once(spark, monkeypatch):
    folder, store, read_again = tempfile.mkdtemp(prefix="ticks-"), fresh_store(spark), []
    quarantine = store.quarantine

    def noted(name, rows, keys):
        read_again.append("LocalRelation <empty>" not in rows._jdf.queryExecution().optimizedPlan().toString())
        quarantine(name, rows, keys)

    monkeypatch.setattr(store, "quarantine", noted)
    for part in (TICKS, [(8, 8, "EURUSD", float("nan")), (9, 9, "EURUSD", 1.0), (10, 9, None, None)], []):
        spark.createDataFrame(part, TICK_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        stream_publish(store, spark.readStream.schema(TICK_SCHEMA).parquet(folder), store.path("topic"))
    assert read_again == [False, True, False]
    assert [r.event_id for r in store.quarantined("unsendable_ticks").collect()] == [8]
    assert spark.read.parquet(store.path("topic") + "/*").count() == len(TICKS) + 2
