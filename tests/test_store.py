"""Tables of a tick store: staged once per call and read back whole, and the log's first batch."""

from tests.helpers import rows_of
from tickboard.schemas import TICK_SCHEMA
from tickboard.session import new_work_dir
from tickboard.sources.store import TickStore


def test_each_stage_is_a_new_version_with_the_same_rows(spark):
    store = TickStore(spark, new_work_dir(spark, "stage-test"))
    # Made-up rows for the test, including a null and a repeated key.
    df = spark.createDataFrame([(1, "a"), (2, None), (2, "b")], "k bigint, v string")
    first = store.stage("rows", df)
    second = store.stage("rows", df.filter("k = 2"))
    assert store.children(store.path("staging", "rows")) == ["s000001", "s000002"]
    assert rows_of(first, ["k", "v"]) == rows_of(df, ["k", "v"])
    assert rows_of(second, ["k", "v"]) == rows_of(df.filter("k = 2"), ["k", "v"])


def test_only_a_log_with_ticks_is_compared_with_a_batch(spark):
    store = TickStore(spark, new_work_dir(spark, "first-batch"))
    # Made-up ticks for the test, with an id of 0 and an odd code.
    ticks = [(0, 0, "Undefined!", 0.0), (2**60, -5, "", 1.5), (7, 7, " eurusd", -1.0)]
    store.append_new(spark.createDataFrame(ticks, TICK_SCHEMA))
    assert store.children(store.path("staging")) == ["batch"]
    again = [(7, 8, "EURUSD", 2.0), (8, 8, "EURUSD", 2.0)]
    store.append_new(spark.createDataFrame(again, TICK_SCHEMA))
    assert sorted(map(tuple, store.log().collect())) == sorted([*ticks, again[1]])
