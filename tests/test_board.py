"""The board, the baseline and their column rules on small hand-made tables."""

import pytest
from pyspark.sql import functions as F

from tickboard.functions import pair_label, previous_day_cutoff_ms, refresh_due, round_change
from tickboard.operators import board as B
from tickboard.operators import ranking as R
from tickboard.schemas import TICK_SCHEMA

AS_OF = 1708300800000


def ticks(spark, rows):
    return spark.createDataFrame(rows, TICK_SCHEMA)


def board_rows(df):
    return sorted((r.id, r.ccy_couple, r.rate, r.change) for r in df.collect())


def test_no_ticks_gives_an_empty_board(spark):
    base = ticks(spark, [(1234564, 1708466370039, "AUDUSD", 0.85619), (1234565, 1708466370040, "EURGBP", 0.85619)])
    assert B.rate_board(ticks(spark, []), base, AS_OF).count() == 0


def test_no_baseline_gives_a_null_change(spark):
    t = ticks(spark, [(1234561, 1708466370039, "AUDUSD", 0.85619), (1234563, 1708466370040, "EURUSD", 0.61642)])
    got = board_rows(B.rate_board(t, ticks(spark, []), AS_OF))
    assert got == [(1234561, "AUD/USD", 0.85619, None), (1234563, "EUR/USD", 0.61642, None)]


def test_freshness_window_and_future_baseline(spark):
    t = ticks(
        spark,
        [
            (1234561, 1708300760000, "AUDUSD", 0.85619),
            (1234562, 1708300780000, "EURGBP", 0.85619),
            (1234563, 1708300770001, "EURUSD", 0.61642),
            (1234564, 1708300800000, "AUDGBP", 0.59642),
        ],
    )
    base = ticks(
        spark,
        [
            (1234564, 1708466370039, "AUDUSD", 0.84678),
            (1234565, 1708466370040, "EURGBP", 0.84257),
            (1234566, 1708466370040, "EURUSD", 0.69764),
        ],
    )
    assert board_rows(B.rate_board(t, base, AS_OF)) == [
        (1234562, "EUR/GBP", 0.85619, -1.616),
        (1234563, "EUR/USD", 0.61642, 11.642),
        (1234564, "AUD/GBP", 0.59642, None),
    ]


def test_change_sign_and_rounding(spark):
    t = ticks(spark, [(1234561, 1708466370039, "AUDUSD", 0.85619), (1234563, 1708466370040, "EURUSD", 0.61642)])
    base = ticks(spark, [(1234564, 1708466370039, "AUDUSD", 0.84678), (1234566, 1708466370040, "EURUSD", 0.69764)])
    got = board_rows(B.rate_board(t, base, 1708466370040))
    assert got == [(1234561, "AUD/USD", 0.85619, -1.111), (1234563, "EUR/USD", 0.61642, 11.642)]


def test_window_edges_bounds_and_ties(spark):
    t = ticks(
        spark,
        [
            (1, AS_OF - 30000, "AAABBB", 1.0),
            (2, AS_OF - 30001, "CCCDDD", 1.0),
            (3, AS_OF + 1, "EEEFFF", 1.0),
            (4, AS_OF, "GGGHHH", 1.0),
            (5, AS_OF, "GGGHHH", 2.0),
            (6, AS_OF, "IIIJJJ", 0.0),
            (7, AS_OF, "IIIJJJ", -1.0),
            (8, AS_OF, "IIIJJJ", float("nan")),
        ],
    )
    empty = ticks(spark, [])
    open_board = {r.ccy_couple: r.id for r in B.rate_board(t, empty, AS_OF).collect()}
    assert open_board == {"AAA/BBB": 1, "EEE/FFF": 3, "GGG/HHH": 5}
    bounded = {r.ccy_couple for r in B.rate_board(t, empty, AS_OF, bounded=True).collect()}
    assert bounded == {"AAA/BBB", "GGG/HHH"}


def test_baseline_is_first_valid_tick_strictly_after_cutoff(spark):
    cutoff = 1708466400000
    t = ticks(
        spark,
        [
            (1, cutoff, "AAABBB", 1.0),
            (2, cutoff + 1, "AAABBB", 2.0),
            (3, cutoff + 1, "AAABBB", 3.0),
            (4, cutoff + 5, "CCCDDD", 0.0),
            (5, cutoff + 9, "CCCDDD", 4.0),
        ],
    )
    got = sorted((r.ccy_couple, r.event_id) for r in B.baseline_rates(t, cutoff).collect())
    assert got == [("AAABBB", 2), ("CCCDDD", 5)]


def test_two_baseline_rows_keep_the_join_one_to_one(spark):
    t = ticks(spark, [(9, AS_OF, "AAABBB", 1.1)])
    base = ticks(spark, [(1, 100, "AAABBB", 1.0), (2, 200, "AAABBB", 2.0)])
    assert board_rows(B.rate_board(t, base, AS_OF)) == [(9, "AAA/BBB", 1.1, 45.0)]


def test_zero_baseline_gives_null(spark):
    t = ticks(spark, [(9, AS_OF, "AAABBB", 1.1)])
    base = ticks(spark, [(1, 100, "AAABBB", 0.0)])
    assert board_rows(B.rate_board(t, base, AS_OF)) == [(9, "AAA/BBB", 1.1, None)]


def test_latest_and_first_break_time_ties_by_id(spark):
    t = ticks(spark, [(1, 5, "AAABBB", 1.0), (2, 5, "AAABBB", 2.0)])
    assert R.latest_tick_per_pair(t).first().event_id == 2
    assert R.first_tick_per_pair(t).first().event_id == 1


@pytest.mark.parametrize(
    "code,label", [("AB", "AB/"), ("EURUSDT", "EUR/USDT"), ("Undefined!", "Und/efined!"), (None, None)]
)
def test_pair_label(spark, code, label):
    df = spark.createDataFrame([(code,)], "c string")
    assert df.select(pair_label("c").alias("l")).first().l == label


@pytest.mark.parametrize(
    "x,want", [(0.5005, 0.501), (-1.0005, -1.001), (1.0004999999999997, 1.001), (-0.0001, 0.0), (None, None)]
)
def test_round_change(spark, x, want):
    df = spark.createDataFrame([(x,)], "x double")
    got = df.select(round_change("x").alias("r")).first().r
    assert got == want
    if want == 0.0:
        assert str(got) == "0.0"


@pytest.mark.parametrize(
    "as_of_utc,cutoff",
    [
        ("2024-01-30 23:00:00", 1706565600000),
        ("2024-02-21 12:00:00", 1708466400000),
        ("2024-03-10 12:00:00", 1710021600000),
        ("2024-03-11 12:00:00", 1710104400000),
        ("2024-11-03 12:00:00", 1730581200000),
        ("2024-11-04 12:00:00", 1730671200000),
    ],
)
def test_previous_day_cutoff_across_daylight_saving(spark, as_of_utc, cutoff):
    df = spark.createDataFrame([(as_of_utc,)], "t string").select(
        F.unix_millis(F.to_utc_timestamp(F.to_timestamp("t"), "UTC")).alias("ms")
    )
    assert df.select(previous_day_cutoff_ms(F.col("ms")).alias("c")).first().c == cutoff


def test_coded_cutoff_rule(spark):
    df = spark.createDataFrame([(1708516800000,)], "ms bigint")
    assert df.select(previous_day_cutoff_ms(F.col("ms"), tz="UTC", hour=21).alias("c")).first().c == 1708462800000


@pytest.mark.parametrize(
    "hhmm,due", [("21:00", True), ("21:37", True), ("09:00", True), ("09:01", False)]
)
def test_refresh_gate(spark, hhmm, due):
    h, m = map(int, hhmm.split(":"))
    ms = 1710115200000 + h * 3_600_000 + m * 60_000 + 17_123
    df = spark.createDataFrame([(ms,)], "ms bigint")
    assert df.select(refresh_due("ms").alias("d")).first().d is due
