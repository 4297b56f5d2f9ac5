"""Freshness windows and currency moves against plain versions on made-up ticks."""

import math
import random

import numpy as np

from tickboard.operators.freshness import freshness_windows
from tickboard.operators.rate_series import currency_moves
from tickboard.schemas import TICK_SCHEMA


def test_windows_are_those_of_every_instant(spark):
    rng = random.Random(2)
    ticks = [(i, rng.choice([rng.randrange(2000), rng.randrange(900)]), rng.choice(["A", "A", "A", "B", "C"]), rng.choice([0.0, 1.0, 1.0])) for i in range(60)]
    ticks += [(100, 5000, "LATE", 1.0), (101, 0, "EARLY", 1.0), (102, -5, "B", 1.0), (103, 700, "D", 1.0), (104, 700, "D", 1.0)]
    stretches = [(100, 600), (800, 1500)]
    instants = [a for s, e in stretches for a in range(s, e)]
    wanted = []
    for code in sorted({t[2] for t in ticks if t[3] > 0 and t[1] >= 0}):
        times = [t[1] for t in ticks if t[2] == code and t[3] > 0 and t[1] >= 0]
        ages = sorted(a - max(t for t in times if t <= a) for a in instants if min(times) <= a)
        needed = math.ceil(0.95 * len(instants))
        wanted.append((code, ages[needed - 1] if len(ages) >= needed else None, sum(a <= 40 for a in ages) / len(instants)))
    found = freshness_windows(spark.createDataFrame(ticks, TICK_SCHEMA), stretches, window_ms=40)
    assert sorted(map(tuple, found.collect())) == wanted
    assert any(w[1] is not None for w in wanted)


def test_currency_values_explain_the_moves_best(spark):
    rng = random.Random(6)
    pairs = ["EURUSD", "USDJPY", "EURJPY", "GBPUSD", "EURGBP", "AAABBB"]
    ticks = [(i, rng.randrange(1, 2001), rng.choice(pairs), rng.uniform(0.5, 2)) for i in range(120)]
    ticks += [(500, 5, "EUREUR", 1.0), (501, 5, "eurusd", 9.0), (502, 5, "EURUSD", float("inf")), (503, 2001, "CCCDDD", 1.0)]
    found = currency_moves(spark.createDataFrame(ticks, TICK_SCHEMA), [0, 1000], 2000).collect()
    assert {r.cutoff_ms for r in found} == {0, 1000}
    for day in (0, 1000):
        v = {r.currency: math.log(r.value_ratio) for r in found if r.cutoff_ms == day}
        assert set(v) == {"EUR", "USD", "JPY", "GBP", "AAA", "BBB"}
        assert abs(v["AAA"] + v["BBB"]) < 1e-9 and abs(sum(v.values())) < 1e-9
        slope = dict.fromkeys(v, 0.0)
        for p in pairs:
            own = sorted(t for t in ((t[1], t[0], t[3]) for t in ticks if t[2] == p and day < t[1] <= day + 1000 and t[3] < math.inf))
            rest = math.log(own[-1][2] / own[0][2]) - (v[p[:3]] - v[p[3:]])
            slope[p[:3]] += rest
            slope[p[3:]] -= rest
        # At the least sum of squares, no value can be moved for the better.
        assert np.allclose(list(slope.values()), 0, atol=1e-9)
        assert {r.currency: r.pairs for r in found if r.cutoff_ms == day}["EUR"] == 3
