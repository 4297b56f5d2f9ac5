"""Correlations of hourly returns on made-up ticks."""

import numpy as np

from tickboard.functions.times import HOUR_MS
from tickboard.operators.rate_series import return_correlations
from tickboard.schemas import TICK_SCHEMA


def test_a_pair_that_never_moves_has_no_correlation(spark):
    rates = {"FIXED": [2.0] * 30, "MOVES": [1.0 + (h * 7 % 5) for h in range(30)], "OTHER": [1.0 + (h * 3 % 7) for h in range(30)]}
    ticks = [(100 * i + h, h * HOUR_MS, code, rate) for i, (code, series) in enumerate(rates.items()) for h, rate in enumerate(series)]
    found = {(r.pair_a, r.pair_b): (r.hours, r.correlation) for r in return_correlations(spark.createDataFrame(ticks, TICK_SCHEMA), 0, 30 * HOUR_MS).collect()}
    assert found.keys() == {("FIXED", "MOVES"), ("FIXED", "OTHER"), ("MOVES", "OTHER")}
    assert found["FIXED", "MOVES"] == found["FIXED", "OTHER"] == (29, None)
    wanted = np.corrcoef(np.diff(np.log(rates["MOVES"])), np.diff(np.log(rates["OTHER"])))[0, 1]
    assert found["MOVES", "OTHER"][0] == 29 and abs(found["MOVES", "OTHER"][1] - wanted) < 1e-12
