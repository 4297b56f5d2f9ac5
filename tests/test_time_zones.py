"""Results do not depend on the session time zone: cutoffs are computed for New York and UTC explicitly."""

import os

import pytest

from tests.helpers import rows_of
from tickboard.plans import board_jobs as BJ
from tickboard.plans import schedule_jobs as SJ

JOBS = [
    BJ.bounded_board_replay,
    BJ.baseline_rates,
    BJ.board_coded_cutoff,
    SJ.previous_day_cutoffs,
    SJ.refresh_due_runs,
    SJ.daily_baseline_history,
    SJ.hourly_board_series,
    SJ.trading_day_summary,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_any_session_time_zone(spark, data_dir, job):
    tables = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            df = job(spark, tables)
            results.append(rows_of(df, df.columns))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0], "an empty result proves nothing"
    assert results[0] == results[1] == results[2]
