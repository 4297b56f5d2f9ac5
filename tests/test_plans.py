"""Physical plans: filters reach the scan, no Python in the hot path, no pair explosion, bounded windows."""

import os

import pytest

from tickboard.plans import board_jobs as BJ
from tickboard.plans import ingest_jobs as IJ
from tickboard.plans import log_jobs as LJ
from tickboard.plans import message_jobs as MJ
from tickboard.plans import schedule_jobs as SJ

READ_ONLY_JOBS = [
    BJ.bounded_board_replay,
    BJ.baseline_rates,
    BJ.latest_tick_per_pair,
    BJ.last_ticks_per_pair,
    BJ.stale_pairs,
    LJ.tick_gap_report,
    LJ.replayed_tick_groups,
    IJ.file_ingest_report,
    IJ.relanded_files,
    MJ.decode_tick_messages,
    MJ.producer_key_restarts,
    SJ.hourly_board_series,
    SJ.board_series_minute_runs,
    SJ.board_presence_intervals,
    SJ.baseline_in_force_per_run,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_no_python_and_no_pair_explosion(spark, data_dir, job):
    plan = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
    for node in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert node not in plan


def test_board_filters_reach_the_scan(spark, data_dir):
    df = BJ.bounded_board_replay(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_text(df)
    assert "GreaterThan(rate,0.0), GreaterThanOrEqual(event_time,171" in plan
    assert "ReadSchema: struct<event_id:bigint,event_time:bigint,ccy_couple:string,rate:double>" in plan


def test_top_one_per_pair_is_a_partial_aggregate(spark, data_dir):
    plan = plan_text(BJ.latest_tick_per_pair(spark, os.path.join(data_dir, "sf0.001")))
    assert "partial_max_by" in plan or "partial_max_by(" in plan.replace(" ", "")


def test_top_k_uses_a_group_limit_before_the_shuffle(spark, data_dir):
    plan = plan_text(BJ.last_ticks_per_pair(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan



def test_gap_scan_shuffles_the_tick_times_once(spark, data_dir):
    # Times are read once and reduced to the ends of each pair's buckets before
    # the only shuffle by pair and bucket.
    df = LJ.tick_gap_report(spark, os.path.join(data_dir, "sf0.001"))
    df.collect()
    final = plan_text(df).split("== Initial Plan ==")[0]
    assert "partial_min" in final and "REPARTITION" not in final
    assert final.count("FileScan parquet") == 1


def test_presence_reads_ticks_once_and_shuffles_only_stretches(spark, data_dir):
    df = SJ.board_presence_intervals(spark, os.path.join(data_dir, "sf0.001"))
    df.collect()
    final = plan_text(df).split("== Initial Plan ==")[0]
    assert "partial_min" in final and final.count("FileScan parquet") == 1
    # Rows are dealt by pair and bucket once; every join and window after that takes them as they lie.
    assert "SortMergeJoin" not in final
    assert len([x for x in final.splitlines() if "REPARTITION_BY_COL" in x and "ReusedExchange" not in x]) == 1
