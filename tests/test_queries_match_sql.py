"""Every exactly stated job against its reference SQL in DuckDB, on the small and the odd tables."""

import os

import pytest

from tests.helpers import rows_of, sql_rows
from tickboard.plans import board_jobs as BJ
from tickboard.plans import ingest_jobs as IJ
from tickboard.plans import log_jobs as LJ
from tickboard.plans import message_jobs as MJ
from tickboard.plans import schedule_jobs as SJ
from tickboard.plans import stream_jobs as TJ

CASES = [
    (BJ.rate_board, BJ.rate_board_sql()),
    (BJ.bounded_board_replay, BJ.rate_board_sql(1710198600000, bounded=True)),
    (BJ.baseline_rates, BJ.baseline_rates_sql()),
    (BJ.latest_tick_per_pair, BJ.LATEST_TICK_SQL),
    (BJ.last_ticks_per_pair, BJ.LAST_TICKS_SQL),
    (BJ.latest_baseline_per_pair, BJ.LATEST_BASELINE_SQL),
    (BJ.stale_pairs, BJ.STALE_PAIRS_SQL),
    (BJ.baseline_age_per_pair, BJ.BASELINE_AGE_SQL),
    (BJ.baseline_changes_all_pairs, BJ.BASELINE_CHANGES_SQL),
    (BJ.baseline_refresh_diff, BJ.BASELINE_REFRESH_DIFF_SQL),
    (BJ.board_coded_cutoff, BJ.BOARD_CODED_CUTOFF_SQL),
    (LJ.nonpositive_rate_report, LJ.NONPOSITIVE_RATE_SQL),
    (LJ.pair_code_audit, LJ.PAIR_CODE_AUDIT_SQL),
    (LJ.pair_labels, LJ.PAIR_LABELS_SQL),
    (LJ.replayed_tick_groups, LJ.REPLAYED_GROUPS_SQL),
    (LJ.compact_replayed_ticks, LJ.COMPACT_REPLAYED_SQL),
    (LJ.partition_log_by_date, LJ.PARTITION_LOG_SQL),
    (LJ.future_tick_report, LJ.FUTURE_TICKS_SQL),
    (LJ.tick_gap_report, LJ.TICK_GAPS_SQL),
    (LJ.tick_counts_per_pair_day, LJ.TICK_COUNTS_SQL),
    (LJ.retire_old_ticks, LJ.RETIRED_LOG_SQL),
    (LJ.minute_rate_bars, LJ.MINUTE_BARS_SQL),
    (LJ.cross_rate_check, LJ.CROSS_RATES_SQL),
    (LJ.pair_return_correlations, LJ.RETURN_CORRELATIONS_SQL),
    (LJ.baseline_cutoff_audit_per_day, LJ.CUTOFF_AUDIT_SQL),
    (IJ.apply_resent_corrections, IJ.CORRECTED_LOG_SQL),
    (IJ.tick_to_board_delay, IJ.BOARD_DELAY_SQL),
    (MJ.restated_minute_boards, MJ.RESTATED_BOARDS_SQL),
    (MJ.duplicate_id_conflicts_in_topic, MJ.ID_CONFLICTS_SQL),
    (TJ.replicate_log_by_topic, TJ.REPLICATE_LOG_SQL),
    (IJ.parse_tick_files, IJ.PARSE_TICK_FILES_SQL),
    (IJ.file_tick_quarantine, IJ.FILE_TICK_QUARANTINE_SQL),
    (IJ.file_batch_first_wins, IJ.FILE_BATCH_FIRST_WINS_SQL),
    (IJ.new_ticks_from_files, IJ.NEW_TICKS_FROM_FILES_SQL),
    (IJ.append_file_ticks, IJ.APPEND_FILE_TICKS_SQL),
    (IJ.file_ingest_report, IJ.FILE_INGEST_REPORT_SQL),
    (IJ.resend_conflicts, IJ.RESEND_CONFLICTS_SQL),
    (IJ.strict_file_insert, IJ.STRICT_FILE_INSERT_SQL),
    (IJ.file_header_audit, IJ.FILE_HEADER_AUDIT_SQL),
    (IJ.relanded_files, IJ.RELANDED_FILES_SQL),
    (IJ.misfiled_file_ticks, IJ.MISFILED_FILE_TICKS_SQL),
    (IJ.file_landing_delays, IJ.FILE_LANDING_DELAYS_SQL),
    (IJ.hourly_file_cycle, IJ.HOURLY_FILE_CYCLE_SQL),
    (MJ.decode_tick_messages, MJ.DECODE_TICK_MESSAGES_SQL),
    (MJ.message_defaults, MJ.MESSAGE_DEFAULTS_SQL),
    (MJ.message_quarantine, MJ.MESSAGE_QUARANTINE_SQL),
    (MJ.redelivered_messages, MJ.REDELIVERED_MESSAGES_SQL),
    (MJ.producer_key_restarts, MJ.PRODUCER_KEY_RESTARTS_SQL),
    (MJ.topic_offset_coverage, MJ.TOPIC_OFFSET_COVERAGE_SQL),
    (MJ.message_lag_by_pair, MJ.MESSAGE_LAG_BY_PAIR_SQL),
    (MJ.file_message_overlap, MJ.FILE_MESSAGE_OVERLAP_SQL),
    (MJ.ingest_all_sources, MJ.INGEST_ALL_SOURCES_SQL),
    (MJ.combined_board, MJ.COMBINED_BOARD_SQL),
    (SJ.run_outcomes_per_job, SJ.RUN_OUTCOMES_SQL),
    (SJ.missed_schedule_slots, SJ.MISSED_SLOTS_SQL),
    (SJ.previous_day_cutoffs, SJ.PREVIOUS_DAY_CUTOFFS_SQL),
    (SJ.refresh_due_runs, SJ.REFRESH_DUE_SQL),
    (SJ.baseline_in_force_per_run, SJ.BASELINE_IN_FORCE_SQL),
    (SJ.refresh_baseline, SJ.REFRESH_BASELINE_SQL),
    (SJ.hourly_board_series, SJ.HOURLY_BOARD_SERIES_SQL),
    (SJ.board_turnover_hourly, SJ.BOARD_TURNOVER_SQL),
    (SJ.board_series_minute_runs, SJ.BOARD_SERIES_MINUTE_RUNS_SQL),
    (SJ.failed_run_backfill, SJ.FAILED_RUN_BACKFILL_SQL),
    (SJ.daily_baseline_history, SJ.DAILY_BASELINE_HISTORY_SQL),
    (SJ.board_presence_intervals, SJ.BOARD_PRESENCE_SQL),
    (SJ.trading_day_summary, SJ.TRADING_DAY_SUMMARY_SQL),
    (TJ.stream_ingest_log, TJ.STREAM_INGEST_LOG_SQL),
    (TJ.stream_refresh_cycle, TJ.STREAM_REFRESH_CYCLE_SQL),
    (TJ.stream_dedup_ticks, TJ.STREAM_DEDUP_TICKS_SQL),
    (TJ.stream_latest_rates, TJ.STREAM_LATEST_RATES_SQL),
    (TJ.stream_late_baseline, TJ.STREAM_LATE_BASELINE_SQL),
    (TJ.stream_file_ingest, TJ.STREAM_FILE_INGEST_SQL),
]

# Jobs whose result may rightly be empty on a small table.
MAY_BE_EMPTY = {"failed_run_backfill", "relanded_files", "future_tick_report", "producer_key_restarts", "pair_return_correlations"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, scale, job, sql):
    tables = os.path.join(data_dir, scale)
    df = job(spark, tables)
    got = rows_of(df, df.columns)
    want = sql_rows(tables, sql, df.columns)
    assert got == want
    if job.__name__ not in MAY_BE_EMPTY:
        assert got, "an empty match proves nothing"
