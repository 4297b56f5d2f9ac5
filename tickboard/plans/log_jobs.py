"""Audit and activity reports over the stored tick log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.operators import freshness
from tickboard.operators import log_audit as L
from tickboard.operators import rate_series
from tickboard.plans.board_jobs import BOARD_AS_OF_MS, store_for
from tickboard.sources.tables import read_ticks

# The five trading days of the stored span, 2024-03-07 to 2024-03-12 UTC.
SPAN_START_MS = 1709769600000
SPAN_END_MS = 1710201600000


def future_tick_report(spark: SparkSession, tables_dir: str, as_of_ms: int = BOARD_AS_OF_MS) -> DataFrame:
    """Ticks dated after ``as_of_ms``, which stay current on the board until then."""
    return L.future_ticks(read_ticks(spark, tables_dir), as_of_ms)


def nonpositive_rate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair, the stored ticks with zero or negative rates that the board skips."""
    return L.nonpositive_rate_counts(read_ticks(spark, tables_dir))


def pair_code_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored codes that are not six upper-case letters."""
    return L.nonstandard_codes(read_ticks(spark, tables_dir))


def pair_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label, validity and tick count of every stored code."""
    return L.pair_labels(read_ticks(spark, tables_dir))


def tick_gap_report(
    spark: SparkSession, tables_dir: str, start_ms: int = SPAN_START_MS, end_ms: int = SPAN_END_MS, min_gap_ms: int = 900_000
) -> DataFrame:
    """Feed outages: silences over 15 minutes between a pair's consecutive ticks."""
    return L.tick_gaps(read_ticks(spark, tables_dir), start_ms, end_ms, min_gap_ms)


def tick_counts_per_pair_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily activity per pair."""
    return L.tick_counts_per_pair_day(read_ticks(spark, tables_dir))


def replayed_tick_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks stored more than once under shifted ids."""
    return L.replayed_tick_groups(read_ticks(spark, tables_dir))


def compact_replayed_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the log without replayed copies, as a new generation, and return it."""
    store = store_for(spark, tables_dir, "compact_log")
    store.rewrite_log(L.compact_replayed_ticks(store.log()))
    return store.log()


def partition_log_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the log partitioned by UTC event date and return it with that column."""
    store = store_for(spark, tables_dir, "dated_log")
    store.rewrite_log(store.log())
    return L.with_event_date(store.log())


# 17:00 New York on the days of the span, where trading days begin; and the end of the last whole one.
DAY_CUTOFFS_MS = [1709762400000, 1709848800000, 1709935200000, 1710021600000, 1710104400000]
LAST_CUTOFF_MS = 1710190800000
SPAN_START_MS, SPAN_END_MS = 1709769600000, 1710201600000
# When the market is open within the span: all but the weekend.
OPEN_MS = [(1709769600000, 1709935200000), (1710104400000, 1710199200000)]


def retire_old_ticks(spark: SparkSession, tables_dir: str, cutoff_ms: int = DAY_CUTOFFS_MS[-1]) -> DataFrame:
    """Move ticks that no later board or baseline can use to the archive; return the log that stays."""
    store = store_for(spark, tables_dir, "retire")
    store.retire(cutoff_ms)
    return store.log()


def minute_rate_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, high, low and close rate of every pair and minute, from bars that the store keeps up to date."""
    store = store_for(spark, tables_dir, "bars")
    store.add_to_bars(store.log())
    return store.bars().select(
        "ccy_couple", F.col("bar_ms").alias("minute_ms"), F.col("first.rate").alias("open_rate"), "high_rate", "low_rate", F.col("last.rate").alias("close_rate"), "ticks"
    )


def cross_rate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quoted cross rate beside the one its two dollar pairs imply, minute by minute."""
    return rate_series.cross_rates(read_ticks(spark, tables_dir))


def pair_return_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the hourly moves of every two pairs go together."""
    return rate_series.return_correlations(read_ticks(spark, tables_dir), SPAN_START_MS, SPAN_END_MS)


def currency_moves_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One gain or loss per currency and trading day, from the day's changes of all pairs."""
    return rate_series.currency_moves(read_ticks(spark, tables_dir), [*DAY_CUTOFFS_MS, LAST_CUTOFF_MS], SPAN_END_MS)


def baseline_cutoff_audit_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trading day, how many pairs had a tick, and how many could only compare with an older baseline."""
    return freshness.cutoff_audit(read_ticks(spark, tables_dir), DAY_CUTOFFS_MS, LAST_CUTOFF_MS)


def freshness_window_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The freshness window each pair needs to stay on the board for 95 % of market time."""
    return freshness.freshness_windows(read_ticks(spark, tables_dir), OPEN_MS)


def approx_rate_quantiles_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each pair's valid rates."""
    return L.approx_rate_quantiles(read_ticks(spark, tables_dir))


def approx_active_pairs_per_minute(
    spark: SparkSession, tables_dir: str, start_ms: int = SPAN_START_MS, end_ms: int = SPAN_END_MS
) -> DataFrame:
    """Per minute, the valid tick count and an estimate of the distinct pairs quoting."""
    return L.approx_active_pairs_per_minute(read_ticks(spark, tables_dir), start_ms, end_ms)


# Reference SQL (DuckDB): zero and negative rate counts per pair.
NONPOSITIVE_RATE_SQL = """
SELECT ccy_couple, count(*) AS ticks, count(*) FILTER (WHERE rate = 0) AS zero,
       count(*) FILTER (WHERE rate < 0) AS negative
FROM rate_event GROUP BY ccy_couple
"""

# Reference SQL (DuckDB): codes that are not six upper-case letters.
PAIR_CODE_AUDIT_SQL = """
SELECT ccy_couple, count(*) AS rows, min(event_time) AS first_event_time
FROM rate_event WHERE NOT regexp_full_match(ccy_couple, '[A-Z]{6}') GROUP BY ccy_couple
"""

# Reference SQL (DuckDB): replay groups of equal time, code and rate.
REPLAYED_GROUPS_SQL = """
SELECT event_time, ccy_couple, CASE WHEN rate = 0 THEN 0.0 ELSE rate END AS rate,
       count(*) AS n_ids, min(event_id) AS min_event_id, max(event_id) AS max_event_id
FROM rate_event GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

# Reference SQL (DuckDB): ticks dated after 2024-03-11 23:20 UTC.
FUTURE_TICKS_SQL = """
SELECT event_id, event_time, ccy_couple, rate, event_time - 1710199200000 AS ahead_ms
FROM rate_event WHERE event_time > 1710199200000
"""

# Reference SQL (DuckDB): silences over 15 minutes between distinct tick times.
TICK_GAPS_SQL = """
SELECT ccy_couple, event_time AS gap_start, nxt AS gap_end, nxt - event_time AS gap_ms FROM (
  SELECT ccy_couple, event_time, lead(event_time) OVER (PARTITION BY ccy_couple ORDER BY event_time) nxt
  FROM (SELECT DISTINCT ccy_couple, event_time FROM rate_event
        WHERE event_time BETWEEN 1709769600000 AND 1710201600000)
) WHERE nxt - event_time > 900000
"""

# Reference SQL (DuckDB): daily counts per pair by UTC date.
TICK_COUNTS_SQL = """
SELECT ccy_couple, CAST(to_timestamp(floor(event_time / 1000)) AT TIME ZONE 'UTC' AS DATE) AS event_date,
       count(*) AS ticks, count(*) FILTER (WHERE rate > 0 AND NOT isnan(rate)) AS positive,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM rate_event GROUP BY 1, 2
"""

# Reference SQL (DuckDB): label, validity and row count of every stored code.
PAIR_LABELS_SQL = """
SELECT ccy_couple, substr(ccy_couple, 1, 3) || '/' || substr(ccy_couple, 4) AS label,
       coalesce(regexp_full_match(ccy_couple, '[A-Z]{6}'), false) AS valid, count(*) AS ticks
FROM rate_event GROUP BY ccy_couple
"""

# Reference SQL (DuckDB): the smallest id of every group of equal ticks.
COMPACT_REPLAYED_SQL = """
SELECT event_id, event_time, ccy_couple, rate FROM (
  SELECT *, row_number() OVER (PARTITION BY event_time, ccy_couple, CASE WHEN rate = 0 THEN 0.0 ELSE rate END
                               ORDER BY event_id) rn
  FROM rate_event) WHERE rn = 1
"""

# Reference SQL (DuckDB): the log with its UTC event date.
PARTITION_LOG_SQL = """
SELECT event_id, event_time, ccy_couple, rate,
       CAST(make_timestamp(CAST(floor(event_time / 1000.0) * 1000000 AS BIGINT)) AS DATE) AS event_date
FROM rate_event
"""

RETIRED_LOG_SQL = f"SELECT * FROM rate_event WHERE event_time > {DAY_CUTOFFS_MS[-1]}"

MINUTE_BARS_SQL = """
SELECT ccy_couple, event_time - event_time % 60000 AS minute_ms, min_by(rate, (event_time, event_id)) AS open_rate,
       max(rate) AS high_rate, min(rate) AS low_rate, max_by(rate, (event_time, event_id)) AS close_rate, count(*) AS ticks
FROM rate_event WHERE rate > 0 AND NOT isnan(rate) GROUP BY ALL
"""

CROSS_RATES_SQL = """
WITH closes AS (
  SELECT event_time - event_time % 60000 AS m, ccy_couple AS p, max_by(rate, (event_time, event_id)) AS c FROM rate_event
  WHERE rate > 0 AND NOT isnan(rate) AND regexp_full_match(ccy_couple, '[A-Z]{6}') GROUP BY ALL),
sides AS (
  SELECT m, p[1:3] AS x, c AS v, 1 AS k FROM closes WHERE p[4:6] = 'USD'
  UNION ALL SELECT m, p[4:6], 1 / c, 2 FROM closes WHERE p[1:3] = 'USD'),
dollars AS (SELECT m, x, min_by(v, k) AS v FROM sides GROUP BY ALL)
SELECT q.m AS minute_ms, q.p AS ccy_couple, q.c AS quoted_rate, a.v / b.v AS implied_rate, q.c / (a.v / b.v) AS ratio
FROM closes q JOIN dollars a ON a.m = q.m AND a.x = q.p[1:3] JOIN dollars b ON b.m = q.m AND b.x = q.p[4:6]
WHERE q.p[1:3] <> 'USD' AND q.p[4:6] <> 'USD'
"""

RETURN_CORRELATIONS_SQL = f"""
WITH closes AS (
  SELECT ccy_couple AS p, event_time // 3600000 AS h, max_by(rate, (event_time, event_id)) AS c FROM rate_event
  WHERE rate > 0 AND NOT isnan(rate) AND NOT isinf(rate) AND event_time >= {SPAN_START_MS} AND event_time < {SPAN_END_MS} GROUP BY ALL),
moves AS (SELECT b.p, b.h, ln(b.c / a.c) AS r FROM closes a JOIN closes b ON a.p = b.p AND a.h + 1 = b.h)
SELECT a.p AS pair_a, b.p AS pair_b, count(*) AS hours,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM moves a JOIN moves b ON a.h = b.h AND a.p < b.p GROUP BY ALL HAVING count(*) >= 24
"""

CUTOFF_AUDIT_SQL = f"""
WITH days AS (SELECT c, lead(c, 1, {LAST_CUTOFF_MS}) OVER (ORDER BY c) AS e FROM (SELECT unnest({DAY_CUTOFFS_MS}) AS c)),
valid AS (SELECT * FROM rate_event WHERE rate > 0 AND NOT isnan(rate)),
pairs AS (
  SELECT c, ccy_couple, bool_or(event_time > c AND event_time <= e) AS fresh, min(event_time) <= c AS older
  FROM days CROSS JOIN valid GROUP BY c, ccy_couple)
SELECT c AS cutoff_ms, count(*) FILTER (WHERE fresh) AS fresh_pairs, count(*) FILTER (WHERE NOT fresh AND older) AS stale_pairs
FROM days LEFT JOIN pairs USING (c) GROUP BY c
"""
