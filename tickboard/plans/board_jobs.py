"""Board and baseline jobs over the stored log and baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.functions.times import previous_day_cutoff_ms
from tickboard.operators import board as B
from tickboard.operators import ranking as R
from tickboard.session import new_work_dir
from tickboard.sources.store import TickStore
from tickboard.sources.tables import read_ticks, table_path

# 2024-03-11 23:20 UTC: the end of the stored log.
BOARD_AS_OF_MS = 1710199200000
# 17:00 New York on 2024-03-10, the cutoff for boards on 2024-03-11.
BASELINE_CUTOFF_MS = 1710104400000


def store_for(spark: SparkSession, tables_dir: str, purpose: str) -> TickStore:
    """A fresh store whose log and baseline start as the tables in ``tables_dir``."""
    return TickStore(
        spark,
        new_work_dir(spark, purpose),
        seed_log=table_path(tables_dir, "rate_event"),
        seed_baseline=table_path(tables_dir, "comparable_rate"),
    )


def rate_board(spark: SparkSession, tables_dir: str, as_of_ms: int = BOARD_AS_OF_MS, window_ms: int = 30_000) -> DataFrame:
    """Publish the board of active pairs at ``as_of_ms`` and return it as published."""
    store = store_for(spark, tables_dir, "rate_board")
    store.replace_board(B.rate_board(store.log(), store.baseline(), as_of_ms, window_ms))
    return store.board()


def bounded_board_replay(
    spark: SparkSession, tables_dir: str, as_of_ms: int = 1710198600000, window_ms: int = 30_000
) -> DataFrame:
    """The board at a past instant, ignoring ticks dated after it."""
    return B.rate_board(
        read_ticks(spark, tables_dir), read_ticks(spark, tables_dir, "comparable_rate"), as_of_ms, window_ms, bounded=True
    )


def baseline_rates(spark: SparkSession, tables_dir: str, cutoff_ms: int = BASELINE_CUTOFF_MS) -> DataFrame:
    """Per pair, the first valid tick after ``cutoff_ms``."""
    return B.baseline_rates(read_ticks(spark, tables_dir), cutoff_ms)


def latest_tick_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest valid tick of every pair, with no freshness limit."""
    return R.latest_valid_tick_per_pair(read_ticks(spark, tables_dir))


def last_ticks_per_pair(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k newest valid ticks of each pair, numbered newest first."""
    return R.last_ticks_per_pair(read_ticks(spark, tables_dir), k)


def latest_baseline_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored baseline reduced to its newest row per pair."""
    return R.latest_baseline_per_pair(read_ticks(spark, tables_dir, "comparable_rate"))


def baseline_age_per_pair(spark: SparkSession, tables_dir: str, as_of_ms: int = BOARD_AS_OF_MS) -> DataFrame:
    """Per pair, how old the stored baseline is at ``as_of_ms`` and whether it predates that day's cutoff.

    A baseline at or before the previous day's 5 PM New York cutoff was chosen
    by an earlier refresh, so the board's change column for that pair compares
    against an older day's rate.
    """
    base = R.latest_baseline_per_pair(read_ticks(spark, tables_dir, "comparable_rate"))
    cutoff = previous_day_cutoff_ms(F.lit(as_of_ms))
    return base.select(
        "ccy_couple",
        F.col("event_time").alias("baseline_time"),
        cutoff.alias("cutoff_ms"),
        (F.lit(as_of_ms) - F.col("event_time")).alias("age_ms"),
        (F.col("event_time") <= cutoff).alias("before_cutoff"),
    )


def stale_pairs(spark: SparkSession, tables_dir: str, as_of_ms: int = BOARD_AS_OF_MS, window_ms: int = 30_000) -> DataFrame:
    """Pairs with a baseline that are missing from the board for lack of a fresh tick."""
    return B.stale_pairs(read_ticks(spark, tables_dir), read_ticks(spark, tables_dir, "comparable_rate"), as_of_ms, window_ms)


def baseline_changes_all_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair's newest valid tick against its stored baseline, active or not."""
    return B.baseline_changes_all_pairs(read_ticks(spark, tables_dir), read_ticks(spark, tables_dir, "comparable_rate"))


def baseline_refresh_diff(spark: SparkSession, tables_dir: str, cutoff_ms: int = BASELINE_CUTOFF_MS) -> DataFrame:
    """Per pair, how a rebuilt baseline would differ from the stored one."""
    return B.baseline_refresh_diff(
        read_ticks(spark, tables_dir), read_ticks(spark, tables_dir, "comparable_rate"), cutoff_ms
    )


def board_coded_cutoff(spark: SparkSession, tables_dir: str, as_of_ms: int = BOARD_AS_OF_MS, window_ms: int = 30_000) -> DataFrame:
    """The board with the baseline rebuilt at 21:00 UTC of the previous UTC day."""
    day = 86_400_000
    cutoff = (as_of_ms // day - 1) * day + 21 * 3_600_000
    ticks = read_ticks(spark, tables_dir)
    return B.rate_board(ticks, B.baseline_rates(ticks, cutoff), as_of_ms, window_ms)


# Reference SQL (DuckDB) for the board: the newest fresh valid tick per pair,
# left-joined to the newest stored baseline row per pair.
RATE_BOARD_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ccy_couple ORDER BY event_time DESC, event_id DESC) rn
    FROM rate_event WHERE rate > 0 AND NOT isnan(rate) AND event_time >= {as_of_ms} - {window_ms} {upper}
  ) WHERE rn = 1),
base AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ccy_couple ORDER BY event_time DESC, event_id DESC) rn
    FROM comparable_rate
  ) WHERE rn = 1)
SELECT cur.event_id AS id,
       substr(cur.ccy_couple, 1, 3) || '/' || substr(cur.ccy_couple, 4) AS ccy_couple,
       cur.rate,
       CASE WHEN base.rate IS NULL OR base.rate = 0 THEN NULL
            ELSE round(CAST((base.rate - cur.rate) / base.rate * 100 AS DECIMAL(38, 10)), 3)::DOUBLE END AS change
FROM cur LEFT JOIN base USING (ccy_couple)
"""

# Reference SQL (DuckDB): the first valid tick per pair after the cutoff.
BASELINE_RATES_SQL = """
SELECT event_id, event_time, ccy_couple, rate FROM (
  SELECT *, row_number() OVER (PARTITION BY ccy_couple ORDER BY event_time, event_id) rn
  FROM rate_event WHERE rate > 0 AND NOT isnan(rate) AND event_time > {cutoff_ms}
) WHERE rn = 1
"""

# Reference SQL (DuckDB): the newest valid tick per pair, no time limit.
LATEST_TICK_SQL = """
SELECT event_id, event_time, ccy_couple, rate FROM (
  SELECT *, row_number() OVER (PARTITION BY ccy_couple ORDER BY event_time DESC, event_id DESC) rn
  FROM rate_event WHERE rate > 0 AND NOT isnan(rate)
) WHERE rn = 1
"""

# Reference SQL (DuckDB): the five newest valid ticks per pair.
LAST_TICKS_SQL = """
SELECT ccy_couple, rn, event_id, event_time, rate FROM (
  SELECT *, row_number() OVER (PARTITION BY ccy_couple ORDER BY event_time DESC, event_id DESC) rn
  FROM rate_event WHERE rate > 0 AND NOT isnan(rate)
) WHERE rn <= 5
"""

# Reference SQL (DuckDB): the newest stored baseline row per pair.
LATEST_BASELINE_SQL = """
SELECT event_id, event_time, ccy_couple, rate FROM (
  SELECT *, row_number() OVER (PARTITION BY ccy_couple ORDER BY event_time DESC, event_id DESC) rn
  FROM comparable_rate
) WHERE rn = 1
"""


# Reference SQL (DuckDB): age of the newest stored baseline per pair at the board instant.
BASELINE_AGE_SQL = f"""
SELECT ccy_couple, event_time AS baseline_time, {BASELINE_CUTOFF_MS} AS cutoff_ms,
       {BOARD_AS_OF_MS} - event_time AS age_ms, event_time <= {BASELINE_CUTOFF_MS} AS before_cutoff
FROM ({LATEST_BASELINE_SQL})
"""


def rate_board_sql(as_of_ms: int = BOARD_AS_OF_MS, window_ms: int = 30_000, bounded: bool = False) -> str:
    """The board's reference SQL at one instant."""
    upper = f"AND event_time <= {as_of_ms}" if bounded else ""
    return RATE_BOARD_SQL.format(as_of_ms=as_of_ms, window_ms=window_ms, upper=upper)


def baseline_rates_sql(cutoff_ms: int = BASELINE_CUTOFF_MS) -> str:
    """The baseline's reference SQL at one cutoff."""
    return BASELINE_RATES_SQL.format(cutoff_ms=cutoff_ms)


def board_ctes(log: str, baseline: str, as_of_ms: int, window_ms: int = 30_000, bounded: bool = False) -> str:
    """Reference SQL pieces (DuckDB CTEs ``cur`` and ``base``) of a board over two named relations."""
    upper = f"AND event_time <= {as_of_ms}" if bounded else ""
    return f"""
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ccy_couple ORDER BY event_time DESC, event_id DESC) rn
    FROM {log} WHERE rate > 0 AND NOT isnan(rate) AND event_time >= {as_of_ms} - {window_ms} {upper}
  ) WHERE rn = 1),
base AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ccy_couple ORDER BY event_time DESC, event_id DESC) rn
    FROM {baseline}
  ) WHERE rn = 1)
"""


# Reference SQL (DuckDB): the board row of each current tick, against ``base``.
BOARD_SELECT_SQL = """
SELECT cur.event_id AS id,
       substr(cur.ccy_couple, 1, 3) || '/' || substr(cur.ccy_couple, 4) AS ccy_couple,
       cur.rate,
       CASE WHEN base.rate IS NULL OR base.rate = 0 THEN NULL
            ELSE round(CAST((base.rate - cur.rate) / base.rate * 100 AS DECIMAL(38, 10)), 3)::DOUBLE END AS change
FROM cur LEFT JOIN base USING (ccy_couple)
"""


def baseline_cte(name: str, log: str, cutoff_ms: int) -> str:
    """Reference SQL piece (a DuckDB CTE called ``name``): the first valid tick per pair after the cutoff."""
    return f"""
{name} AS (
  SELECT event_id, event_time, ccy_couple, rate FROM (
    SELECT *, row_number() OVER (PARTITION BY ccy_couple ORDER BY event_time, event_id) rn
    FROM {log} WHERE rate > 0 AND NOT isnan(rate) AND event_time > {cutoff_ms}
  ) WHERE rn = 1)
"""


# Reference SQL (DuckDB): pairs with a baseline but no current tick on the board.
STALE_PAIRS_SQL = (
    "WITH "
    + board_ctes("rate_event", "comparable_rate", BOARD_AS_OF_MS)
    + """
SELECT b.ccy_couple, (SELECT max(event_time) FROM rate_event r
                      WHERE r.ccy_couple = b.ccy_couple AND r.rate > 0 AND NOT isnan(r.rate)) AS last_event_time
FROM (SELECT DISTINCT ccy_couple FROM comparable_rate) b
WHERE b.ccy_couple NOT IN (SELECT ccy_couple FROM cur)
"""
)

# Reference SQL (DuckDB): newest valid tick and newest baseline of every pair.
BASELINE_CHANGES_SQL = f"""
WITH c AS ({LATEST_TICK_SQL}), b AS ({LATEST_BASELINE_SQL})
SELECT coalesce(c.ccy_couple, b.ccy_couple) AS ccy_couple, c.event_id AS current_id, c.rate AS current_rate,
       b.event_id AS baseline_id, b.rate AS baseline_rate,
       CASE WHEN b.rate IS NULL OR b.rate = 0 OR c.rate IS NULL THEN NULL
            ELSE round(CAST((b.rate - c.rate) / b.rate * 100 AS DECIMAL(38, 10)), 3)::DOUBLE END AS change
FROM c FULL JOIN b ON c.ccy_couple = b.ccy_couple
"""

# Reference SQL (DuckDB): the stored baseline against the one a refresh would build.
BASELINE_REFRESH_DIFF_SQL = f"""
WITH s AS ({LATEST_BASELINE_SQL}), r AS ({BASELINE_RATES_SQL.format(cutoff_ms=BASELINE_CUTOFF_MS)})
SELECT coalesce(s.ccy_couple, r.ccy_couple) AS ccy_couple, s.event_id AS stored_id, s.rate AS stored_rate,
       r.event_id AS rebuilt_id, r.rate AS rebuilt_rate,
       CASE WHEN s.event_id IS NULL THEN 'missing_stored' WHEN r.event_id IS NULL THEN 'dropped'
            WHEN s.event_id = r.event_id THEN 'same' ELSE 'changed' END AS status
FROM s FULL JOIN r ON s.ccy_couple = r.ccy_couple
"""

# Reference SQL (DuckDB): the board against a baseline rebuilt at 21:00 UTC of the previous UTC day.
BOARD_CODED_CUTOFF_SQL = (
    "WITH "
    + baseline_cte("rebuilt", "rate_event", (BOARD_AS_OF_MS // 86_400_000 - 1) * 86_400_000 + 21 * 3_600_000)
    + ","
    + board_ctes("rate_event", "rebuilt", BOARD_AS_OF_MS)
    + BOARD_SELECT_SQL
)
