"""Scheduler and history jobs: run health, slots, cutoffs, refresh, backfill and board series."""

from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.operators import board as B
from tickboard.operators import history as H
from tickboard.operators import log_audit as L
from tickboard.operators import schedule as S
from tickboard.plans.board_jobs import store_for
from tickboard.sources.tables import read_table, read_ticks

# The hourly instants of the span: 2024-03-07 01:00 to 2024-03-12 00:00 UTC.
SERIES_START_MS = 1709773200000
SERIES_END_MS = 1710201600000
HOUR_STEP_MS = 3_600_000

# The five New York days before the boards of the span, 2024-03-06 to 2024-03-10.
HISTORY_DAYS = ["2024-03-06", "2024-03-07", "2024-03-08", "2024-03-09", "2024-03-10"]

# 2024-03-11 21:00:00 UTC, a run time at which the coded refresh gate is open.
REFRESH_RUN_MS = 1710190800000


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "job_runs")


def run_outcomes_per_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job and state: runs, retries, largest try, ended runs and mean duration."""
    return S.run_outcomes(_runs(spark, tables_dir))


def missed_schedule_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slots of the hourly and minute schedules with no run at all."""
    return S.missed_slots(_runs(spark, tables_dir))


def previous_day_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every run, the baseline cutoff its refresh uses, and the coded one."""
    return S.run_cutoffs(_runs(spark, tables_dir))


def refresh_due_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every run, whether the coded gate lets its refresh run."""
    return S.due_runs(_runs(spark, tables_dir))


def baseline_in_force_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each successful board run, the cutoff of the baseline in force."""
    return S.baseline_in_force(_runs(spark, tables_dir))


def cutoff_for_run(run_ms: int, tz: str = "America/New_York", hour: int = 17) -> int:
    """``hour``:00 in ``tz`` on the calendar day before the run's local date, in epoch ms."""
    zone = ZoneInfo(tz)
    local = datetime.fromtimestamp(run_ms / 1000, tz=timezone.utc).astimezone(zone)
    day = local.date() - timedelta(days=1)
    return int(datetime(day.year, day.month, day.day, hour, tzinfo=zone).timestamp() * 1000)


def gate_open(run_ms: int) -> bool:
    """The coded refresh gate at one run time: UTC hour 21 or UTC minute 0."""
    t = datetime.fromtimestamp(run_ms / 1000, tz=timezone.utc)
    return t.hour == 21 or t.minute == 0


def refresh_baseline(spark: SparkSession, tables_dir: str, run_ms: int = REFRESH_RUN_MS, gated: bool = True) -> DataFrame:
    """Rebuild the stored baseline for a run when due; otherwise leave it as it is. Returns the baseline in force."""
    store = store_for(spark, tables_dir, "refresh_baseline")
    if not gated or gate_open(run_ms):
        store.replace_baseline(B.baseline_rates(store.log(), cutoff_for_run(run_ms)))
    return store.baseline()


def hourly_board_series(
    spark: SparkSession,
    tables_dir: str,
    start_ms: int = SERIES_START_MS,
    end_ms: int = SERIES_END_MS,
    step_ms: int = HOUR_STEP_MS,
    window_ms: int = 30_000,
) -> DataFrame:
    """The bounded board at every top of the hour of the span, each against its day's baseline."""
    instants = H.hourly_instants(spark, start_ms, end_ms, step_ms)
    return H.instant_boards(read_ticks(spark, tables_dir), instants, window_ms).drop("code")


def board_turnover_hourly(
    spark: SparkSession,
    tables_dir: str,
    start_ms: int = SERIES_START_MS,
    end_ms: int = SERIES_END_MS,
    step_ms: int = HOUR_STEP_MS,
) -> DataFrame:
    """Pairs that joined or left the hourly board since the previous hour."""
    instants = H.hourly_instants(spark, start_ms, end_ms, step_ms)
    boards = H.instant_boards(read_ticks(spark, tables_dir), instants)
    return H.board_turnover(boards, start_ms, end_ms, step_ms)


def board_series_minute_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The board as each successful minute run would have shown it, future ticks excluded."""
    instants = S.successful_instants(_runs(spark, tables_dir), "minute_job")
    return H.instant_boards(read_ticks(spark, tables_dir), instants).drop("code")


def failed_run_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the board of every hourly run that never succeeded, stored under its logical time.

    Boards are written partitioned by ``as_of_ms`` with dynamic partition
    overwrite, so running the backfill again replaces the same partitions.
    """
    store = store_for(spark, tables_dir, "backfill")
    instants = S.failed_hourly_instants(_runs(spark, tables_dir))
    boards = H.instant_boards(read_ticks(spark, tables_dir), instants).drop("code")
    path = store.path("board_backfill")
    boards.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of_ms").parquet(path)
    schema = "id bigint, ccy_couple string, rate double, change double, as_of_ms bigint"
    return spark.read.schema(schema).parquet(path).select("as_of_ms", "id", "ccy_couple", "rate", "change")


def daily_baseline_history(spark: SparkSession, tables_dir: str, days: list[str] = HISTORY_DAYS) -> DataFrame:
    """The baseline each New York day's refresh would have chosen, for each day of the span."""
    ticks = read_ticks(spark, tables_dir)
    each_day = F.explode(F.array(*[F.lit(d).cast("date") for d in days])).alias("cutoff_date")
    wanted = ticks.select("ccy_couple").distinct().select("ccy_couple", each_day)
    return H.baselines_of_days(wanted, ticks).select(
        H.cutoff_ms_of_date(F.col("cutoff_date")).alias("cutoff_ms"), "event_id", "event_time", "ccy_couple", "rate"
    )


def trading_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per New York trading day and pair: tick counts, opening and closing valid ticks, and the day's change."""
    return H.trading_day_summary(read_ticks(spark, tables_dir))


def board_presence_intervals(spark: SparkSession, tables_dir: str, window_ms: int = 30_000) -> DataFrame:
    """Per pair, the intervals during which a bounded board shows it."""
    return L.presence_intervals(read_ticks(spark, tables_dir), window_ms)


# ---- reference SQL (DuckDB, session time zone UTC) -------------------------
RUN_OUTCOMES_SQL = """
SELECT job, state, count(*) AS runs, count(*) FILTER (WHERE try_number > 1) AS retried, max(try_number) AS max_try,
       count(*) FILTER (WHERE start_time IS NOT NULL AND end_time IS NOT NULL) AS ended,
       avg((epoch_us(end_time) - epoch_us(start_time)) / 1e6) FILTER (WHERE start_time IS NOT NULL AND end_time IS NOT NULL)
         AS avg_duration_s
FROM job_runs GROUP BY job, state
"""

MISSED_SLOTS_SQL = """
WITH steps(job, step) AS (VALUES ('hourly_job', 3600000), ('minute_job', 60000)),
span AS (
  SELECT r.job, s.step, min(epoch_ms(logical_time)) AS lo, max(epoch_ms(logical_time)) AS hi
  FROM job_runs r JOIN steps s USING (job) WHERE starts_with(run_name, 'scheduled__') GROUP BY r.job, s.step),
slots AS (
  SELECT job, unnest(generate_series(CAST(ceil(lo / step) AS BIGINT) * step, CAST(floor(hi / step) AS BIGINT) * step, step)) AS slot_ms
  FROM span)
SELECT job, slot_ms FROM slots
WHERE (job, slot_ms) NOT IN (SELECT job, epoch_ms(logical_time) FROM job_runs)
"""

# The New York cutoff of the previous day, for a TIMESTAMPTZ column ``ts``.
_NY_CUTOFF_SQL = """epoch_ms(timezone('America/New_York',
  CAST(CAST(timezone('America/New_York', {ts}) AS DATE) - INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 17 HOUR))"""

PREVIOUS_DAY_CUTOFFS_SQL = f"""
SELECT run_id, epoch_ms(logical_time) AS logical_ms, {_NY_CUTOFF_SQL.format(ts='logical_time')} AS cutoff_ms,
       (CAST(floor(epoch_ms(logical_time) / 86400000) AS BIGINT) - 1) * 86400000 + 21 * 3600000 AS coded_cutoff_ms
FROM job_runs
"""

REFRESH_DUE_SQL = """
SELECT run_id, job, hour(logical_time) = 21 OR minute(logical_time) = 0 AS due FROM job_runs
"""

BASELINE_IN_FORCE_SQL = f"""
WITH r AS (
  SELECT run_id, job, logical_time, epoch_ms(logical_time) AS logical_ms,
         hour(logical_time) = 21 OR minute(logical_time) = 0 AS due,
         {_NY_CUTOFF_SQL.format(ts='logical_time')} AS cutoff_ms
  FROM job_runs WHERE state = 'success' AND job IN ('hourly_job', 'minute_job'))
SELECT run_id, job, logical_ms, due,
       last_value(CASE WHEN due THEN cutoff_ms END IGNORE NULLS)
         OVER (ORDER BY logical_ms, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS in_force_cutoff_ms
FROM r
"""


def _instant_board_sql(instants_sql: str, window_ms: int = 30_000) -> str:
    """Reference SQL: the bounded board at every instant, each against its own day's baseline."""
    cutoff = _NY_CUTOFF_SQL.format(ts="make_timestamptz(a * 1000)")
    return f"""
WITH inst AS (SELECT DISTINCT a, {cutoff} AS c FROM ({instants_sql})),
valid AS (SELECT * FROM rate_event WHERE rate > 0 AND NOT isnan(rate)),
cur AS (
  SELECT * FROM (
    SELECT i.a, v.*, row_number() OVER (PARTITION BY i.a, v.ccy_couple ORDER BY v.event_time DESC, v.event_id DESC) rn
    FROM inst i JOIN valid v ON v.event_time BETWEEN i.a - {window_ms} AND i.a) WHERE rn = 1),
base AS (
  SELECT * FROM (
    SELECT i.a, v.ccy_couple, v.rate, row_number() OVER (PARTITION BY i.a, v.ccy_couple ORDER BY v.event_time, v.event_id) rn
    FROM inst i JOIN valid v ON v.event_time > i.c AND v.event_time <= i.a) WHERE rn = 1)
SELECT cur.a AS as_of_ms, cur.event_id AS id,
       substr(cur.ccy_couple, 1, 3) || '/' || substr(cur.ccy_couple, 4) AS ccy_couple, cur.rate,
       CASE WHEN base.rate IS NULL OR base.rate = 0 THEN NULL
            ELSE round(CAST((base.rate - cur.rate) / base.rate * 100 AS DECIMAL(38, 10)), 3)::DOUBLE END AS change,
       cur.ccy_couple AS code
FROM cur LEFT JOIN base ON cur.a = base.a AND cur.ccy_couple = base.ccy_couple
"""


_HOURLY_INSTANTS_SQL = f"SELECT unnest(generate_series({SERIES_START_MS}, {SERIES_END_MS}, {HOUR_STEP_MS})) AS a"

HOURLY_BOARD_SERIES_SQL = (
    "SELECT as_of_ms, id, ccy_couple, rate, change FROM (" + _instant_board_sql(_HOURLY_INSTANTS_SQL) + ")"
)

BOARD_SERIES_MINUTE_RUNS_SQL = (
    "SELECT as_of_ms, id, ccy_couple, rate, change FROM ("
    + _instant_board_sql("SELECT epoch_ms(logical_time) AS a FROM job_runs WHERE job = 'minute_job' AND state = 'success'")
    + ")"
)

FAILED_RUN_BACKFILL_SQL = (
    "SELECT as_of_ms, id, ccy_couple, rate, change FROM ("
    + _instant_board_sql(
        """SELECT epoch_ms(logical_time) AS a FROM job_runs WHERE job = 'hourly_job' AND state IN ('failed', 'upstream_failed')
           EXCEPT SELECT epoch_ms(logical_time) FROM job_runs WHERE job = 'hourly_job' AND state = 'success'"""
    )
    + ")"
)

BOARD_TURNOVER_SQL = f"""
WITH b AS (SELECT DISTINCT as_of_ms, code FROM ({_instant_board_sql(_HOURLY_INSTANTS_SQL)})),
inst AS ({_HOURLY_INSTANTS_SQL})
SELECT i.a AS as_of_ms, b.code AS ccy_couple, 'joined' AS change FROM inst i JOIN b ON b.as_of_ms = i.a
WHERE i.a > {SERIES_START_MS} AND NOT EXISTS (SELECT 1 FROM b p WHERE p.as_of_ms = i.a - {HOUR_STEP_MS} AND p.code = b.code)
UNION ALL
SELECT i.a, p.code, 'left' FROM inst i JOIN b p ON p.as_of_ms = i.a - {HOUR_STEP_MS}
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.as_of_ms = i.a AND b.code = p.code)
"""

DAILY_BASELINE_HISTORY_SQL = """
WITH cut AS (SELECT unnest([1709762400000, 1709848800000, 1709935200000, 1710021600000, 1710104400000]) AS c)
SELECT c AS cutoff_ms, event_id, event_time, ccy_couple, rate FROM (
  SELECT cut.c, r.*, row_number() OVER (PARTITION BY cut.c, r.ccy_couple ORDER BY r.event_time, r.event_id) rn
  FROM cut JOIN rate_event r ON r.event_time > cut.c AND r.rate > 0 AND NOT isnan(r.rate)) WHERE rn = 1
"""

BOARD_PRESENCE_SQL = """
WITH t AS (SELECT ccy_couple, event_time FROM rate_event WHERE rate > 0 AND NOT isnan(rate)),
d AS (SELECT ccy_couple, event_time, count(*) AS n FROM t GROUP BY ALL),
g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w > 30000 THEN 1 ELSE 0 END AS s
      FROM d WINDOW w AS (PARTITION BY ccy_couple ORDER BY event_time)),
k AS (SELECT *, sum(s) OVER (PARTITION BY ccy_couple ORDER BY event_time) AS grp FROM g)
SELECT ccy_couple, min(event_time) AS start_ms, max(event_time) + 30000 AS end_ms, sum(n) AS ticks FROM k GROUP BY ccy_couple, grp
"""

REFRESH_BASELINE_SQL = """
SELECT event_id, event_time, ccy_couple, rate FROM (
  SELECT *, row_number() OVER (PARTITION BY ccy_couple ORDER BY event_time, event_id) rn
  FROM rate_event WHERE rate > 0 AND NOT isnan(rate) AND event_time > 1710104400000
) WHERE rn = 1
"""

# Reference SQL (DuckDB): trading days end at 17:00 New York; a tick at exactly 17:00 closes the day.
TRADING_DAY_SUMMARY_SQL = """
WITH t AS (
  SELECT *, rate > 0 AND NOT isnan(rate) AS valid,
         CAST(timezone('America/New_York', make_timestamp(event_time * 1000)::TIMESTAMPTZ)
              - INTERVAL 17 HOUR - INTERVAL 1 MILLISECOND AS DATE) + 1 AS trade_date
  FROM rate_event),
d AS (
  SELECT trade_date, ccy_couple, count(*) AS ticks, count(*) FILTER (WHERE valid) AS valid_ticks,
         arg_min(event_id, (event_time, event_id)) FILTER (WHERE valid) AS open_id,
         min(event_time) FILTER (WHERE valid) AS open_time,
         arg_min(rate, (event_time, event_id)) FILTER (WHERE valid) AS open_rate,
         arg_max(event_id, (event_time, event_id)) FILTER (WHERE valid) AS close_id,
         max(event_time) FILTER (WHERE valid) AS close_time,
         arg_max(rate, (event_time, event_id)) FILTER (WHERE valid) AS close_rate
  FROM t GROUP BY trade_date, ccy_couple)
SELECT *, CASE WHEN open_rate IS NULL OR open_rate = 0 THEN NULL
               ELSE round(CAST((open_rate - close_rate) / open_rate * 100 AS DECIMAL(38, 10)), 3)::DOUBLE END AS change
FROM d
"""
