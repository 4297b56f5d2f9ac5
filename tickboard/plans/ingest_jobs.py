"""File ingest jobs: parse, validate and append landed tick files; the hourly and minute cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.operators import board as B
from tickboard.operators import file_ingest as FI
from tickboard.operators.freshness import board_delays
from tickboard.operators.ranking import valid_ticks
from tickboard.plans.board_jobs import BASELINE_CUTOFF_MS, BOARD_SELECT_SQL, baseline_cte, board_ctes, store_for
from tickboard.sources.store import TickStore
from tickboard.sources.tables import read_table, read_ticks

# 2024-03-12 00:00 UTC: the end of the landed hour, when the cycles publish.
CYCLE_AS_OF_MS = 1710201600000


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tick_file_lines")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FI.parse_records(_lines(spark, tables_dir))


def _batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FI.first_wins(FI.valid_records(_records(spark, tables_dir)))


def parse_tick_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed record as typed tick fields, bound by header name."""
    return _records(spark, tables_dir).select("file_name", "line_no", "event_id", "event_time", "ccy_couple", "rate")


def file_tick_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the log cannot hold, with the first failed check; written to the store's quarantine."""
    store = store_for(spark, tables_dir, "file_quarantine")
    store.quarantine("file_lines", FI.rejected_records(_records(spark, tables_dir)), keys=["file_name", "line_no"])
    return store.quarantined("file_lines")


def file_batch_first_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All valid file ticks as one insert batch: the earliest landed row per id."""
    return _batch(spark, tables_dir).select("event_id", "event_time", "ccy_couple", "rate", "file_name", "line_no")


def new_ticks_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert-or-ignore: batch ticks whose id the stored log does not hold."""
    return FI.new_ticks(_batch(spark, tables_dir), read_ticks(spark, tables_dir))


def ingest_files(store: TickStore, lines: DataFrame) -> None:
    """Quarantine rejected lines and append the new ticks of the landed files.

    Lines are parsed once, into a staged table that both steps read.
    """
    records = store.stage("file_records", FI.parse_records(lines))
    store.quarantine("file_lines", FI.rejected_records(records), keys=["file_name", "line_no"])
    store.append_new(FI.first_wins(FI.valid_records(records)))


def append_file_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append new file ticks to the log and return the whole log afterwards."""
    store = store_for(spark, tables_dir, "file_append")
    ingest_files(store, _lines(spark, tables_dir))
    return store.log()


def file_ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: records read, rejected, repeated, already stored and appended."""
    return FI.ingest_report(_lines(spark, tables_dir), read_ticks(spark, tables_dir))


def resend_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming ticks that re-use a stored id with other values."""
    return FI.resend_conflicts(_batch(spark, tables_dir), read_ticks(spark, tables_dir))


class InsertRejected(Exception):
    """A strict insert failed as a whole; ``failures`` lists the records with a null field."""

    def __init__(self, failures: DataFrame):
        super().__init__("insert rejected: records with null fields")
        self.failures = failures


def correct_resent_ticks(store: TickStore, lines: DataFrame) -> None:
    """Take re-sent rates into the log and into the baseline's copies of the same ticks.

    Corrections are staged first, since both tables need them. A second run finds the same rates and changes nothing.
    """
    corrections = store.stage("corrections", FI.corrected_rates(FI.valid_records(FI.parse_records(lines)), store.log()))
    store.replace_baseline(FI.with_corrections(store.baseline(), corrections))
    store.rewrite_log(FI.with_corrections(store.log(), corrections))


def apply_resent_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct the stored rates that landed files re-send with another value; return the whole log."""
    store = store_for(spark, tables_dir, "corrections")
    correct_resent_ticks(store, read_table(spark, tables_dir, "tick_file_lines"))
    return store.log()


def tick_to_board_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair, how long landed ticks take to the minute job's board, and how many are still fresh there."""
    batch = FI.first_wins(FI.valid_records(_records(spark, tables_dir)))
    landed = valid_ticks(FI.not_stored(batch, read_ticks(spark, tables_dir)))
    runs = read_table(spark, tables_dir, "job_runs").where(
        "job = 'minute_job' AND state = 'success' AND start_time IS NOT NULL AND end_time IS NOT NULL"
    )
    return board_delays(landed, runs)


def strict_append(store: TickStore, lines: DataFrame) -> None:
    """Insert every landed record, or none: one null field fails the whole insert.

    NaN, zero and negative rates are not null and pass. On failure the log is
    untouched and :class:`InsertRejected` carries the failing records.
    """
    records = store.stage("file_records", FI.parse_records(lines))
    failures = FI.null_field_records(records)
    if not failures.isEmpty():
        raise InsertRejected(failures)
    store.append_new(FI.first_wins(records))


def strict_file_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the strict insert; return the records that failed it (empty when it succeeded)."""
    store = store_for(spark, tables_dir, "strict_insert")
    try:
        strict_append(store, _lines(spark, tables_dir))
    except InsertRejected as rejected:
        store.quarantine("strict_insert", rejected.failures, keys=["file_name", "line_no"])
        return store.quarantined("strict_insert")
    return spark.createDataFrame([], "file_name string, line_no int, first_null string")


def file_header_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout of each landed file: header, columns, line endings, records."""
    return FI.header_audit(_lines(spark, tables_dir))


def relanded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files landed again in full under another name, with their original."""
    return FI.relanded_files(_lines(spark, tables_dir))


def misfiled_file_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records whose time lies outside their file's minute."""
    return FI.misfiled_records(FI.valid_records(_records(spark, tables_dir)))


def file_landing_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late each minute file landed after its minute ended."""
    return FI.landing_delays(_lines(spark, tables_dir))


def refresh_and_publish(store: TickStore, cutoff_ms: int, as_of_ms: int, window_ms: int = 30_000) -> None:
    """Rebuild the baseline from the log at ``cutoff_ms``, then publish the board at ``as_of_ms``."""
    store.replace_baseline(B.baseline_rates(store.log(cutoff_ms), cutoff_ms))
    store.replace_board(B.rate_board(store.log(as_of_ms - window_ms), store.baseline(), as_of_ms, window_ms))


def hourly_file_cycle(
    spark: SparkSession,
    tables_dir: str,
    as_of_ms: int = CYCLE_AS_OF_MS,
    cutoff_ms: int = BASELINE_CUTOFF_MS,
    window_ms: int = 30_000,
) -> DataFrame:
    """Hourly job: ingest the landed files, rebuild the baseline, publish the board; return it."""
    store = store_for(spark, tables_dir, "hourly_cycle")
    ingest_files(store, _lines(spark, tables_dir))
    refresh_and_publish(store, cutoff_ms, as_of_ms, window_ms)
    return store.board()


def minute_file_cycle(
    spark: SparkSession, tables_dir: str, as_of_ms: int = CYCLE_AS_OF_MS, cutoff_ms: int = BASELINE_CUTOFF_MS
) -> DataFrame:
    """Minute job as coded, over every landed minute: ids shifted by the run's minute.

    All runs are decided together (see ``minute_runs_outcome``), then their
    appends are written and baseline and board refreshed. Returns the ticks
    appended, under their shifted ids.
    """
    store = store_for(spark, tables_dir, "minute_cycle")
    records = store.stage("file_records", _records(spark, tables_dir))
    store.quarantine("file_lines", FI.rejected_records(records), keys=["file_name", "line_no"])
    outcome = FI.minute_runs_outcome(FI.valid_records(records), store.log())
    appended = outcome.filter(F.col("outcome") == "appended").select(
        F.col("shifted_id").alias("event_id"), "event_time", "ccy_couple", "rate"
    )
    store.append_rows(appended)
    refresh_and_publish(store, cutoff_ms, as_of_ms)
    return store.appended()


def minute_run_dropped_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records the coded minute job does not append, and why."""
    outcome = FI.minute_runs_outcome(FI.valid_records(_records(spark, tables_dir)), read_ticks(spark, tables_dir))
    return outcome.filter(F.col("outcome") != "appended").select(
        "file_name", "line_no", "event_id", "shifted_id", F.col("outcome").alias("reason")
    )


# ---- reference SQL (DuckDB) ------------------------------------------------
# Landed records typed by header name: the shared start of the file queries.
FILE_RECORDS_CTE = r"""
WITH lines AS (
  SELECT file_name, line_no, line, landed_at, regexp_replace(line, '\r$', '') AS clean FROM tick_file_lines),
heads AS (SELECT file_name, string_split(clean, ',') AS names FROM lines WHERE line_no = 1),
split AS (
  SELECT l.file_name, l.line_no, l.line, l.landed_at, string_split(l.clean, ',') AS f, h.names
  FROM lines l LEFT JOIN heads h USING (file_name) WHERE l.line_no > 1),
raw AS (
  SELECT file_name, line_no, line, landed_at,
         f[list_position(names, 'event_id')] AS s_id, f[list_position(names, 'event_time')] AS s_time,
         f[list_position(names, 'ccy_couple')] AS s_code, f[list_position(names, 'rate')] AS s_rate
  FROM split),
unq AS (
  SELECT file_name, line_no, line, landed_at,
    CASE WHEN length(s_id) >= 2 AND starts_with(s_id, '"') AND ends_with(s_id, '"') THEN substr(s_id, 2, length(s_id) - 2) ELSE s_id END AS u_id,
    CASE WHEN length(s_time) >= 2 AND starts_with(s_time, '"') AND ends_with(s_time, '"') THEN substr(s_time, 2, length(s_time) - 2) ELSE s_time END AS u_time,
    CASE WHEN length(s_code) >= 2 AND starts_with(s_code, '"') AND ends_with(s_code, '"') THEN substr(s_code, 2, length(s_code) - 2) ELSE s_code END AS u_code,
    CASE WHEN length(s_rate) >= 2 AND starts_with(s_rate, '"') AND ends_with(s_rate, '"') THEN substr(s_rate, 2, length(s_rate) - 2) ELSE s_rate END AS u_rate
  FROM raw),
records AS (
  SELECT file_name, line_no, line, landed_at,
    CASE WHEN regexp_full_match(u_id, '-?[0-9]+') THEN TRY_CAST(u_id AS BIGINT) END AS event_id,
    CASE WHEN regexp_full_match(u_time, '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(u_time, '\.0+$', '') AS BIGINT) END AS event_time,
    CASE WHEN length(u_code) > 0 THEN u_code END AS ccy_couple,
    CASE WHEN u_rate = 'NaN' THEN 'NaN'::DOUBLE
         WHEN regexp_full_match(u_rate, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(u_rate AS DOUBLE) END AS rate
  FROM unq),
checked AS (
  SELECT *, CASE WHEN event_id IS NULL THEN 'bad_event_id' WHEN event_time IS NULL THEN 'bad_event_time'
                 WHEN ccy_couple IS NULL THEN 'bad_ccy_couple'
                 WHEN rate IS NULL OR isnan(rate) OR isinf(rate) THEN 'bad_rate' END AS reason
  FROM records),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY landed_at, file_name, line_no) AS rn
    FROM checked WHERE reason IS NULL) WHERE rn = 1)
"""

PARSE_TICK_FILES_SQL = FILE_RECORDS_CTE + "SELECT file_name, line_no, event_id, event_time, ccy_couple, rate FROM records"

FILE_TICK_QUARANTINE_SQL = FILE_RECORDS_CTE + "SELECT file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL"

FILE_BATCH_FIRST_WINS_SQL = FILE_RECORDS_CTE + "SELECT event_id, event_time, ccy_couple, rate, file_name, line_no FROM winners"

NEW_TICKS_FROM_FILES_SQL = FILE_RECORDS_CTE + """
SELECT event_id, event_time, ccy_couple, rate FROM winners
WHERE event_id NOT IN (SELECT event_id FROM rate_event)
"""

CORRECTED_LOG_SQL = FILE_RECORDS_CTE + """
, resent AS (
  SELECT c.event_id, max_by(c.rate, (c.landed_at, c.file_name, c.line_no)) AS new_rate
  FROM checked c JOIN rate_event r USING (event_id, event_time, ccy_couple)
  WHERE c.reason IS NULL AND c.rate > 0 GROUP BY c.event_id)
SELECT event_id, event_time, ccy_couple, coalesce(new_rate, rate) AS rate FROM rate_event LEFT JOIN resent USING (event_id)
"""

BOARD_DELAY_SQL = FILE_RECORDS_CTE + """
, landed AS (
  SELECT * FROM winners WHERE rate > 0 AND event_id NOT IN (SELECT event_id FROM rate_event)),
reads AS (
  SELECT l.event_id, min_by(epoch_ms(r.end_time), (r.start_time, r.run_id)) AS end_ms
  FROM (SELECT DISTINCT event_id, landed_at FROM landed) l JOIN job_runs r ON r.start_time >= l.landed_at
  WHERE job = 'minute_job' AND state = 'success' AND start_time IS NOT NULL AND end_time IS NOT NULL GROUP BY l.event_id)
SELECT ccy_couple, count(*) AS ticks, count(*) FILTER (WHERE end_ms IS NULL) AS unread,
       count(*) FILTER (WHERE end_ms - event_time <= 30000) AS fresh, quantile_disc(end_ms - event_time, 0.5) AS median_delay_ms
FROM landed LEFT JOIN reads USING (event_id) GROUP BY ccy_couple
"""

APPEND_FILE_TICKS_SQL = FILE_RECORDS_CTE + """
SELECT event_id, event_time, ccy_couple, rate FROM rate_event
UNION ALL
SELECT event_id, event_time, ccy_couple, rate FROM winners WHERE event_id NOT IN (SELECT event_id FROM rate_event)
"""

FILE_INGEST_REPORT_SQL = FILE_RECORDS_CTE + """
, status AS (
  SELECT c.file_name,
         CASE WHEN c.reason IS NOT NULL THEN 'rejected'
              WHEN w.event_id IS NULL THEN 'repeated'
              WHEN c.event_id IN (SELECT event_id FROM rate_event) THEN 'stored'
              ELSE 'appended' END AS s
  FROM checked c LEFT JOIN winners w ON c.file_name = w.file_name AND c.line_no = w.line_no)
SELECT f.file_name, f.landed_at,
       count(s.s) AS records,
       count(*) FILTER (WHERE s.s = 'rejected') AS rejected,
       count(*) FILTER (WHERE s.s = 'repeated') AS repeated,
       count(*) FILTER (WHERE s.s = 'stored') AS stored,
       count(*) FILTER (WHERE s.s = 'appended') AS appended
FROM (SELECT file_name, min(landed_at) AS landed_at FROM tick_file_lines GROUP BY file_name) f
LEFT JOIN status s USING (file_name)
GROUP BY f.file_name, f.landed_at
"""

RESEND_CONFLICTS_SQL = FILE_RECORDS_CTE + """
SELECT w.event_id, r.event_time AS stored_event_time, r.ccy_couple AS stored_ccy_couple, r.rate AS stored_rate,
       w.event_time AS incoming_event_time, w.ccy_couple AS incoming_ccy_couple, w.rate AS incoming_rate
FROM winners w JOIN rate_event r USING (event_id)
WHERE r.event_time IS DISTINCT FROM w.event_time OR r.ccy_couple IS DISTINCT FROM w.ccy_couple
   OR r.rate IS DISTINCT FROM w.rate
"""

STRICT_FILE_INSERT_SQL = FILE_RECORDS_CTE + """
SELECT file_name, line_no, CASE WHEN event_id IS NULL THEN 'event_id' WHEN event_time IS NULL THEN 'event_time'
                                WHEN ccy_couple IS NULL THEN 'ccy_couple' ELSE 'rate' END AS first_null
FROM records WHERE event_id IS NULL OR event_time IS NULL OR ccy_couple IS NULL OR rate IS NULL
"""

FILE_HEADER_AUDIT_SQL = r"""
WITH h AS (SELECT file_name, regexp_replace(line, '\r$', '') AS header FROM tick_file_lines WHERE line_no = 1)
SELECT f.file_name, h.header, CAST(len(string_split(h.header, ',')) AS INTEGER) AS n_columns,
       h.header = 'event_id,event_time,ccy_couple,rate' AS standard,
       list_has_all(string_split(h.header, ','), ['event_id', 'event_time', 'ccy_couple', 'rate']) AS has_all,
       f.crlf, f.records, f.landed_at
FROM (SELECT file_name, bool_or(ends_with(line, chr(13))) AS crlf, count(*) FILTER (WHERE line_no > 1) AS records,
             min(landed_at) AS landed_at FROM tick_file_lines GROUP BY file_name) f
LEFT JOIN h USING (file_name)
"""

RELANDED_FILES_SQL = r"""
WITH f AS (
  SELECT file_name, min(landed_at) AS landed_at, count(*) AS lines,
         string_agg(line_no::VARCHAR || ':' || regexp_replace(line, '\r$', ''), chr(10) ORDER BY line_no) AS body
  FROM tick_file_lines GROUP BY file_name),
g AS (
  SELECT *, first_value(file_name) OVER (PARTITION BY lines, body ORDER BY landed_at, file_name) AS original,
            first_value(landed_at) OVER (PARTITION BY lines, body ORDER BY landed_at, file_name) AS orig_landed
  FROM f)
SELECT file_name, original, lines, epoch_ms(landed_at) - epoch_ms(orig_landed) AS delay_ms FROM g WHERE file_name <> original
"""

# The UTC minute a file covers, from its name's _YYYYMMDD_HHMM suffix.
_FILE_MINUTE_SQL = r"""epoch_ms(strptime(regexp_extract(file_name, '_([0-9]{8}_[0-9]{4})(_retry)?\.csv$', 1) || ' +0000', '%Y%m%d_%H%M %z'))"""

MISFILED_FILE_TICKS_SQL = FILE_RECORDS_CTE + f"""
SELECT file_name, line_no, event_id, event_time, m AS file_minute_ms, event_time - m AS offset_ms
FROM (SELECT *, {_FILE_MINUTE_SQL} AS m FROM checked WHERE reason IS NULL)
WHERE event_time < m OR event_time >= m + 60000
"""

FILE_LANDING_DELAYS_SQL = f"""
SELECT file_name, m + 60000 AS minute_end_ms, landed_ms, landed_ms - (m + 60000) AS delay_ms,
       ends_with(file_name, '_retry.csv') AS retry, lines
FROM (SELECT file_name, {_FILE_MINUTE_SQL} AS m, epoch_ms(min(landed_at)) AS landed_ms, count(*) AS lines
      FROM tick_file_lines GROUP BY file_name)
"""

HOURLY_FILE_CYCLE_SQL = (
    FILE_RECORDS_CTE
    + """,
newlog AS (
  SELECT event_id, event_time, ccy_couple, rate FROM rate_event
  UNION ALL
  SELECT event_id, event_time, ccy_couple, rate FROM winners WHERE event_id NOT IN (SELECT event_id FROM rate_event)),
"""
    + baseline_cte("rebuilt", "newlog", BASELINE_CUTOFF_MS)
    + ","
    + board_ctes("newlog", "rebuilt", CYCLE_AS_OF_MS)
    + BOARD_SELECT_SQL
)
