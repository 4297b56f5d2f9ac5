"""Topic jobs: decoding, quarantine, feed health, reconciliation and combined ingest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.operators import file_ingest as FI
from tickboard.operators import messages as M
from tickboard.operators.board_changes import board_changes, first_arrivals, restated_boards
from tickboard.plans.board_jobs import BASELINE_CUTOFF_MS, BOARD_SELECT_SQL, baseline_cte, board_ctes, store_for
from tickboard.plans.ingest_jobs import CYCLE_AS_OF_MS, FILE_RECORDS_CTE, refresh_and_publish
from tickboard.sources import topic
from tickboard.sources.store import TickStore
from tickboard.sources.tables import read_table, read_ticks
from tickboard.schemas import TICK_COLUMNS


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tick_messages")


def decode_tick_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded into tick fields, epoch seconds turned into ms, without defaults."""
    return M.decode_messages(_messages(spark, tables_dir)).select(
        "msg_partition", "msg_offset", "parsed", *TICK_COLUMNS
    )


def message_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages with absent fields filled by the job's defaults."""
    return M.fill_defaults(M.decode_messages(_messages(spark, tables_dir))).select(
        "msg_partition", "msg_offset", "broker_time", *TICK_COLUMNS
    )


def message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be decoded, with a reason; written to the store's quarantine."""
    store = store_for(spark, tables_dir, "message_quarantine")
    store.quarantine("messages", M.quarantined_messages(_messages(spark, tables_dir)), keys=M.QUARANTINE_KEYS)
    return store.quarantined("messages").drop("topic")


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once with identical key and value."""
    return M.redeliveries(_messages(spark, tables_dir))


def producer_key_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points where the producer's counter key starts again from 1."""
    return M.key_restarts(_messages(spark, tables_dir))


def topic_offset_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offsets seen and offsets missing inside the range."""
    return M.offset_coverage(_messages(spark, tables_dir))


def message_lag_by_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair: broker lag of deliveries and how many were late."""
    return M.lag_by_pair(M.message_ticks(_messages(spark, tables_dir)))


def file_message_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks that arrived both in files and on the topic, and whether they agree."""
    files = FI.first_wins(FI.valid_records(FI.parse_records(read_table(spark, tables_dir, "tick_file_lines")))).select(
        "event_id",
        F.col("event_time").alias("file_event_time"),
        F.col("ccy_couple").alias("file_ccy_couple"),
        F.col("rate").alias("file_rate"),
    )
    msgs = M.first_per_id(M.message_ticks(_messages(spark, tables_dir))).filter(F.col("event_id") != 0).select(
        "event_id",
        F.col("event_time").alias("msg_event_time"),
        F.col("ccy_couple").alias("msg_ccy_couple"),
        F.col("rate").alias("msg_rate"),
    )
    same = (
        F.col("file_event_time").eqNullSafe(F.col("msg_event_time"))
        & F.col("file_ccy_couple").eqNullSafe(F.col("msg_ccy_couple"))
        & F.col("file_rate").eqNullSafe(F.col("msg_rate"))
    )
    return files.join(msgs, "event_id").select(
        "event_id",
        "file_event_time",
        "msg_event_time",
        "file_ccy_couple",
        "msg_ccy_couple",
        "file_rate",
        "msg_rate",
        same.alias("same"),
    )


def combined_batch(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Valid file ticks and decoded message ticks as one batch: the first arrival per id wins.

    Arrival is landed_at for files and broker_time for messages; ties go to
    files, then to (file_name, line_no) or (msg_partition, msg_offset).
    """
    return combined_batch_of(FI.parse_records(lines), M.decode_messages(messages))


def combined_batch_of(records: DataFrame, decoded: DataFrame) -> DataFrame:
    """:func:`combined_batch` over parsed file records and decoded messages."""
    files = FI.valid_records(records).select(
        *TICK_COLUMNS,
        F.col("landed_at").alias("_arrival"),
        F.lit(0).alias("_source"),
        F.col("file_name").alias("_name"),
        F.col("line_no").cast("bigint").alias("_n1"),
        F.lit(None).cast("bigint").alias("_n2"),
    )
    msgs = M.decoded_ticks(decoded).select(
        *TICK_COLUMNS,
        F.col("broker_time").alias("_arrival"),
        F.lit(1).alias("_source"),
        F.lit(None).cast("string").alias("_name"),
        F.col("msg_partition").cast("bigint").alias("_n1"),
        F.col("msg_offset").alias("_n2"),
    )
    both = files.unionByName(msgs)
    picked = both.groupBy("event_id").agg(
        F.min_by(F.struct("event_time", "ccy_couple", "rate"), F.struct("_arrival", "_source", "_name", "_n1", "_n2")).alias("_t")
    )
    return picked.select("event_id", "_t.event_time", "_t.ccy_couple", "_t.rate")


def ingest_sources(store: TickStore, lines: DataFrame, messages: DataFrame) -> None:
    """Quarantine bad lines and messages, then append the combined batch's new ticks.

    Lines are parsed and messages decoded once, into staged tables that the
    quarantine and the batch both read.
    """
    records = store.stage("file_records", FI.parse_records(lines))
    decoded = store.stage("decoded_messages", M.decode_messages(messages))
    store.quarantine("file_lines", FI.rejected_records(records), keys=["file_name", "line_no"])
    store.quarantine("messages", M.undecodable(decoded), keys=M.QUARANTINE_KEYS)
    store.append_new(combined_batch_of(records, decoded))


def ingest_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest landed files and topic messages together; return the ticks appended."""
    store = store_for(spark, tables_dir, "all_sources")
    ingest_sources(store, read_table(spark, tables_dir, "tick_file_lines"), _messages(spark, tables_dir))
    return store.appended()


# The full minutes of the log's span.
MINUTES_START_MS, MINUTES_END_MS = 1709769660000, 1710201600000


def board_per_message(spark: SparkSession, tables_dir: str, window_ms: int = 30_000) -> DataFrame:
    """The message-driven job's board after every message, told by the rows that each message changed."""
    store = store_for(spark, tables_dir, "board_per_message")
    decoded = store.stage("decoded_messages", M.decode_messages(_messages(spark, tables_dir)))
    store.quarantine("messages", M.undecodable(decoded), keys=M.QUARANTINE_KEYS)
    ticks = M.decoded_ticks(decoded)
    changes = board_changes(ticks, store.log(), window_ms, store.stage)
    store.append_new(M.first_per_id(ticks))
    return changes


def restated_minute_boards(
    spark: SparkSession, tables_dir: str, start_ms: int = MINUTES_START_MS, end_ms: int = MINUTES_END_MS
) -> DataFrame:
    """Past minute boards that late messages prove wrong: the tick shown then, and the one that should have shown."""
    log = read_ticks(spark, tables_dir)
    late = first_arrivals(M.message_ticks(_messages(spark, tables_dir)), log)
    known = F.unix_micros("broker_time") / 1000
    ticks = log.select(*TICK_COLUMNS, F.col("event_time").cast("double").alias("known_ms"))
    return restated_boards(ticks.unionByName(late.select(*TICK_COLUMNS, known.alias("known_ms"))), start_ms, end_ms)


def duplicate_id_conflicts_in_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that re-use an id of their topic with other values, which an ingest drops unseen."""
    return M.id_conflicts(_messages(spark, tables_dir).unionByName(read_table(spark, tables_dir, "producer_messages")))


def combined_board(
    spark: SparkSession, tables_dir: str, as_of_ms: int = CYCLE_AS_OF_MS, cutoff_ms: int = BASELINE_CUTOFF_MS
) -> DataFrame:
    """The board after both sources are ingested and the baseline rebuilt."""
    store = store_for(spark, tables_dir, "combined_board")
    ingest_sources(store, read_table(spark, tables_dir, "tick_file_lines"), _messages(spark, tables_dir))
    refresh_and_publish(store, cutoff_ms, as_of_ms)
    return store.board()


def publish_ticks_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every stored tick as a keyed JSON message to a folder sink; return what was written."""
    store = store_for(spark, tables_dir, "publish")
    path = store.path("topic")
    topic.publish(M.encode_messages(read_ticks(spark, tables_dir)), path=path)
    return spark.read.parquet(path)


# ---- reference SQL (DuckDB) ------------------------------------------------
# Messages decoded by JSON kind: the shared start of the topic queries.
MESSAGES_CTE = r"""
WITH msg_text AS (
  SELECT *, TRY(decode(value)) AS s FROM tick_messages),
txt AS (
  SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) THEN s END AS t FROM msg_text),
kinds AS (
  SELECT *, json_type(t) AS top,
         json_type(t, '$.event_id') AS k_id, json_type(t, '$.event_time') AS k_time,
         json_type(t, '$.ccy_couple') AS k_code, json_type(t, '$.rate') AS k_rate,
         json_extract_string(t, '$.rate') AS rate_text
  FROM txt),
judged AS (
  SELECT *, CASE
    WHEN value IS NULL THEN 'null_value'
    WHEN top IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
    WHEN (k_id IS NOT NULL AND k_id <> 'NULL' AND k_id NOT IN ('BIGINT', 'UBIGINT'))
      OR (k_time IS NOT NULL AND k_time <> 'NULL' AND k_time NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
      OR (k_code IS NOT NULL AND k_code <> 'NULL' AND k_code <> 'VARCHAR')
      OR (k_rate IS NOT NULL AND k_rate <> 'NULL' AND k_rate NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
          AND NOT (k_rate = 'VARCHAR' AND regexp_full_match(rate_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')))
    THEN 'bad_field' END AS reason
  FROM kinds),
decoded AS (
  SELECT topic, msg_partition, msg_offset, broker_time, key, value, reason, reason IS NULL AS parsed,
    CASE WHEN reason IS NULL AND k_id <> 'NULL' THEN TRY_CAST(json_extract_string(t, '$.event_id') AS BIGINT) END AS event_id,
    CASE WHEN reason IS NULL AND k_time <> 'NULL'
         THEN CAST(floor(CAST(json_extract_string(t, '$.event_time') AS DECIMAL(38, 18)) * 1000) AS BIGINT) END AS event_time,
    CASE WHEN reason IS NULL AND k_code <> 'NULL' THEN json_extract_string(t, '$.ccy_couple') END AS ccy_couple,
    CASE WHEN reason IS NULL AND k_rate <> 'NULL' THEN CAST(rate_text AS DOUBLE) END AS rate
  FROM judged),
filled AS (
  SELECT topic, msg_partition, msg_offset, broker_time, key, value,
         coalesce(event_id, 0) AS event_id, coalesce(event_time, 0) AS event_time,
         coalesce(ccy_couple, 'Undefined!') AS ccy_couple, coalesce(rate, 0.0) AS rate
  FROM decoded WHERE parsed),
msg_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY broker_time, msg_partition, msg_offset) AS rn FROM filled)
  WHERE rn = 1)
"""

DECODE_TICK_MESSAGES_SQL = MESSAGES_CTE + "SELECT msg_partition, msg_offset, parsed, event_id, event_time, ccy_couple, rate FROM decoded"

MESSAGE_DEFAULTS_SQL = MESSAGES_CTE + "SELECT msg_partition, msg_offset, broker_time, event_id, event_time, ccy_couple, rate FROM filled"

MESSAGE_QUARANTINE_SQL = MESSAGES_CTE + "SELECT msg_partition, msg_offset, broker_time, value, reason FROM decoded WHERE NOT parsed"

RESTATED_BOARDS_SQL = MESSAGES_CTE + f"""
, ticks AS (
  SELECT event_id, event_time, ccy_couple, rate, event_time::DOUBLE AS known_ms FROM rate_event
  UNION ALL
  SELECT event_id, event_time, ccy_couple, rate, epoch_us(broker_time) / 1000.0 FROM msg_first
  WHERE event_id NOT IN (SELECT event_id FROM rate_event)),
inst AS (SELECT unnest(generate_series({MINUTES_START_MS}, {MINUTES_END_MS}, 60000)) AS a),
boards AS (
  SELECT a, ccy_couple,
         max_by(event_id, (event_time, event_id)) FILTER (WHERE known_ms <= a) AS published_id,
         max_by(rate, (event_time, event_id)) FILTER (WHERE known_ms <= a) AS published_rate,
         max_by(event_id, (event_time, event_id)) AS restated_id, max_by(rate, (event_time, event_id)) AS restated_rate
  FROM inst JOIN ticks ON event_time BETWEEN a - 30000 AND a AND rate > 0 AND NOT isnan(rate) GROUP BY a, ccy_couple)
SELECT a AS as_of_ms, * EXCLUDE a FROM boards WHERE published_id IS DISTINCT FROM restated_id
"""

ID_CONFLICTS_SQL = MESSAGES_CTE.replace("FROM tick_messages", "FROM (SELECT * FROM tick_messages UNION ALL SELECT * FROM producer_messages)") + """
, sent AS (
  SELECT topic, msg_partition, msg_offset, broker_time, event_id, coalesce(event_time, 0) AS event_time,
         coalesce(ccy_couple, 'Undefined!') AS ccy_couple, coalesce(rate, 0.0) AS rate
  FROM decoded WHERE parsed AND event_id IS NOT NULL),
firsts AS (
  SELECT *, first_value(event_time) OVER w AS first_event_time, first_value(ccy_couple) OVER w AS first_ccy_couple,
         first_value(rate) OVER w AS first_rate
  FROM sent WINDOW w AS (PARTITION BY topic, event_id ORDER BY broker_time, msg_partition, msg_offset))
SELECT * EXCLUDE broker_time FROM firsts
WHERE event_time <> first_event_time OR ccy_couple <> first_ccy_couple OR rate <> first_rate
"""

REDELIVERED_MESSAGES_SQL = """
SELECT min_by(msg_partition, (msg_partition, msg_offset)) AS first_partition,
       min_by(msg_offset, (msg_partition, msg_offset)) AS first_offset,
       count(*) AS copies, min(broker_time) AS first_broker_time, max(broker_time) AS last_broker_time
FROM tick_messages WHERE value IS NOT NULL
GROUP BY key, value HAVING count(*) > 1
"""

PRODUCER_KEY_RESTARTS_SQL = """
WITH counted AS (
  SELECT msg_partition, msg_offset, broker_time, key, value, CAST(TRY(decode(key)) AS BIGINT) AS k
  FROM tick_messages WHERE key IS NOT NULL AND regexp_full_match(TRY(decode(key)), '[0-9]+')),
ordered AS (
  SELECT *, lag(k) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS prev_key,
         row_number() OVER (PARTITION BY msg_partition, key, value ORDER BY msg_offset) AS occurrence
  FROM counted)
SELECT msg_partition, msg_offset, broker_time, prev_key FROM ordered
WHERE k = 1 AND prev_key IS NOT NULL AND occurrence = 1
"""

TOPIC_OFFSET_COVERAGE_SQL = """
SELECT topic, msg_partition, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing,
       min(broker_time) AS first_broker_time, max(broker_time) AS last_broker_time
FROM tick_messages GROUP BY topic, msg_partition
"""

MESSAGE_LAG_BY_PAIR_SQL = MESSAGES_CTE + """
SELECT ccy_couple, count(*) AS messages, min(lag) AS min_lag_ms, max(lag) AS max_lag_ms,
       count(*) FILTER (WHERE lag > 60000) AS late
FROM (SELECT ccy_couple, epoch_ms(broker_time) - event_time AS lag FROM filled WHERE event_time <> 0)
GROUP BY ccy_couple
"""

FILE_MESSAGE_OVERLAP_SQL = (
    FILE_RECORDS_CTE
    + "," + MESSAGES_CTE.strip()[len("WITH "):]
    + """
SELECT w.event_id, w.event_time AS file_event_time, m.event_time AS msg_event_time,
       w.ccy_couple AS file_ccy_couple, m.ccy_couple AS msg_ccy_couple, w.rate AS file_rate, m.rate AS msg_rate,
       w.event_time = m.event_time AND w.ccy_couple = m.ccy_couple AND w.rate = m.rate AS same
FROM winners w JOIN msg_first m USING (event_id) WHERE m.event_id <> 0
"""
)

# Both sources as one batch: the first arrival per id, files first on ties.
_COMBINED_CTES = (
    FILE_RECORDS_CTE
    + "," + MESSAGES_CTE.strip()[len("WITH "):]
    + """,
arrivals AS (
  SELECT event_id, event_time, ccy_couple, rate, landed_at AS arrival, 0 AS src, file_name AS nm, line_no AS n1, NULL::BIGINT AS n2
  FROM checked WHERE reason IS NULL
  UNION ALL
  SELECT event_id, event_time, ccy_couple, rate, broker_time, 1, NULL, msg_partition, msg_offset FROM filled),
batch AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival, src, nm, n1, n2) AS k FROM arrivals)
  WHERE k = 1),
appended AS (
  SELECT event_id, event_time, ccy_couple, rate FROM batch WHERE event_id NOT IN (SELECT event_id FROM rate_event)),
newlog AS (SELECT event_id, event_time, ccy_couple, rate FROM rate_event UNION ALL SELECT * FROM appended)
"""
)

INGEST_ALL_SOURCES_SQL = _COMBINED_CTES + "SELECT * FROM appended"

COMBINED_BOARD_SQL = (
    _COMBINED_CTES
    + ","
    + baseline_cte("rebuilt", "newlog", BASELINE_CUTOFF_MS)
    + ","
    + board_ctes("newlog", "rebuilt", CYCLE_AS_OF_MS)
    + BOARD_SELECT_SQL
)
