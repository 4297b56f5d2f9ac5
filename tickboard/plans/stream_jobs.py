"""Streaming jobs over the stored tick topic and landed lines, run until the input is consumed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.plans.board_jobs import BASELINE_CUTOFF_MS, BOARD_SELECT_SQL, baseline_cte, board_ctes, store_for
from tickboard.plans.ingest_jobs import CYCLE_AS_OF_MS, NEW_TICKS_FROM_FILES_SQL
from tickboard.plans.message_jobs import MESSAGES_CTE
from tickboard.sources import topic
from tickboard.schemas import TICK_SCHEMA
from tickboard.sources.landing import read_line_stream
from tickboard.sources.store import TickStore
from tickboard.sources.tables import read_table, table_path
from tickboard.streaming import jobs as J
from tickboard.streaming.producer_ticks import stream_producer_ticks

ROW_GROUP_BYTES = 4 << 20


def _message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic.read_message_stream(spark, table_path(tables_dir, "tick_messages"))


def stream_ingest_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the topic continuously and append ticks with new ids; return the ticks appended."""
    store = store_for(spark, tables_dir, "stream_ingest")
    J.stream_ingest(store, _message_stream(spark, tables_dir))
    return store.appended()


def ingest_producer_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the ticks of independent producers to the log under ids of their own, each as last corrected; return them."""
    store = store_for(spark, tables_dir, "producers")
    return stream_producer_ticks(store, topic.read_message_stream(spark, table_path(tables_dir, "producer_messages"))).ticks()


def replicate_log(source: TickStore, copy: TickStore, ticks: DataFrame) -> None:
    """Send a stream of ticks through a topic folder of ``source`` and append them to the log of ``copy``.

    Both ways save their progress in their store: called again after a stop, each goes on where it was, and a
    message read twice appends nothing.
    """
    folder = source.path("topic")
    J.stream_publish(source, ticks, folder)
    if source.children(folder):
        J.stream_ingest(copy, topic.read_message_stream(ticks.sparkSession, f"{folder}/*"), time_unit="ms")


def replicate_log_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the stored log into an empty one through the tick topic; return the copy."""
    source = store_for(spark, tables_dir, "replicate")
    copy = TickStore(spark, source.path("copy"))
    ticks = spark.readStream.schema(TICK_SCHEMA).parquet(topic.stream_path(table_path(tables_dir, "rate_event")))
    replicate_log(source, copy, ticks)
    return copy.log()


def stream_refresh_cycle(
    spark: SparkSession, tables_dir: str, cutoff_ms: int = BASELINE_CUTOFF_MS, as_of_ms: int = CYCLE_AS_OF_MS
) -> DataFrame:
    """Message-driven job: append, rebuild the baseline and publish the board per micro-batch; return the last board."""
    store = store_for(spark, tables_dir, "stream_refresh")
    J.stream_ingest(store, _message_stream(spark, tables_dir), refresh={"cutoff_ms": cutoff_ms, "as_of_ms": as_of_ms})
    return store.board()


def in_pieces(messages: DataFrame, pieces: int) -> list[DataFrame]:
    """``messages`` in about equal parts, from the earliest broker times to the latest; parts without rows are left out."""
    time = F.unix_micros("broker_time")
    shares = [i / pieces for i in range(1, pieces)]
    bounds = sorted(set(messages.agg(F.percentile_approx(time, shares)).first()[0] or []))
    place = sum((F.coalesce(time > b, F.lit(False)).cast("int") for b in bounds), F.lit(0))
    parts = [messages.where(place == i) for i in range(len(bounds) + 1)]
    return [p for p in parts if not p.isEmpty()]


def stream_board_per_batch(
    spark: SparkSession, tables_dir: str, cutoff_ms: int = BASELINE_CUTOFF_MS, as_of_ms: int = CYCLE_AS_OF_MS, batches: int = 4
) -> DataFrame:
    """Every board the message-driven job published, one version per micro-batch.

    The stored topic arrives in ``batches`` pieces by broker time. After each, the stream goes on from its
    checkpoint and takes the piece as one micro-batch. Row groups are small, so that many tasks decode a piece.
    """
    store = store_for(spark, tables_dir, "stream_boards")
    folder = store.path("topic")
    for piece in in_pieces(read_table(spark, tables_dir, "tick_messages"), batches):
        piece.write.mode("append").option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)
        J.stream_ingest(store, topic.read_message_stream(spark, folder), refresh={"cutoff_ms": cutoff_ms, "as_of_ms": as_of_ms})
    return store.board_history()


def stream_dedup_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming deduplication with no horizon: the first arrival of every id."""
    store = store_for(spark, tables_dir, "stream_dedup")
    return J.stream_first_per_id(store, _message_stream(spark, tables_dir))


def stream_dedup_within_horizon(spark: SparkSession, tables_dir: str, horizon_ms: int = 600_000) -> DataFrame:
    """Streaming deduplication whose state forgets ids older than the horizon."""
    store = store_for(spark, tables_dir, "stream_dedup_horizon")
    return J.stream_dedup_within_horizon(store, _message_stream(spark, tables_dir), horizon_ms)


def stream_latest_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming current rate per pair by event time."""
    store = store_for(spark, tables_dir, "stream_latest")
    return J.stream_latest_per_pair(store, _message_stream(spark, tables_dir))


def stream_late_baseline(spark: SparkSession, tables_dir: str, cutoff_ms: int = BASELINE_CUTOFF_MS) -> DataFrame:
    """Streaming baseline per pair where late ticks are never dropped."""
    store = store_for(spark, tables_dir, "stream_baseline")
    return J.stream_first_after_cutoff(store, _message_stream(spark, tables_dir), cutoff_ms)


def stream_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch landed lines as a stream and append each new file's new ticks; return the ticks appended."""
    store = store_for(spark, tables_dir, "stream_files")
    J.stream_file_ingest(store, read_line_stream(spark, table_path(tables_dir, "tick_file_lines")))
    return store.appended()


# ---- reference SQL (DuckDB): what each stream holds once the input is consumed
STREAM_DEDUP_TICKS_SQL = MESSAGES_CTE + "SELECT event_id, event_time, ccy_couple, rate FROM msg_first"

STREAM_INGEST_LOG_SQL = (
    MESSAGES_CTE + "SELECT event_id, event_time, ccy_couple, rate FROM msg_first WHERE event_id NOT IN (SELECT event_id FROM rate_event)"
)

# All but the tick's id in the log, which may be any that is free.
PRODUCER_TICKS_SQL = (
    MESSAGES_CTE.replace("tick_messages", "producer_messages")
    + """,
first_sent AS (
  SELECT * FROM decoded
  QUALIFY row_number() OVER (PARTITION BY topic, key, value ORDER BY broker_time, msg_partition, msg_offset) = 1)
SELECT topic, msg_partition, msg_offset, event_id AS source_id, coalesce(event_time, 0) AS event_time,
       coalesce(ccy_couple, 'Undefined!') AS ccy_couple, coalesce(rate, 0.0) AS rate
FROM first_sent WHERE parsed
QUALIFY event_id IS NULL OR row_number() OVER (
  PARTITION BY topic, event_id, coalesce(ccy_couple, 'Undefined!') ORDER BY broker_time DESC, msg_partition DESC, msg_offset DESC) = 1
"""
)

REPLICATE_LOG_SQL = "SELECT * FROM rate_event WHERE NOT isnan(rate) AND NOT isinf(rate)"

STREAM_LATEST_RATES_SQL = MESSAGES_CTE + """
SELECT ccy_couple, event_id, event_time, rate FROM (
  SELECT *, row_number() OVER (PARTITION BY ccy_couple ORDER BY event_time DESC, event_id DESC) AS k
  FROM filled WHERE rate > 0 AND NOT isnan(rate)) WHERE k = 1
"""

STREAM_LATE_BASELINE_SQL = MESSAGES_CTE + f"""
SELECT ccy_couple, event_id, event_time, rate FROM (
  SELECT *, row_number() OVER (PARTITION BY ccy_couple ORDER BY event_time, event_id) AS k
  FROM filled WHERE rate > 0 AND NOT isnan(rate) AND event_time > {BASELINE_CUTOFF_MS}) WHERE k = 1
"""

STREAM_REFRESH_CYCLE_SQL = (
    MESSAGES_CTE
    + """,
newlog AS (
  SELECT event_id, event_time, ccy_couple, rate FROM rate_event
  UNION ALL
  SELECT event_id, event_time, ccy_couple, rate FROM msg_first WHERE event_id NOT IN (SELECT event_id FROM rate_event)),
"""
    + baseline_cte("rebuilt", "newlog", BASELINE_CUTOFF_MS)
    + ","
    + board_ctes("newlog", "rebuilt", CYCLE_AS_OF_MS)
    + BOARD_SELECT_SQL
)

STREAM_FILE_INGEST_SQL = NEW_TICKS_FROM_FILES_SQL
