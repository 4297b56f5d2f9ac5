"""Landed CSV tick files, stored one text line per row, turned into log appends.

A landed file is a header line followed by records. Header names bind fields,
so files that reorder columns or add one parse alike. Each record is validated,
rejected records go to a quarantine with a reason, and the valid ones collapse
into one insert batch where the earliest row per id wins. Insert-or-ignore
against the stored log is a semi join of the log's ids with the batch's ids
followed by an anti join of the batch with the few hits.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickboard.functions.parsing import (
    TICK_FIELDS,
    drop_trailing_cr,
    parse_code,
    parse_epoch_ms,
    parse_long,
    parse_rate,
    unquote,
)
from tickboard.functions.fence import fenced
from tickboard.functions.rates import is_valid_rate
from tickboard.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from tickboard.operators.ranking import pick_per_key
from tickboard.schemas import TICK_COLUMNS

STANDARD_HEADER = ",".join(TICK_FIELDS)

# Order in which records are collapsed: the earliest landed row wins.
ARRIVAL_ORDER = ["landed_at", "file_name", "line_no"]

# File names end in _YYYYMMDD_HHMM.csv or _YYYYMMDD_HHMM_retry.csv.
FILE_MINUTE_PATTERN = r"_([0-9]{8})_([0-9]{2})([0-9]{2})(_retry)?\.csv\z"


def _split(text) -> F.Column:
    return F.split(text, ",", -1)


def file_minute_ms(file_name="file_name") -> F.Column:
    """Start of the UTC minute a file's name covers, in epoch ms; null for other names."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    day = F.try_to_date(F.regexp_extract(name, FILE_MINUTE_PATTERN, 1), "yyyyMMdd")
    hh = F.regexp_extract(name, FILE_MINUTE_PATTERN, 2).try_cast("bigint")
    mm = F.regexp_extract(name, FILE_MINUTE_PATTERN, 3).try_cast("bigint")
    ms = F.unix_date(day).cast("bigint") * DAY_MS + hh * HOUR_MS + mm * MINUTE_MS
    return F.when(name.rlike(FILE_MINUTE_PATTERN), ms)


def parse_records(lines: DataFrame) -> DataFrame:
    """Typed records of landed files: one row per line after the header.

    Output: file_name, line_no, landed_at, line (raw), event_id, event_time,
    ccy_couple, rate. A field whose header name is absent, or whose line has
    too few fields, is null, as is any value that fails its format.
    """
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", _split(drop_trailing_cr("line")).alias("_names")
    )
    records = lines.filter(F.col("line_no") > 1).withColumn("_fields", _split(drop_trailing_cr("line")))
    joined = records.join(headers, "file_name", "left")
    keep = ["file_name", "line_no", "landed_at", "line"]

    # One projection per step, each reading the previous one's columns, so no
    # step's expression is copied into the next.
    def field(name: str) -> F.Column:
        pos = F.array_position(F.col("_names"), F.lit(name))
        return F.when(pos > 0, F.get(F.col("_fields"), (pos - 1).cast("int")))

    raw = joined.select(*keep, *[field(n).alias(f"_raw_{n}") for n in TICK_FIELDS])
    bare = raw.select(*keep, *[unquote(f"_raw_{n}").alias(f"_txt_{n}") for n in TICK_FIELDS])
    return bare.select(
        *keep,
        fenced(parse_long("_txt_event_id")).alias("event_id"),
        parse_epoch_ms("_txt_event_time").alias("event_time"),
        parse_code("_txt_ccy_couple").alias("ccy_couple"),
        parse_rate("_txt_rate").alias("rate"),
    )


def rejection_reason() -> F.Column:
    """The first failed check of a record, or null for a valid tick.

    Zero and negative rates are valid: the log stores them and the board skips them.
    """
    r = F.col("rate")
    bad_rate = r.isNull() | F.isnan(r) | (F.abs(r) == F.lit(float("inf")))
    return (
        F.when(F.col("event_id").isNull(), "bad_event_id")
        .when(F.col("event_time").isNull(), "bad_event_time")
        .when(F.col("ccy_couple").isNull(), "bad_ccy_couple")
        .when(bad_rate, "bad_rate")
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Records with a ``reason`` column, null for valid ticks."""
    return records.withColumn("reason", rejection_reason())


def valid_records(records: DataFrame) -> DataFrame:
    """Records that pass every check."""
    return classify_records(records).filter(F.col("reason").isNull()).drop("reason")


def rejected_records(records: DataFrame) -> DataFrame:
    """Rejected records: file_name, line_no, the raw line and the reason."""
    return (
        classify_records(records)
        .filter(F.col("reason").isNotNull())
        .select("file_name", "line_no", "line", "reason")
    )


def first_wins(valid: DataFrame, order=ARRIVAL_ORDER) -> DataFrame:
    """One row per event_id: the earliest by ``order``, with where it came from."""
    return pick_per_key(
        valid,
        ["event_id"],
        order,
        largest=False,
        columns=["event_time", "ccy_couple", "rate", "file_name", "line_no", "landed_at"],
    )


def stored_ids_among(stored: DataFrame, ids: DataFrame) -> DataFrame:
    """The ids of ``ids`` that ``stored`` holds, one row each.

    The log is semi-joined against the (deduplicated) incoming ids, so only the
    hits leave the scan; AQE turns this into a broadcast join when the incoming
    side is measured small, and a sort-merge join otherwise.
    """
    return stored.select("event_id").join(ids.select("event_id").distinct(), "event_id", "left_semi").distinct()


def not_stored(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose event_id the stored log does not hold."""
    return batch.join(stored_ids_among(stored, batch), "event_id", "left_anti")


def new_ticks(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Insert-or-ignore: batch ticks with an id the log does not hold, as four tick columns."""
    return not_stored(batch, stored).select(*TICK_COLUMNS)


def ingest_report(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Per landed file: records read, rejected, repeated, already stored and appended."""
    classified = classify_records(parse_records(lines))
    winners = first_wins(classified.filter(F.col("reason").isNull()))
    hits = stored_ids_among(stored, winners).withColumn("_stored", F.lit(True))
    winner_keys = winners.join(hits, "event_id", "left").select(
        "file_name", "line_no", F.coalesce("_stored", F.lit(False)).alias("_stored"), F.lit(True).alias("_winner")
    )
    status = (
        F.when(F.col("reason").isNotNull(), "rejected")
        .when(F.col("_winner").isNull(), "repeated")
        .when(F.col("_stored"), "stored")
        .otherwise("appended")
    )
    counts = (
        classified.join(winner_keys, ["file_name", "line_no"], "left")
        .withColumn("_status", status)
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("records"),
            *[F.count(F.when(F.col("_status") == s, 1)).alias(s) for s in ["rejected", "repeated", "stored", "appended"]],
        )
    )
    files = lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    return files.join(counts, "file_name", "left").select(
        "file_name",
        "landed_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["records", "rejected", "repeated", "stored", "appended"]],
    )


def resend_conflicts(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch ticks that re-use a stored id with another time, code or rate."""
    hits = stored.join(stored_ids_among(stored, batch), "event_id", "left_semi").select(
        "event_id",
        F.col("event_time").alias("stored_event_time"),
        F.col("ccy_couple").alias("stored_ccy_couple"),
        F.col("rate").alias("stored_rate"),
    )
    incoming = batch.select(
        "event_id",
        F.col("event_time").alias("incoming_event_time"),
        F.col("ccy_couple").alias("incoming_ccy_couple"),
        F.col("rate").alias("incoming_rate"),
    )
    same = (
        F.col("stored_event_time").eqNullSafe(F.col("incoming_event_time"))
        & F.col("stored_ccy_couple").eqNullSafe(F.col("incoming_ccy_couple"))
        & F.col("stored_rate").eqNullSafe(F.col("incoming_rate"))
    )
    return hits.join(incoming, "event_id").filter(~same).select(
        "event_id",
        "stored_event_time",
        "stored_ccy_couple",
        "stored_rate",
        "incoming_event_time",
        "incoming_ccy_couple",
        "incoming_rate",
    )


def null_field_records(records: DataFrame) -> DataFrame:
    """Records with a null field, and the first one in column order (the strict insert's check)."""
    first_null = (
        F.when(F.col("event_id").isNull(), "event_id")
        .when(F.col("event_time").isNull(), "event_time")
        .when(F.col("ccy_couple").isNull(), "ccy_couple")
        .when(F.col("rate").isNull(), "rate")
    )
    return records.select("file_name", "line_no", first_null.alias("first_null")).filter(
        F.col("first_null").isNotNull()
    )


def header_audit(lines: DataFrame) -> DataFrame:
    """Per file: header text, column count, standard or not, all four names present, CRLF, records.

    One aggregation over the lines; no join.
    """
    header = drop_trailing_cr("line")
    names = _split(header)
    has_all = F.forall(F.array(*[F.lit(n) for n in TICK_FIELDS]), lambda n: F.array_contains(names, n))
    return lines.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, header)).alias("header"),
        F.max(F.when(F.col("line_no") == 1, F.size(names))).cast("int").alias("n_columns"),
        F.max(F.when(F.col("line_no") == 1, header == F.lit(STANDARD_HEADER))).alias("standard"),
        F.max(F.when(F.col("line_no") == 1, has_all)).alias("has_all"),
        F.max(F.col("line").endswith("\r")).alias("crlf"),
        F.count(F.when(F.col("line_no") > 1, 1)).alias("records"),
        F.min("landed_at").alias("landed_at"),
    )


def relanded_files(lines: DataFrame) -> DataFrame:
    """Files landed again in full: same line count and text at every line number.

    Each file gets an order-free fingerprint (line count plus two independent
    64-bit hash folds over its numbered lines), computed by a combinable
    aggregate, so no file is ever gathered in one place. Files with equal
    fingerprints are candidates; each non-original is then checked line by
    line against its group's original only, never against every other member.
    """
    text = drop_trailing_cr("line")
    h1 = F.xxhash64(F.col("line_no"), text)
    h2 = F.xxhash64(F.lit("tickboard"), text, F.col("line_no"))
    prints = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.bit_xor(h1).alias("_h1"),
        F.sum(h2.cast("decimal(38,0)")).alias("_h2"),
        F.min("landed_at").alias("landed_at"),
    )
    group = ["lines", "_h1", "_h2"]
    originals = prints.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_members"),
        F.min_by(F.struct("file_name", "landed_at"), F.struct("landed_at", "file_name")).alias("_orig"),
    ).filter(F.col("_members") > 1)
    candidates = prints.join(originals, group).filter(F.col("file_name") != F.col("_orig.file_name")).select(
        "file_name",
        F.col("_orig.file_name").alias("original"),
        "lines",
        (F.unix_millis("landed_at") - F.unix_millis(F.col("_orig.landed_at"))).alias("delay_ms"),
    )
    copy_lines = lines.join(candidates.select("file_name", "original"), "file_name").select(
        "file_name", "original", "line_no", text.alias("_text")
    )
    orig_lines = lines.join(
        candidates.select(F.col("original").alias("file_name")).distinct(), "file_name", "left_semi"
    ).select(F.col("file_name").alias("original"), "line_no", text.alias("_orig_text"))
    matched = (
        copy_lines.join(orig_lines, ["original", "line_no"])
        .filter(F.col("_text") == F.col("_orig_text"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("_matched"))
    )
    return (
        candidates.join(matched, "file_name")
        .filter(F.col("_matched") == F.col("lines"))
        .select("file_name", "original", "lines", "delay_ms")
    )


def misfiled_records(valid: DataFrame) -> DataFrame:
    """Valid records whose event time lies outside the minute their file's name covers."""
    fm = file_minute_ms("file_name")
    return (
        valid.withColumn("file_minute_ms", fm)
        .filter((F.col("event_time") < F.col("file_minute_ms")) | (F.col("event_time") >= F.col("file_minute_ms") + MINUTE_MS))
        .select(
            "file_name",
            "line_no",
            "event_id",
            "event_time",
            "file_minute_ms",
            (F.col("event_time") - F.col("file_minute_ms")).alias("offset_ms"),
        )
    )


def landing_delays(lines: DataFrame) -> DataFrame:
    """Per file: end of its minute, landing time, delay, retry flag and line count."""
    return (
        lines.groupBy("file_name")
        .agg(F.min("landed_at").alias("_landed"), F.count(F.lit(1)).alias("lines"))
        .select(
            "file_name",
            (file_minute_ms("file_name") + MINUTE_MS).alias("minute_end_ms"),
            F.unix_millis("_landed").alias("landed_ms"),
            "lines",
        )
        .select(
            "file_name",
            "minute_end_ms",
            "landed_ms",
            (F.col("landed_ms") - F.col("minute_end_ms")).alias("delay_ms"),
            F.col("file_name").rlike(r"_retry\.csv$").alias("retry"),
            "lines",
        )
    )


def shifted_records(valid: DataFrame) -> DataFrame:
    """Valid records tagged with their run (the file's minute) and the id plus that minute's MM.

    The coded minute job adds the run's minute of the hour to every id it reads.
    """
    run = file_minute_ms("file_name")
    return valid.withColumn("run_ms", run).withColumn(
        "shifted_id", F.col("event_id") + F.floor(F.pmod(F.col("run_ms"), F.lit(HOUR_MS)) / MINUTE_MS).cast("bigint")
    )


def minute_runs_outcome(valid: DataFrame, stored: DataFrame) -> DataFrame:
    """Every valid record's fate over the minute runs taken in time order.

    A run appends, per shifted id, its first record by arrival order unless the
    id is already in the log, which holds the stored rows and every earlier
    run's appends. So a shifted id not in the stored table is appended exactly
    once, by the earliest run that carries it, from that run's first record;
    other records of that run lose to it ('batch') and records of later runs
    find it stored ('stored'). That lets all runs be decided by one aggregate
    per shifted id instead of one job per run. Output: the record columns plus
    shifted_id and ``outcome`` in ('appended', 'batch', 'stored').
    """
    recs = shifted_records(valid)
    per_id = recs.groupBy("shifted_id").agg(
        F.min("run_ms").alias("_first_run"),
        F.min_by(F.struct("file_name", "line_no"), F.struct("run_ms", *ARRIVAL_ORDER)).alias("_winner"),
    )
    hits = stored.select(F.col("event_id").alias("shifted_id")).join(
        per_id.select("shifted_id"), "shifted_id", "left_semi"
    ).distinct().withColumn("_in_log", F.lit(True))
    decided = per_id.join(hits, "shifted_id", "left")
    outcome = (
        F.when(F.col("_in_log").isNotNull(), "stored")
        .when((F.col("file_name") == F.col("_winner.file_name")) & (F.col("line_no") == F.col("_winner.line_no")), "appended")
        .when(F.col("run_ms") == F.col("_first_run"), "batch")
        .otherwise("stored")
    )
    return recs.join(decided, "shifted_id").withColumn("outcome", outcome).drop("_first_run", "_winner", "_in_log")


def corrected_rates(records: DataFrame, log: DataFrame) -> DataFrame:
    """The rates that valid ``records`` re-send for ticks of ``log``: the tick's columns and ``new_rate``.

    A re-send has a stored tick's id, time and exact code, and a positive rate. Of several for an id, the last to land
    holds, then the last by file name and line.
    """
    tick = ["event_id", "event_time", "ccy_couple"]
    sent = records.where(is_valid_rate("rate")).join(log.select(*tick), tick, "left_semi")
    return sent.groupBy(*tick).agg(F.max_by("rate", F.struct("landed_at", "file_name", "line_no")).alias("new_rate"))


def with_corrections(ticks: DataFrame, corrections: DataFrame) -> DataFrame:
    """``ticks`` with the rates of ``corrections`` in place of their own."""
    tick = ["event_id", "event_time", "ccy_couple"]
    return ticks.join(corrections, tick, "left").select(*tick, F.coalesce("new_rate", "rate").alias("rate"))
