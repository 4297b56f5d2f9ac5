"""Topic messages: decoding, defaults, quarantine, redeliveries and feed health.

A message value is parsed once into a VARIANT with ``try_parse_json``, which
keeps each JSON value's kind (integer, decimal, double, string, null). That is
what lets the decoder tell an integer id from a quoted one and a numeric rate
from a string, exactly and inside the JVM, without a Python parser.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickboard.functions.fence import fenced
from tickboard.functions.times import epoch_seconds_to_ms
from tickboard.operators.sequence import with_previous
from tickboard.schemas import TICK_COLUMNS

# Absent message fields take these values in the message-driven job.
DEFAULTS = {"event_id": 0, "event_time": 0, "ccy_couple": "Undefined!", "rate": 0.0}

# Arrival order of messages: the broker's time, then the position in the topic.
ARRIVAL_ORDER = ["broker_time", "msg_partition", "msg_offset"]

# A message's place, by which a quarantined one is known again.
QUARANTINE_KEYS = ["topic", "msg_partition", "msg_offset"]

_INTEGER_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_DECIMAL_STRING = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def _kind(v: Column, field: str) -> Column:
    """Kind name of a field of a variant object: BIGINT, DECIMAL(p,s), DOUBLE, STRING, VOID or null when absent."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def _is_number_kind(kind: Column) -> Column:
    return kind.isin(*_INTEGER_KINDS, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def _present(kind: Column) -> Column:
    return kind.isNotNull() & (kind != "VOID")


def _with_json_value(messages: DataFrame, out: str) -> DataFrame:
    """Add ``out``: the message value as a VARIANT if it is UTF-8 text of one complete JSON value, else null.

    The parser stops after the first value and ignores what follows. The text is therefore
    parsed as the first element of an array whose second is a hash of the text; anything
    after the value moves or hides that hash. The array is a column of its own, since an
    expression that names it twice would parse it twice.
    """
    text = F.col("value").cast("string")
    mark = F.xxhash64(text).cast("string")
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")))
    paired = messages.withColumn("_pair", F.when(F.col("value").isNotNull() & F.is_valid_utf8(text), pair))
    value = F.when(F.try_variant_get("_pair", "$[1]", "string") == mark, F.try_variant_get("_pair", "$[0]", "variant"))
    return paired.withColumn(out, value).drop("_pair")


def decode_messages(messages: DataFrame, time_unit: str = "s") -> DataFrame:
    """Decode message values into tick fields, without defaults.

    ``parsed`` is true for a UTF-8 JSON object whose present fields have the
    right kind. ``event_time`` arrives as epoch seconds and becomes
    ``floor(seconds * 1000)``, computed in decimal; with ``time_unit="ms"`` it
    arrives in milliseconds. A time beyond 64 bits is a bad field. Absent or
    null fields stay null; an unparsed message has all four null. Also returns ``reason`` for
    unparsed messages: 'null_value', 'bad_json' or 'bad_field'.
    """
    fields = ["event_id", "event_time", "ccy_couple", "rate"]
    # Parse once, then derive every kind from the parsed column.
    staged = _with_json_value(messages, "_v")
    v = F.col("_v")
    staged = staged.select(
        "*",
        F.schema_of_variant(v).alias("_top"),
        *[_kind(v, f).alias(f"_k_{f}") for f in fields],
        F.try_variant_get(v, "$.rate", "string").alias("_rate_text"),
    )
    k = {f: F.col(f"_k_{f}") for f in fields}
    is_object = F.coalesce(F.col("_top").startswith("OBJECT"), F.lit(False))
    ok_id = ~_present(k["event_id"]) | k["event_id"].isin(*_INTEGER_KINDS)
    number = F.try_variant_get(v, "$.event_time", "decimal(38,18)")
    time_ms = epoch_seconds_to_ms(number) if time_unit == "s" else F.floor(number).try_cast("bigint")
    ok_time = ~_present(k["event_time"]) | (_is_number_kind(k["event_time"]) & time_ms.isNotNull())
    ok_code = ~_present(k["ccy_couple"]) | (k["ccy_couple"] == "STRING")
    ok_rate = (
        ~_present(k["rate"])
        | _is_number_kind(k["rate"])
        | ((k["rate"] == "STRING") & F.col("_rate_text").rlike(_DECIMAL_STRING))
    )
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(~is_object, "bad_json")
        .when(~(ok_id & ok_time & ok_code & ok_rate), "bad_field")
    )
    staged = staged.withColumn("reason", fenced(reason))
    parsed = F.col("reason").isNull()
    rate_value = F.when(k["rate"] == "STRING", F.col("_rate_text").try_cast("double")).otherwise(
        F.try_variant_get(v, "$.rate", "double")
    )
    return staged.select(
        *messages.columns,
        parsed.alias("parsed"),
        F.when(parsed, F.try_variant_get(v, "$.event_id", "bigint")).alias("event_id"),
        F.when(parsed, time_ms).alias("event_time"),
        F.when(parsed, F.try_variant_get(v, "$.ccy_couple", "string")).alias("ccy_couple"),
        F.when(parsed, rate_value).alias("rate"),
        "reason",
    )


def fill_defaults(decoded: DataFrame) -> DataFrame:
    """Parsed messages only, with every null field replaced by its default."""
    return decoded.filter(F.col("parsed")).select(
        *[c for c in decoded.columns if c not in TICK_COLUMNS + ["parsed", "reason"]],
        *[F.coalesce(F.col(c), F.lit(DEFAULTS[c])).alias(c) for c in TICK_COLUMNS],
    )


def decoded_ticks(decoded: DataFrame) -> DataFrame:
    """Ticks of already decoded messages (see :func:`decode_messages`), with arrival columns."""
    return fill_defaults(decoded).select(*ARRIVAL_ORDER, *TICK_COLUMNS)


def message_ticks(messages: DataFrame) -> DataFrame:
    """Ticks of a message table or stream as the message-driven job takes them, with arrival columns."""
    return decoded_ticks(decode_messages(messages))


def undecodable(decoded: DataFrame) -> DataFrame:
    """Already decoded messages that failed, with the raw value and the reason."""
    return decoded.filter(~F.col("parsed")).select(*QUARANTINE_KEYS, "broker_time", "value", "reason")


def quarantined_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, with the raw value and the reason."""
    return undecodable(decode_messages(messages))


def redeliveries(messages: DataFrame) -> DataFrame:
    """Groups of messages with identical key and value bytes (null keys equal each other)."""
    return (
        messages.filter(F.col("value").isNotNull())
        .groupBy("key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("msg_partition", "msg_offset")).alias("_first"),
            F.min("broker_time").alias("first_broker_time"),
            F.max("broker_time").alias("last_broker_time"),
        )
        .filter(F.col("copies") > 1)
        .select(
            F.col("_first.msg_partition").alias("first_partition"),
            F.col("_first.msg_offset").alias("first_offset"),
            "copies",
            "first_broker_time",
            "last_broker_time",
        )
    )


def key_restarts(messages: DataFrame, width: int = 1 << 20) -> DataFrame:
    """Messages where the producer's counter key starts again from 1.

    Only keys that are plain base-10 integer text count. A key of 1 is a
    restart unless it is the partition's first counted message or a
    redelivery of an earlier (key, value) of the partition. The previous
    counted key comes from a bucketed ordered scan over offsets, so a topic
    partition is never read by a single task.
    """
    key_text = F.col("key").cast("string")
    counted = messages.filter(F.col("key").isNotNull() & F.is_valid_utf8(key_text) & key_text.rlike(r"^[0-9]+\z")).select(
        "msg_partition", "msg_offset", "broker_time", "key", "value", key_text.try_cast("bigint").alias("key_n")
    )
    ordered = with_previous(counted, ["msg_partition"], "msg_offset", ["key_n"], width)
    firsts = (
        counted.filter(F.col("key_n") == 1)
        .groupBy("msg_partition", "key", "value")
        .agg(F.min("msg_offset").alias("_first_offset"))
        .toDF("_partition", "_key", "_value", "_first_offset")
    )
    same = (F.col("msg_partition") == F.col("_partition")) & (F.col("key") == F.col("_key")) & F.col("value").eqNullSafe(F.col("_value"))
    ones = ordered.filter((F.col("key_n") == 1) & F.col("prev").isNotNull())
    return (
        ones.join(firsts, same, "left")
        .filter(F.col("msg_offset") == F.col("_first_offset"))
        .select("msg_partition", "msg_offset", "broker_time", F.col("prev.key_n").alias("prev_key"))
    )


def offset_coverage(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset range, offsets missing inside it, broker-time range."""
    return (
        messages.groupBy("topic", "msg_partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.min("broker_time").alias("first_broker_time"),
            F.max("broker_time").alias("last_broker_time"),
        )
        .select(
            "topic",
            "msg_partition",
            "messages",
            "first_offset",
            "last_offset",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing"),
            "first_broker_time",
            "last_broker_time",
        )
    )


def lag_by_pair(ticks: DataFrame, late_ms: int = 60_000) -> DataFrame:
    """Per pair: deliveries, smallest and largest broker lag, and deliveries later than ``late_ms``."""
    lag = F.unix_millis("broker_time") - F.col("event_time")
    return (
        ticks.filter(F.col("event_time") != 0)
        .withColumn("lag_ms", lag)
        .groupBy("ccy_couple")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("lag_ms").alias("min_lag_ms"),
            F.max("lag_ms").alias("max_lag_ms"),
            F.count(F.when(F.col("lag_ms") > late_ms, 1)).alias("late"),
        )
    )


def first_per_id(ticks: DataFrame, order=ARRIVAL_ORDER) -> DataFrame:
    """One tick per event_id: its first arrival by ``order``."""
    picked = ticks.groupBy("event_id").agg(
        F.min_by(F.struct("event_time", "ccy_couple", "rate"), F.struct(*order)).alias("_t")
    )
    return picked.select("event_id", "_t.event_time", "_t.ccy_couple", "_t.rate")


def id_conflicts(messages: DataFrame) -> DataFrame:
    """Messages that carry an id already seen on their topic with another time, pair or rate.

    An ingest keeps the first message of an id and drops the others unseen. Each such message is returned
    with its own values and the first one's. Messages that cannot be decoded or have no id take no part.
    """
    decoded = decode_messages(messages)
    ticks = fill_defaults(decoded.where(F.col("event_id").isNotNull()))
    values = ["event_time", "ccy_couple", "rate"]
    first = ticks.groupBy(F.col("topic").alias("_topic"), F.col("event_id").alias("_id")).agg(
        F.min_by(F.struct(*values), F.struct(*ARRIVAL_ORDER)).alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    # Ids sent once need no comparison.
    same_id = F.col("topic").eqNullSafe(F.col("_topic")) & (F.col("event_id") == F.col("_id"))
    met = ticks.join(first.where("_n > 1"), same_id).where(F.struct(*values) != F.col("_first"))
    return met.select(*QUARANTINE_KEYS, "event_id", *values, *[F.col(f"_first.{v}").alias(f"first_{v}") for v in values])


def encode_messages(ticks: DataFrame, key: str = "event_id") -> DataFrame:
    """Keyed JSON messages of ticks: key is the ``key`` column as JSON text, value a four-field object.

    ``to_json`` writes the id as a JSON integer, all 64 bits, and escapes the code.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in TICK_COLUMNS]))
    return ticks.select(
        F.encode(F.col(key).cast("string"), "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
    )
