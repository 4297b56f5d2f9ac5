"""Schemas of the tick log, the baseline, the board and the topic messages."""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TICK_COLUMNS = ["event_id", "event_time", "ccy_couple", "rate"]

# One tick: an id, an event time in epoch milliseconds, a pair code and a rate.
# The baseline table (comparable_rate) has the same shape.
TICK_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("event_time", LongType()),
        StructField("ccy_couple", StringType()),
        StructField("rate", DoubleType()),
    ]
)

# Ticks as the store writes them, in a folder for each UTC date.
WRITTEN_TICK_SCHEMA = StructType([*TICK_SCHEMA.fields, StructField("event_date", DateType())])

BOARD_COLUMNS = ["id", "ccy_couple", "rate", "change"]

BOARD_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("ccy_couple", StringType()),
        StructField("rate", DoubleType()),
        StructField("change", DoubleType()),
    ]
)

# Raw topic records as a Kafka source (or a folder of its dumps) delivers them.
MESSAGE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("msg_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("broker_time", TimestampType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)

# Landed CSV files stored one text line per row.
FILE_LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
        StructField("landed_at", TimestampType()),
    ]
)

JOB_RUN_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("job", StringType()),
        StructField("run_name", StringType()),
        StructField("logical_time", TimestampType()),
        StructField("start_time", TimestampType()),
        StructField("end_time", TimestampType()),
        StructField("state", StringType()),
        StructField("try_number", IntegerType()),
    ]
)
