"""The tick topic: reading messages as a batch or a stream, and publishing ticks.

A Kafka topic is read with Spark's ``kafka`` source and its columns renamed to
the message layout (topic, msg_partition, msg_offset, broker_time, key,
value). A table of dumped messages in that layout reads the same way, as a
batch or as a file stream, which is how jobs are replayed and tested.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.schemas import MESSAGE_SCHEMA


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_time"),
        "key",
        "value",
    )


def stream_path(path: str) -> str:
    """A path a file stream can watch: a folder as it is, a single file through a glob of itself."""
    if path.endswith("/") or "*" in path or "[" in path:
        return path
    return path[:-1] + "[" + path[-1] + "]"


def read_message_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream a folder (or one file) of dumped messages in the message layout."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(path))


def read_topic_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Stream a Kafka topic from its oldest offset, in the message layout.

    ``options`` are passed to the ``kafka`` source (``kafka.bootstrap.servers``,
    ``subscribe``, ...); ``startingOffsets`` defaults to ``earliest``.
    """
    opts = {"startingOffsets": "earliest", **options}
    return _from_kafka(spark.readStream.format("kafka").options(**opts).load())


def read_topic(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Read a Kafka topic as a batch, in the message layout."""
    opts = {"startingOffsets": "earliest", **options}
    return _from_kafka(spark.read.format("kafka").options(**opts).load())


def publish(messages: DataFrame, path: str | None = None, kafka_options: dict[str, str] | None = None) -> None:
    """Write key/value messages to a Kafka topic, or append them to a folder of Parquet files."""
    if kafka_options:
        messages.select("key", "value").write.format("kafka").options(**kafka_options).save()
    else:
        messages.select("key", "value").write.mode("append").parquet(path)
