"""Landed tick files: real CSV folders, or their lines stored as rows.

Jobs work on a table of lines (file_name, line_no, line, landed_at), so
header binding, validation and first-row-wins ordering are plain DataFrame
work. :func:`read_landed_csv` builds that table from a landing folder with
Spark's text reader, numbering the lines of each file in order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.schemas import FILE_LINE_SCHEMA


def read_landed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every CSV file under ``folder``, numbered from 1, with the file's modification time.

    The ``binaryFile`` reader gives each file as one value, so numbering its lines
    happens within the task that read it, never across files.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(F.col("path").alias("file_name"), F.col("modificationTime").alias("landed_at"), F.col("content"))
    )
    lines = files.select(
        "file_name",
        "landed_at",
        F.posexplode(F.split(F.regexp_replace(F.col("content").cast("string"), r"\n\z", ""), "\n", -1)).alias("_pos", "line"),
    )
    return lines.select("file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line", "landed_at")


def read_line_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream a table of landed lines (one Parquet folder, or one file through a glob of itself)."""
    from tickboard.sources.topic import stream_path

    return spark.readStream.schema(FILE_LINE_SCHEMA).parquet(stream_path(path))
