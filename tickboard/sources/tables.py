"""Reading the stored tables of a tables folder."""

from pyspark.sql import DataFrame, SparkSession

from tickboard.schemas import TICK_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_ticks(spark: SparkSession, tables_dir: str, name: str = "rate_event") -> DataFrame:
    """Read a tick-shaped table (the log or the baseline) with its four columns."""
    return read_table(spark, tables_dir, name).select(*TICK_COLUMNS)
