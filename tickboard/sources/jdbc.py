"""Tick tables kept in a relational database (PostgreSQL or any JDBC source).

Deployments that keep the log, the baseline and the board in a database use
these to move them in and out of Spark:

* :func:`read_jdbc` reads a table in parallel: the database reports the
  bounds of a numeric column, and Spark splits that range into
  ``num_partitions`` range queries, each run by one task.
* :func:`copy_jdbc_tables` lands database tables as Parquet in a tables
  folder, after which every job of :mod:`tickboard.plans` runs on them.
* :func:`write_jdbc_snapshot` replaces a whole table (baseline or board) with
  a result, truncating instead of dropping so the table keeps its keys and
  grants.
* :func:`append_new_jdbc` is insert-or-ignore into the log: the batch ids are
  anti-joined with the ids the table holds, and only new rows are appended.

The JDBC driver jar (for PostgreSQL, ``org.postgresql:postgresql``) must be on
the cluster's class path, for example through ``spark.jars.packages``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickboard.schemas import BOARD_COLUMNS, TICK_COLUMNS
from tickboard.sources.tables import table_path

# The tables of a tick deployment and the column that splits each one for parallel reads.
TABLE_SPLIT_COLUMNS = {"rate_event": "event_time", "comparable_rate": "event_time", "display_rate": "id"}


def _reader(spark: SparkSession, url: str, properties: dict[str, str]):
    return spark.read.format("jdbc").option("url", url).options(**properties)


def range_partition_options(lower: int, upper: int, column: str, num_partitions: int) -> dict[str, str]:
    """Options for a range-partitioned JDBC read of ``column`` over ``[lower, upper]``.

    Spark turns them into ``num_partitions`` queries with ``WHERE column >= a AND
    column < b`` strides; the first and last strides are open-ended, so rows
    outside the bounds are still read. A range narrower than ``num_partitions``
    gets one partition per value.
    """
    parts = max(1, min(int(num_partitions), int(upper) - int(lower) + 1))
    return {
        "partitionColumn": column,
        "lowerBound": str(int(lower)),
        "upperBound": str(int(upper)),
        "numPartitions": str(parts),
    }


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str]) -> tuple | None:
    """Smallest and largest ``column`` of ``table``, computed by the database; None for an empty table."""
    query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
    row = _reader(spark, url, properties).option("query", query).load().first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    split_column: str | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table``, split into range queries on ``split_column`` when one is given.

    ``num_partitions`` defaults to the session's default parallelism. Filters
    and column selections on the result are sent to the database as the
    ``WHERE`` clause and select list of every range query.
    """
    reader = _reader(spark, url, properties).option("dbtable", table).option("fetchsize", str(fetch_size))
    if split_column:
        bounds = column_bounds(spark, url, table, split_column, properties)
        if bounds is not None:
            parts = num_partitions or spark.sparkContext.defaultParallelism
            reader = reader.options(**range_partition_options(bounds[0], bounds[1], split_column, parts))
    return reader.load()


def copy_jdbc_tables(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    tables_dir: str,
    tables: tuple[str, ...] = ("rate_event", "comparable_rate"),
    num_partitions: int | None = None,
) -> list[str]:
    """Land database tables as Parquet tables in ``tables_dir``; return the paths written.

    Each table is read in parallel on its split column and written with
    ``errorifexists``, so an existing copy is never overwritten in place.
    """
    written = []
    for name in tables:
        df = read_jdbc(spark, url, name, properties, TABLE_SPLIT_COLUMNS.get(name), num_partitions)
        columns = BOARD_COLUMNS if name == "display_rate" else TICK_COLUMNS
        path = table_path(tables_dir, name)
        df.select(*columns).write.mode("errorifexists").parquet(path)
        written.append(path)
    return written


def write_jdbc_snapshot(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10_000) -> None:
    """Replace every row of ``table`` with ``df``; an empty ``df`` clears it.

    The table is truncated, then each task inserts its rows in batches in its
    own transaction. Readers can see a partly written table while that runs,
    so the board should be published from a result small enough for one
    partition, which :func:`write_board_jdbc` ensures.
    """
    (
        df.write.format("jdbc")
        .option("url", url)
        .options(**properties)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .mode("overwrite")
        .save()
    )


def write_board_jdbc(board: DataFrame, url: str, properties: dict[str, str], table: str = "display_rate") -> None:
    """Publish a board: one row per active pair, written by one task in one transaction."""
    write_jdbc_snapshot(board.select(*BOARD_COLUMNS).coalesce(1), url, table, properties)


def append_new_jdbc(
    ticks: DataFrame,
    url: str,
    properties: dict[str, str],
    table: str = "rate_event",
    num_partitions: int | None = None,
) -> None:
    """Append the ticks whose id ``table`` does not hold yet.

    ``ticks`` must hold one row per id. The stored ids are read in parallel
    and semi-joined with the batch's ids, so only the hits meet the batch in
    the anti join. A task retried after its transaction committed would
    insert its rows again; a primary key on ``event_id`` turns that into an
    error instead of a repeated tick.
    """
    spark = ticks.sparkSession
    batch = ticks.select(*TICK_COLUMNS)
    stored = read_jdbc(spark, url, table, properties, "event_id", num_partitions).select("event_id")
    hits = stored.join(batch.select("event_id"), "event_id", "left_semi")
    new = batch.join(hits, "event_id", "left_anti")
    new.write.format("jdbc").option("url", url).options(**properties).option("dbtable", table).mode("append").save()
