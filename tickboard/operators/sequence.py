"""Ordered scans within a key without putting a whole key into one task.

A window ``partitionBy(key).orderBy(t)`` sends every row of a key to one task,
and one pair can hold a large share of all ticks. These helpers split each
key into buckets of its ordering column, run the window within (key, bucket),
and stitch bucket edges from a small per-bucket summary: one row per key and
bucket, so the stitching window and join stay tiny at any volume.
Where only the gaps between rows count, ``steps_between_buckets`` and
``steps_within_buckets`` give them without joining the edges back.

Rows are shuffled once, by key and bucket. A caller that chains helpers keeps
the bucket column (``keep_bucket=True``) so the next helper reuses that
partitioning instead of shuffling the rows again, and a caller that needs
distinct rows first dedupes within the same shuffle (``distinct=True``).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickboard.operators.rate_series import stretch_start

BUCKET, NUMBER = "_bucket", "_number"
ROWS_PER_TASK = 1_000_000


def _bucket(order: str, width: int):
    return F.floor(F.col(order) / F.lit(width)).cast("bigint")


def _bucketed(df: DataFrame, keys: list[str], order: str, width: int, distinct: bool) -> DataFrame:
    """``df`` hash-partitioned by a column that holds keys and bucket, reusing the one made by an earlier helper.

    Keys and bucket are one value, which is never null even where a key is. Windows, groups and
    joins on it therefore all accept the same partitioning, and null keys match each other. Keys
    are shuffled only within it.
    """
    made = df.schema[BUCKET].dataType.names if BUCKET in df.columns else []
    d = df
    if made != [*keys, NUMBER]:
        number = F.col(f"{BUCKET}.{NUMBER}") if made else _bucket(order, width)
        columns = [c for c in df.columns if c != BUCKET]
        dealt = df.withColumn(BUCKET, F.struct(*keys, number.alias(NUMBER))).drop(*keys).repartition(BUCKET)
        d = dealt.select(*[F.col(f"{BUCKET}.{c}") if c in keys else c for c in columns], BUCKET)
    if distinct:
        # The bucket is a function of the order column, so this is distinct on
        # (keys, order) and runs inside the partitions just made.
        d = d.dropDuplicates([BUCKET, order])
    return d


def _in_order(keys: list[str]) -> WindowSpec:
    """The window over a key's buckets, one summary row each."""
    return Window.partitionBy(*[f"{BUCKET}.{k}" for k in keys]).orderBy(f"{BUCKET}.{NUMBER}")


def _with_edges(d: DataFrame, edges: DataFrame) -> DataFrame:
    """Left-join each row with its bucket's ``_edge``.

    Edges are hashed, one row for each bucket of a task, since that leaves the rows in the order
    in which the window sorted them. A merge join would sort them before and the next window after it.
    """
    return d.join(edges.withColumnRenamed(BUCKET, "_of").hint("shuffle_hash"), F.col(BUCKET) == F.col("_of"), "left").drop("_of")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    carry: Sequence[str],
    width: int,
    out: str = "prev",
    distinct: bool = False,
    keep_bucket: bool = False,
) -> DataFrame:
    """Add ``out``: a struct of ``order`` and ``carry`` from the previous row of the same keys.

    ``order`` must be unique within ``keys`` (``distinct=True`` makes the rows
    distinct on keys and ``order`` first, for inputs without ``carry``); the
    first row of a key gets null.
    """
    keys = list(keys)
    row = F.struct(order, *carry)
    d = _bucketed(df, keys, order, width, distinct)
    last = d.groupBy(BUCKET).agg(F.max_by(row, F.col(order)).alias("_last"))
    d = d.withColumn("_in_bucket", F.lag(row).over(Window.partitionBy(BUCKET).orderBy(order)))
    edges = last.select(BUCKET, F.lag("_last").over(_in_order(keys)).alias("_edge"))
    joined = _with_edges(d, edges).withColumn(out, F.coalesce("_in_bucket", "_edge"))
    return joined.drop("_in_bucket", "_edge", *([] if keep_bucket else [BUCKET]))


def with_running_max(
    df: DataFrame, keys: Sequence[str], order: str, value: str, width: int, out: str, keep_bucket: bool = False
) -> DataFrame:
    """Add ``out``: the largest non-null ``value`` over rows of the same keys up to and including this one."""
    keys = list(keys)
    d = _bucketed(df, keys, order, width, distinct=False)
    last = d.groupBy(BUCKET).agg(F.max(value).alias("_bucket_max"))
    w = Window.partitionBy(BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_in_bucket", F.max(value).over(w))
    before = _in_order(keys).rowsBetween(Window.unboundedPreceding, -1)
    edges = last.select(BUCKET, F.max("_bucket_max").over(before).alias("_edge"))
    joined = _with_edges(d, edges).withColumn(out, F.greatest("_in_bucket", "_edge"))
    return joined.drop("_in_bucket", "_edge", *([] if keep_bucket else [BUCKET]))


def steps_between_buckets(df: DataFrame, keys: Sequence[str], order: str, width: int) -> DataFrame:
    """Rows (keys, ``since``, ``until``): consecutive values of ``order`` that lie in different stretches of ``width``.

    Every task reduces its rows to the ends of stretches before anything is shuffled.
    Two values in one stretch are less than ``width`` apart.
    """
    ends = df.groupBy(*keys, stretch_start(order, width).alias(BUCKET)).agg(F.min(order).alias("until"), F.max(order).alias("_last"))
    since = F.lag("_last").over(Window.partitionBy(*keys).orderBy(BUCKET))
    return ends.select(*keys, since.alias("since"), "until").where("since is not null")


def steps_within_buckets(df: DataFrame, keys: Sequence[str], order: str, width: int) -> DataFrame:
    """Rows (keys, ``since``, ``until``): consecutive different values of ``order`` that lie in the same stretch of ``width``.

    The rows are counted first and dealt over as many tasks as they need, so what one task sorts
    doesn't grow with the input.
    """
    spark = df.sparkSession
    n_tasks = max(spark.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))
    dealt = df.select(*keys, F.col(order).alias("until"), stretch_start(order, width).alias(BUCKET)).repartition(n_tasks, *keys, BUCKET)
    since = F.lag("until").over(Window.partitionBy(*keys, BUCKET).orderBy("until"))
    return dealt.select(*keys, since.alias("since"), "until").where("since < until")


def numbered(df: DataFrame, by: str, order: Sequence[str], width: int, out: str) -> DataFrame:
    """Add ``out``: the place of each row in ``order``, from 1, without gaps.

    ``order`` must tell all rows apart and be in line with ``by``, a number: rows are ordered in
    stretches of ``width`` of it, and the stretches' counts are added up.
    """
    d = df.withColumn(BUCKET, _bucket(by, width))
    counts = d.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_count"))
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    edges = counts.select(F.col(BUCKET).alias("_of"), F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(BUCKET).orderBy(*order))
    placed = d.withColumn("_inside", inside).join(edges, F.col(BUCKET) == F.col("_of"))
    return placed.withColumn(out, F.col("_before") + F.col("_inside")).drop(BUCKET, "_inside", "_of", "_before")
