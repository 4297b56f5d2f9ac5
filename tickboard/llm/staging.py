"""Tables written once to the shared checkpoint folder and read back, so later jobs don't repeat their work."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tickboard.session import new_work_dir


# Folders written since each unfinished call of ``staged_alone`` began.
_passing: list[list[str]] = []


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the session's checkpoint folder and read again."""
    path = new_work_dir(df.sparkSession, purpose)
    if _passing:
        _passing[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged_alone(spark: SparkSession, made: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """The table that ``made`` returns, staged. The tables that ``made`` staged on its way are removed afterwards."""
    _passing.append([])
    try:
        path = new_work_dir(spark, purpose)
        df = made()
        df.write.parquet(path)
    finally:
        for folder in _passing.pop():
            place = spark._jvm.org.apache.hadoop.fs.Path(folder)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
    if _passing:
        _passing[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, most_values: int = 2_000_000) -> DataFrame:
    """``table``, a written table of numbers, to be sent to every task if it holds at most ``most_values`` of them, 16 MB.

    Arrays, of numbers or of structs of them, count by their lengths. Joined to texts, such a
    table spares their shuffle. Larger ones are joined as Spark sees fit.
    """
    held = F.lit(0).cast("long")
    for field in table.schema:
        if isinstance(field.dataType, ArrayType):
            inner = field.dataType.elementType
            held = held + F.greatest(F.size(field.name), F.lit(0)) * (len(inner) if isinstance(inner, StructType) else 1)
        else:
            held = held + F.lit(1)
    return F.broadcast(table) if (table.agg(F.sum(held)).first()[0] or 0) <= most_values else table


def send_few_texts_at_once(spark: SparkSession, rows: int = 1000, size: int = 4 << 20) -> None:
    """Lowers the session's limits of a batch for Python to ``rows`` and ``size`` bytes, for queries over texts.

    A batch is held several times over, in the executor and in its Python processes. Spark's
    own limits of 10,000 rows and 64 MB are made for short ones. A text is never parted.
    """
    for name, most in (("maxRecordsPerBatch", rows), ("maxBytesPerBatch", size)):
        name = f"spark.sql.execution.arrow.{name}"
        now = spark.conf.get(name).removesuffix("b")
        if not (now.lstrip("-").isdigit() and 0 < int(now) <= most):
            spark.conf.set(name, str(most))
