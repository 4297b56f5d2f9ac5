"""Connected components of a graph of links, by alternating star contraction.

Each round hangs every node's larger neighbours on its smallest one, then every
node and its smaller neighbours on the smallest of those. The graph keeps its
components and ends as stars around each component's smallest node, after a few
rounds even for long chains. Rounds are written tables, so a lost executor
repeats one round at most.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickboard.llm.staging import staged


def _hung_on_smallest(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``links`` (a, b) with ``low``, the smallest of ``a`` and all its ``b``; and the table of each ``a`` with it."""
    smallest = links.groupBy(F.col("a").alias("a_of")).agg(F.min("b").alias("b")).select("a_of", F.least("a_of", "b").alias("low"))
    return links.join(smallest, F.col("a") == F.col("a_of")), smallest


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) with a link to another; a component is named by its smallest node."""
    stars = staged(links.where(F.col("a") != F.col("b")).select("a", "b").distinct(), "links")
    before = None
    while True:
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger, _ = _hung_on_smallest(both)
        downward = larger.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smaller, smallest = _hung_on_smallest(downward)
        hung = smaller.where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = staged(hung.unionAll(smallest.toDF("a", "b")).distinct(), "links")
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    roots = stars.select(F.col("b").alias("node")).distinct()
    return stars.toDF("node", "component").unionAll(roots.select("node", F.col("node").alias("component")))
