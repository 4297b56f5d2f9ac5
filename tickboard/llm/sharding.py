"""Sharding by sampled splitters.

Documents get an order key that puts equal texts side by side. A size-weighted
sample of keys gives quantile boundaries; records are dealt into the ranges
between them, and overfull ranges are divided by a sample of their own. The
measured range sizes then tell where the shard cuts lie, so shards hold nearly
equal bytes. A cut that would part equal texts moves to their edge, unless that
would shift more than ``SNAP`` of a shard.

Defined results: null text has no bytes; equal rows stand side by side; an
empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickboard.llm.other_columns import keeping_other_columns
from tickboard.llm.running_totals import with_running_totals
from tickboard.llm.staging import staged

ROWS_PER_RANGE = 100_000
MOST_RANGES = 4096
SAMPLES_PER_RANGE = 50
EDGE_STEP = 64
SNAP = 0.02
# The low bits of the order key tell documents with equal texts apart.
TIE_BITS = 24


def order_key() -> Column:
    """A long that orders documents by a hash of the text, then by a hash of the id."""
    text = F.shiftleft(F.xxhash64(F.coalesce(F.col("text"), F.lit(""))), TIE_BITS)
    return text.bitwiseOR(F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - TIE_BITS))


def range_of(key: Column, edges: np.ndarray) -> Column:
    """The number of ``edges``, which ascend, at or below ``key``.

    Written in Spark's own functions: rows hold whole texts, and Python workers would take memory beside them.
    """

    def below(listed: Column) -> Column:
        return F.size(F.filter(listed, lambda edge: edge <= key))

    if not len(edges):
        return F.lit(0)
    # A few edges, evenly spaced, tell which of all to look at.
    full = F.greatest(below(F.lit(edges[::EDGE_STEP])) - 1, F.lit(0)) * EDGE_STEP
    return (full + below(F.slice(F.lit(edges), full + 1, EDGE_STEP))).cast("int")


def weighted_edges(rows: DataFrame, total: int, n_ranges: int) -> np.ndarray:
    """Boundaries of ``n_ranges`` ranges of nearly equal bytes, from a size-weighted key sample.

    A row is drawn with a chance in proportion to its size; the sample holds about
    ``SAMPLES_PER_RANGE`` keys for each range, at most ``MOST_RANGES`` ranges' worth.
    """
    if n_ranges < 2:
        return np.array([], dtype="int64")
    chance = F.col("size") * F.lit(n_ranges * SAMPLES_PER_RANGE / max(total, 1))
    drawn = rows.where(F.pmod(F.xxhash64(F.lit("draw"), "key"), F.lit(1 << 30)) < chance * F.lit(float(1 << 30)))
    keys = np.sort(drawn.select("key").toPandas()["key"].to_numpy(dtype="int64"))
    if not len(keys):
        return keys
    return np.unique(keys[(np.arange(1, n_ranges) * len(keys)) // n_ranges])


def range_sizes(rows: DataFrame, edges: np.ndarray) -> pd.DataFrame:
    """Bytes of each range, at most a few thousand rows."""
    return rows.groupBy(range_of(F.col("key"), edges).alias("span")).agg(F.sum("size").alias("size")).toPandas()


def split_points(rows: DataFrame, n_ranges: int) -> tuple[np.ndarray, pd.DataFrame]:
    """Range boundaries after overfull ranges have been divided, and the bytes of each range."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    edges = weighted_edges(rows, total, n_ranges)
    while True:
        sizes = range_sizes(rows, edges)
        most = 2 * total / max(n_ranges, 1)
        added = []
        for span, size in sizes[sizes["size"] > most].itertuples(index=False):
            inside = rows.where(range_of(F.col("key"), edges) == int(span))
            added.append(weighted_edges(inside, int(size), int(np.ceil(2 * size / most))))
        grown = np.unique(np.concatenate([edges, *added]))
        if len(grown) == len(edges):
            return edges, sizes
        edges = grown


def shard_cuts(rows: DataFrame, n_shards: int, edges: np.ndarray, sizes: pd.DataFrame) -> np.ndarray:
    """The first key of each shard but the first, where the bytes before it reach the shard's share.

    Only the ranges in which a cut lies are read in order.
    """
    by_range = sizes.set_index("span")["size"].reindex(range(len(edges) + 1), fill_value=0).to_numpy(dtype="int64")
    ends = np.cumsum(by_range)
    total = int(ends[-1])
    goals = [total * s // n_shards for s in range(1, n_shards)]
    spans = [int(np.searchsorted(ends, g, side="right")) for g in goals]
    wanted = rows.sparkSession.createDataFrame(
        [(p, g - int(ends[p] - by_range[p])) for p, g in zip(spans, goals, strict=True) if p <= len(edges)], "span_of int, goal long"
    )
    crossed = rows.withColumn("span", range_of(F.col("key"), edges)).where(F.col("span").isin(sorted(set(spans))))
    keys = crossed.groupBy("span", "key").agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("span").orderBy("key")) - F.col("size")
    found = (
        keys.withColumn("before", before)
        .join(F.broadcast(wanted), F.col("span") == F.col("span_of"))
        .groupBy("span", "goal")
        .agg(F.min(F.when(F.col("before") >= F.col("goal"), F.col("key"))).alias("cut"))
        .collect()
    )
    cuts = [r.cut if r.cut is not None else int(edges[r.span]) for r in found if r.cut is not None or r.span < len(edges)]
    return with_equal_texts(rows, np.unique(np.array(cuts, dtype="int64")), SNAP * total / n_shards)


def with_equal_texts(rows: DataFrame, cuts: np.ndarray, most: float) -> np.ndarray:
    """``cuts`` moved to the edge of the equal texts that they part, where that moves at most ``most`` bytes."""
    if not len(cuts):
        return cuts
    parted = rows.sparkSession.createDataFrame([(int(c), int(c) >> TIE_BITS) for c in cuts], "cut long, text_of long")
    earlier = F.col("key") < F.col("cut")
    sides = (
        rows.join(F.broadcast(parted), F.shiftright("key", TIE_BITS) == F.col("text_of"))
        .groupBy("cut")
        .agg(
            F.min("key").alias("first"),
            F.max("key").alias("last"),
            F.coalesce(F.sum(F.when(earlier, F.col("size"))), F.lit(0)).alias("before"),
            F.coalesce(F.sum(F.when(~earlier, F.col("size"))), F.lit(0)).alias("after"),
        )
        .collect()
    )
    moved = {r.cut: r.first if r.before <= r.after else r.last + 1 for r in sides if min(r.before, r.after) <= most}
    return np.unique(np.array([moved.get(int(c), int(c)) for c in cuts], dtype="int64"))


@keeping_other_columns(("doc_id", "text"), ("size", "shard", "slot"))
def shard_documents(docs: DataFrame, n_shards: int = 40) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``size`` (bytes of the text plus 16), ``shard`` and ``slot``.

    Shards hold nearly equal bytes; slots number a shard's rows from 0 without gaps. Columns
    of ``docs`` under those names are replaced.
    """
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long")
    own = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    keyed = docs.select(*own, size.alias("size"), order_key().alias("_key"))
    rows = staged(docs.select(order_key().alias("key"), size.alias("size")), "shard-keys")
    n_ranges = int(min(MOST_RANGES, max(n_shards, rows.count() // ROWS_PER_RANGE)))
    edges, sizes = split_points(rows, n_ranges)
    cuts = shard_cuts(rows, n_shards, edges, sizes) if len(sizes) else edges
    placed = keyed.withColumn("shard", range_of(F.col("_key"), cuts)).withColumn(
        "_range", range_of(F.col("_key"), np.union1d(edges, cuts))
    ).withColumn("_one", F.lit(1))
    slotted = with_running_totals(placed, ["shard"], "_range", ["_key", "doc_id"], {"slot": "_one"})
    return slotted.select(*own, "size", "shard", F.col("slot").cast("long").alias("slot"))
