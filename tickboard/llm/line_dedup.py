"""Removal of lines that repeat an earlier line, exactly or nearly.

A line is the set of its words. It goes if a line before it, by document
id and line number, is at least ``percent`` similar in Jaccard terms, whether
that one stays or not; so the result doesn't depend on the order of work.

The join is exact. The words of each line are ordered from rare to frequent;
similar lines then share a word in their prefixes, as long as the number of
words they may differ in, plus one. Lines of similar length that share a prefix
word, and whose sketches differ little enough, directly or through others, meet in
one task. There, prefixes by local rarity, lengths and positions of shared
words leave few candidates, which are verified from the earliest on.

Defined results: lines without words stay; equal lines are one line of the join;
null text stays null; repeated rows are told apart by nothing, so their lines
are kept or removed alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickboard.llm.components import components
from tickboard.llm.jaccard_join import REGION_ROWS, block_pairs, linked, row_key, set_names, set_rows, sets_of, shingle_sets, with_loads
from tickboard.llm.likely_pairs import BUCKET_SCHEMA, likely_links, prefix_entries
from tickboard.llm.other_columns import keeping_other_columns
from tickboard.llm.rare_prefixes import member_counts, prefix_lengths
from tickboard.llm.staging import broadcast_if_small, staged, staged_alone
from tickboard.llm.word_hashes import ranges, text_chunks


def line_offsets(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each line of a chunk begins (one more entry than lines), and the number of each text's first line."""
    breaks = np.flatnonzero(raw == 10) + 1
    # A text has one line more than line feeds, so an empty text or last line is a line as well.
    merged = np.sort(np.concatenate([offsets, breaks]), kind="stable")
    first = np.arange(len(offsets)) + np.searchsorted(breaks, offsets, side="right")
    return merged, first


def line_sets(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of each line, where each line's begin, and the number of each text's first line."""
    lines, first = line_offsets(raw, offsets)
    return *shingle_sets(raw, lines, 1), first


def earliest_similar(values: np.ndarray, at: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set of all that is similar to it, itself included."""
    n, sizes = len(at) - 1, np.diff(at)
    row = np.repeat(np.arange(n), sizes)
    _, code = np.unique(values, return_inverse=True)
    order = np.lexsort((code, np.bincount(code)[code], row))
    code = code[order]
    line, place = ranges(at[:-1], prefix_lengths(sizes, percent))
    token, position = code[place], place - at[line]
    by_token = np.argsort(token, kind="stable")
    begin = np.searchsorted(token[by_token], np.arange(code.max(initial=-1) + 2))
    first_entry = np.searchsorted(line, np.arange(n + 1))
    members = [np.sort(code[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
    found = np.arange(n)
    shared = np.diff(begin)[token] > 1
    for x in np.unique(line[shared]):
        own = slice(first_entry[x], first_entry[x + 1])
        source, other = ranges(begin[token[own]], np.diff(begin)[token[own]])
        entry = by_token[other]
        y = line[entry]
        rest = np.minimum(sizes[x] - position[own][source], sizes[y] - position[entry])
        # The first shared word and all after it in the shorter rest must suffice; lengths are bounded by the same test.
        able = (y < x) & (100 * np.minimum(sizes[x], sizes[y]) >= percent * np.maximum(sizes[x], sizes[y]))
        able &= linked(sizes[x], sizes[y], rest, percent)
        for candidate in np.unique(y[able]):
            both = np.isin(members[x], members[candidate], assume_unique=True).sum()
            if linked(sizes[x], sizes[candidate], both, percent):
                found[x] = candidate
                break
    return found


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(row_key, lines): the numbers, from 0, of the lines of each document that repeat an earlier line."""
    docs = docs.select("doc_id", "text", row_key().alias("row_key"))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, raw, offsets in text_chunks(batch.column("text")):
                values, at, first = line_sets(raw, offsets)
                worded = np.flatnonzero(np.diff(at))
                text = np.searchsorted(first, worded, side="right") - 1
                own = [batch.column(c).take(pa.array(start + text)) for c in ("doc_id", "row_key")]
                yield pa.RecordBatch.from_arrays([*own, pa.array(worded - first[text]), pa.array(set_names(values, at)[worded])], names=["doc_id", "row_key", "line", "node"])

    lines = staged(docs.select(F.col("doc_id").cast("long"), "row_key", "text").mapInArrow(named, "doc_id long, row_key long, line long, node long"), "lines")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key", "line")
    first = lines.groupBy("node").agg(F.min(place).alias("first"))

    def sets_of_chunk(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return line_sets(raw, offsets)[:2]

    counts = member_counts(docs, sets_of_chunk)
    buckets = docs.select("text").mapInArrow(prefix_entries(sets_of_chunk, counts, percent), BUCKET_SCHEMA)
    related = staged_alone(docs.sparkSession, lambda: components(likely_links(buckets, percent)).toDF("related", "region"), "related-lines")
    leads = first.join(broadcast_if_small(related), F.col("node") == F.col("related"))
    wanted = F.collect_list(F.struct(F.col("first.line").alias("line"), "node", "region"))
    leads = staged(leads.groupBy(F.col("first.row_key").alias("lead")).agg(wanted.alias("wanted")), "related-lines")
    texts = docs.join(broadcast_if_small(leads), F.col("row_key") == F.col("lead")).dropDuplicates(["row_key"])
    each = texts.select(F.inline("wanted"), F.split("text", "\n").alias("_lines"), "doc_id", "row_key")
    each = each.select("region", "node", F.get("_lines", F.col("line").cast("int")).alias("text"), "doc_id", "row_key", "line")
    own = "region long, node long, doc_id long, row_key long, line long"
    sets = staged(each.mapInArrow(set_rows(1, own), own + ", size long, shingles binary"), "related-lines")
    # Small regions are joined together, as many as one task takes.
    sized, n_tasks = with_loads(sets), sets.count() // REGION_ROWS + 1
    sized = sized.withColumn("region", F.when(F.col("tasks") == 1, F.pmod("region", F.lit(n_tasks))).otherwise(F.col("region")))

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("row_key", "ascending"), ("line", "ascending")])
        _, values, at = sets_of(table)
        found = earliest_similar(values, at, percent)
        later = np.flatnonzero(found != np.arange(len(found)))
        earlier = table.select(["doc_id", "row_key", "line"]).take(pa.array(found[later]))
        return earlier.append_column("node", table["node"].take(pa.array(later)))

    similar = block_pairs(sized).groupBy("region").applyInArrow(join, "doc_id long, row_key long, line long, node long")
    similar = similar.select(F.col("node").alias("like"), place.alias("like_first")).groupBy("like").agg(F.min("like_first").alias("like_first"))
    earliest = first.join(similar, F.col("node") == F.col("like"), "left").select(F.col("node").alias("of"), F.least("first", "like_first").alias("first"))
    # A line that only one place has, and that is like no earlier one, is its own first.
    return (
        lines.join(earliest, F.col("node") == F.col("of"))
        .where(place > F.col("first"))
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set("line")).alias("lines"))
    )


@keeping_other_columns(("doc_id", "text"), ("n_lines", "n_removed"))
def without_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` (doc_id, text, ...) with texts without their repeated lines, ``n_lines`` before and ``n_removed``.

    Columns of ``docs`` under those names are replaced.
    """
    own = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    gone = staged_alone(docs.sparkSession, lambda: repeated_lines(docs, percent), "repeated-lines")
    gone = gone.withColumnsRenamed({"row_key": "_gone_key", "lines": "_gone"})
    split = F.split("text", "\n")
    joined = docs.select(*own, row_key().alias("_key")).join(broadcast_if_small(gone), F.col("_key") == F.col("_gone_key"), "left")
    kept = F.array_join(F.filter(split, lambda _, i: ~F.array_contains("_gone", i.cast("long"))), "\n")
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept)
    counts = [F.coalesce(F.size(x), F.lit(0)).cast("long") for x in (split, F.coalesce("_gone", F.array().cast("array<long>")))]
    n_lines = F.when(F.col("text").isNull(), F.lit(0)).otherwise(counts[0]).cast("long")
    return joined.select(*[text.alias("text") if c == "text" else F.col(c) for c in own], n_lines.alias("n_lines"), counts[1].alias("n_removed"))
