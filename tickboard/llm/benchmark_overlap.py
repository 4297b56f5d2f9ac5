"""Benchmark contamination by a positional inverted index.

The index stores, for pieces of the training table, the posting list of every
word: the places where it stands. A benchmark text is asked for window by
window. Each window starts from its rarest word in the piece; the posting lists
of its other words, shifted by their place in the window, are intersected from
rare to frequent. What is left are exact phrase matches, or proximity matches
when words may stand up to ``slop`` places off. Words are compared as 64-bit
hashes, all words of a window together.

The index is written once to the shared checkpoint folder, one row for each
piece, and can be asked for any benchmark. The benchmark is sent to the tasks in
blocks of bounded size, each over the whole index.

Defined results: null or empty texts have no words and no matches; an item
shorter than a window is one window; items without words match nothing;
repeated rows get a result each; items without an id count in all but the list
of item names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickboard.llm.staging import staged
from tickboard.llm.word_hashes import byte_table, hashed_words, text_chunks

WINDOW = 13
ITEMS_PER_BLOCK = 20_000
WORDS = byte_table("alnum")

INDEX_SCHEMA = "doc_ids array<long>, text_hashes array<long>, begins binary, terms binary, ends binary, places binary"
MATCH_SCHEMA = "piece long, place long, doc_id long, text_hash long, n_words long, matches array<struct<item_id: string, start: int, end: int>>"


def _index_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, raw, offsets in text_chunks(batch.column("text")):
            words, begins = hashed_words(raw, offsets, WORDS)
            order = np.argsort(words, kind="stable")
            ranked = words[order]
            ends = np.append(np.flatnonzero(ranked[1:] != ranked[:-1]) + 1, len(ranked))[: len(ranked) or 0]
            columns = [[batch.column(c).slice(row, len(offsets) - 1)] for c in ("doc_id", "text_hash")]
            blobs = [begins.astype(np.uint32), ranked[ends - 1], ends.astype(np.uint32), order.astype(np.uint32)]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(c[0])], pa.int32()), c[0]) for c in columns]
                + [pa.array([b.tobytes()], pa.binary()) for b in blobs],
                names=["doc_ids", "text_hashes", "begins", "terms", "ends", "places"],
            )


def positional_index(docs: DataFrame) -> DataFrame:
    """The positional inverted index of ``docs`` (doc_id, text), stored under the checkpoint folder.

    Its pieces are numbered, so a piece and a place in it name one row of ``docs``.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return staged(rows.mapInArrow(_index_pieces, INDEX_SCHEMA).withColumn("piece", F.monotonically_increasing_id()), "word-index")


def item_windows(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of ``texts``: their word hashes (one row each, filled up with 0), lengths and text numbers."""
    hashes, lengths, items = [np.zeros((0, width), np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first, raw, offsets in text_chunks(pa.array(texts, pa.string())):
        words, begins = hashed_words(raw, offsets, WORDS)
        padded = np.concatenate([words, np.zeros(width, np.uint64)])
        for i, (a, b) in enumerate(zip(begins[:-1], begins[1:], strict=True)):
            if b == a:
                continue
            length = min(width, b - a)
            starts = np.arange(a, b - length + 1)
            own = padded[starts[:, None] + np.arange(width)]
            own[:, length:] = 0
            hashes.append(own)
            lengths.append(np.full(len(starts), length))
            items.append(np.full(len(starts), first + i))
    return np.concatenate(hashes), np.concatenate(lengths), np.concatenate(items)


def windows_in_piece(
    terms: np.ndarray, ends: np.ndarray, places: np.ndarray, begins: np.ndarray, windows: np.ndarray, lengths: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Matches in one piece of the index, as window numbers and word places of their first word."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(terms) or not len(windows):
        return none
    width = windows.shape[1]
    used = np.arange(width) < lengths[:, None]
    term = np.minimum(np.searchsorted(terms, windows), len(terms) - 1)
    asked = np.flatnonzero(((terms[term] == windows) | ~used).all(axis=1))
    if not len(asked):
        return none
    term, used = term[asked], used[asked]
    firsts = np.concatenate([[0], ends[:-1]])
    sizes = np.where(used, (ends - firsts)[term], np.iinfo(np.int64).max)
    by_rarity = np.argsort(sizes, axis=1, kind="stable")
    rows = np.arange(len(asked))
    rarest = by_rarity[:, 0]
    n = sizes[rows, rarest]
    window = np.repeat(rows, n)
    inside = np.arange(len(window)) - np.repeat(np.cumsum(n) - n, n)
    place = places[firsts[term[rows, rarest]][window] + inside].astype(np.int64)
    doc = np.searchsorted(begins, place, side="right") - 1
    start = place - rarest[window]
    # Near the ends of a text, words may stand so far from their places that the window reaches beyond it.
    fits = (start >= begins[doc] - slop) & (start + lengths[asked][window] <= begins[doc + 1] + slop)
    window, start, doc = window[fits], start[fits], doc[fits]
    # Posting lists end to end: word number, then place.
    postings = np.repeat(np.arange(len(terms)), ends - firsts) << 32 | places
    for k in range(1, width):
        at = by_rarity[window, k]
        needed = used[window, at]
        low = np.maximum(start + at - slop, begins[doc])
        high = np.minimum(start + at + slop, begins[doc + 1] - 1)
        found = np.searchsorted(postings, term[window, at] << 32 | low)
        held = postings[np.minimum(found, len(postings) - 1)]
        keep = ~needed | (found < len(postings)) & (held >= (term[window, at] << 32 | low)) & (held <= (term[window, at] << 32 | high))
        window, start, doc = window[keep], start[keep], doc[keep]
    return asked[window], np.maximum(start, begins[doc])


def _matches(ids: list[str | None], windows: np.ndarray, lengths: np.ndarray, items: np.ndarray, slop: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in batch.to_pylist():
                begins = np.frombuffer(piece["begins"], np.uint32).astype(np.int64)
                terms = np.frombuffer(piece["terms"], np.uint64)
                ends = np.frombuffer(piece["ends"], np.uint32).astype(np.int64)
                places = np.frombuffer(piece["places"], np.uint32).astype(np.int64)
                window, start = windows_in_piece(terms, ends, places, begins, windows, lengths, slop)
                doc = np.searchsorted(begins, start, side="right") - 1
                item, end = items[window], np.minimum(start + lengths[window], begins[doc + 1])
                order = np.lexsort([start, item, doc])
                doc, item, start, end = doc[order], item[order], start[order], end[order]
                # Overlapping windows of an item are one match.
                fresh = np.ones(len(doc), bool)
                fresh[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (start[1:] > end[:-1])
                opens = np.flatnonzero(fresh)
                last = np.append(opens[1:], len(doc))[: len(opens)] - 1
                counts = np.bincount(doc[opens], minlength=len(begins) - 1)
                found = pa.StructArray.from_arrays(
                    [
                        pa.array([ids[i] for i in item[opens]], pa.string()),
                        pa.array((start[opens] - begins[doc[opens]]).astype(np.int32)),
                        pa.array((end[last] - begins[doc[opens]]).astype(np.int32)),
                    ],
                    names=["item_id", "start", "end"],
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(begins) - 1, piece["piece"])),
                        pa.array(np.arange(len(begins) - 1)),
                        pa.array(piece["doc_ids"], pa.int64()),
                        pa.array(piece["text_hashes"], pa.int64()),
                        pa.array(np.diff(begins)),
                        pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), found),
                    ],
                    names=["piece", "place", "doc_id", "text_hash", "n_words", "matches"],
                )

    return search


def benchmark_matches(index: DataFrame, items: DataFrame, width: int = WINDOW, slop: int = 0) -> list[DataFrame]:
    """For each block of ``items`` (item_id, text), every indexed document with its matches.

    A match is (item_id, start, end) in words of the document, end exclusive. ``slop`` above 0
    also finds windows whose words stand up to that many places off.
    """
    n_blocks = max(1, -(-items.count() // ITEMS_PER_BLOCK))
    found = []
    for block in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block) if n_blocks > 1 else items
        rows = part.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").toArrow()
        windows, lengths, numbers = item_windows(rows["text"].to_pylist(), width)
        found.append(index.mapInArrow(_matches(rows["item_id"].to_pylist(), windows, lengths, numbers, slop), MATCH_SCHEMA))
    return found


def covered_words(matches: Column) -> Column:
    """How many words lie in at least one of ``matches``."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))

    def step(done: Column, m: Column) -> Column:
        fresh = F.greatest(F.lit(0), m["end"] - F.greatest(m["start"], done["end"]))
        return F.struct(F.greatest(done["end"], m["end"]).alias("end"), (done["n"] + fresh).alias("n"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), step, lambda done: done["n"]).cast("long")


def overlap_report(docs: DataFrame, items: DataFrame, width: int = WINDOW, slop: int = 0) -> DataFrame:
    """Per row of ``docs``: doc_id, text_hash, n_words, ``n_hit`` (words in matches), ``items`` and ``contaminated``.

    A document is contaminated when at least a twentieth of its words lie in matches.
    """
    blocks = benchmark_matches(positional_index(docs), items, width, slop)
    found = blocks[0]
    if len(blocks) > 1:
        for block in blocks[1:]:
            found = found.unionAll(block)
        # Repeated rows are told apart by their places in the index.
        found = found.groupBy("piece", "place", "doc_id", "text_hash", "n_words").agg(F.flatten(F.collect_list("matches")).alias("matches"))
    hit = found.withColumn("n_hit", covered_words(F.col("matches")))
    named = F.array_sort(F.array_distinct(F.array_compact(F.transform("matches", lambda m: m["item_id"]))))
    return hit.select(
        "doc_id", "text_hash", "n_words", "n_hit", named.alias("items"), ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")
    )
