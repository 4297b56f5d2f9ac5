"""Groups of near copies by SimHash fingerprints of 64 bits, exact for the fingerprints.

Two fingerprints link if they differ in at most four bits. To find the links without
comparing all pairs, fingerprints are sent to anchors, the words of a covering code,
and compared per anchor.

The code is the binary Golay code: every number of 23 bits is within 3 bits, its
covering radius, of exactly one code word, its home. A fingerprint is cut into three
parts of 23, 23 and 18 bits (and five zeros). Four differing bits leave two of the
parts with two differing bits at most, so anchors are pairs of code words for two
parts. Homes of numbers that differ in one bit are within 4 bits of both. So if each
fingerprint goes to its home in one part together with every code word within 4 bits
in the other, linked ones share an anchor: 29 anchors a fingerprint on average, out of
50 million.

An anchor with very many fingerprints, as a large family of near copies makes them,
is not compared by pairs. There, every number within 2 bits of a fingerprint is an
anchor, a code of radius zero. Fingerprints that share one are linked, and linked
ones share one, so the work stays in proportion to their number.

Defined results: repeated rows are copies; text without words, or null, has
fingerprint zero and is linked like any other. A component is named by its smallest
document id, and by null if none of its documents has one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickboard.llm.components import components
from tickboard.llm.likely_pairs import spanning_links
from tickboard.llm.sorted_groups import whole_groups
from tickboard.llm.staging import broadcast_if_small, staged, staged_alone
from tickboard.llm.word_hashes import ranges

MOST_DIFFERING = 4
SEED = 42

PART_BITS = 23
GENERATOR = 0b110001110101
PART_PAIRS = ((0, 1), (0, 2), (1, 2))

# Anchors with more fingerprints than this are not compared by pairs.
MOST_COMPARED = 50_000
# What one task holds at once.
ANCHOR_ROWS = 200_000
PAIRS = 4_000_000
VOTES = 1 << 16


def fingerprint(text: bytes | None, width: int = 4) -> int:
    """The SimHash of ``text``: each bit is that of most of its ``width``-word shingles' hashes, repeats included."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]][: max(1, len(words) - width + 1)]
    ends = ends[width - 1 :] or ends[-1:]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(starts, ends, strict=True)], np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), VOTES):
        votes += np.unpackbits(hashes[at : at + VOTES].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, width: int = 4) -> Column:
    """The fingerprint of each text as a long; see :func:`fingerprint`."""

    @F.arrow_udf("long")
    def read(texts: pa.Array) -> pa.Array:
        # One text at a time, so that no batch is copied whole.
        found = np.fromiter((fingerprint(t.as_py(), width) for t in texts.cast(pa.binary())), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return read(text)


@lru_cache(maxsize=1)
def _code() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The remainders of all numbers of up to 12 bits, in a lower and an upper place; and per remainder what it takes to reach
    the code words within 4 bits: where these begin, and the differing bits, the home's first."""
    single, value = [], 1
    for _ in range(PART_BITS):
        single.append(value)
        value <<= 1
        if value >> 11:
            value ^= GENERATOR
    tables = np.zeros((2, 1 << 12), np.int64)
    for place in range(2):
        for bit in range(12):
            if 12 * place + bit < PART_BITS:
                tables[place, 1 << bit : 2 << bit] = tables[place, : 1 << bit] ^ single[12 * place + bit]
    patterns = [0] + [sum(1 << b for b in bits) for n in range(1, 5) for bits in combinations(range(PART_BITS), n)]
    patterns = np.array(patterns)
    remainders = tables[0, patterns & 4095] ^ tables[1, patterns >> 12]
    order = np.argsort(remainders, kind="stable")
    begin = np.searchsorted(remainders[order], np.arange((1 << 11) + 1))
    return tables, begin, patterns[order]


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of each fingerprint, and the number of the fingerprint each is for."""
    tables, begin, patterns = _code()
    mask = np.uint64((1 << PART_BITS) - 1)
    parts = [(prints >> np.uint64(PART_BITS * k) & mask).astype(np.int64) for k in range(3)]
    first, count, home = [], [], []
    for part in parts:
        rest = tables[0, part & 4095] ^ tables[1, part >> 12]
        first.append(begin[rest])
        count.append(begin[rest + 1] - begin[rest])
        home.append(part ^ patterns[begin[rest]])
    keys, owners = [], []
    for number, (a, b) in enumerate(PART_PAIRS):
        # The home of one part with all near words of the other, then the reverse without both homes again.
        for fixed, varied, skipped in ((a, b, 0), (b, a, 1)):
            owner, place = ranges(first[varied] + skipped, count[varied] - skipped)
            near, held = parts[varied][owner] ^ patterns[place], home[fixed][owner]
            low, high = (held, near) if fixed == a else (near, held)
            keys.append(number << 2 * PART_BITS | high << PART_BITS | low)
            owners.append(owner)
    return np.concatenate(keys), np.concatenate(owners)


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch["fingerprint"].to_numpy()
        keys, owner = anchors(prints.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[owner])], names=["anchor", "fingerprint"])


def _compared(most_differing: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor", ANCHOR_ROWS):
            anchor, prints = table["anchor"].to_numpy(), table["fingerprint"].to_numpy()
            last = np.searchsorted(anchor, anchor, side="right")
            begin = np.arange(len(anchor)) + 1
            cuts = np.flatnonzero(np.diff(np.cumsum(last - begin) // PAIRS, prepend=-1))
            for start, end in zip(cuts, [*cuts[1:], len(anchor)], strict=True):
                a, b = ranges(begin[start:end], (last - begin)[start:end])
                a = prints[a + start]
                b = prints[b]
                near = np.bitwise_count((a ^ b).view(np.uint64)) <= most_differing
                if near.any():
                    yield spanning_links(a[near], b[near])

    return search


def _points_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All numbers within two bits of each fingerprint."""
    bits = [1 << b for b in range(64)]
    turned = np.array([0, *bits, *(a | b for a, b in combinations(bits, 2))], np.uint64)
    for batch in batches:
        for at in range(0, len(batch), 500):
            prints = batch["fingerprint"].to_numpy()[at : at + 500]
            points = (prints.view(np.uint64)[:, None] ^ turned).view(np.int64).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(points), pa.array(np.repeat(prints, len(turned)))], names=["point", "fingerprint"])


def fingerprint_links(prints: DataFrame, most_differing: int = MOST_DIFFERING) -> DataFrame:
    """Links (a, b) that join all of ``prints`` (fingerprint), distinct ones, that differ in up to ``most_differing`` bits."""
    if not 0 <= most_differing <= MOST_DIFFERING:
        raise ValueError(f"the anchors find links of up to {MOST_DIFFERING} differing bits, not {most_differing}")
    anchored = staged(prints.select("fingerprint").mapInArrow(_anchored, "anchor long, fingerprint long"), "anchors")
    crowded = staged(anchored.groupBy("anchor").count().where(F.col("count") > MOST_COMPARED).select("anchor"), "crowded-anchors")
    further = None
    if most_differing == MOST_DIFFERING and not crowded.isEmpty():
        crowd = anchored.join(broadcast_if_small(crowded), "anchor", "left_semi").select("fingerprint").distinct()
        around = crowd.mapInArrow(_points_around, "point long, fingerprint long")
        lowest = around.select(F.col("fingerprint").alias("a"), F.expr("min(fingerprint) over (partition by point)").alias("b"))
        further = lowest.where("a != b").distinct()
        anchored = anchored.join(broadcast_if_small(crowded), "anchor", "left_anti")
    met = anchored.repartition("anchor").sortWithinPartitions("anchor")
    links = met.mapInArrow(_compared(most_differing), "a long, b long")
    return links if further is None else links.unionAll(further)


def fingerprint_groups(docs: DataFrame, width: int = 4, most_differing: int = MOST_DIFFERING) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, ``fingerprint`` (long) and ``component_id``, the smallest document id reachable by links."""
    spark = docs.sparkSession
    rows = staged(docs.select("doc_id", fingerprints(F.col("text"), width).alias("fingerprint")), "fingerprints")
    leads = staged(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("lead"), F.count(F.lit(1)).alias("copies")), "distinct-fingerprints")
    joined = staged_alone(spark, lambda: components(fingerprint_links(leads, most_differing)), "fingerprint-groups")
    linked = leads.join(joined, F.col("fingerprint") == F.col("node"))
    lowest = staged(linked.groupBy(F.col("component").alias("named")).agg(F.min("lead").alias("lowest")), "fingerprint-names")
    named = linked.join(broadcast_if_small(lowest), F.col("component") == F.col("named")).select("fingerprint", "lowest")
    # Only fingerprints of several documents tell a row more than its own id.
    alone = leads.where("copies > 1").join(joined, F.col("fingerprint") == F.col("node"), "left_anti").select("fingerprint", F.col("lead").alias("lowest"))
    shared = staged(named.unionAll(alone), "fingerprint-names").withColumnRenamed("fingerprint", "of")
    return rows.join(broadcast_if_small(shared), F.col("fingerprint") == F.col("of"), "left").select(
        "doc_id", "fingerprint", F.when(F.col("of").isNull(), F.col("doc_id")).otherwise(F.col("lowest")).alias("component_id")
    )
