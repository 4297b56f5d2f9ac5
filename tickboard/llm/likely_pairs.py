"""Links between sets that are likely to be similar; none that are similar are missed.

Similar sets share a member among their rarest ones. Each set therefore has an
entry for every member of its prefix, and entries of one member meet if the sizes
of their sets, and the members that follow the shared one, allow the similarity.
Where members are single words, many sets meet that are not alike. Entries
carry a parity sketch of their set: members are dealt over the sketch's bits, and
each turns its bit. Two sketches differ in no more bits than the sets differ in
members, so a pair whose sketches differ in too many is no link.

There are several entries for each set. They are dealt by their member into buckets,
and those that a task has for one bucket are sent on as one row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickboard.llm.jaccard_join import linked, set_names
from tickboard.llm.rare_prefixes import SetsOfChunk, prefix_lengths, rarest_members
from tickboard.llm.word_hashes import by_row, mixed, ranges, text_chunks

SKETCH_LONGS = 4
ENTRY = np.dtype([("member", "i8"), ("node", "i8"), ("size", "i4"), ("position", "i4"), ("sketch", "u8", SKETCH_LONGS)])
BUCKET_SCHEMA = "bucket long, entries binary"

# About how many entries a bucket gets, and how many a task holds before it sends them on.
BUCKET_ENTRIES = 40_000
HELD_ENTRIES = 250_000
# What one task compares at once.
ENTRIES = 200_000
PAIRS = 2_000_000


def parity_sketches(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The sketch of each set, one row of 64-bit numbers each."""
    bit = np.uint64(1) << (values & np.uint64(63))
    column = values >> np.uint64(6) & np.uint64(SKETCH_LONGS - 1)
    out = np.zeros((len(at) - 1, SKETCH_LONGS), np.uint64)
    for k in range(SKETCH_LONGS):
        turned = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(np.where(column == k, bit, np.uint64(0)))])
        out[:, k] = turned[at[1:]] ^ turned[at[:-1]]
    return out


def in_buckets(entries: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """``entries`` as one row for each bucket; those of one member are in one bucket."""
    bucket = (mixed(entries["member"].view(np.uint64)) % np.uint64(n_buckets)).astype(np.int64)
    order = by_row(bucket, np.arange(len(entries)))
    bucket, data = bucket[order], entries[order]
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    at = np.append(first, len(data)) * ENTRY.itemsize
    rows = pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays([pa.array(bucket[first]), rows], names=["bucket", "entries"])


def prefix_entries(sets_of_chunk: SetsOfChunk, counts: np.ndarray, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """An entry for each prefix member of the sets in texts, in buckets; ``counts`` are those of all members."""
    n_buckets = int(counts.sum()) * (100 - percent) // 100 // BUCKET_ENTRIES + 1

    def entries_of(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        values, at = sets_of_chunk(raw, offsets)
        nodes, sizes = set_names(values, at), np.diff(at)
        _, chosen = np.unique(nodes, return_index=True)
        # Smaller sets are similar to equal ones only.
        chosen = chosen[100 * sizes[chosen] >= percent * (sizes[chosen] + 1)]
        members, entry = rarest_members(values, at, chosen, counts, percent)
        own = chosen[entry]
        entries = np.empty(len(own), ENTRY)
        entries["member"], entries["node"], entries["size"] = members.view(np.int64), nodes[own], sizes[own]
        entries["position"] = ranges(np.zeros(len(chosen), np.int64), prefix_lengths(sizes[chosen], percent))[1]
        entries["sketch"] = parity_sketches(values, at)[own]
        return entries

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for _, raw, offsets in text_chunks(batch.column("text")):
                held.append(entries_of(raw, offsets))
                n += len(held[-1])
                if n >= HELD_ENTRIES:
                    yield in_buckets(np.concatenate(held), n_buckets)
                    held, n = [], 0
        if n:
            yield in_buckets(np.concatenate(held), n_buckets)

    return search


def spanning_links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Links that join the same nodes as those from ``a`` to ``b``, directly or through others, at most one for each node."""
    nodes, code = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = code[: len(a)], code[len(a) :]
    lead = np.arange(len(nodes))
    while (lead[a] != lead[b]).any():
        low = np.minimum(lead[a], lead[b])
        for ends in (a, b):
            np.minimum.at(lead, lead[ends], low)
            np.minimum.at(lead, ends, low)
        lead = lead[lead]
    hung = lead != np.arange(len(nodes))
    return pa.RecordBatch.from_arrays([pa.array(nodes[hung]), pa.array(nodes[lead[hung]])], names=["a", "b"])


def _links(entries: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    member, node, size, position = (np.ascontiguousarray(entries[c]) for c in ("member", "node", "size", "position"))
    order = np.lexsort((node, size, member))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(member[order]) != 0) | (np.diff(node[order]) != 0)
    order = order[fresh]
    member, node, size = member[order], node[order], size[order].astype(np.int64)
    after = size - position[order]
    sketch = [entries["sketch"][order, k] for k in range(SKETCH_LONGS)]
    group = np.cumsum(np.diff(member, prepend=member[:1]) != 0)
    # Each entry meets those after it whose sets are not too large.
    last = np.searchsorted(group << 32 | size, group << 32 | 100 * size // percent, side="right")
    begin = np.arange(len(order)) + 1
    filled = np.cumsum(last - begin) // PAIRS
    cuts = np.flatnonzero(np.diff(filled, prepend=-1))
    for start, end in zip(cuts, [*cuts[1:], len(order)], strict=True):
        a, b = ranges(begin[start:end], (last - begin)[start:end])
        a += start
        able = linked(size[a], size[b], np.minimum(after[a], after[b]), percent)
        a, b = a[able], b[able]
        differing = np.zeros(len(a), np.int64)
        for part in sketch:
            differing += np.bitwise_count(part[a] ^ part[b])
        alike = (100 + percent) * differing <= (100 - percent) * (size[a] + size[b])
        if alike.any():
            yield spanning_links(node[a[alike]], node[b[alike]])


def likely_links(buckets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) such that sets with entries in ``buckets`` that are at least ``percent`` similar are joined, directly or through others."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, last = [], 0, None
        for batch in batches:
            for bucket, entries in zip(batch["bucket"].to_pylist(), batch["entries"], strict=True):
                # A bucket is compared as a whole, small ones together.
                if bucket != last and n >= ENTRIES:
                    yield from _links(np.concatenate(held), percent)
                    held, n = [], 0
                held.append(np.frombuffer(entries.as_buffer(), ENTRY))
                n += len(held[-1])
                last = bucket
        if n:
            yield from _links(np.concatenate(held), percent)

    return buckets.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(search, "a long, b long")
