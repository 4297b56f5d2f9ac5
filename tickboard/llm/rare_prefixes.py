"""Which sets may be similar, told by their rarest members.

If the members of all sets are put in one order, similar sets share a member among
their first ones: as many as the members they may differ in, plus one. In the order
from rare to frequent, passages that many texts repeat come last, so texts that have
only such passages in common rarely meet.

How frequent a member is comes from a table of counts of fixed size, kept by hash
over all sets; members that share a count only cost time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickboard.llm.word_hashes import by_row, ranges, text_chunks

COUNTS_LOG2 = 19

# Makes the sets of a chunk of texts: their members, ascending in each set, and where each set's begin.
SetsOfChunk = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _cells(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - COUNTS_LOG2)).astype(np.int64)


def member_counts(docs: DataFrame, sets_of_chunk: SetsOfChunk) -> np.ndarray:
    """How many sets of ``docs`` (text) have members of each hash cell."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTS_LOG2, np.int64)
        for batch in batches:
            for _, raw, offsets in text_chunks(batch.column("text")):
                total += np.bincount(_cells(sets_of_chunk(raw, offsets)[0]), minlength=len(total))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["cell", "n"])

    found = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNTS_LOG2, np.int64)
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    return counts


def prefix_lengths(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many of its first members a set shares at least one of with any set similar to it."""
    return np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)


def rarest_members(values: np.ndarray, at: np.ndarray, chosen: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The prefixes of the ``chosen`` sets: their members, and the number in ``chosen`` of the set each is from.

    The members of a set are given in ascending order, which parts those of one rarity.
    """
    sizes = np.diff(at)
    row = np.repeat(np.arange(len(sizes)), sizes)
    # The upper half of a floating-point number: in the same order, to eight binary places.
    rarity = (counts[_cells(values)].astype(np.float32).view(np.uint32) >> np.uint32(15)).astype(np.uint16)
    by_rarity = by_row(row, np.argsort(rarity, kind="stable"))
    entry, place = ranges(at[chosen], prefix_lengths(sizes[chosen], percent))
    return values[by_rarity[place]], entry
