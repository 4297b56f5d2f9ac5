"""Words of whole Arrow batches as 64-bit hashes, computed with numpy.

Word breaks are ASCII characters, so UTF-8 bytes can be handled without decoding.
Hashes of unequal words agree with a chance of about 2 to the power of -64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


def byte_table(is_word: str) -> np.ndarray:
    """For each byte, 0 where it parts words and its lower-cased self where it belongs to one.

    ``is_word`` is "alnum" (ASCII letters and digits), "letters" or "spaced" (all but white
    space); bytes beyond ASCII always belong to words.
    """
    own = np.arange(256, dtype=np.uint8)
    own[65:91] += 32
    ascii_chars = [chr(b) for b in range(128)]
    keep = {"alnum": str.isalnum, "letters": str.isalpha, "spaced": lambda c: c not in " \t\n\x0b\x0c\r"}[is_word]
    own[[b for b, c in enumerate(ascii_chars) if not keep(c)]] = 0
    if is_word == "spaced":
        own[0] = 1
    return own


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Pieces of ``texts`` of a few hundred kilobytes: the first row, all their bytes, and the byte offsets of the rows.

    A text is never parted; null counts as empty.
    """
    flat = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = flat.buffers()
    at = np.frombuffer(offsets, np.int64)[flat.offset : flat.offset + len(flat) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(flat):
        end = max(row + 1, int(np.searchsorted(at, at[row] + CHUNK_BYTES, side="right")) - 1)
        end = min(end, len(flat))
        yield row, raw[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


@lru_cache(maxsize=2)
def _powers(n: int, base: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """``h`` with its bits spread evenly."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def hashed_words(raw: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of a chunk, and where each row's words begin among them (one more entry than rows)."""
    data = table[raw]
    word = data != 0
    fresh = np.zeros(len(raw) + 1, bool)
    fresh[offsets] = True
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1] | fresh[1:-1]
    ends[:-1] &= ~word[1:] | fresh[1:-1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    size = max(CHUNK_BYTES * 2, 1 << int(len(raw)).bit_length())
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(data * _powers(size, _BASE)[: len(raw)], dtype=np.uint64, out=sums[1:])
    hashes = (sums[last] - sums[first]) * _powers(size, _INVERSE)[first]
    return mixed(hashes), np.searchsorted(first, offsets)


def sorted_within(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The order of ``values`` (64-bit hashes) by ``rows``, a number for each, and by themselves within a row."""
    return by_row(rows, np.argsort(values))


def by_row(rows: np.ndarray, order: np.ndarray) -> np.ndarray:
    """``order`` parted by ``rows``, ascending; it is kept within a row."""
    # Numpy sorts 16-bit numbers in a time that grows with their count only.
    short = rows.astype(np.uint16) if rows.max(initial=0) < 1 << 16 else rows
    return order[np.argsort(short[order], kind="stable")]


def ranges(begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers begin, begin + 1, ... of each range, end to end, after the number of the range each is from."""
    owner = np.repeat(np.arange(len(length)), length)
    return owner, np.arange(len(owner)) + np.repeat(begin - (np.cumsum(length) - length), length)


def shingles(words: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``width``-word shingles of each row, and where each row's shingles begin among them.

    A row with fewer words, but not none, has its whole sequence as its one shingle.
    """
    counts = np.diff(at)
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(n)])
    start = np.repeat(at[:-1] - begin[:-1], n) + np.arange(begin[-1])
    length = np.repeat(np.minimum(counts, width), n)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    out = length.astype(np.uint64)
    for i in range(width):
        out = out * np.uint64(_BASE) + np.where(i < length, padded[start + i], np.uint64(0))
    return mixed(out), begin
