"""Stretches of a text that repeat themselves: the same few words over and over.

A run is a stretch of consecutive words in which words ``period`` apart are equal,
at least two periods long, that no neighbouring word extends. Generated text that
is stuck in a loop shows as long runs.

Runs are found with a suffix automaton. Its suffix links form a tree in which the
path from a prefix of the text to the root holds all suffixes of that prefix. Each
word in turn accesses the path of the prefix it ends and recolours it with its own
place, so the colours met on the way tell where each suffix stood last. If a
suffix stood ``d`` words before and is at least ``d`` words long, the text repeats
with period ``d`` there, and the length of the suffix tells where that began. Paths
are kept as in a link-cut tree, as segments of one colour: on each heavy path an
access replaces the segments at the top, which makes n log n steps in all.

Only stretches that can hold a run are read that way. In a run of ``least`` words or
more, each word is in a phrase of half as many words that stands again in the same
stretch; phrases are compared by hash, so no run is missed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickboard.llm.word_hashes import byte_table, hashed_words, shingles, text_chunks

WORDS = byte_table("spaced")
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _suffix_automaton(words: Sequence) -> tuple[list[int], list[int], list[int]]:
    """For each state its longest suffix's length and its suffix link, and the state of each prefix of ``words``."""
    steps, length, link, prefixes = [{}], [0], [-1], []
    last = 0
    for word in words:
        state = len(length)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = state
            at = link[at]
        if at >= 0:
            target = steps[at][word]
            if length[target] != length[at] + 1:
                copy = len(length)
                steps.append(steps[target].copy())
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and steps[at].get(word) == target:
                    steps[at][word] = copy
                    at = link[at]
                target = copy
            link[state] = target
        prefixes.append(state)
        last = state
    return length, link, prefixes


def _heavy_paths(length: list[int], link: list[int]) -> list[int]:
    """The topmost state of each state's heavy path, on which every state is followed by its largest subtree."""
    # Links lead to shorter suffixes, so this order visits parents after (or, reversed, before) their children.
    longest_first = np.argsort(-np.array(length), kind="stable").tolist()
    size, heavy = [1] * len(length), [-1] * len(length)
    for state in longest_first[:-1]:
        parent = link[state]
        size[parent] += size[state]
        if heavy[parent] < 0 or size[state] > size[heavy[parent]]:
            heavy[parent] = state
    top = list(range(len(length)))
    for state in reversed(longest_first):
        if heavy[state] >= 0:
            top[heavy[state]] = top[state]
    return top


def runs_of(words: Sequence, least: int) -> list[tuple[int, int, int]]:
    """All runs of ``words`` that are ``least`` words long or longer, as (start, length, period), in order."""
    length, link, prefixes = _suffix_automaton(words)
    top = _heavy_paths(length, link)
    # Per heavy path the coloured segments, the topmost last: the length of the lowest state, and the colour.
    segments: dict[int, list[tuple[int, int]]] = {}
    ends: dict[tuple[int, int], int] = {}
    for place, state in enumerate(prefixes):
        newest = -1
        while state > 0:
            head, depth = top[state], length[state]
            path = segments.setdefault(head, [])
            topmost = path[-1][1] if path else -1
            while path:
                lowest, colour = path[-1]
                # A colour that went on from the path below was met there with a longer suffix.
                if colour > newest:
                    common, period = min(lowest, depth), place - colour
                    if common >= period:
                        ends[place - common - period + 1, period] = place
                if lowest > depth:
                    break
                path.pop()
            path.append((depth, place))
            newest = max(newest, topmost)
            state = link[head]
    found = ((start, end + 1 - start, period) for (start, period), end in ends.items())
    return sorted((r for r in found if r[1] >= least), key=lambda r: (r[0], r[2]))


def repeating_stretches(words: np.ndarray, at: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches that hold every run of the texts: the text, the first word in it, and the word after the last.

    ``words`` are hashes, and the texts' words begin at ``at``.
    """
    width = (least + 1) // 2
    text, first = np.arange(len(at) - 1), np.zeros(len(at) - 1, np.int64)
    size = np.diff(at)
    while True:
        long_enough = size >= least
        text, first, size = text[long_enough], first[long_enough], size[long_enough]
        begin = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
        owner = np.repeat(np.arange(len(size)), size)
        inside = np.arange(begin[-1]) - begin[owner]
        phrases, phrase_at = shingles(words[(at[text] + first)[owner] + inside], begin, width)
        phrase_owner = np.repeat(np.arange(len(size)), np.diff(phrase_at))
        start = begin[phrase_owner] + np.arange(len(phrases)) - phrase_at[phrase_owner]
        keys = phrases + phrase_owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        repeated = np.zeros(len(keys), bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        turns = np.zeros(begin[-1] + 1, np.int64)
        np.add.at(turns, start[repeated], 1)
        np.add.at(turns, start[repeated] + width, -1)
        covered = np.cumsum(turns[:-1]) > 0
        if covered.all():
            return text, first, first + size
        opens, closes = covered.copy(), covered.copy()
        opens[1:] &= ~covered[:-1] | (owner[1:] != owner[:-1])
        closes[:-1] &= ~covered[1:] | (owner[1:] != owner[:-1])
        opens, closes = np.flatnonzero(opens), np.flatnonzero(closes)
        text, first, size = text[owner[opens]], first[owner[opens]] + inside[opens], closes + 1 - opens


def _examined(texts: pa.Array, least: int) -> pa.Array:
    runs, collapsed = [], []
    for row, raw, offsets in text_chunks(texts):
        held: dict[int, list[tuple[int, int]]] = {}
        for text, first, end in zip(*(x.tolist() for x in repeating_stretches(*hashed_words(raw, offsets, WORDS), least)), strict=True):
            held.setdefault(text, []).append((first, end))
        data = raw.tobytes()
        for i in range(len(offsets) - 1):
            words = data[offsets[i] : offsets[i + 1]].split()
            found = [(first + s, n, p) for first, end in held.get(i, ()) for s, n, p in runs_of(words[first:end], least)]
            if found:
                kept = np.ones(len(words), bool)
                for start, n, period in found:
                    kept[start + period : start + n] = False
                words = [words[k] for k in np.flatnonzero(kept)]
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
            collapsed.append(b" ".join(words))
    return pa.StructArray.from_arrays(
        [pa.array(runs, pa.list_(RUN_TYPE)), pa.array(collapsed, pa.binary()).cast(pa.string())], names=["runs", "collapsed"]
    )


def repeated_runs(text: Column, least: int = 12) -> Column:
    """A struct of the ``runs`` of ``text`` and the text ``collapsed`` to their first periods.

    ``runs`` is an array of (start, length, period) in words, words counted from 0, by start
    and period, with all runs of ``least`` words or more. In ``collapsed``, the words that a run
    repeats are gone, and one space stands between those that stay. Words are parted by
    ASCII white space and compared as they are written. Null and empty text have no runs
    and collapse to empty text.
    """

    @F.arrow_udf("struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def examined(texts: pa.Array) -> pa.Array:
        return _examined(texts, least)

    return examined(text)
