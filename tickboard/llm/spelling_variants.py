"""Words of a corpus that differ in one letter, and the usual form of rare ones.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. All pairs are found without comparing words, by a dictionary of trie nodes.
The beginnings of all words are the nodes of a trie, and their ends those of a
trie of the reversed words; both are numbered. A word is then a list of pairs of
numbers: at each place, the node before it and the node after it. If the letter at the
place is skipped, the pair names the word without that letter. Words that share a
pair with the same letter skipped differ in that letter alone, and a pair with a letter
skipped equals a pair without a gap of the word that lacks the letter. Numbers stand
for exact beginnings and ends, so there are no false matches, and a pair has few
words: at most one for each letter there is, and one without.

To number the tries in parallel, the words are sorted into ranges. Each range numbers
the nodes that are new in it. A node that goes on into the next range is on the path to
the last word of its range, and those nodes have agreed numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickboard.llm.staging import broadcast_if_small, staged
from tickboard.llm.texts import lower_ascii

LETTERS = r"[a-zÀ-ÿ]+"

# Words that one task numbers.
RANGE_WORDS = 200_000
# Numbers of a range's nodes begin so far apart; those on the path to its last word come first.
RANGE_NODES, PATH_NODES = 1 << 44, 1 << 43


def letter_words(docs: DataFrame, least_letters: int = 7, least_times: int = 2) -> DataFrame:
    """(word, n): the runs of letters in ``docs`` (text), A to Z lower-cased, that are long and frequent enough; ``n`` is how often each occurs."""
    words = docs.select(F.explode(F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(LETTERS), F.lit(0))).alias("word"))
    counted = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= least_times)


def _shared(a: str, b: str) -> int:
    """How many letters ``a`` and ``b`` begin with in common."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return next(i for i in range(n) if a[i] != b[i])


def last_paths(lasts: list[str]) -> list[list[int]]:
    """The node numbers on the path to the last word of each range; the root is 0."""
    paths, before, path = [], "", [0]
    for number, word in enumerate(lasts):
        both = _shared(before, word)
        path = path[: both + 1] + [number * RANGE_NODES + depth for depth in range(both + 1, len(word) + 1)]
        paths.append(path)
        before = word
    return paths


def numbered_nodes(words: list[str], number: int, before: str, before_path: list[int]) -> Iterator[list[int]]:
    """The nodes from the root to each of ``words``, which are the sorted words of range ``number``.

    ``before`` is the last word of the range before it, and ``before_path`` has that word's nodes.
    """
    last, fresh, path = words[-1], number * RANGE_NODES + PATH_NODES, before_path
    for word in words:
        both = _shared(before, word)
        agreed = max(both, _shared(word, last))
        path = path[: both + 1] + [number * RANGE_NODES + depth for depth in range(both + 1, agreed + 1)]
        path += range(fresh, fresh + len(word) - agreed)
        fresh += len(word) - agreed
        before = word
        yield path


def with_nodes(words: DataFrame, reverse: bool, ranges: int) -> DataFrame:
    """(word, n, nodes, place): ``words`` (word, n) with the trie nodes of its beginnings, or of its ends if ``reverse``.

    ``place`` is the word's place in the order of the trie.
    """
    key = F.reverse("word") if reverse else F.col("word")
    dealt = staged(words.select(key.alias("key"), "n").repartitionByRange(ranges, "key").withColumn("range", F.spark_partition_id()), "sorted-words")
    # One row for each range.
    ends = dealt.groupBy("range").agg(F.max("key").alias("last")).orderBy("range").collect()
    lasts = [r.last for r in ends]
    number_of = {r.range: i for i, r in enumerate(ends)}

    def number(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        own, here = table["key"].to_pylist(), number_of[table["range"][0].as_py()]
        before, path = (lasts[here - 1], last_paths(lasts[:here])[-1]) if here else ("", [0])
        nodes = pa.array((np.array(p) for p in numbered_nodes(own, here, before, path)), pa.list_(pa.int64()))
        place = pa.array(here * RANGE_NODES + np.arange(len(own)))
        keys = pa.array([k[::-1] for k in own]) if reverse else table["key"].cast(pa.string())
        return pa.table({"word": keys, "n": table["n"], "nodes": nodes, "place": place})

    return dealt.groupBy("range").applyInArrow(number, "word string, n long, nodes array<long>, place long")


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each pair of nodes around a place of a word: without a gap, or with one letter skipped.

    Letters of a double are skipped alike; ``first`` tells the first of such places.
    """
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            fronts, backs = ([x.values.to_numpy() for x in part[c]] for c in ("nodes", "back_nodes"))
            before, after, kind = [], [], []
            for word, front, back in zip(part["word"].to_pylist(), fronts, backs, strict=True):
                back, letters = back[::-1], np.frombuffer(word.encode("utf-32-le"), np.uint32)
                before += [front, front[:-1]]
                after += [back, back[1:]]
                kind += [np.zeros(len(front), np.int8), 1 + np.concatenate([[True], letters[1:] != letters[:-1]]).astype(np.int8)]
            owner = np.repeat(np.arange(len(part)), [2 * len(f) - 1 for f in fronts])
            columns = [pa.array(np.concatenate(c)) for c in (before, after, kind)] + [part[c].take(pa.array(owner)) for c in ("place", "n")]
            yield pa.RecordBatch.from_arrays(columns, names=["before", "after", "kind", "place", "n"])


def near_words(nodes: DataFrame) -> DataFrame:
    """(of, n_near, best): for the words with near ones, how many these are, and the most frequent of them as (-n, place).

    ``nodes`` has (word, n, place, nodes, back_nodes).
    """
    pairs = nodes.mapInArrow(_pairs, "before long, after long, kind byte, place long, n long")
    group = Window.partitionBy("before", "after")
    order = group.orderBy(F.desc("n"), "place")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rank = F.struct((-F.col("n")).alias("minus_n"), "place")
    met = pairs.select(
        "place",
        "kind",
        F.count(F.lit(1)).over(whole).alias("size"),
        F.count(F.when(F.col("kind") == 0, 1)).over(whole).alias("whole"),
        F.count(F.when(F.col("kind") == 2, 1)).over(whole).alias("firsts"),
        F.row_number().over(order).alias("rank"),
        F.first(rank).over(whole).alias("most"),
        F.nth_value(rank, 2).over(whole).alias("next"),
    ).where("size > 1")
    # A word that lacks a letter is near those that have it, and counts each by the first place where it can be skipped.
    skipping = F.col("size") - F.col("whole") - 1
    n_near = F.when(F.col("kind") == 0, F.col("firsts")).when(F.col("kind") == 2, skipping + F.col("whole")).otherwise(skipping)
    best = F.when(F.col("rank") == 1, F.col("next")).otherwise(F.col("most"))
    return met.groupBy(F.col("place").alias("of")).agg(F.sum(n_near).alias("n_near"), F.min(best).alias("best"))


def followed(forms: DataFrame, rounds: int) -> DataFrame:
    """(place, root): where ``forms`` (place, form) lead in the end, if chains have at most two to the power of ``rounds`` steps."""
    reached = staged(forms.select("place", F.col("form").alias("root")), "roots")
    for _ in range(rounds):
        further = broadcast_if_small(reached.select(F.col("place").alias("from"), F.col("root").alias("to")))
        reached = staged(reached.join(further, F.col("root") == F.col("from"), "left").select("place", F.coalesce("to", "root").alias("root")), "roots")
    return reached


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Per row of ``words`` (word, n), distinct words that occur ``n`` times: word, n, n_near, form, form_n and root.

    ``n_near`` counts the near words. ``form`` is the most frequent near word (of several, the
    first by code points), if it is at least ``times`` times as frequent; else it and ``form_n``
    are null. ``root`` is the word reached by going from form to form. Null words are left
    out, and so is a null ``n``. ``times`` must be above 1, so that forms lead to ever more frequent words.
    """
    if times <= 1:
        raise ValueError("a form must be more frequent than its variants")
    words = staged(words.select("word", F.col("n").cast("long").alias("n")).dropna(), "words")
    known = words.agg(F.count(F.lit(1)).alias("words"), F.max("n").alias("most")).first()
    ranges = known.words // RANGE_WORDS + 1
    front = with_nodes(words, False, ranges)
    back = with_nodes(words, True, ranges).select(F.col("word").alias("same"), F.col("nodes").alias("back_nodes"))
    nodes = staged(front.join(back, F.col("word") == F.col("same")).drop("same"), "word-nodes")
    near = staged(near_words(nodes), "near-words")
    listed = nodes.select("place", "word", "n").join(near, F.col("place") == F.col("of"), "left")
    fits = -F.col("best.minus_n") >= times * F.col("n")
    listed = listed.select("place", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(fits, F.col("best")).alias("best"))
    listed = staged(listed, "variants")

    # Each step multiplies the frequency, so the most frequent word bounds the number of steps.
    steps, reach = 1, times
    while reach < (known.most or 0):
        steps, reach = steps + 1, reach * times
    roots = followed(listed.where("best is not null").select("place", F.col("best.place").alias("form")), (steps - 1).bit_length())
    names = nodes.select(F.col("place").alias("named"), F.col("word").alias("name"))
    ends = roots.join(listed.select(F.col("place").alias("from"), "best"), F.col("place") == F.col("from")).select("place", "root", F.col("best.place").alias("form"), (-F.col("best.minus_n")).alias("form_n"))
    ends = ends.join(names, F.col("form") == F.col("named")).select("place", "root", "form_n", F.col("name").alias("form"))
    ends = ends.join(names, F.col("root") == F.col("named")).select(F.col("place").alias("from"), "form", "form_n", F.col("name").alias("root"))
    return listed.join(ends, F.col("place") == F.col("from"), "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")
    )
