"""Runs of repeated words against a search of all stretches and periods."""

import random

import pytest
from pyspark.sql import functions as F

from tickboard.llm.periodic_runs import repeated_runs, runs_of


def runs_by_trial(words, least):
    n, found, seen = len(words), [], set()
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= 2 * period and (start, end) not in seen:
                # Smaller periods come first, so a stretch seen before has a smaller one.
                seen.add((start, end))
                if end - start >= least:
                    found.append((start, end - start, period))
            start = max(start + 1, end - period + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed_by_trial(words, runs):
    gone = {i for start, n, period in runs for i in range(start + period, start + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looping_words(rng):
    words = []
    while len(words) < rng.choice([5, 30, 90]):
        part = [rng.choice("abcd") for _ in range(rng.choice([1, 2, 3, 7, 20]))]
        words += (part * rng.choice([1, 1, 2, 3, 6]))[: rng.randrange(1, 60)]
    return words


@pytest.mark.parametrize("least", [1, 12])
def test_runs_are_those_found_by_trial(least):
    rng = random.Random(least)
    for _ in range(400):
        words = looping_words(rng)
        assert runs_of(words, least) == runs_by_trial(words, least)
    assert runs_of([], 1) == []


def test_texts_with_odd_rows(spark):
    rng = random.Random(3)
    texts = [" ".join(looping_words(rng)) for _ in range(150)]
    texts += [None, "", " \n ", "one", "a " * 11, "a " * 12, "A a " * 6, "ü\tx\n" * 9, " ".join(map(str, range(40))), "x " * 30_000, texts[0], texts[0]]
    texts += [" ".join(["same six words stand here twice"] + [f"{i}{k}" for k in range(9)]) for i in range(3)]
    rows = [(i if i != 7 else None, t, "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = docs.select("*", repeated_runs(F.col("text")).alias("found")).collect()
    assert len(found) == len(texts)
    for row in found:
        words = (row.text or "").split()
        wanted = runs_by_trial(words, 12) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(r) for r in row.found.runs] == wanted
        assert row.found.collapsed == collapsed_by_trial(words, wanted)
        assert row.runs == "kept"


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(repeated_runs(F.col("text"))).count() == 0
