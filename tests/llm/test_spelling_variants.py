"""Near words and forms against a comparison of all pairs."""

import random
from collections import Counter

import pytest

from tickboard.llm import spelling_variants as variants
from tickboard.llm.spelling_variants import letter_words, spelling_variants


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts, times=10):
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= times * n else None
    rows = []
    for w, n in counts.items():
        root = w
        while form[root] is not None:
            root = form[root]
        rows.append((w, n, len(near[w]), form[w], counts.get(form[w]), root))
    return sorted(rows)


def misspelt(rng, word, letters):
    i = rng.randrange(len(word) + 1)
    return word[:i] + rng.choice([rng.choice(letters), ""]) + word[i + rng.choice([0, 1]) :]


@pytest.mark.parametrize(("range_words", "letters"), [(200_000, "abcdefghijkläÿ\U0001f600"), (40, "ab"), (7, "abcä")])
def test_variants_are_those_of_all_pairs(spark, monkeypatch, range_words, letters):
    monkeypatch.setattr(variants, "RANGE_WORDS", range_words)
    rng = random.Random(range_words)
    words = {"a", "aa", "aaa", "b", "a" * 300, "a" * 299}
    while len(words) < 400:
        word = "".join(rng.choice(letters) for _ in range(rng.randrange(2, 12)))
        for _ in range(rng.randrange(6)):
            words.add(word)
            word = misspelt(rng, word, letters) or word
    counts = {w: rng.choice([1, 2, 2, 5, 20, 20, 300, 4000, 50_000]) for w in sorted(words)}
    rows = [(n, w, "x") for w, n in counts.items()] + [(5, None, "x"), (None, "abcabc" * 9, "x")]
    df = spark.createDataFrame(rows, "n long, word string, root string").repartition(3)
    assert sorted(tuple(r) for r in spelling_variants(df).collect()) == plain_variants(counts)


def test_words_are_runs_of_letters(spark):
    texts = [None, "", "Letters, letters! LETTERSx2 ÄRGERLICH Ärgerlich short short", "1234567", "a" * 50_000 + " " + "a" * 50_000, "letters"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = {r.word: r.n for r in letter_words(docs).collect()}
    assert found == dict(Counter({"letters": 3, "Ärgerlich": 2, "a" * 50_000: 2}))


def test_an_empty_table_gives_no_rows(spark):
    assert spelling_variants(letter_words(spark.createDataFrame([], "text string"))).count() == 0
