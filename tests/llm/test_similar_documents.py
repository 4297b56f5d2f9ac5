"""The Jaccard join against a comparison of all pairs."""

import random
import re

import pytest

from tickboard.llm import jaccard_join
from tickboard.llm.jaccard_join import linkable_nodes, one_of_each, similar_documents


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1)))


def groups_by_all_pairs(rows, width, percent):
    sets = [shingle_set(t, width) for _, t in rows]
    lead = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = lead[i], lead[j]
                lead = [min(a, b) if x in (a, b) else x for x in lead]
    return {frozenset(rows[i][0] for i in range(len(rows)) if lead[i] == g) for g in set(lead)}


def varied(rng, words, share):
    return [rng.choice("abcdefgh") * 3 + str(rng.randrange(99)) if rng.random() < share else w for w in words]


def made_up_documents(seed):
    """Texts made up for the test: families of near copies of all sizes, chains, short and odd texts."""
    rng = random.Random(seed)
    texts = [None, "", "  \n ", "one", "One", "one two", "ONE two", "Ünder ünder", "\x00 a b c", "one two three", "one two three four"]
    for family in range(25):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([5, 9, 12, 20, 40, 150, 600]))]
        for _ in range(rng.choice([1, 2, 3, 12])):
            texts.append(" ".join(varied(rng, words, rng.choice([0, 0.005, 0.02, 0.05]))))
    chain = [f"c{i}" for i in range(120)]
    texts += [" ".join(chain[i : i + 90]) for i in range(0, 30, 3)]
    return list(enumerate(texts))


def groups(df):
    found = {}
    for r in df.collect():
        found.setdefault(r.component if r.component is not None else ("alone", r.doc_id), set()).add(r.doc_id)
    return {frozenset(g) for g in found.values()}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, width, percent):
    rows = made_up_documents(width)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert groups(similar_documents(docs, width, percent)) == groups_by_all_pairs(rows, width, percent)


@pytest.mark.parametrize("most_copies", [1, 3])
def test_large_regions_are_parted_without_losing_links(spark, monkeypatch, most_copies):
    monkeypatch.setattr(jaccard_join, "REGION_ROWS", 6)
    monkeypatch.setattr(jaccard_join, "MOST_BLOCKS", 1)
    monkeypatch.setattr(jaccard_join, "MOST_PIVOTS", 3)
    monkeypatch.setattr(jaccard_join, "MOST_COPIES", most_copies)
    monkeypatch.setattr(jaccard_join, "LARGEST_SHARE", 0.9)
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    far = base[:60] + [f"v{i}" for i in range(60)]
    rows = [(i, " ".join(varied(rng, (base, far)[i % 2], rng.choice([0, 0.01, 0.02, 0.04, 0.08])))) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert groups(similar_documents(docs)) == groups_by_all_pairs(rows, 3, 90)


def test_texts_unlike_all_others_are_not_compared(spark, monkeypatch):
    rng = random.Random(4)
    passage = [f"p{i}" for i in range(10)]
    near = [f"n{i}" for i in range(200)]
    alone = [[f"w{rng.randrange(10**6)}" for _ in range(200)] + passage for _ in range(40)]
    texts = [*alone, alone[0], near, [*near, "end"]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    compared = []

    def noted(*args):
        compared.append(linkable_nodes(*args).count())
        return linkable_nodes(*args)

    monkeypatch.setattr(jaccard_join, "linkable_nodes", noted)
    assert {g for g in groups(similar_documents(docs, 5, 80)) if len(g) > 1} == {frozenset({0, 40}), frozenset({41, 42})}
    assert compared == [2]


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(3, long, "a"), (2, long + " end", "b"), (2, long + " end", "b"), (None, long, "c"), (5, "", "d"), (6, "", "d"), (7, None, "e"), (8, "other words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 5, 6, 7, 8]


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_documents(docs).count() == 0
    assert one_of_each(docs).count() == 0
