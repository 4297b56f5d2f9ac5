"""Overlap with benchmarks of more than one block, and with items without a name."""

from tickboard.llm import benchmark_overlap
from tickboard.llm.benchmark_overlap import overlap_report


def test_repeated_rows_get_a_result_each_with_any_number_of_blocks(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one two three"), (1, "one two three"), (None, "four"), (None, "four"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([("a", "one two"), ("b", "three"), ("c", "four"), ("d", "five")], "item_id string, text string")

    def found():
        return sorted((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in overlap_report(docs, items).collect())

    whole = found()
    assert whole == [(0, 1, 1, ["c"]), (0, 1, 1, ["c"]), (1, 3, 3, ["a", "b"]), (1, 3, 3, ["a", "b"]), (2, 0, 0, [])]
    monkeypatch.setattr(benchmark_overlap, "ITEMS_PER_BLOCK", 1)
    assert found() == whole


def test_items_without_an_id_contaminate(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, "four")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "one two"), ("b", "three"), (None, None)], "item_id string, text string")
    found = sorted((r.doc_id, r.n_hit, r["items"], r.contaminated) for r in overlap_report(docs, items).collect())
    assert found == [(1, 3, ["b"], True), (2, 0, [], False)]


def test_proximity_finds_the_same_at_the_ends_of_a_text(spark):
    near = "gamma alpha beta beta alpha"
    texts = [near, "x x x " + near, near + " x x x", "beta gamma alpha", "alpha x x x x beta gamma", "gamma"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([("a", "alpha beta gamma")], "item_id string, text string")
    found = {r.doc_id: r for r in overlap_report(docs, items, slop=3).collect()}
    assert [found[i]["items"] for i in range(6)] == [["a"]] * 4 + [[]] * 2
    assert all(r.n_hit <= r.n_words for r in found.values())
    assert all(not r["items"] for r in overlap_report(docs, items).collect())
