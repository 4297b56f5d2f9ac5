"""Entries of sets, and the links they lead to."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tickboard.llm import likely_pairs
from tickboard.llm.jaccard_join import set_names, shingle_sets
from tickboard.llm.likely_pairs import BUCKET_SCHEMA, ENTRY, likely_links, prefix_entries
from tickboard.llm.rare_prefixes import COUNTS_LOG2

words_of_chunk = partial(shingle_sets, width=1)


def texts_with_two_alike(n):
    rng = np.random.default_rng(n)
    texts = [" ".join(f"w{w}" for w in rng.choice(5000, 40, replace=False)) for _ in range(n)]
    return [*texts, texts[0] + " other"]


@pytest.mark.parametrize("bucket_entries", [50, 40_000])
def test_a_task_sends_one_row_for_each_bucket(monkeypatch, bucket_entries):
    monkeypatch.setattr(likely_pairs, "BUCKET_ENTRIES", bucket_entries)
    batch = pa.RecordBatch.from_arrays([pa.array(texts_with_two_alike(300))], names=["text"])
    counts = np.zeros(1 << COUNTS_LOG2, np.int64)
    counts[0] = 301 * 40
    (sent,) = prefix_entries(words_of_chunk, counts, 80)(iter([batch, batch]))
    buckets = sent["bucket"].to_pylist()
    assert len(set(buckets)) == len(buckets) <= 301 * 40 // 5 // bucket_entries + 1
    members = [set(np.frombuffer(e.as_buffer(), ENTRY)["member"].tolist()) for e in sent["entries"]]
    assert sum(map(len, members)) == len(set().union(*members))


def test_similar_sets_of_different_tasks_are_linked(spark, monkeypatch):
    monkeypatch.setattr(likely_pairs, "BUCKET_ENTRIES", 50)
    texts = texts_with_two_alike(300)
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    counts = np.full(1 << COUNTS_LOG2, 1, np.int64)
    found = likely_links(docs.mapInArrow(prefix_entries(words_of_chunk, counts, 80), BUCKET_SCHEMA), 80).collect()
    ends = [np.frombuffer(t.encode(), np.uint8) for t in (texts[0], texts[-1])]
    names = {int(set_names(*words_of_chunk(raw, np.array([0, len(raw)])))[0]) for raw in ends}
    assert {frozenset((r.a, r.b)) for r in found} == {frozenset(names)}
