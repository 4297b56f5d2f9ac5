"""Operators that return the caller's columns, on a table whose other columns bear the names that operators use."""

import pytest

from tickboard.llm.jaccard_join import one_of_each
from tickboard.llm.line_dedup import without_repeated_lines
from tickboard.llm.quality_rules import measures
from tickboard.llm.sharding import shard_documents
from tickboard.llm.source_mixing import mix_sources, mixed_documents

TAKEN_NAMES = ["_key", "_gone", "_gone_key", "_place", "_n", "_words", "_range", "_one", "key", "gone_key", "kept", "copies", "component", "node", "region"]
TAKEN_NAMES += ["epochs", "cut_at", "source_of", "span_of", "span", "shard_of", "slot_start", "other", "lines", "row_key", "with.dot", "quality_of"]


@pytest.mark.parametrize("operator", [one_of_each, without_repeated_lines, measures, shard_documents, mix_sources, lambda d: mixed_documents(mix_sources(d))])
def test_other_columns_stay_whatever_their_names(spark, operator):
    rows = [(i, f"text number {i} has its own words w{i} x{i}", "ab"[i % 2], i * 10, *[f"{n}{i}" for n in TAKEN_NAMES]) for i in range(12)]
    names = ["doc_id", "text", "source", "n_chars", *TAKEN_NAMES]
    found = operator(spark.createDataFrame(rows, names))
    assert found.columns[: len(names)] == names
    got = found.collect()
    assert got
    for r in got:
        assert list(r)[4 : len(names)] == [f"{n}{r.doc_id}" for n in TAKEN_NAMES]
