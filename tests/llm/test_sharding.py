"""Ranges of order keys, and how documents get to their shards."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickboard.llm.sharding import range_of, shard_documents


@pytest.mark.parametrize("n_edges", [0, 1, 64, 65, 1000])
def test_ranges_are_told_without_python_workers(spark, n_edges):
    rng = np.random.default_rng(n_edges)
    edges = np.unique(rng.integers(-(1 << 62), 1 << 62, n_edges))
    keys = np.concatenate([edges, edges - 1, rng.integers(-(1 << 63), (1 << 63) - 1, 200)])
    rows = spark.createDataFrame([(int(k),) for k in keys], "key long")
    found = rows.select("key", range_of(rows["key"], edges).alias("span"))
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    assert [r.span for r in found.collect()] == np.searchsorted(edges, keys, side="right").tolist()


def test_texts_are_shuffled_once(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "x") for i in range(200)], "doc_id long, text string, source string")
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    try:
        # As with tables of which Spark doesn't know that they are small.
        spark.conf.set(name, "-1")
        sharded = shard_documents(docs, 4)
        plan = sharded._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        slots = sharded.groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("slots")).collect()
        assert len(slots) == 4 and all(r.slots == list(range(len(r.slots))) for r in slots)
    finally:
        spark.conf.set(name, before)
