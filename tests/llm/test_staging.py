"""Tables staged on the way to a result."""

from pathlib import Path
from urllib.parse import urlparse

from tickboard.llm.staging import send_few_texts_at_once, staged, staged_alone


def folders_of(df):
    return {Path(urlparse(f).path).parent for f in df.inputFiles()}


def test_passing_tables_go_and_the_result_stays(spark):
    folders = set()

    def made():
        first = staged(spark.range(5), "passing")
        inner = staged_alone(spark, lambda: staged(spark.range(3), "passing"), "inner")
        folders.update(folders_of(first), folders_of(inner))
        return first.join(inner, "id")

    result = staged_alone(spark, made, "result")
    assert sorted(r.id for r in result.collect()) == [0, 1, 2]
    assert len(folders) == 2
    assert not any(f.exists() for f in folders)


def test_batches_for_python_are_bounded_and_never_widened(spark):
    names = [f"spark.sql.execution.arrow.{n}" for n in ("maxRecordsPerBatch", "maxBytesPerBatch")]
    before = [spark.conf.get(n) for n in names]
    try:
        spark.conf.set(names[0], "10")
        spark.conf.set(names[1], "64m")
        send_few_texts_at_once(spark, rows=100, size=1000)
        assert [spark.conf.get(n).removesuffix("b") for n in names] == ["10", "1000"]
    finally:
        for name, value in zip(names, before, strict=True):
            spark.conf.set(name, value)
