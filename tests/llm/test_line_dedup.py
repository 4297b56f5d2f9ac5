"""Removal of repeated lines against a comparison of every line with all before it."""

import random
import re

from tickboard.llm.line_dedup import without_repeated_lines


def line_set(line):
    # Only ASCII letters are equal in both cases.
    return set(re.findall(rb"[^\x20\x09-\x0D]+", line.encode().lower()))


def kept_by_all_pairs(rows):
    before, kept = [], {}
    for doc_id, text in sorted((r for r in rows if r[1] is not None), key=lambda r: r[0]):
        lines = []
        for line in text.split("\n"):
            own = line_set(line)
            if not own or not any(100 * len(own & b) >= 80 * len(own | b) for b in before):
                lines.append(line)
            if own:
                before.append(own)
        kept[doc_id] = "\n".join(lines)
    return kept | {d: None for d, t in rows if t is None}


def test_lines_equal_those_of_all_pairs(spark):
    rng = random.Random(2)
    base = [[f"w{rng.randrange(60)}" for _ in range(rng.choice([1, 3, 6, 12, 30, 60]))] for _ in range(30)]

    def line():
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2])):
            words[rng.randrange(len(words))] = f"x{rng.randrange(20)}"
        return rng.choice(["", " "]) + " ".join(words)

    rows = [(i, "\n".join(rng.choice([line, line, line, str])() for _ in range(rng.randrange(1, 9)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "\n\n"), (63, "é\r\nÉ\ré\n")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_lines string").repartition(3)
    got = without_repeated_lines(docs).collect()
    assert {r.doc_id: r.text for r in got} == kept_by_all_pairs(rows)
    texts = dict(rows)
    assert all(r.n_lines == (0 if texts[r.doc_id] is None else texts[r.doc_id].count("\n") + 1) for r in got)


def test_a_line_with_one_other_word_in_its_middle_goes(spark):
    words = [f"w{i}" for i in range(12)]
    text = "\n".join(" ".join(line) for line in (words, [*words[:6], "other", *words[7:]], [*words[:5], "two", "others", *words[7:]]))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [r.text.split("\n") for r in without_repeated_lines(docs).collect()] == [[text.split("\n")[0], text.split("\n")[2]]]


def test_an_empty_table_gives_no_rows(spark):
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
