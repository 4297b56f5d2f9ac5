"""Random tokens among long ordinary ones."""

import random
import string

from tickboard.llm.secret_scan import secret_report


def test_random_keys_of_letters_or_digits_alone_are_found(spark):
    rng = random.Random(5)
    # Keys made up for the test.
    keys = ["".join(rng.choices(alphabet, k=40)) for alphabet in (string.ascii_letters, string.ascii_lowercase, string.ascii_uppercase, string.digits)]
    ordinary = ["internationalization-and-localization", "counterrevolutionaries", "src/main/resources/templates", "-" * 40, "0" * 40]
    docs = spark.createDataFrame(list(enumerate(f"see {t} there" for t in keys + ordinary)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_report(docs).collect()}
    # A run of zeros is a known form by its length.
    assert found == {i: [("random", 4, 44)] if i < 3 else [("hex", 4, 44)] if i in (3, 8) else [] for i in range(9)}


def test_short_keys_of_digits_alone_are_found(spark):
    # A key made up for the test.
    docs = spark.createDataFrame([(1, "see 83920174655028371946 there"), (2, "see 00000000000000000000 there")], "doc_id long, text string")
    assert {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_report(docs).collect()} == {1: [("random", 4, 24)], 2: []}
