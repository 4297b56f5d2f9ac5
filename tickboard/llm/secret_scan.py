"""Secret scans: known credential forms, and a randomness test battery for the rest.

Known forms are found by pattern. Any other long token is tested for being
random: a chi-squared test of the uniform use of its alphabet, a runs test and a
serial-correlation test, each for the encoding that the token's characters
imply. A token counts as random when none of them rejects it. Short tokens pass
such tests easily, so false discoveries are held down by length: each token has
an evidence value, the likelihood of its characters under uniform choice over
that under ordinary writing, which grows with every character. Ordinary tokens
reach evidence E with a chance of at most 1/E, and the cut over the evidence of
all tokens of the corpus keeps the expected share of false discoveries below
``FALSE_SHARE`` (the Benjamini-Hochberg rule for e-values).

All of it is built-in Spark over the row's own text. The corpus-wide cut comes
from a histogram of fixed size.

Defined results: null text is empty text and has no spans; each repeated row
gets its spans; starts and ends count code points, end exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickboard.llm.staging import staged

# Credential forms: kind, pattern, what must hold in the text for the pattern to match at all,
# the group whose length counts, and its least length.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
KNOWN_FORMS = (
    ("assign", ASSIGN, r"(?i:passw|secret|token|api_?key)", 3, 8),
    ("access", r"(AKIA[A-Z0-9]+)", r"AKIA", 2, 16),
    ("hex", r"([0-9a-f]{32,})", r"[0-9a-f]{32}", 2, 32),
)
LONG_TOKEN = r"((?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2})"

SPANS = "array<struct<start:int,end:int,value:string>>"

FALSE_SHARE = 0.01
REJECT_BELOW = 0.01

LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
# Encodings from the smallest alphabet to the largest; a token has the first that holds all its characters.
ENCODINGS = (
    ("digits", DIGITS),
    ("hex", DIGITS + "abcdef"),
    ("hex", DIGITS + "ABCDEF"),
    ("letters", LOWER),
    ("letters", UPPER),
    ("base32", UPPER + "234567"),
    ("base36", LOWER + DIGITS),
    ("letters", UPPER + LOWER),
    ("base64", UPPER + LOWER + DIGITS + "+/"),
    ("base64url", UPPER + LOWER + DIGITS + "-_"),
    ("mixed", UPPER + LOWER + DIGITS + "+/-_"),
)
# Shares of characters in the long tokens of ordinary writing: frequent letters, other letters, capitals, digits, signs.
ORDINARY = (("etaoinsrhdlu", 0.80), ("bcfgjkmpqvwxyz", 0.14), (UPPER, 0.03), (DIGITS, 0.02), ("+/-_", 0.01))


def spans_of(text: Column, pattern: str, value_group: int) -> Column:
    """Leftmost matches of ``pattern``, which is one group, as (start, end, value) structs."""
    # Each match starts where the last one ended, so the rest of a text is read once, not again from every character.
    lazy = F.lit(rf"(?s)\G(.*?){pattern}")
    found = F.arrays_zip(
        F.regexp_extract_all(text, lazy, F.lit(1)).alias("gap"),
        F.regexp_extract_all(text, lazy, F.lit(2)).alias("match"),
        F.regexp_extract_all(text, lazy, F.lit(value_group)).alias("value"),
    )
    none = F.array().cast(SPANS)

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    return F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])


def known_spans(text: Column) -> list[Column]:
    """For each known form, the array of its spans."""
    none = F.array().cast(SPANS)

    def long_enough(spans: Column, least: int) -> Column:
        return F.filter(spans, lambda s: F.length(s["value"]) >= least)

    return [
        F.when(text.rlike(hint), long_enough(spans_of(text, pattern, group), least)).otherwise(none)
        for _, pattern, hint, group, least in KNOWN_FORMS
    ]


def upper_tail(z: Column) -> Column:
    """The chance that a standard normal value is above ``z``, to about 0.0002."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.070566 * z * z * z)))


def judged_tokens(tokens: DataFrame) -> DataFrame:
    """``tokens`` (token, ...) with encoding, ``p`` and ``evidence``.

    ``p`` is the chance of test results as odd as the token's if it were random, for three
    tests together; ``evidence`` is a natural logarithm.
    """
    known = [F.when(F.translate("bare", a, "") == "", F.struct(F.lit(e).alias("name"), F.lit(a).alias("alphabet"))) for e, a in ENCODINGS]
    coded = (
        tokens.withColumn("bare", F.rtrim(F.col("token"), F.lit("=")))
        .withColumn("encoding", F.coalesce(*known))
        .withColumn("n", F.length("bare").cast("double"))
        .withColumn("a", F.length("encoding.alphabet").cast("double"))
        .withColumn("codes", F.transform(F.split("bare", ""), lambda c: (F.instr(F.col("encoding.alphabet"), c) - 1).cast("double")))
    )
    n, a, codes = F.col("n"), F.col("a"), F.col("codes")
    squares = F.aggregate(
        F.split("encoding.alphabet", ""),
        F.lit(0.0),
        lambda total, c: total + F.pow(n - F.length(F.replace(F.col("bare"), c, F.lit(""))), F.lit(2)),
    )
    # Chi-squared over the alphabet, with its exact mean and variance for uniform choice.
    uniform = (squares * a / n - n - (a - 1)) / F.sqrt(2 * (a - 1) * (n - 1) / n)
    low = F.transform(codes, lambda c: (c < a / 2).cast("int"))
    n_low = F.aggregate(low, F.lit(0), lambda total, x: total + x)
    steps = F.sequence(F.lit(1), F.size(codes) - 1)
    runs = 1 + F.size(F.filter(steps, lambda i: F.get(low, i) != F.get(low, i - 1)))
    both = 2.0 * n_low * (n - n_low)
    expected_runs = both / n + 1
    runs_sd = F.sqrt(F.greatest(both * (both - n), F.lit(1.0)) / (n * n * (n - 1)))
    middle, variance = (a - 1) / 2, (a * a - 1) / 12
    lagged = F.aggregate(steps, F.lit(0.0), lambda total, i: total + (F.get(codes, i) - middle) * (F.get(codes, i - 1) - middle))
    tails = [upper_tail(uniform), 2 * upper_tail(F.abs((runs - expected_runs) / runs_sd)), 2 * upper_tail(F.abs(lagged / (variance * F.sqrt(n - 1))))]
    ordinary = [
        (n - F.length(F.translate("bare", chars, ""))) * F.lit(math.log(share / len(chars))) for chars, share in ORDINARY
    ]
    evidence = -n * F.log(a) - sum(ordinary[1:], ordinary[0])
    tested = coded.withColumn("p", F.least(F.lit(1.0), 3 * F.least(*tails))).withColumn("evidence", evidence)
    return tested.select(*tokens.columns, F.col("encoding.name").alias("encoding"), "p", "evidence")


def evidence_cut(judged: DataFrame) -> float:
    """The least evidence at which at most ``FALSE_SHARE`` of the accepted tokens are expected to be ordinary.

    Evidence is counted in whole steps from -1 to 200, so the table read here has a fixed size.
    """
    passed = F.when(F.col("p") >= REJECT_BELOW, F.floor(F.least(F.greatest("evidence", F.lit(-1.0)), F.lit(200.0)))).otherwise(-1)
    counts = dict(judged.groupBy(passed.alias("step")).count().collect())
    everything, accepted, cut = sum(counts.values()), 0, math.inf
    for step in sorted((s for s in counts if s >= 0), reverse=True):
        accepted += counts[step]
        if step >= math.log(everything / (FALSE_SHARE * accepted)):
            cut = float(step)
    return cut


def random_tokens(docs: DataFrame) -> DataFrame:
    """Long tokens of ``docs`` (doc_id, text) that look random: doc_id, text_hash, start, end, encoding, p, evidence."""
    has_token = F.col("text").rlike(LONG_TOKEN)
    spans = docs.where(has_token).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.explode(spans_of(F.col("text"), LONG_TOKEN, 2)).alias("span")
    )
    tokens = spans.select("doc_id", "text_hash", "span.start", "span.end", F.col("span.value").alias("token"))
    judged = staged(judged_tokens(tokens), "long-tokens")
    return judged.where((F.col("p") >= REJECT_BELOW) & (F.col("evidence") >= evidence_cut(judged))).drop("token")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, ``known`` (an array of spans for each known form) and ``spans``, all spans in order.

    A span is (start, kind_order, kind, end). Random tokens inside a known span are part of it.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kinds = [k for k, *_ in KNOWN_FORMS] + ["random"]

    def labelled(spans: Column, order: int) -> Column:
        return F.transform(
            spans,
            lambda s: F.struct(
                s["start"].alias("start"), F.lit(order).alias("kind_order"), F.lit(kinds[order]).alias("kind"), s["end"].alias("end")
            ),
        )

    base = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.array(*[labelled(s, i) for i, s in enumerate(known_spans(text))]).alias("known"),
    )
    found = random_tokens(docs).groupBy(F.col("doc_id").alias("id_of"), F.col("text_hash").alias("hash_of")).agg(
        F.collect_set(F.struct("start", "end")).alias("random")
    )
    same = F.col("doc_id").eqNullSafe(F.col("id_of")) & (F.col("text_hash") == F.col("hash_of"))
    known, none = F.flatten("known"), F.array().cast("array<struct<start:int,kind_order:int,kind:string,end:int>>")
    others = F.filter(
        labelled(F.col("random"), len(kinds) - 1),
        lambda r: ~F.exists(known, lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"])),
    )
    return base.join(found, same, "left").select(
        "doc_id", "known", F.array_sort(F.concat(known, F.coalesce(others, none))).alias("spans")
    )
