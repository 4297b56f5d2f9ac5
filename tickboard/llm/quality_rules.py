"""Quality rules: a threshold table compiled into one projection.

Every measure is a built-in expression over the row's own text, so the whole
filter is one projection without shuffles or user functions, and each row is
judged alone, whatever its length.

Defined results: null text counts as text without words, which fails
``n_words``; repeated rows get the same verdict each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickboard.llm.other_columns import beside_other_columns
from tickboard.llm.texts import spaced_words

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on are with as at be this by or from "
    "der die das und ist von den mit ein eine für auf zu im nicht "
    "le la les de et est un une des que en pour dans qui sur "
    "el los las y es una del por con para se lo"
).split()


@dataclass(frozen=True)
class Threshold:
    """A measure must lie within [least, most]; it is tested from ``from_words`` words on."""

    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


THRESHOLDS = (
    Threshold("n_words", least=10),
    Threshold("repeat_word_share", most=0.2),
    Threshold("mean_word_length", least=1.5, most=25),
    Threshold("symbols_per_word", most=1.0),
    Threshold("duplicate_line_share", most=0.5),
    Threshold("n_stop_words", least=1, from_words=50),
)


def repeat_words(grams: Column, width: int) -> Column:
    """How many words lie in windows whose hash stands more than once in ``grams``."""
    ranked = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

    def places(sorted_grams: Column) -> Column:
        twice = F.filter(
            sorted_grams,
            lambda x, k: (F.get(sorted_grams, k - 1)["g"] == x["g"]) | (F.get(sorted_grams, k + 1)["g"] == x["g"]),
        )
        return F.array_sort(F.transform(twice, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, k: F.least(F.lit(width), F.coalesce(F.get(starts, k + 1) - s, F.lit(width))))
        return F.aggregate(steps, F.lit(0), lambda a, s: a + s)

    found = F.transform(F.array(ranked), places)
    return F.get(F.transform(found, covered), F.lit(0))


def measures(docs: DataFrame, text: str = "text", window: int = 5) -> DataFrame:
    """``docs`` with one struct column ``quality`` of measures of ``text``.

    It holds n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a
    word that equal an earlier line), n_repeat_words (words in ``window``-word windows found
    twice or more), and the ratios that the threshold table tests. A column of that name is replaced.
    """
    return beside_other_columns(docs, (text,), ("quality",), lambda own: _measured(own, text, window))


def _measured(docs: DataFrame, text: str, window: int) -> DataFrame:
    words = spaced_words(F.col(text))
    hashed = docs.withColumn("_words", words).withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    n = F.size("_words")
    starts = F.when(n >= window, F.sequence(F.lit(0), n - window)).otherwise(F.array().cast("array<int>"))
    grams = F.transform(starts, lambda i: F.xxhash64(*[F.get(F.col("_hashes"), i + j) for j in range(window)]))
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = hashed.withColumn("_grams", grams).withColumn("_lines", lines)
    counts = counted.withColumn(
        "_n",
        F.struct(
            n.cast("long").alias("n_words"),
            F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
            F.coalesce(F.regexp_count(F.col(text), F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
            F.size("_lines").cast("long").alias("n_lines"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.when(F.size(F.array_distinct("_grams")) == F.size("_grams"), F.lit(0))
            .otherwise(repeat_words(F.col("_grams"), window))
            .cast("long")
            .alias("n_repeat_words"),
            F.size(F.array_intersect("_words", F.array(*[F.lit(w) for w in STOP_WORDS]))).cast("long").alias("n_stop_words"),
        ),
    )

    def per_word(name: str) -> Column:
        return F.col(f"_n.{name}") / F.greatest(F.col("_n.n_words"), F.lit(1))

    ratios = {
        "mean_word_length": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "repeat_word_share": per_word("n_repeat_words"),
        "duplicate_line_share": F.col("_n.n_dup_lines") / F.greatest(F.col("_n.n_lines"), F.lit(1)),
    }
    quality = F.struct(F.col("_n.*"), *[v.alias(k) for k, v in ratios.items()])
    return counts.select(*[F.col(c) for c in docs.columns if c != "quality"], quality.alias("quality"))


def failed_rules(thresholds: tuple[Threshold, ...] = THRESHOLDS) -> Column:
    """The measures outside their thresholds, as an array of names, from a ``quality`` column."""
    tests = []
    for t in thresholds:
        value = F.col(f"quality.{t.measure}")
        bad = F.lit(False)
        if t.least is not None:
            bad = bad | (value < t.least)
        if t.most is not None:
            bad = bad | (value > t.most)
        tests.append(F.when(bad & (F.col("quality.n_words") >= t.from_words), F.lit(t.measure)))
    return F.array_compact(F.array(*tests))
