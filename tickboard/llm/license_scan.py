"""License scans by diagonal voting.

Every two neighbouring words of a text are hashed and joined to the places at
which a license template has the same two words. A passage that follows a
template keeps the same distance between text position and template position:
its diagonal. Votes are counted by diagonal; neighbouring diagonals of long
templates are merged, so a few inserted or missing words don't break a match;
and a span counts when enough of the template's word pairs stand on it. Joined
pairs are compared word by word, so equal hashes of unequal words don't count.

All of it is built-in Spark, and only pairs that some template has leave the
scan, so a text is never shuffled.

Defined results: null text is empty text; rows equal in id and text get equal
results; documents without a license have empty label lists and a score of 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Templates of this many words or more may take in neighbouring diagonals and miss some words.
LONG_TEMPLATE = 8
DIAGONAL_GAP = 2
LEAST_COVERAGE = 0.8


@dataclass(frozen=True)
class Template:
    """A license wording, at most 64 words, and its label; ``phrase`` marks those that only name a license."""

    label: str
    words: str
    phrase: bool = False


# Short phrases that name a license, and opening sentences of common licenses and notices.
PHRASES = (
    Template("cc-by", "cc by", True),
    Template("gpl", "general public license", True),
    Template("reserved", "all rights reserved", True),
)
TEMPLATES = (
    Template("mit", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    Template("gpl-3.0", "gnu general public license version 3"),
    Template("gpl-2.0", "gnu general public license version 2"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Template("cc-by-nc", "licensed under cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa"),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license"),
)


def license_words(text: Column) -> Column:
    """The lower-cased words of ``text``: runs of letters, digits and characters beyond ASCII."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_BREAK), "")


def template_pairs(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """Each two neighbouring words of each template, with their place in it."""
    rows = [
        (i, t.label, t.phrase, len(words) - 1, place, *words[place : place + 2])
        for i, t in enumerate(templates)
        for words in [t.words.split()]
        for place in range(len(words) - 1)
    ]
    table = spark.createDataFrame(
        rows, "template int, label string, phrase boolean, n_pairs int, place int, first_word string, second_word string"
    )
    return table.withColumn("pair_hash", F.xxhash64("first_word", "second_word"))


def license_spans(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + TEMPLATES) -> DataFrame:
    """License spans of ``docs`` (doc_id, text): doc_id, text_hash, label, phrase, start, end, coverage.

    ``start`` and ``end`` count words from 0, end exclusive; ``coverage`` is the share of the
    template's word pairs found on the span.
    """
    worded = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), license_words(F.col("text")).alias("words"))
    n_pairs = F.greatest(F.size("words") - 1, F.lit(0))
    zipped = F.arrays_zip(F.slice("words", F.lit(1), n_pairs).alias("a"), F.slice("words", F.lit(2), n_pairs).alias("b"))
    pairs = worded.select("doc_id", "text_hash", F.posexplode(zipped).alias("at", "pair")).select(
        "doc_id", "text_hash", "at", F.col("pair")["a"].alias("a"), F.col("pair")["b"].alias("b")
    )
    known = template_pairs(docs.sparkSession, templates)
    same = (F.xxhash64("a", "b") == F.col("pair_hash")) & (F.col("a") == F.col("first_word")) & (F.col("b") == F.col("second_word"))
    votes = (
        pairs.join(F.broadcast(known), same)
        .groupBy("doc_id", "text_hash", "template", "label", "phrase", "n_pairs", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("found"), F.min("at").alias("first"), F.max("at").alias("last"))
    )
    by_diagonal = Window.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(by_diagonal)
    joins = (F.col("n_pairs") + 1 >= LONG_TEMPLATE) & (gap <= DIAGONAL_GAP)
    merged = (
        votes.withColumn("opens", F.when(joins, 0).otherwise(1))
        .withColumn("span", F.sum("opens").over(by_diagonal))
        .groupBy("doc_id", "text_hash", "template", "label", "phrase", "n_pairs", "span")
        .agg(F.bit_or("found").alias("found"), F.min("first").alias("start"), (F.max("last") + 2).alias("end"))
    )
    coverage = F.bit_count("found") / F.col("n_pairs")
    return (
        merged.withColumn("coverage", coverage)
        .where(F.col("coverage") >= F.when(F.col("n_pairs") + 1 < LONG_TEMPLATE, 1.0).otherwise(LEAST_COVERAGE))
        .select("doc_id", "text_hash", "label", "phrase", "start", "end", "coverage")
    )


def license_report(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + TEMPLATES) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, phrase places with their first and last start, labels and score."""
    spans = license_spans(docs, templates)
    phrase = F.col("phrase")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(labels), ",")

    found = spans.groupBy(F.col("doc_id").alias("id_of"), F.col("text_hash").alias("hash_of")).agg(
        F.count_if(phrase).alias("n_phrases"),
        F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
        joined(F.collect_set(F.when(phrase, F.col("label")))).alias("phrase_labels"),
        joined(F.collect_set("label")).alias("labels"),
        F.max("coverage").alias("score"),
    )
    counted = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.size(license_words(F.col("text"))).cast("long").alias("n_words")
    )
    same = F.col("doc_id").eqNullSafe(F.col("id_of")) & (F.col("text_hash") == F.col("hash_of"))
    return counted.join(found, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_phrases", F.lit(0)).alias("n_phrases"),
        "first_word",
        "last_word",
        F.coalesce("phrase_labels", F.lit("")).alias("phrase_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
