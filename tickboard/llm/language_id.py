"""Language identification with averaged hashed subword embeddings.

A text is the mean of the embeddings of its subwords (runs of three and four
bytes inside words and across their ends, hashed into buckets), followed by a
linear softmax. Embeddings and weights are trained together by stochastic
gradient descent in numpy on a bounded sample of labelled rows. A part of the
sample is kept back to set the softmax temperature and the score below which a
prediction is rejected. Prediction runs in the tasks over whole texts.

Defined results: null text, and text without a letter, is ``und`` with score 0
and rejected; repeated rows get equal results; without labelled rows every text
is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickboard.llm.word_hashes import byte_table, text_chunks

BUCKETS_LOG2 = 16
DIMENSIONS = 16
ROWS_PER_LANGUAGE = 1000
MOST_TRAINING_BYTES = 20_000
# Share of correct held-back predictions that the rejection score may turn away.
REJECTED_SHARE = 0.001
UNKNOWN = "und"
LETTERS = byte_table("letters")


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    # Embedding times weights: what each subword bucket adds to each language's logit.
    votes: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float


def subwords(raw: np.ndarray) -> list[np.ndarray]:
    """For each subword length, the bucket of the subword around every byte; buckets of pure breaks are 0."""
    data = np.concatenate([np.zeros(1, np.uint32), LETTERS[raw].astype(np.uint32), np.zeros(2, np.uint32)])
    n = len(raw)
    three = data[:n] | data[1 : n + 1] << np.uint32(8) | data[2 : n + 2] << np.uint32(16)
    four = three | data[3 : n + 3] << np.uint32(24)
    inside = data[1 : n + 1] > 0
    shift = np.uint32(32 - BUCKETS_LOG2)
    return [np.where(inside, (g * np.uint32(m) >> shift) | np.uint32(1), np.uint32(0)) for g, m in ((three, 2654435761), (four, 2246822519))]


def logits(model: LanguageModel, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of logits for each text of a chunk."""
    sums = np.zeros((len(offsets) - 1, len(model.languages)))
    full = np.flatnonzero(np.diff(offsets) > 0)
    if len(full):
        grams = subwords(raw)
        counts = np.add.reduceat((grams[0] > 0).astype(np.int64), offsets[full]) * len(grams)
        for c in range(len(model.languages)):
            column = np.ascontiguousarray(model.votes[:, c])
            total = sum(np.add.reduceat(column[g], offsets[full], dtype=np.float64) for g in grams)
            sums[full, c] = total / np.maximum(counts, 1)
    return sums + model.bias


def softmax(values: np.ndarray) -> np.ndarray:
    e = np.exp(values - values.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 12, seed: int = 3) -> LanguageModel:
    """A model of ``labels`` from ``texts``; a fifth of the rows sets the temperature and the rejection score."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    order = rng.permutation(len(texts))
    kept_back, learn = order[: len(order) // 5], order[len(order) // 5 :]
    found = (np.concatenate(subwords(np.frombuffer(t.encode(), np.uint8))).astype(np.uint16) for t in texts)
    grams = [g[g > 0] if g.any() else np.zeros(1, np.uint16) for g in found]
    embedding = rng.normal(0, 0.1, (1 << BUCKETS_LOG2, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    drawn, batch = 128, 32
    n_steps = epochs * (len(learn) // batch + 1)
    for step in range(n_steps):
        rate = 1 - step / n_steps
        rows = rng.choice(learn, batch)
        # Draws of mixed length, so that short texts are learned as well.
        ids = np.stack([rng.choice(grams[r][: 8 + 2 * drawn] if step % 3 == 0 else grams[r], drawn) for r in rows])
        mean = embedding[ids].mean(axis=1)
        error = softmax(mean @ weights + bias)
        error[np.arange(batch), target[rows]] -= 1
        back = (error @ weights.T).astype(np.float32) / drawn
        weights -= rate * 2.0 * (mean.T @ error / batch).astype(np.float32)
        bias -= rate * 0.1 * error.mean(axis=0).astype(np.float32)
        np.subtract.at(embedding, ids.ravel(), np.repeat(rate * 20.0 * back, drawn, axis=0))
    embedding[0] = 0
    model = LanguageModel(languages, embedding @ weights, bias, 1.0, 0.0)
    return calibrated(model, [texts[i] for i in kept_back], target[kept_back])


def calibrated(model: LanguageModel, texts: list[str], target: np.ndarray) -> LanguageModel:
    """``model`` with scores set by ``texts``, whose languages are ``target``.

    The temperature makes the mean score equal the share of right answers, with one right
    and one wrong answer added, so no score reaches certainty on a small sample. The least
    accepted score turns away few right answers.
    """
    if not texts:
        return model
    values = np.concatenate([logits(model, raw, at) for _, raw, at in text_chunks(pa.array(texts))])
    n_right = int((values.argmax(axis=1) == target).sum())
    accuracy = (n_right + 1) / (len(values) + 2)
    temperature = min(np.geomspace(0.001, 100, 200), key=lambda t: abs(softmax(values / t).max(axis=1).mean() - accuracy))
    shares = softmax(values / temperature)
    right = np.sort(shares.max(axis=1)[shares.argmax(axis=1) == target])
    least = float(right[int(REJECTED_SHARE * len(right))]) if len(right) else 0.0
    return LanguageModel(model.languages, model.votes, model.bias, float(temperature), min(least, 0.5))


def training_rows(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> tuple[list[str], list[str]]:
    """Texts and languages of about ``rows_per_language`` rows of ``docs`` (doc_id, text, lang) for each language.

    Rows are drawn by hash; texts over ``MOST_TRAINING_BYTES`` are left to prediction, so the
    sample has a fixed size whatever the table's.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.octet_length("text").between(1, MOST_TRAINING_BYTES))
    counts = labelled.groupBy("lang").count().withColumnRenamed("lang", "lang_of")
    chance = F.lit(float(rows_per_language)) / F.col("count")
    draw = F.pmod(F.xxhash64(F.lit("language"), "doc_id", "text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = labelled.join(F.broadcast(counts), F.col("lang") == F.col("lang_of")).where(draw < chance)
    sample = drawn.select("text", "lang", draw.alias("draw")).toPandas().sort_values(["draw", "text"])
    return list(sample["text"]), list(sample["lang"])


def language_column(model: LanguageModel | None, text: str = "text") -> Column:
    """A struct (lang, score, rejected) for ``text``."""
    fields = [pa.field("lang", pa.string()), pa.field("score", pa.float64()), pa.field("rejected", pa.bool_())]

    @F.arrow_udf("struct<lang: string, score: double, rejected: boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        known = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        if model is None or not len(texts):
            lang, score, rejected = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        else:
            shares = softmax(np.concatenate([logits(model, raw, at) for _, raw, at in text_chunks(texts)]) / model.temperature)
            score = np.where(known, shares.max(axis=1), 0.0)
            lang = np.where(known, np.array(model.languages, object)[shares.argmax(axis=1)], UNKNOWN)
            rejected = ~known | (score < model.least_score)
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score), pa.array(rejected)], fields=fields)

    return identify(F.col(text))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2, F.lit(False))


def fitted_model(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel | None:
    """A model from the labelled rows of ``docs`` that have an id and aren't held out; None without any."""
    texts, labels = training_rows(docs.where(F.col("doc_id").isNotNull() & ~held_out()), rows_per_language)
    return train(texts, labels) if texts else None
