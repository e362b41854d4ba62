"""Language identification by averaged hashed subword embeddings and a linear softmax.

Every character position of a text gives a subword of three bytes, hashed to
one of 65,536 embeddings. A text is the average of its embeddings; a softmax
over a linear map of it gives the languages. Both are trained by stochastic
gradient descent on lines of a bounded sample of labelled documents. Part of
the sample is kept back to set the softmax temperature, so scores are
calibrated, and the score below which a prediction should be rejected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baldosa.llm.map_texts import id_remainder, map_texts
from baldosa.llm.text_bytes import text_slices
from baldosa.sources.tables import read_table

BUCKET_BITS = 16
DIMENSIONS = 16
SAMPLE_PER_LANGUAGE = 400
MAX_ERROR = 0.01
UNKNOWN = "und"
_CHUNK = 1 << 18


class LanguageModel(NamedTuple):
    """Languages, the score of every bucket for each, their offsets, and the least score to accept."""

    languages: list[str]
    scores: np.ndarray
    offsets: np.ndarray
    accept: float


def _subwords(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes around each position but the last."""
    data = np.append(np.uint8(10), data).astype(np.uint32)
    grams = data[:-2] | (data[1:-1] << np.uint32(8)) | (data[2:] << np.uint32(16))
    return (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def average_scores(column: pa.Array, scores: np.ndarray) -> np.ndarray:
    """The mean bucket score of each text for each language (0 for empty texts)."""
    out = np.zeros((len(column), scores.shape[1]))
    for part in text_slices(column, lower=True):
        buckets = _subwords(part.data)
        sizes = np.diff(part.offsets) - 1
        for low in range(0, len(buckets), _CHUNK):
            high = min(len(buckets), low + _CHUNK)
            starts, ends = np.clip(part.offsets[:-1], low, high), np.clip(part.offsets[1:] - 1, low, high)
            full = np.flatnonzero(ends > starts)
            if len(full):
                edges = np.column_stack([starts[full], ends[full]]).ravel() - low
                values = np.concatenate([scores[buckets[low:high]], np.zeros((1, scores.shape[1]), scores.dtype)])
                out[part.start + full] += np.add.reduceat(values, edges, axis=0, dtype=np.float64)[::2]
        out[part.start : part.stop] /= np.maximum(sizes, 1)[:, None]
    return out


def _softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)


def fit_languages(sample: pd.DataFrame, epochs: int = 4, rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Train on a sample with columns text and lang; every fifth document calibrates the scores."""
    languages = sorted(sample["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0), 0.0)
    random = np.random.default_rng(seed)
    target = sample["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
    held = np.arange(len(sample)) % 5 == 4
    examples = []
    for text, lang in zip(sample["text"][~held], target[~held]):
        for line in text.split("\n"):
            if line.strip():
                data = next(text_slices(pa.array([line]), lower=True)).data
                buckets, counts = np.unique(_subwords(data), return_counts=True)
                examples.append((buckets, (counts / counts.sum()).astype(np.float32), lang))
    embeddings = random.normal(0, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    weights = random.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    offsets = np.zeros(len(languages), np.float32)
    steps = epochs * len(examples)
    for step, i in enumerate(np.concatenate([random.permutation(len(examples)) for _ in range(epochs)]).tolist()):
        buckets, shares, lang = examples[i]
        mean = shares @ embeddings[buckets]
        slope = _softmax(mean @ weights + offsets)
        slope[lang] -= 1
        slope *= rate * (1 - step / steps)
        back = weights @ slope
        weights -= np.outer(mean, slope)
        offsets -= 0.1 * slope
        embeddings[buckets] -= np.outer(shares, back) * 20
    scores = embeddings @ weights
    if not held.any():
        return LanguageModel(languages, scores, offsets, 0.0)
    logits = average_scores(pa.array(sample["text"][held], pa.string()), scores) + offsets
    truth = target[held]
    loss = lambda heat: -np.log(np.maximum(_softmax(logits * heat)[np.arange(len(truth)), truth], 1e-12)).mean()
    heat = min(np.geomspace(0.1, 20, 60), key=loss)
    chance = _softmax(logits * heat)
    best, wrong = chance.max(axis=1), chance.argmax(axis=1) != truth
    order = np.argsort(-best)
    fine = np.flatnonzero(np.cumsum(wrong[order]) <= MAX_ERROR * np.arange(1, len(order) + 1))
    accept = float(best[order[fine[-1]]]) if len(fine) else 1.0
    return LanguageModel(languages, (scores * heat).astype(np.float32), offsets * heat, accept)


def training_sample(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> pd.DataFrame:
    """About ``per_language`` whole documents of each language, chosen by a hash of their id and text."""
    labelled = docs.where("lang is not null and text is not null").select("text", "lang", F.xxhash64("doc_id", "text").alias("row"))
    counts = docs.where("lang is not null and text is not null").groupBy("lang").agg(F.count("*").alias("n"))
    chance = F.pmod("row", F.lit(1 << 30)) / float(1 << 30)
    # One row for each language, of which the model has one output each: small, and no text is shuffled.
    chosen = labelled.join(F.broadcast(counts), "lang").where(chance * F.col("n") < per_language)
    return chosen.select("row", "text", "lang").toPandas().sort_values(["row", "lang"]).reset_index(drop=True)


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str], name: str = "language") -> DataFrame:
    """The columns ``keep`` and a struct ``name``: lang, score and accepted.

    Null texts and texts without a letter get the language ``und`` and score
    0, as does every text if the model knows no language. ``accepted`` is
    false where the score is below the calibrated limit.
    """

    def predicted(column: pa.Array) -> list[pa.Array]:
        if not model.languages:
            return [pa.array([UNKNOWN] * len(column), pa.string()), pa.array(np.zeros(len(column)))]
        chance = _softmax(average_scores(column, model.scores) + model.offsets)
        names = pa.array(model.languages, pa.string()).take(pa.array(chance.argmax(axis=1)))
        return [names, pa.array(chance.max(axis=1))]

    lettered = docs.withColumn("_lettered", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    found = map_texts(lettered, predicted, "lang string, score double", [*keep, "_lettered"], name)
    field = lambda f: F.col(f"`{name}`.{f}")
    result = F.struct(
        F.when(F.col("_lettered"), field("lang")).otherwise(F.lit(UNKNOWN)).alias("lang"),
        F.when(F.col("_lettered"), field("score")).otherwise(F.lit(0.0)).alias("score"),
        (F.col("_lettered") & (field("score") >= model.accept)).alias("accepted"),
    )
    return found.withColumn(name, result).drop("_lettered")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learnt from labelled documents outside the held-out quarter."""
    docs = read_table(spark, tables, "documents")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = fit_languages(training_sample(docs.where(~held_out)))
    found = identify_languages(docs, model, ["doc_id"])
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.accepted"
    )
