"""Toxicity grades from a cumulative-link (ordinal) regression on sparse text features.

Features are the words of a text and their first letters, so that inflected forms count too. One
weight per feature moves a text along a severity scale; ordered thresholds cut the scale into
grades. The result is the expected grade, from 0 (clean) to the number of thresholds.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.llm.texts import Remembered, map_rows

_LETTERS = re.compile(r"[^\W\d_]+")
STEMS = (4, 5)
TOXIC = 0.2  # expected grade from which a text counts as toxic; missing one costs more than losing a clean text


def word_features(word: str) -> tuple[str, ...]:
    """The runs of letters in a word, and the first letters of longer ones."""
    found = []
    for letters in _LETTERS.findall(word):
        found.append(letters)
        found += [letters[:n] + "*" for n in STEMS if len(letters) > n - 1]
    return tuple(found)


def _words(text: str | None) -> set[str]:
    return set((text or "").lower().split())


@dataclass
class OrdinalModel:
    """Shared weights by feature and increasing thresholds between grades."""

    weights: dict[str, float]
    thresholds: np.ndarray
    _by_word: Remembered = field(init=False, repr=False)

    def __post_init__(self):
        self._by_word = Remembered(self._known)

    def __getstate__(self):
        return {"weights": self.weights, "thresholds": self.thresholds}

    def __setstate__(self, state):
        self.__init__(**state)

    def _known(self, word: str) -> tuple[str, ...]:
        return tuple(f for f in word_features(word) if f in self.weights)

    def expected_grade(self, text: str | None) -> float:
        known = set().union(*map(self._by_word.__getitem__, _words(text)))
        score = sum(self.weights[f] for f in sorted(known))
        return float(np.sum(1 / (1 + np.exp(np.clip(self.thresholds - score, -50, 50)))))


def fit_ordinal(
    rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, width: int, steps: int = 400, penalty: float = 1e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the likelihood of ``grades``; (rows, columns) are the
    places of the ones in the feature matrix."""
    top, n = int(grades.max(initial=1)), max(1, len(grades))
    share = np.array([(np.sum(grades < k) + 1) / (len(grades) + 1.1) for k in range(1, top + 1)])
    first = np.log(share / (1 - share))
    values = np.concatenate([np.zeros(width), first[:1], np.log(np.maximum(np.diff(first), 1e-2))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, gaps = values[:width], np.exp(values[width + 1 :])
        thresholds = values[width] + np.concatenate([[0.0], np.cumsum(gaps)])
        scores = np.bincount(rows, weights[columns], len(grades))
        below = 1 / (1 + np.exp(np.clip(scores[:, None] - thresholds, -50, 50)))  # P(grade < k)
        padded = np.column_stack([np.zeros(len(grades)), below, np.ones(len(grades))])
        at = np.arange(len(grades))
        low, high = padded[at, grades], padded[at, grades + 1]
        chance = np.maximum(high - low, 1e-12)
        by_score = low + high - 1
        slope = np.zeros((len(grades), top + 2))
        slope[at, grades + 1] += high * (1 - high) / chance
        slope[at, grades] -= low * (1 - low) / chance
        by_threshold = slope[:, 1:-1].sum(axis=0)
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([
            np.bincount(columns, by_score[rows], width) / n - penalty * weights,
            later[:1] / n, later[1:] * gaps / n,
        ])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        values = values + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return values[:width], values[width] + np.concatenate([[0.0], np.cumsum(np.exp(values[width + 1 :]))])


def _feature_counts(batches):
    counts = {0: Counter(), 1: Counter()}
    by_word = Remembered(word_features)
    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1)):
            counts[min(toxic.as_py(), 1)].update(set().union(*map(by_word.__getitem__, _words(text.as_py()))))
    both = counts[0] | counts[1]
    yield {"feature": list(both), "clean": [counts[0][f] for f in both], "toxic": [counts[1][f] for f in both]}


def _known_features(index: dict[str, int]):
    """The numbers of the features that each text has, packed, so that few bytes leave the tasks."""

    def known(batches):
        by_word = Remembered(lambda word: tuple(index[f] for f in word_features(word) if f in index))
        for batch in batches:
            found = (sorted(set().union(*map(by_word.__getitem__, _words(t.as_py())))) for t in batch.column(0))
            yield {"features": [np.array(f, "<u4").tobytes() for f in found], "toxic": batch.column(1)}

    return known


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic",
    sample: int = 20_000, features: int = 500,
) -> OrdinalModel:
    """Fit the model on at most ``sample`` labelled documents and ``features`` features.

    Labels are grades, 0 for clean. The model has a threshold for each grade above that the labels
    hold: with labels of 0 and 1 only one, and the expected grade is the chance that a text is toxic.
    Of several labels of a key the highest counts. Rows without key or with no or a negative label
    are left out; without any labels every text scores near 0.
    """
    chosen = (
        labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic"))
        .where("key IS NOT NULL AND toxic >= 0").groupBy("key").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("key"), "key").limit(sample)
    )
    labelled = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    labelled = labelled.select("text", "toxic")
    size = labelled.groupBy().agg(F.count("*").alias("rows"), F.count_if(F.col("toxic") > 0).alias("toxic")).first()
    clean_share = F.col("clean") / max(1, size["rows"] - size["toxic"])
    toxic_share = F.col("toxic") / max(1, size["toxic"])
    vocabulary = (
        map_rows(labelled, _feature_counts, "feature string, clean long, toxic long")
        .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("clean") + F.col("toxic") >= 4)
        .orderBy(F.abs(F.sqrt(toxic_share) - F.sqrt(clean_share)).desc(), "feature").limit(features)
        .select("feature").collect()
    )
    index = {row["feature"]: i for i, row in enumerate(vocabulary)}
    found = map_rows(labelled, _known_features(index), "features binary, toxic int").collect()
    texts = [np.frombuffer(row["features"], "<u4") for row in found]
    grades = np.array([row["toxic"] for row in found], dtype=int)
    rows = np.repeat(np.arange(len(found)), [len(features) for features in texts])
    columns = np.concatenate([*texts, np.zeros(0, "<u4")]).astype(int)
    weights, thresholds = fit_ordinal(rows, columns, grades, len(index))
    return OrdinalModel({f: float(weights[i]) for f, i in index.items()}, thresholds)


def grade_toxicity(docs: DataFrame, model: OrdinalModel, text: str = "text", output: str = "severity") -> DataFrame:
    """``docs`` with the expected severity of each text, read whole.

    NULL and empty texts have no features and score near 0. Repeated rows score alike; a column
    named ``output`` is replaced. The model, bounded by its number of features, goes to all tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.expected_grade(t.as_py()) for t in texts], type=pa.float64())

    return docs.withColumn(output, F.arrow_udf(grade, "double")(F.col(text)))
