"""Ordinal quality model: graded ratings explained by hashed text.

A document's score is the sum of weights of the hashed features of its text. Ordered thresholds cut that score into
grades: P(grade <= k) = sigmoid(threshold_k - score). All grades share the weights, so a model of few ratings
still ranks whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.common import unit_hash
from clickscope.llm.language import held_out
from clickscope.sources.tables import read_table

BUCKETS = 1 << 18
# The model is fitted on about this many rated documents; scoring covers all.
RATED_DOCUMENTS = 12_000
STEPS = 200
RATE = 0.05
# Pulls weights to exactly 0, so that rare words can't explain single ratings.
PENALTY = 3e-4
MIN_TAIL = 0.5

_ALNUM = bytes(b for b in range(256) if chr(b).isalnum() and b < 128 or b >= 128)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b if b in _ALNUM else 32 for b in range(256))


def hashed_features(text: bytes) -> np.ndarray:
    """Buckets of the distinct words, runs of punctuation, and shares of repetition and capitals of a text."""
    words = text.translate(_LOWER).split()
    distinct = set(words)
    marks = set(text.translate(None, _ALNUM).split())
    capitals = sum(text.count(bytes([b])) for b in b"AEINORST")
    small = sum(text.count(bytes([b])) for b in b"aeinorst")
    shape = [b"distinct%d" % (10 * len(distinct) // max(1, len(words))),
             b"capitals%d" % (10 * capitals // max(1, capitals + small))]
    found = [crc32(w) for w in distinct] + [crc32(m, 1) for m in marks] + [crc32(s, 2) for s in shape]
    return np.unique(np.array(found, np.int64) % BUCKETS)


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """For each score the probabilities of a grade above 0, above 1 and so on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -500, 500)))


def fit_ordinal(features: np.ndarray, sizes: np.ndarray, grades: np.ndarray, steps: int = STEPS,
                penalty: float = PENALTY) -> OrdinalModel:
    """Sparse maximum likelihood by full-gradient steps with per-weight step sizes (Adam).

    ``features`` holds the buckets of all rows in a row, ``sizes`` how many each row has.
    With no rows, or only one grade, all weights are 0 and thresholds follow the grades' shares.
    """
    kinds = int(grades.max(initial=1)) + 1
    share = np.array([(np.sum(grades > k) + 0.5) / (len(grades) + 1) for k in range(kinds - 1)])
    model = OrdinalModel(np.zeros(BUCKETS), np.log1p(-share) - np.log(share))
    if len(np.unique(grades)) < 2:
        return model
    used, column = np.unique(features, return_inverse=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    # Thresholds stay in order: the first is free, the rest are positive distances.
    point = np.concatenate((np.zeros(len(used)), model.thresholds[:1], np.log(np.diff(model.thresholds) + 1e-3)))
    first, second = np.zeros_like(point), np.zeros_like(point)
    cut = len(used)

    def thresholds() -> np.ndarray:
        return np.cumsum(np.concatenate((point[cut:cut + 1], np.exp(point[cut + 1:]))))

    edge = np.arange(len(grades))
    for step in range(1, steps + 1):
        score = np.bincount(row, point[column], len(grades))
        below = 1 / (1 + np.exp(np.clip(score[:, None] - thresholds()[None, :], -500, 500)))
        padded = np.concatenate((np.zeros((len(grades), 1)), below, np.ones((len(grades), 1))), axis=1)
        upper, lower = padded[edge, grades + 1], padded[edge, grades]
        # d log(upper - lower) / d threshold, for the two thresholds around the grade
        chance = np.maximum(upper - lower, 1e-12)
        up, down = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_threshold = np.bincount(grades, up, kinds)[:-1] - np.bincount(grades, down, kinds)[1:]
        by_score = down - up
        slope = np.empty_like(point)
        slope[:cut] = np.bincount(column, by_score[row], cut) / len(grades)
        tail = np.cumsum(by_threshold[::-1])[::-1] / len(grades)
        slope[cut], slope[cut + 1:] = tail[0], tail[1:] * np.exp(point[cut + 1:])
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope * slope
        pace = RATE / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        point = point + pace * first / (1 - 0.9**step)
        point[:cut] = np.sign(point[:cut]) * np.maximum(np.abs(point[:cut]) - pace[:cut] * penalty, 0)
    model.thresholds = thresholds()
    model.weights[used] = point[:cut]
    return model


def fit_quality(rated: DataFrame, rated_documents: int = RATED_DOCUMENTS) -> OrdinalModel:
    """A model of ``rated`` (columns ``doc_id, text, grade``), learned from about ``rated_documents`` of its rows.

    Rows with a null text or grade teach nothing. Features are made in Spark tasks.
    """
    usable = rated.where("text is not null and grade is not null")
    share = rated_documents / max(1, usable.count())
    chosen = usable.where(unit_hash(F.lit("quality"), F.col("doc_id")) / F.lit(2.0**63) < share)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [hashed_features(t.as_py()) for t in batch.column("text").cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("grade"), pa.array(made, pa.list_(pa.int64()))],
                names=["doc_id", "grade", "features"])

    made = chosen.select(F.col("doc_id").cast("long"), "text", F.col("grade").cast("int")).mapInArrow(
        features, "doc_id long, grade int, features array<long>").orderBy("doc_id").toArrow()
    found = made["features"].combine_chunks()
    return fit_ordinal(found.flatten().to_numpy(), found.value_lengths().to_numpy(), made["grade"].to_numpy())


def grade_texts(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """One row per document: ``doc_id, expected_grade, tail_probability``, the latter for the highest grade.

    A null text is graded like an empty one. Repeated rows get equal grades; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value.weights
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            score = np.array([weights[hashed_features(t.as_py() or b"")].sum() for t in texts], float)
            above = shared.value.above(score)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(above.sum(1)), pa.array(above[:, -1])],
                names=["doc_id", "expected_grade", "tail_probability"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text")).mapInArrow(
        grade, "doc_id long, expected_grade double, tail_probability double")


def rating_grade() -> Column:
    """Grade 2 for good documents, one less for low quality and one less for toxic content."""
    return F.col("quality") + 1 - F.col("toxic")


def grade_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Expected grade, probability of the best grade, and the selection of every document."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    rated = read_table(spark, table_dir, "labels").select("doc_id", rating_grade().alias("grade"))
    model = fit_quality(docs.where(~held_out()).join(rated, "doc_id"))
    return grade_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "expected_grade", "tail_probability",
        (F.col("tail_probability") >= MIN_TAIL).alias("kept"))
