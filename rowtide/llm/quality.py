"""Quality classifier: cumulative-link regression on graded ratings.

Texts carry an ordered grade ``0 .. K-1``.  One weight vector over hashed text
features gives each text a position on a single scale, and ``K-1`` ordered
thresholds cut that scale into grades: ``P(grade > k) = sigmoid(position - threshold[k])``.
From this follow the expected grade and the tail probability that selection uses.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.llm.common import Adam, WordBuckets, carrying_extra_columns, kept_in_worker, map_batches, map_in_arrow, read_table, sampled, sigmoid, words_of

FEATURES = 1 << 16
# A text's words, shapes and repeats each get their own part of the feature space.
PARTS = 3

# About this many rated texts are used for fitting, however large the corpus is.
FIT_DOCUMENTS = 12_000
EPOCHS = 60

# A text is kept when it reaches at least this grade with at least this probability.
KEEP_GRADE = 1
KEEP_PROBABILITY = 0.5


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, positions: np.ndarray) -> np.ndarray:
        """``P(grade > k)`` for each text (row) and threshold (column)."""
        return sigmoid(positions[:, None] - self.thresholds[None, :])


def _shape(word: str) -> str:
    """The word with letters and digits reduced to their kind, runs shortened: ``THE!!`` -> ``A!``."""
    kinds = "".join("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word)
    return "shape " + re.sub(r"(.)\1+", r"\1", kinds)


class TextFeatures:
    """Hashed features of a text: shares of its words, of word shapes, and of repeats."""

    def __init__(self):
        self.words = WordBuckets(FEATURES, form=str.lower)
        self.shapes = WordBuckets(FEATURES, form=_shape)

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        words = words_of(text or "")
        if not words:
            return np.zeros(1, np.int64), np.ones(1)
        ids = self.words.of(words)
        index, counts = np.unique(ids, return_counts=True)
        shape_index, shape_counts = np.unique(self.shapes.of(words), return_counts=True)
        repeats = np.count_nonzero(ids[1:] == ids[:-1])
        rare_variety = len(index) / len(words)
        extra = np.array([0, 1, 2]) + 2 * FEATURES
        return (
            np.concatenate([index, shape_index + FEATURES, extra]),
            np.concatenate(
                [
                    np.sqrt(counts / len(words)),
                    np.sqrt(shape_counts / len(words)),
                    [1.0, np.sqrt(repeats / len(words)), rare_variety],
                ]
            ),
        )


def fit_grades(rated: DataFrame, grades: int, text_col: str = "text", grade_col: str = "grade") -> GradeModel:
    """Fit weights and ordered thresholds on ``rated``, a bounded sample of rated texts.

    Features are computed by the executors; only hashed features reach the fit.
    Without any rated text all thresholds are zero, so nothing is told apart.
    """

    def features() -> callable:
        def work(batch: pa.RecordBatch) -> dict:
            extract = kept_in_worker(("text features",), TextFeatures)
            pairs = [extract.of(t) for t in batch.column(0).to_pylist()]
            return {
                "grade": batch.column(1),
                "idx": pa.array([i.astype(np.int32).tobytes() for i, _ in pairs], pa.binary()),
                "val": pa.array([v.astype(np.float32).tobytes() for _, v in pairs], pa.binary()),
            }

        return work

    frame = rated.select(F.col(text_col), F.col(grade_col).cast("int")).where(F.col(grade_col).isNotNull())
    rows = map_batches(frame, features(), "grade int, idx binary, val binary").collect()
    rows.sort(key=lambda r: (r.grade, bytes(r.idx), bytes(r.val)))
    weights, thresholds = np.zeros(PARTS * FEATURES), np.zeros(grades - 1)
    if not rows:
        return GradeModel(weights, thresholds)
    grade = np.array([r.grade for r in rows])
    index = [np.frombuffer(r.idx, np.int32) for r in rows]
    starts = np.cumsum([0, *(len(i) for i in index)])[:-1]
    lengths = np.array([len(i) for i in index])
    index, values = np.concatenate(index), np.concatenate([np.frombuffer(r.val, np.float32) for r in rows])

    # Thresholds start at the logits of the observed tails and stay ordered: first, then gaps.
    tails = np.array([(np.sum(grade > k) + 0.5) / (len(grade) + 1) for k in range(grades - 1)])
    first = -np.log(tails / (1 - tails))
    cut = np.concatenate([first[:1], np.log(np.maximum(np.diff(first), 1e-3))])
    step_w, step_c = Adam(len(weights), 0.05), Adam(len(cut), 0.05)
    above = grade[:, None] > np.arange(grades - 1)[None, :]
    n = len(grade)
    for _ in range(EPOCHS):
        thresholds = np.cumsum(np.concatenate([cut[:1], np.exp(cut[1:])]))
        position = np.add.reduceat(weights[index] * values, starts)
        p = np.concatenate([np.ones((n, 1)), sigmoid(position[:, None] - thresholds), np.zeros((n, 1))], axis=1)
        row = np.arange(n)
        share = np.maximum(p[row, grade] - p[row, grade + 1], 1e-9)
        slope = p * (1 - p)
        d_position = -(slope[row, grade] - slope[row, grade + 1]) / share
        # Only the two thresholds next to a text's grade move its likelihood.
        d_threshold = np.zeros(grades - 1)
        for k in range(grades - 1):
            d_threshold[k] = np.sum(np.where(grade == k, -slope[:, k + 1], np.where(grade == k + 1, slope[:, k + 1], 0)) / share)
        gradient = np.bincount(index, weights=values * np.repeat(d_position, lengths), minlength=len(weights))
        step_w.step(weights, gradient / n + 1e-5 * weights)
        tail_sum = np.cumsum(d_threshold[::-1])[::-1]
        step_c.step(cut, np.concatenate([tail_sum[:1], tail_sum[1:] * np.exp(cut[1:])]) / n)
    thresholds = np.cumsum(np.concatenate([cut[:1], np.exp(cut[1:])]))
    return GradeModel(weights.astype(np.float32), thresholds)


def score_grades(docs: DataFrame, model: GradeModel, text_col: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``keep_probability`` to every document.

    Null and empty texts are scored like a text without features.  Existing columns
    of these names are replaced; all others stay as they are.
    """
    docs = docs.drop("expected_grade", "keep_probability")
    schema = StructType(docs.schema.fields[:]).add("expected_grade", "double").add("keep_probability", "double")
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extract = kept_in_worker(("text features",), TextFeatures)
        for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
            pairs = (extract.of(t.as_py()) for t in batch.column(at))
            position = np.fromiter((model.weights[i] @ v for i, v in pairs), np.float64, batch.num_rows)
            tails = model.tails(position)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(tails.sum(axis=1)), pa.array(tails[:, KEEP_GRADE - 1])],
                names=[*batch.schema.names, "expected_grade", "keep_probability"],
            )

    return map_in_arrow(docs, run, schema)


def graded_labels(labels: DataFrame) -> DataFrame:
    """One grade per labelled document: 0 poor, 1 sound but toxic, 2 sound and clean.

    Rows without a quality label are left out; of repeated ids the lowest grade counts.
    """
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    return (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(grade).alias("grade"))
    )


def fit_on_labels(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> GradeModel:
    grades = graded_labels(labels)
    share = min(1.0, fit_documents / max(1, grades.count()))
    rated = docs.select("doc_id", "text").join(sampled(grades, F.col("doc_id"), float(share)), "doc_id")
    return fit_grades(rated, grades=3)


def grade_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade, tail probability and keep decision of every document.

    The model is fitted on about ``FIT_DOCUMENTS`` of the rated documents.
    """
    docs = read_table(spark, sf_dir, "documents")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = score_grades(docs.select("doc_id", "text"), fit_on_labels(docs, labels))
    return scored.select(
        "doc_id", "expected_grade", "keep_probability", (F.col("keep_probability") >= KEEP_PROBABILITY).alias("keep")
    )


@carrying_extra_columns
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose probability of at least ``KEEP_GRADE`` reaches the threshold."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = score_grades(docs, fit_on_labels(docs, labels))
    return scored.where(F.col("keep_probability") >= KEEP_PROBABILITY).select(docs.columns)
