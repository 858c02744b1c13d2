"""Toxicity: multiple-instance learning from document labels.

Only whole documents are labelled, but toxicity sits in single sentences.  Every
sentence gets its own probability from its hashed words and word beginnings; a document is toxic unless
all its sentences are clean (noisy-or).  Training through that combination teaches
the sentence scores, which then point at the offending sentences.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rowtide.llm.common import Adam, id_hash, map_batches, materialize, read_table, sampled, sigmoid

BUCKETS = 1 << 20
PREFIXES = (3, 4, 5, 6, 7)

# Least number of standard deviations by which a feature's documents must differ from chance.
EVIDENCE = 5.0

# About this many labelled documents are used for fitting, however large the corpus is.
FIT_DOCUMENTS = 10_000
EPOCHS = 150

# A sentence ends at a full stop, question or exclamation mark before white space, or at a line end.
# Only the last mark of a run is looked at, so that long runs take no longer than other text.
SENTENCE = re.compile(r"[^\n]+?(?:[.!?](?=\s)|\n|$)")
INNER_WORD = re.compile(r"[^\W_]+")

OFFENDING = ArrayType(StructType().add("start", "integer").add("length", "integer").add("score", "double"))


@dataclass
class SentenceModel:
    """Weights of the features that tell toxic from clean documents, by hash bucket."""

    weights: dict[int, float]
    bias: float = -6.0


def word_features(word: str) -> list[int]:
    """Hash buckets of a word and of its beginnings, which inflected forms share."""
    forms = [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) > n)]
    return [zlib.crc32(f.encode("utf-8", "replace")) % BUCKETS for f in forms]


def sentences(text: str | None) -> Iterator[tuple[int, int, set[str]]]:
    """Start, end and distinct lower-case words of each sentence that has any."""
    for found in SENTENCE.finditer(text or ""):
        if words := set(INNER_WORD.findall(found.group().lower())):
            yield *found.span(), words


def telling_features(labelled: DataFrame) -> set[int]:
    """Buckets found in clearly more toxic, or more clean, documents than chance explains.

    ``labelled`` has columns ``text`` and ``toxic``.  Executors count documents for each
    bucket; only buckets that pass the test reach the driver.
    """

    def count(batch: pa.RecordBatch) -> dict:
        totals = np.zeros((2, BUCKETS + 1), np.int64)
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = {w for _, _, own in sentences(text) for w in own}
            found = np.fromiter({f for w in words for f in word_features(w)} | {BUCKETS}, np.int64)
            totals[toxic, found] += 1
        seen = np.flatnonzero(totals.sum(axis=0))
        return {"bucket": seen, "clean": totals[0, seen], "toxic": totals[1, seen]}

    counts = (
        map_batches(labelled.select("text", "toxic"), count, "bucket long, clean long, toxic long")
        .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    # The last bucket is in every document, so it holds the number of documents.
    all_docs = counts.where(F.col("bucket") == BUCKETS).first()
    if not all_docs or not all_docs.clean or not all_docs.toxic:
        return set()
    ratio = all_docs.toxic / all_docs.clean
    excess = (F.col("toxic") - F.col("clean") * ratio) / F.sqrt(F.col("clean") * ratio + 1)
    lack = (F.col("clean") - F.col("toxic") / ratio) / F.sqrt(F.col("toxic") / ratio + 1)
    telling = counts.where((F.col("bucket") < BUCKETS) & ((excess >= EVIDENCE) | (lack >= 4 * EVIDENCE)))
    return {r.bucket for r in telling.select("bucket").collect()}


def fit_sentences(labelled: DataFrame) -> SentenceModel:
    """Fit sentence weights on ``labelled(text, toxic)``, a bounded sample of labelled documents.

    Rows without a label are left out.  If nothing tells the labels apart, every
    sentence gets the same very small probability, so nothing is called toxic.
    """
    labelled = materialize(
        labelled.where("toxic is not null").select("text", F.col("toxic").cast("int")), "toxicity-fit"
    )
    features = telling_features(labelled)
    if not features:
        return SentenceModel({})
    index = {bucket: i for i, bucket in enumerate(sorted(features))}

    def extract(batch: pa.RecordBatch) -> dict:
        """The telling features of each sentence; sentences with none only count."""
        rows = []
        for text in batch.column(0).to_pylist():
            each = [sorted({index[f] for w in own for f in word_features(w) if f in index}) for _, _, own in sentences(text)]
            rows.append(([e for e in each if e], sum(not e for e in each)))
        return {
            "toxic": batch.column(1),
            "marked": pa.array([m for m, _ in rows], pa.list_(pa.list_(pa.int32()))),
            "plain": pa.array([n for _, n in rows], pa.int32()),
        }

    rows = map_batches(labelled, extract, "toxic int, marked array<array<int>>, plain int").collect()
    rows = sorted(r for r in rows if r.marked or r.plain)
    toxic = np.array([r.toxic for r in rows], bool)
    plain = np.array([r.plain for r in rows])
    each = [s for r in rows for s in r.marked]
    of_doc = np.repeat(np.arange(len(rows)), [len(r.marked) for r in rows])
    of_sentence = np.repeat(np.arange(len(each)), [len(s) for s in each])
    found = np.fromiter((f for s in each for f in s), np.int64)
    parameters = np.zeros(len(index) + 1)
    parameters[-1] = -6.0
    steps = Adam(len(parameters), 0.1)
    for _ in range(EPOCHS):
        bias = parameters[-1]
        logit = bias + np.bincount(of_sentence, weights=parameters[found], minlength=len(each))
        # Log of the chance that all sentences of a document are clean.
        clean = -np.logaddexp(0, bias) * plain - np.bincount(of_doc, weights=np.logaddexp(0, logit), minlength=len(rows))
        odds = np.exp(clean) / np.maximum(-np.expm1(clean), 1e-9)
        # A toxic document's sentences share the credit in proportion to their own scores.
        pull = np.where(toxic, -odds, 1.0)
        slope = sigmoid(logit) * pull[of_doc]
        gradient = np.bincount(found, weights=slope[of_sentence], minlength=len(parameters))
        gradient[-1] = slope.sum() + sigmoid(bias) * np.sum(pull * plain)
        gradient /= len(rows)
        gradient[:-1] += 1e-4 * parameters[:-1]
        steps.step(parameters, gradient)
    return SentenceModel({b: float(parameters[i]) for b, i in index.items()}, float(parameters[-1]))


class SentenceScores(dict):
    """The weight of each word under a model, remembered for frequent words."""

    def __init__(self, model: SentenceModel, limit: int = 200_000):
        super().__init__()
        self.model, self.limit = model, limit

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.limit:
            self.clear()
        value = tuple(f for f in word_features(word) if f in self.model.weights)
        if len(word) <= 64:
            self[word] = value
        return value

    def of(self, text: str | None) -> tuple[float, list[dict]]:
        """The document's score, and its offending sentences, worst first."""
        clean, offending, weights, bias = 0.0, [], self.model.weights, self.model.bias
        plain = float(np.logaddexp(0, bias))
        for start, end, words in sentences(text):
            found = {f for w in words for f in self[w]}
            if not found:
                clean -= plain
                continue
            logit = bias + sum(weights[f] for f in sorted(found))
            clean -= float(np.logaddexp(0, logit))
            if logit >= 0:
                offending.append({"start": start, "length": end - start, "score": float(sigmoid(logit))})
        return -math.expm1(clean), sorted(offending, key=lambda s: (-s["score"], s["start"]))


def score_toxicity(docs: DataFrame, model: SentenceModel, text_col: str = "text") -> DataFrame:
    """Add each document's ``score`` and its ``offending`` sentences, worst first.

    ``offending`` gives start, length (in characters) and score of every sentence that
    is itself more likely toxic than not.  Null, empty and wordless texts score 0.
    Existing columns of these names are replaced; all others stay as they are.
    """
    docs = docs.drop("score", "offending")
    schema = StructType(docs.schema.fields[:]).add("score", "double").add("offending", OFFENDING)
    at = docs.columns.index(text_col)
    spans = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = SentenceScores(model)
        for batch in batches:
            found = [scores.of(text.as_py()) for text in batch.column(at)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([s for s, _ in found], pa.float64()), pa.array([o for _, o in found], spans)],
                names=[*batch.schema.names, "score", "offending"],
            )

    return docs.mapInArrow(run, schema)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and offending sentences of every document.

    A fifth of the documents (CRC-32 of the id, modulo 5, is 0) is never learned
    from, so their scores measure how well the model generalises.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = id_hash(F.col("doc_id")) % 5 == 0
    labels = (
        spark.read.parquet(f"{sf_dir}/labels.parquet")
        .where(F.col("toxic").isNotNull() & ~held_out)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    share = min(1.0, FIT_DOCUMENTS / max(1, labels.count()))
    model = fit_sentences(docs.join(sampled(labels, F.col("doc_id"), float(share)), "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "offending",
    )
