"""Helpers that several corpus operators share."""

from __future__ import annotations

import ctypes
import re
import zlib
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.session import new_run_dir, spread

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

ROW_KEY = "_row_key"

# Folds A-Z only, so that every engine and language library agrees on the result.
ASCII_LOWER = str.maketrans({c: chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One table of an input folder, spread over the cluster when it has few splits."""
    return spread(spark.read.parquet(f"{sf_dir}/{name}.parquet"))


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table in the cluster's shared folder and read it back.

    Used where several later steps need the same rows: nothing is computed twice,
    and a lost executor costs only the tasks that were running on it.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def carrying_extra_columns(stage: Stage) -> Stage:
    """A stage that never sees columns beyond those of documents, whatever their names.

    They travel beside each row in one struct.  Where the stage adds a column of the same name,
    that one counts.
    """

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        extra = [c for c in docs.columns if c not in DOCUMENT_COLUMNS]
        if not extra:
            return stage(spark, docs, sf_dir)
        own = [c for c in docs.columns if c in DOCUMENT_COLUMNS]
        done = stage(spark, docs.select(*own, F.struct(*extra).alias("_extra")), sf_dir)
        added = [c for c in done.columns if c not in own and c != "_extra"]
        left = [c for c in docs.columns if c not in added and (c in extra or c in done.columns)]
        return done.select(*[F.col(f"_extra.`{c}`") if c in extra else F.col(c) for c in left], *added)

    return run


def drop_finished_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of results that nothing refers to any more.

    It does so when the JVM collects garbage, which an idle driver may not do for half an hour.
    The last query counts as referred to until another has run, so a tiny one goes first.
    """
    spark.range(8).repartition(2).count()
    spark._jvm.System.gc()


def with_row_keys(df: DataFrame, purpose: str) -> DataFrame:
    """``df``, written with a number of its own for each row in the column ``ROW_KEY``.

    It tells rows apart that share an id, have none, or are equal throughout.
    """
    return materialize(df.withColumn(ROW_KEY, F.monotonically_increasing_id()), purpose)


_kept: dict[tuple, object] = {}


def kept_in_worker(key: tuple, build: Callable[[], object]) -> object:
    """An object that the next task of this Python worker finds again, such as a filled memory.

    A worker keeps one at a time, so what one stage needs never adds up with the next.
    """
    if key not in _kept:
        _kept.clear()
        release_memory()
        _kept[key] = build()
    return _kept[key]


def release_memory() -> None:
    """Give freed memory back to the system: Python workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def map_in_arrow(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``mapInArrow`` whose tasks leave no freed memory behind in their worker."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            release_memory()

    return df.mapInArrow(task, schema)


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], dict | None], schema: str) -> DataFrame:
    """Apply ``work`` to every Arrow batch; it returns the output columns by name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (columns := work(batch)) is not None:
                yield pa.RecordBatch.from_pydict(columns)

    return map_in_arrow(df, run, schema)


def id_hash(column: Column) -> Column:
    """CRC-32 of an id written as text; a null id counts as the empty text."""
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary"))


def sampled(df: DataFrame, key: Column, fraction: Column | float) -> DataFrame:
    """A repeatable sample: rows whose key hash falls in the first ``fraction`` of its range."""
    share = F.lit(fraction) if isinstance(fraction, float) else fraction
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < share * (1 << 30))


class WordBuckets(dict):
    """Hash bucket of each word, remembered so that frequent words are hashed once.

    The memory is emptied when it reaches ``limit`` words; buckets do not depend on it.
    """

    def __init__(self, buckets: int, limit: int = 200_000, form: Callable[[str], str] = str):
        super().__init__()
        self.buckets, self.limit, self.form = buckets, limit, form

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = zlib.crc32(self.form(word).encode("utf-8", "replace")) % self.buckets
        if len(word) <= 64:
            self[word] = value
        return value

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def words_of(text: str) -> list[str]:
    return re.findall(WORD, text)


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


class Adam:
    """Gradient steps with per-weight step sizes, for models fitted on a bounded sample."""

    def __init__(self, size: int, rate: float):
        self.m, self.v, self.t, self.rate = np.zeros(size), np.zeros(size), 0, rate

    def step(self, weights: np.ndarray, gradient: np.ndarray) -> None:
        self.t += 1
        self.m += 0.1 * (gradient - self.m)
        self.v += 0.01 * (gradient * gradient - self.v)
        weights -= self.rate * (self.m / (1 - 0.9**self.t)) / (np.sqrt(self.v / (1 - 0.99**self.t)) + 1e-8)
