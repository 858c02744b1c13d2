"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams (1 to 3 characters) by rank.  A
document is compared through its own most frequent n-grams: each adds how far its rank
is out of place in the profile, or the profile's length if it is missing there.  The
language with the smallest total distance wins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.llm.common import id_hash, read_table, sampled

PROFILE_SIZE = 300

# About this many documents of each language are counted for its profile.
FIT_DOCUMENTS = 4_000

UNDETERMINED = "und"

# An n-gram is one integer: 21 bits for each character; 1 stands for a word's edge.
BITS, EDGE = 21, 1


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text's words, in lower case, with their counts."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    codes = np.where(_letters()[codes], codes, EDGE)
    codes = np.concatenate([[EDGE], codes, [EDGE]])
    codes = codes[np.concatenate([[True], (codes[1:] != EDGE) | (codes[:-1] != EDGE)])]
    if len(codes) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = (codes[:-1] << BITS) | codes[1:]
    triples = (pairs[:-1] << BITS) | codes[2:]
    triples = triples[codes[1:-1] != EDGE]  # an edge in the middle would join two words
    return np.unique(np.concatenate([codes[codes != EDGE], pairs, triples]), return_counts=True)


def top_ngrams(text: str | None, size: int = PROFILE_SIZE) -> np.ndarray:
    """A text's most frequent n-grams, most frequent first, ties by code."""
    grams, counts = ngrams(text)
    return grams[np.argsort(-counts, kind="stable")[:size]]


def language_profiles(docs: DataFrame, text_col: str, lang_col: str, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Each language's n-grams by falling frequency, counted over all of ``docs``.

    Only the profiles, ``size`` n-grams for each language, reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of_language = defaultdict(list)
            for text, lang in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                of_language[lang].append(text or "")
            for lang, texts in of_language.items():
                grams, counts = ngrams("\n".join(texts))
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "n": counts}
                )

    counted = docs.where(F.col(lang_col).isNotNull()).select(text_col, lang_col).mapInArrow(count, "lang string, gram long, n long")
    by_rank = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (
        counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= size)
    )
    profiles = defaultdict(list)
    for row in sorted(top.collect(), key=lambda r: (r.lang, r["rank"])):
        profiles[row.lang].append(row.gram)
    return dict(profiles)


class RankDistance:
    """Out-of-place distances between a document's top n-grams and all profiles at once."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.languages, self.size = sorted(profiles), size
        self.grams = np.array(sorted({g for p in profiles.values() for g in p} | {-1}), np.int64)
        self.ranks = np.full((len(profiles), len(self.grams)), -1, np.int64)
        for row, lang in enumerate(self.languages):
            self.ranks[row, np.searchsorted(self.grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and how close it is: 1 in place throughout, 0 nothing shared."""
        top = top_ngrams(text, self.size)
        if not len(top) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        ranks = np.where(self.grams[at] == top, self.ranks[:, at], -1)
        away = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top)))).sum(axis=1)
        best = int(np.argmin(away))
        return self.languages[best], float(1 - away[best] / (self.size * len(top)))


def identify(docs: DataFrame, profiles: dict[str, list[int]], text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its ``score`` to every document.

    Null texts and texts without letters give ``und`` and 0; so does every text when
    there is no profile.  Of equally near languages the first by name is taken.
    Existing columns of these names are replaced; all others stay as they are.
    """
    docs = docs.drop("lang_pred", "score")
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distance = RankDistance(profiles)
        for batch in batches:
            found = [distance.nearest(t.as_py()) for t in batch.column(at)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    return docs.mapInArrow(run, StructType(docs.schema.fields[:]).add("lang_pred", "string").add("score", "double"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document.

    A third of the documents (CRC-32 of the id, modulo 3, is 1) never enters a
    profile, so their predictions measure accuracy on unseen texts.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_hash(F.col("doc_id")) % 3 == 1
    known = docs.where(F.col("lang").isNotNull() & ~held_out)
    sizes = known.groupBy("lang").count().withColumn("share", F.least(F.lit(1.0), F.lit(float(FIT_DOCUMENTS)) / F.col("count")))
    learned = sampled(known.join(F.broadcast(sizes.select("lang", "share")), "lang"), F.col("doc_id"), F.col("share"))
    profiles = language_profiles(learned, "text", "lang")
    return identify(docs.select("doc_id", "text"), profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
