"""Exact top-k search with block-at-a-time pruning.

Rows are term-weight vectors and a score is their integer inner product.  Ranges of
documents form blocks.  Each knows the largest and smallest weight of every term, and the
sum of a query's weights times those bounds what any document inside can score.  A query
visits blocks from the highest bound down, scores them through their forward index (term
weights by document) and stops once bounds fall below its k-th best score.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.common import materialize, read_table
from rowtide.llm.vectors import best_of_block, exact_products, map_pairs, pack, ranked, unpack, usable_vectors, whole_steps

# Documents in a block, in the range of blocks that one task searches at a time, and queries searched together.
BLOCK, RANGE, QUERIES = 512, 16_384, 1024

# Ranges are dealt to this many lanes; every lane gets all queries.
LANES = 64

# Stands for a pair that takes no part.
NO_SCORE = np.iinfo(np.int64).min


def score_bounds(queries: np.ndarray, highest: np.ndarray, lowest: np.ndarray) -> np.ndarray:
    """What any document of a block can score at most; rounded up where doubles are not exact."""
    positive, negative = np.maximum(queries, 0), np.minimum(queries, 0)
    bounds = positive @ highest.T + negative @ lowest.T
    size = positive @ np.abs(highest).T - negative @ np.abs(lowest).T
    return np.where(size < 2**53, bounds, bounds + size * 1e-12)


def search_range(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, docs: np.ndarray, k: int) -> tuple:
    """``query_id, vec_id, score`` of each query's ``k`` best documents in one range of blocks."""
    starts = np.arange(0, len(ids), BLOCK)
    highest, lowest = np.maximum.reduceat(docs, starts), np.minimum.reduceat(docs, starts)
    bounds = score_bounds(queries, highest, lowest)
    order = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(query_ids), k), NO_SCORE)
    kth = best.min(axis=1)
    found = []
    for turn in range(len(starts)):
        block = order[:, turn]
        # A document that only equals the k-th score may still win by its smaller id.
        open_ = bounds[np.arange(len(block)), block] >= kth
        if not open_.any():
            break
        for b in np.unique(block[open_]):
            rows = np.flatnonzero(open_ & (block == b))
            span = slice(starts[b], starts[b] + BLOCK)
            scores = exact_products(queries[rows], docs[span])
            scores[query_ids[rows][:, None] == ids[span][None, :]] = NO_SCORE
            row, column = best_of_block(np.where(scores >= kth[rows, None], scores, NO_SCORE), k, NO_SCORE)
            found.append((rows[row], ids[span][column], scores[row, column]))
            best[rows] = np.partition(np.concatenate([best[rows], scores], axis=1), -k, axis=1)[:, -k:]
            kth[rows] = best[rows].min(axis=1)
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    row, doc, score = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.lexsort((doc, -score, row))
    row, doc, score = row[order], doc[order], score[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return query_ids[row[place < k]], doc[place < k], score[place < k]


def top_documents(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best-scoring documents: ``query_id, rank, vec_id, score``.

    Both inputs have ``id`` and ``vector`` with whole numbers; a query never finds the
    document with its own id.  Ties go to the smaller id.  Documents are cut into ranges
    by id, so blocks follow document order.
    """
    ranges = pack(vectors.repartitionByRange("id").sortWithinPartitions("id"), RANGE, "<f8")
    ranges = ranges.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(LANES)))
    asked = pack(queries, QUERIES, "<f8").select(
        F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(LANES - 1).cast("long"))).alias("lane")
    )

    def search(pair: dict) -> tuple:
        return search_range(*unpack(pair["query_ids"], pair["queries"], "<f8"), *unpack(pair["ids"], pair["vectors"], "<f8"), k)

    found = map_pairs(ranges.join(asked, "lane"), search, "query_id long, vec_id long, score long")
    return ranked(found, k, F.col("score")).select("query_id", "rank", "vec_id", "score")


def best_matches(spark: SparkSession, sf_dir: str, k: int = 20) -> DataFrame:
    """The 20 highest-scoring embeddings for every embedding whose id is divisible by 20.

    Components become whole numbers in steps of 1/64.  Vectors that are null or hold null
    or non-finite components take no part.
    """
    rows = usable_vectors(read_table(spark, sf_dir, "embeddings"), "vec_id", "embedding")
    vectors = materialize(rows.select("id", whole_steps("vector", 64).alias("vector")), "exact-search")
    return top_documents(vectors, vectors.where("id % 20 = 0"), k)
