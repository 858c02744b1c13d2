"""Approximate nearest neighbours by shifted space-filling curves.

Vectors are projected to a few dimensions in several random ways, each with its own
shift, and ordered along a Hilbert curve, which keeps near points near.  Each curve is cut
into segments; a query searches the segments around its own place on every curve, and
the candidates of all curves are merged and ranked by their exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.common import materialize, read_table
from rowtide.llm.vectors import best_of_block, map_pairs, matrix, pack, ranked, unpack, usable_vectors

CURVES, DIMENSIONS, BITS = 6, 4, 12

# A curve has this many segments of equal size; a query searches WINDOW of them.  Vectors
# that point everywhere alike leave little to prune, so the window is a share of the data:
# the recall it gives does not fall as the data grows.
SEGMENTS, WINDOW = 16, 5

BLOCK, QUERIES = 4096, 1024


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of whole numbers below ``2 ** bits``."""
    axes = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(upper, low, swap)
            axis ^= swap
    # What is left of each digit is its Gray code.
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= turn
    keys = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((axis >> level) & 1)
    return keys


def curve_keys(vectors: np.ndarray, longest: float, curve: int) -> np.ndarray:
    """Each vector's place on one curve.

    The largest inner product becomes the smallest distance once every vector is
    filled up to the ``longest`` length in one extra dimension.
    """
    rng = np.random.default_rng(curve)
    fill = np.sqrt(np.maximum(longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
    directions = np.linalg.qr(rng.normal(size=(vectors.shape[1] + 1, DIMENSIONS)))[0]
    spread = 4 * longest / np.sqrt(vectors.shape[1] + 1)
    shift = rng.random(directions.shape[1]) * spread
    place = (np.column_stack([vectors, fill]) @ directions + spread + shift) / (3 * spread)
    return hilbert_keys(np.clip(place * (1 << BITS), 0, (1 << BITS) - 1), BITS)


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` nearest vectors found: ``query_id, rank, vec_id, score``.

    Both inputs have ``id`` and ``vector``; nearness is the largest inner product.  A query
    never finds the vector with its own id, and ties go to the smaller id.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    longest, count = vectors.agg(F.max(length), F.count(F.lit(1))).first()
    longest = longest or 1.0

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = matrix(batch)
                for curve in range(CURVES):
                    number = pa.array(np.full(len(points), curve))
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, number, pa.array(curve_keys(points, longest, curve))],
                        names=[*batch.schema.names, "curve", "key"],
                    )

    schema = "id long, vector array<double>, curve long, key long"
    placed = vectors.select("id", "vector").mapInArrow(place, schema)
    # Every segment holds more than k vectors, so a query finds k in its own segment alone.
    segments = max(1, min(SEGMENTS, count // (k + 1)))
    cuts = [i / segments for i in range(1, segments + 1)]
    edges = placed.groupBy("curve").agg(F.percentile_approx("key", cuts, 10_000).alias("edges")).collect()
    # Equal keys make edges coincide; what remains are segments that hold vectors.
    edges = {r.curve: F.array(*map(F.lit, sorted(set(r.edges) - {max(r.edges)}))).cast("array<long>") for r in edges}
    of_curve = F.array().cast("array<long>")
    if edges:
        of_curve = F.element_at(F.create_map(*(x for c, e in edges.items() for x in (F.lit(c), e))), F.col("curve"))
    segment = F.size(F.filter(of_curve, lambda edge: edge < F.col("key"))).cast("long")
    blocks = pack(placed.withColumn("segment", segment).repartition("curve", "segment"), BLOCK, "<f8", ("curve", "segment"))

    last = F.size(of_curve)
    first = F.greatest(F.lit(0), F.least(last + 1 - WINDOW, segment - WINDOW // 2))
    window = F.explode(F.sequence(first, F.least(first + WINDOW - 1, last))).alias("segment")
    asked = queries.select("id", "vector").mapInArrow(place, schema).select("id", "vector", "curve", window)
    asked = pack(asked.repartition("curve", "segment"), QUERIES, "<f8", ("curve", "segment"))
    asked = asked.select("curve", "segment", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))

    def search(pair: dict) -> tuple:
        (query_ids, points), (ids, block) = unpack(pair["query_ids"], pair["queries"], "<f8"), unpack(pair["ids"], pair["vectors"], "<f8")
        scores = points @ block.T
        scores[query_ids[:, None] == ids[None, :]] = -np.inf
        row, column = best_of_block(scores, k)
        # Summed in the same order for every pair, so a pair found on two curves has one score.
        return query_ids[row], ids[column], np.einsum("ij,ij->i", points[row], block[column])

    found = map_pairs(blocks.join(asked, ["curve", "segment"]), search, "query_id long, vec_id long, score double")
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return ranked(merged, k, F.col("score")).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str, k: int = 20) -> DataFrame:
    """The 20 nearest embeddings found for every embedding whose id is divisible by 20.

    Vectors that are null, zero, or hold null or non-finite components take no part.
    """
    rows = usable_vectors(read_table(spark, sf_dir, "embeddings"), "vec_id", "embedding")
    vectors = materialize(rows.where(F.exists("vector", lambda x: x != 0)), "curve-search")
    return nearest(vectors, vectors.where("id % 20 = 0"), k)
