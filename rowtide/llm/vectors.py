"""Searching vectors in blocks: shared by the exact and the approximate search.

Vectors travel as blocks, one row for up to a few thousand of them, so a query set meets
the data in a few large steps instead of one row for each pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """``id, vector`` of the rows whose vector is complete and finite, as doubles.

    Vectors of another length than most have nothing to be compared with and are left
    out.  Of rows that repeat an id, the smallest vector stands for it, with its columns ``carry``.
    """
    numbers = F.col(vector_col).cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = rows.where(F.col(id_col).isNotNull() & (F.size(numbers) > 0) & finite).select(
        F.col(id_col).cast("long").alias("id"), numbers.alias("vector"), *carry
    )
    usual = whole.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if usual:
        whole = whole.where(F.size("vector") == usual.length)
    if carry:
        return whole.groupBy("id").agg(F.min(F.struct("vector", *carry)).alias("least")).select("id", "least.*")
    return whole.groupBy("id").agg(F.min("vector").alias("vector"))


def whole_steps(vector: Column | str, steps: int) -> Column:
    """Each component in whole ``steps`` of one, rounded down, still as doubles."""

    def down(x: Column) -> Column:
        # Beyond 2**52 every double is whole, and may be too large for an integer.
        return F.when(F.abs(x * steps) < 2.0**52, F.floor(x * steps).cast("double")).otherwise(x * steps)

    return F.transform(vector, down)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows that hold whole numbers, exactly, as 64-bit integers.

    Raises ``OverflowError`` if one does not fit.
    """
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    if largest < 2**62:
        return a.astype(np.int64) @ b.astype(np.int64).T
    whole = np.vectorize(int, otypes=[object])
    products = whole(a) @ whole(b).T
    if max(map(abs, products.ravel()), default=0) >= 2**63:
        raise OverflowError("an inner product does not fit into 64 bits; scale the vectors down")
    return products.astype(np.int64)


def matrix(batch: pa.RecordBatch, column: str = "vector") -> np.ndarray:
    """The vectors of a batch as rows of a matrix."""
    lists = batch.column(column)
    return np.asarray(lists.flatten()).reshape(batch.num_rows, -1) if batch.num_rows else np.zeros((0, 0))


def pack(rows: DataFrame, size: int, dtype: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Pack ``id, vector`` rows into blocks of up to ``size`` rows that agree in ``keys``.

    A block holds rows of one partition, ordered by id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, list] = {}

        def block(key: tuple, parts: list) -> pa.RecordBatch:
            ids = np.concatenate([i for i, _ in parts])
            by_id = np.argsort(ids, kind="stable")
            ids, vectors = ids[by_id], np.concatenate([v for _, v in parts])[by_id]
            values = {k: pa.array([x], pa.int64()) for k, x in zip(keys, key, strict=True)}
            packed = {"ids": pa.array([ids.tobytes()]), "vectors": pa.array([vectors.astype(dtype).tobytes()])}
            return pa.RecordBatch.from_pydict({**values, "n": pa.array([len(ids)], pa.int32()), **packed})

        for batch in batches:
            if not batch.num_rows:
                continue
            ids, vectors = np.asarray(batch.column("id")), matrix(batch)
            key_rows = np.stack([np.asarray(batch.column(k)) for k in keys], axis=1) if keys else np.zeros((len(ids), 0), np.int64)
            groups, place = np.unique(key_rows, axis=0, return_inverse=True) if keys else (key_rows[:1], np.zeros(len(ids), int))
            for g, key in enumerate(map(tuple, groups.tolist())):
                own = np.flatnonzero(place.ravel() == g)
                while len(own):
                    parts = held.setdefault(key, [])
                    room = size - sum(len(i) for i, _ in parts)
                    parts.append((ids[own[:room]], vectors[own[:room]]))
                    own = own[room:]
                    if sum(len(i) for i, _ in parts) == size:
                        yield block(key, held.pop(key))
        for key, parts in held.items():
            yield block(key, parts)

    schema = "".join(f"{k} long, " for k in keys) + "n int, ids binary, vectors binary"
    return rows.select(*keys, "id", "vector").mapInArrow(run, schema)


def unpack(ids: pa.Scalar, vectors: pa.Scalar, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids.as_buffer(), np.int64)
    return numbers, np.frombuffer(vectors.as_buffer(), dtype).reshape(len(numbers), -1)


def best_of_block(scores: np.ndarray, k: int, least: float | int = -np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the ``k`` best in each row of ``scores`` (all, if fewer).

    Columns stand in order of id; of equal scores the first ones are taken.  Entries equal to
    ``least`` take no part.
    """
    if scores.shape[1] <= k:
        return np.nonzero(scores > least)
    edge = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k, None]
    above, level = scores > edge, scores == edge
    room = k - above.sum(axis=1, keepdims=True)
    crowded = np.flatnonzero(level.sum(axis=1) > room[:, 0])
    level[crowded] &= np.cumsum(level[crowded], axis=1) <= room[crowded]
    return np.nonzero((above | level) & (scores > least))


def ranked(found: DataFrame, k: int, score: Column) -> DataFrame:
    """Each query's ``k`` best rows with ``rank`` from 1; ties go to the smaller ``vec_id``."""
    best = Window.partitionBy("query_id").orderBy(score.desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def map_pairs(pairs: DataFrame, search: Callable[[dict], tuple], schema: str) -> DataFrame:
    """Apply ``search`` to each joined pair of blocks; it returns one array for each output column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in schema.split(",")]
        for batch in batches:
            for row in range(batch.num_rows):
                columns = search({name: batch.column(name)[row] for name in batch.schema.names})
                yield pa.RecordBatch.from_pydict(dict(zip(names, columns, strict=True)))

    return pairs.mapInArrow(run, schema)
