"""Hard-negative mining with angular triangle filtering.

Every vector keeps its angles to a few reference directions.  By the triangle inequality the
angle between two vectors lies between the difference and the sum of their angles to any
direction, which bounds their cosine and, times both norms, their score.  Rows are packed into
windows of similar angle, so one interval for each window and anchor tells whether it can hold
a wanted score; only then are integer scores computed.

Mining takes two passes over the windows.  The first finds each anchor's positives, the best rows
of its own label.  Their scores set the range in which the second looks for rows of other labels.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.common import materialize
from rowtide.llm.vectors import best_of_block, exact_products, matrix
from rowtide.operators.ordering import numbered

DIRECTIONS = 12

# Rows of one label and similar angle that are judged together, and anchors searched together.
WINDOW, ANCHORS = 256, 1024

# Each group of a search holds up to this many rows and this many anchors.
ROWS_PER_GROUP, ANCHORS_PER_GROUP = 8192, 32_768

NO_SCORE = np.iinfo(np.int64).min


def directions(length: int) -> np.ndarray:
    """Orthogonal reference directions, the same for every run: as many as there is room for."""
    return np.linalg.qr(np.random.default_rng(12).standard_normal((length, length)))[0].T[:DIRECTIONS]


def angles(vectors: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The norm of each vector, and its angle to each reference; a zero vector gets right angles."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    cosines = vectors @ references.T / np.where(norms > 0, norms, 1)[:, None]
    return norms, np.arccos(np.clip(cosines, -1, 1))


def score_bounds(anchor_norms, anchor_angles, norms, low, high) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score of each anchor with any row of each window.

    ``norms`` holds the windows' smallest and largest norm, ``low`` and ``high`` their smallest and
    largest angle to each reference.  Bounds are widened by more than rounding can err.
    """
    a = anchor_angles[:, None, :]
    nearest = np.maximum(np.maximum(low - a, a - high), 0).max(axis=2)
    farthest = np.minimum(a + high, 2 * np.pi - a - low).min(axis=2)
    closest, widest = np.cos(nearest), np.cos(np.clip(farthest, 0, np.pi))
    least, most = anchor_norms[:, None] * norms[0], anchor_norms[:, None] * norms[1]
    slack = 1e-6 * most + 1
    return np.where(widest < 0, most, least) * widest - slack, np.where(closest < 0, least, most) * closest + slack


def _stored(rows: DataFrame) -> DataFrame:
    """``id, label, vector`` rows with their norm, angles and place in an order of similar angles."""
    example = rows.select(F.size("vector").alias("n")).first()
    references = directions(example["n"] if example else 1)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                norms, found = angles(matrix(batch), references)
                nearest = found.argmin(axis=1)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * len(references)), pa.array(found.ravel()))
                extra = [pa.array(norms), lists, pa.array(nearest, pa.int32()), pa.array(found[np.arange(len(found)), nearest])]
                yield pa.RecordBatch.from_arrays([*batch.columns, *extra], names=[*batch.schema.names, "norm", "angles", "nearest", "angle"])

    schema = "id long, label long, vector array<double>, norm double, angles array<double>, nearest int, angle double"
    return numbered(rows.select("id", F.col("label").cast("long").alias("label"), "vector").mapInArrow(run, schema), [], ["label", "nearest", "angle"])


def _windows(rows: pa.Table) -> tuple:
    """Vectors, ids and labels of a group of rows, and the bounds of each window among them."""
    rows = rows.sort_by("_place").combine_chunks()
    ids, labels, norms = (np.asarray(rows[c]) for c in ("id", "label", "norm"))
    found, starts = _lists(rows, "angles"), np.arange(0, len(ids), WINDOW)
    limits = [(np.minimum.reduceat(x, starts), np.maximum.reduceat(x, starts)) for x in (norms, found, labels)]
    return _lists(rows, "vector"), ids, labels, starts, limits


def _lists(rows: pa.Table, column: str) -> np.ndarray:
    return np.asarray(rows[column].combine_chunks().flatten()).reshape(rows.num_rows, -1)


def _best(found: list[tuple], k: int) -> list[np.ndarray]:
    """Of ``(group, id, score)`` arrays, the ``k`` best of each group; ties go to the smaller id."""
    group, ids, scores = (np.concatenate(part) for part in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 3
    order = np.lexsort((ids, -scores, group))
    group, ids, scores = group[order], ids[order], scores[order]
    kept = np.arange(len(group)) - np.searchsorted(group, group) < k
    return [group[kept], ids[kept], scores[kept]]


def _search(rows: pa.Table, anchors: pa.Table, k: int, wanted) -> tuple:
    """The ``k`` best rows for each anchor and each of its score ranges.

    ``wanted`` gives for a slice of anchors the lowest and highest score of each range (one row
    for an anchor) and whether the label has to be the anchor's.  Returns anchor number, range
    number, id and score.
    """
    vectors, ids, labels, starts, ((low_norm, high_norm), (low, high), (first, last)) = _windows(rows)
    own_vectors, own_angles = _lists(anchors, "vector"), _lists(anchors, "angles")
    own_ids, own_labels, own_norms = (np.asarray(anchors[c]) for c in ("id", "label", "norm"))
    results = []
    for at in range(0, anchors.num_rows, ANCHORS):
        part = slice(at, at + ANCHORS)
        lowest, highest, same = wanted(part)
        ranges = lowest.shape[1]
        least, most = score_bounds(own_norms[part], own_angles[part], (low_norm, high_norm), low, high)
        label = own_labels[part, None]
        fits = (first <= label) & (label <= last) if same else ~((first == label) & (last == label))
        kth, found = lowest.copy(), []
        for w in np.argsort(-np.where(fits, most, -np.inf).max(axis=0), kind="stable"):
            inside = fits[:, w, None] & (most[:, w, None] >= kth) & (least[:, w, None] <= highest)
            asked = np.flatnonzero(inside.any(axis=1))
            if not len(asked):
                continue
            span = slice(starts[w], starts[w] + WINDOW)
            by_id = np.argsort(ids[span], kind="stable")
            span_ids = ids[span][by_id]
            scores = exact_products(own_vectors[part][asked], vectors[span][by_id])
            allowed = (labels[span][by_id] == label[asked]) == same
            allowed &= span_ids != own_ids[part][asked, None]
            for r in range(ranges):
                taken = allowed & (scores >= kth[asked, r, None]) & (scores <= highest[asked, r, None])
                row, column = best_of_block(np.where(taken, scores, NO_SCORE), k, NO_SCORE)
                if len(row):
                    found.append((asked[row] * ranges + r, span_ids[column], scores[row, column]))
            if found:
                found = [_best(found, k)]
                group, _, score = found[0]
                full = np.flatnonzero(np.bincount(group, minlength=kth.size) >= k)
                last_of = np.searchsorted(group, full, "right") - 1
                kth.ravel()[full] = score[last_of]
        group, id_, score = _best(found, k)
        results.append((at + group // ranges, group % ranges, id_, score))
    return tuple(np.concatenate(part) for part in zip(*results, strict=True))


def _scored(rows: pa.Table, anchors: pa.Table, k: int, wanted, named) -> pa.Table:
    """What ``_search`` finds as a table; ``named`` gives its first columns by anchor and range number."""
    if not rows.num_rows or not anchors.num_rows:
        none = np.zeros(0, np.int64)
        return pa.table({**named(none, none), "id": none, "score": none})
    anchor, nth, ids, scores = _search(rows, anchors, k, wanted)
    return pa.table({**named(anchor, nth), "id": ids, "score": scores})


def _padded(anchors: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Lists of different lengths as a matrix, and where it holds values."""
    lists = anchors[column].combine_chunks()
    lengths = np.asarray(lists.value_lengths()).astype(np.int64)
    held = np.arange(lengths.max(initial=1)) < lengths[:, None]
    values = np.zeros(held.shape, np.int64)
    values[held] = np.asarray(lists.flatten())
    return values, held


def hard_negatives(
    rows: DataFrame, is_anchor, positives: int = 5, negatives: int = 3, least_share: int = 50, most_share: int = 95
) -> DataFrame:
    """Rows of other labels that score close to an anchor's positives, but not too close.

    ``rows`` has ``id``, ``label`` and ``vector`` of whole numbers, ids once each; ``is_anchor`` is a
    condition on it.  An anchor's positives are its best rows of the same label by inner product.  For each,
    the best ``negatives`` rows of other labels are returned whose score is ``least_share`` to ``most_share``
    per cent of the positive's: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    Ties go to the smaller id.  Fewer rows give fewer results; so a positive below zero has none.
    """
    stored = materialize(_stored(rows).withColumn("anchor", F.coalesce(is_anchor, F.lit(False))), "angles")
    asking = numbered(stored.where("anchor").select("id", "label", "vector", "norm", "angles"), [], ["id"], "nth")
    asking = asking.withColumn("anchors", F.floor(F.col("nth") / ANCHORS_PER_GROUP))
    n_rows, n_anchors = stored.count(), asking.count()
    groups = F.sequence(F.lit(0).cast("long"), F.lit(max(0, n_rows - 1) // ROWS_PER_GROUP).cast("long"))
    lanes = F.sequence(F.lit(0).cast("long"), F.lit(max(0, n_anchors - 1) // ANCHORS_PER_GROUP).cast("long"))
    searched = stored.select(
        "id", "label", "vector", "norm", "angles", "_place",
        F.floor(F.col("_place") / ROWS_PER_GROUP).alias("rows"), F.explode(lanes).alias("anchors"),
    ).groupBy("rows", "anchors")

    def same_label(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        def all_scores(part: slice) -> tuple:
            n = len(range(anchors.num_rows)[part])
            return np.full((n, 1), NO_SCORE + 1), np.full((n, 1), -NO_SCORE - 1), True

        return _scored(rows, anchors, positives, all_scores, lambda anchor, _: {"anchor_id": np.asarray(anchors["id"])[anchor]})

    near = searched.cogroup(asking.withColumn("rows", F.explode(groups)).groupBy("rows", "anchors"))
    near = near.applyInArrow(same_label, "anchor_id long, id long, score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    found = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    found = found.select("anchor_id", F.col("positives.id").alias("positive_ids"), F.col("positives.score").alias("positive_scores"))
    judged = materialize(asking.join(found, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "positives")

    def other_labels(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        (scores, held), (ids, _) = _padded(anchors, "positive_scores"), _padded(anchors, "positive_ids")
        # Shares are taken in whole numbers, without leaving 64 bits.
        whole, rest = scores // 100, scores % 100
        lowest = whole * least_share - (-rest * least_share // 100)
        highest = np.where(held, whole * most_share + rest * most_share // 100, NO_SCORE)

        def named(anchor: np.ndarray, nth: np.ndarray) -> dict:
            return {"anchor_id": np.asarray(anchors["id"])[anchor], "positive_id": ids[anchor, nth], "positive_score": scores[anchor, nth]}

        return _scored(rows, anchors, negatives, lambda part: (lowest[part], highest[part], False), named)

    hard = searched.cogroup(judged.withColumn("rows", F.explode(groups)).groupBy("rows", "anchors"))
    hard = hard.applyInArrow(other_labels, "anchor_id long, positive_id long, positive_score long, id long, score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return hard.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
