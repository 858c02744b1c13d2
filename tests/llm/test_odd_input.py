"""Search queries and pipeline stages on tables that are tiny, odd or hold extreme values.

All rows are made up for the tests.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rowtide.llm import curve_search, exact_search, mixing, quality, toxicity, url_filter, vectors

EMBEDDINGS = "vec_id long, embedding array<double>, label int"


def folder(spark, path, rows):
    spark.createDataFrame([(i, v, 0) for i, v in rows], EMBEDDINGS).write.parquet(f"{path}/embeddings.parquet")
    return path


def plain_top(rows, convert, k=20):
    """Each query's best rows by exact arithmetic."""
    usable = {i: [convert(x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    found = {}
    for q, vector in usable.items():
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i) for i, v in usable.items() if i != q)
            found[q] = [(i, -score) for score, i in scores[:k]]
    return found


@pytest.mark.parametrize("count", [1, 12, 300])
def test_exact_search_of_few_many_and_unusable_vectors(spark, scratch_dir, count):
    draw = np.random.default_rng(count)
    rows = [(i, draw.integers(-9, 9, 5).astype(float).tolist()) for i in range(count)]
    rows += [(1000, None), (1020, [1.0, None, 1.0, 1.0, 1.0]), (1040, [math.nan] * 5), (1060, [math.inf] * 5)]
    got = {}
    for r in exact_search.best_matches(spark, folder(spark, scratch_dir, rows)).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == {q: best for q, best in plain_top(rows, lambda x: math.floor(64 * x)).items() if best}


def test_large_scores_are_told_apart_and_too_large_ones_refused():
    large = np.array([[2.0**31, 1.0], [2.0**31, 2.0], [2.0**31, 3.0]])
    asked = np.array([[2.0**29, 1.0]])
    assert vectors.exact_products(asked, large).tolist() == [[2**60 + 1, 2**60 + 2, 2**60 + 3]]
    ids, docs = np.arange(3), large
    assert exact_search.search_range(np.array([9]), asked, ids, docs, 2)[1].tolist() == [2, 1]
    assert vectors.exact_products(np.array([[2.0**40, -(2.0**40)]]), np.array([[2.0**40, 2.0**40]])).tolist() == [[0]]
    with pytest.raises(OverflowError):
        vectors.exact_products(np.array([[2.0**40]]), np.array([[2.0**40]]))


@pytest.mark.parametrize("count", [1, 12, 45, 300, "copies"])
def test_curve_search_returns_all_candidates_or_enough(spark, scratch_dir, count):
    draw = np.random.default_rng(3)
    rows = [(i, draw.standard_normal(8).tolist()) for i in range(300 if count == "copies" else count)]
    if count == "copies":
        rows = [(i, rows[0][1] if i % 3 else v) for i, v in rows]
    best = plain_top(rows, float)
    got = {}
    for r in curve_search.nearest_embeddings(spark, folder(spark, scratch_dir, rows)).collect():
        got.setdefault(r.query_id, {})[r.vec_id] = r.score
    assert {q: len(found) for q, found in got.items()} == {q: len(found) for q, found in best.items() if found}
    # Of equal scores any vector will do, so hits are counted by score.
    hits = [score >= found[-1][1] - 1e-9 for q, found in best.items() if found for score in got[q].values()]
    assert not hits or np.mean(hits) >= 0.9


def test_a_word_counts_with_all_its_characters():
    start = "a" * 40 + "1" * 40
    assert quality._shape(start + "!") != quality._shape(start + "?")


def test_long_runs_of_marks_and_slashes_take_no_longer_than_text(spark):
    assert [span[:2] for span in toxicity.sentences("Oh" + "!" * 1_000_000 + "a b! c")] == [(0, 1_000_006), (1_000_006, 1_000_008)]
    captures = spark.createDataFrame([("http://a.com" + "/x" * 100_000, "2026-03-04")], "url string, fetched_at string")
    listed = spark.createDataFrame([("a.com/x/x", "2026-03-01", "block")], "key string, day string, action string").withColumn("day", F.to_date("day"))
    assert url_filter.judge_captures(captures, listed).first().matched_key == "a.com/x/x"


EXTRA = ["expected_grade", "keep_probability", "_row_key", "simhash", "repeats", "repeats_id", "passes", "taken", "size", "epoch", "sid"]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def made_documents():
    words = [f"word{i}" for i in range(400)]
    draw = np.random.default_rng(8)
    texts = [" ".join(draw.choice(words, 80)) for _ in range(40)]
    rows = [(i, t, "en", "web" if i % 3 else None, len(t)) for i, t in enumerate(texts)]
    return [*rows, rows[5], (50, texts[6], None, "web", None), (None, None, None, None, None), (51, "", "en", "web", 0), (52, "word1 " * 60_000, "en", "book", 360_000)]


@pytest.fixture(scope="module")
def labels(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("labels"))
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_keep_extra_columns_and_take_odd_and_no_rows(spark, labels, name, stage):
    fields = DOCUMENTS + "".join(f", {c} string" for c in EXTRA)
    docs = spark.createDataFrame([(*row, *(f"{c} of {row[0]}" for c in EXTRA)) for row in made_documents()], fields)
    kept = stage(spark, docs, labels)
    assert set(EXTRA) <= set(kept.columns) and len(set(kept.columns)) == len(kept.columns)
    rows = kept.collect()
    assert rows and all(r[c] == f"{c} of {r.doc_id}" for r in rows for c in EXTRA)
    assert stage(spark, docs.where("false"), labels).count() == 0


def test_the_whole_pipeline_runs_on_odd_documents(spark, labels, monkeypatch):
    docs = spark.createDataFrame(made_documents(), DOCUMENTS)
    docs.write.mode("overwrite").parquet(f"{labels}/documents.parquet")
    done = corpus_pipeline.run(spark, labels)
    assert {"doc_id", "piece_ids", "n_pieces"} <= set(done.columns) and done.count() > 0


def test_slots_hold_the_packed_mix(spark):
    docs = spark.createDataFrame(made_documents(), DOCUMENTS)
    streams, targets = mixing._streams_and_targets(docs)
    spans = mixing.taken_spans(streams, mixing.mix_slots(targets))
    slots = spans.groupBy("shard", "sid", "slot").agg({"*": "count"}).count()
    held = spans.selectExpr("sid", "slot", "last - first + 1 as n").groupBy("sid", "slot").sum("n").collect()
    assert slots == len(held) and max(r[2] for r in held) == mixing.BLOCK_WORDS
