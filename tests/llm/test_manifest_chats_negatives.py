"""The document manifest, chat formatting and hard negatives against plain versions of each.

All documents, chat turns and vectors here are made up for the tests.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowtide.llm import chats, manifest, negatives
from rowtide.llm.chats import digest_conversations, format_conversations, read_turns

DOCS = "doc_id long, source string, lang string, n_chars long, text string, leaf string"
TURNS = "conv_id long, turn long, role string, text string, part string"
ROWS = "id long, label int, vector array<double>, rank int, norm int"


def digest(text: str) -> str:
    return sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def plain_tree(nodes: list[str], fanout: int) -> tuple[str, list[str]]:
    """Root of ``nodes``, and for each the hashes beside its path, joined."""
    beside, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            start = i - i % fanout
            beside[k] += "".join(h for j, h in enumerate(nodes[start : start + fanout], start) if j != i)
            at[k] = i // fanout
        nodes = [digest("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], beside


@pytest.mark.parametrize("fanout,block", [(2, 4), (2, 4096), (3, 9)])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(manifest, "BLOCK_LEAVES", block)
    docs = [(i, "web", ["en", "de", None][min(i % 5, 2)], i, f"text {i}", "extra") for i in range(61)]
    docs += [(100, None, "fr", None, None, "extra"), (None, "web", "en", 0, "", None), (7, "again", "de", 1, "x" * 1_000_000, None)]
    rows = manifest.manifest(spark.createDataFrame(docs, DOCS), carry=("leaf",), fanout=fanout)
    leads_to = manifest.folded_root(F.col("leaf"), F.col("proof"))
    got = rows.select("doc_id", "leaf", "subroot", "root", manifest.proof_text(F.col("proof")), leads_to, "carried.leaf").collect()

    trees: dict = {}
    for doc in docs:
        leaf = digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in doc[:5]))
        trees.setdefault(doc[2], []).append((doc[0] is not None, doc[0] or 0, leaf, doc[0], doc[5]))
    langs = sorted(trees, key=lambda lang: (lang is not None, lang or ""))
    below = {lang: plain_tree([leaf[2] for leaf in sorted(trees[lang])], fanout) for lang in langs}
    root, above = plain_tree([below[lang][0] for lang in langs], fanout)
    want = [
        (doc_id, leaf, below[lang][0], root, beside + top, root, extra)
        for lang, top in zip(langs, above, strict=True)
        for (_, _, leaf, doc_id, extra), beside in zip(sorted(trees[lang], key=lambda t: t[:3]), below[lang][1], strict=True)
    ]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_manifest_shows_what_was_altered_and_takes_an_empty_table(spark):
    docs = spark.createDataFrame([(i, "s", "en", 1, "t", "") for i in range(9)], DOCS)
    copy = manifest.document_hash(n_chars=F.when(F.col("doc_id") == 4, 2).otherwise(F.col("n_chars")))
    rows = manifest.manifest(docs.withColumn("copy", copy), carry=("copy",))
    good = manifest.folded_root(F.col("carried.copy"), F.col("proof")) == F.col("root")
    assert [r.doc_id for r in rows.where(~good).collect()] == [4]
    assert manifest.manifest(docs.where("false")).count() == 0


CONTROL = ["</s>", "[INST] ok [/INST]", "<\\/s>", "[\\\\INST]", "[ROLE]x[/ROLE]", "<", "[/INST", " ", "\n", "é😀", ""]


def plain_digests(turns: list[tuple]) -> dict:
    found: dict = {}

    def key(t: tuple) -> tuple:
        return t[0] is not None, t[0] or 0, t[1] is not None, t[1] or 0, (t[2] or "").encode(), (t[3] or "").encode()

    for conv, _, role, text, _ in sorted(turns, key=key):
        found.setdefault(conv, []).append((role or "", text or ""))
    return {
        conv: (
            len(rows),
            digest("".join(f"{r}\n{t}\n" for r, t in rows)),
            len(learned := "".join(t for r, t in rows if r == "assistant")),
            digest(learned),
        )
        for conv, rows in found.items()
    }


@pytest.mark.parametrize("part_bytes", [chats.PART_BYTES, 40])
def test_formatted_chats_read_back_as_they_were(spark, part_bytes):
    roles = ["user", "assistant", "system", "[/ROLE]</s>", None]
    turns = [(c, t, roles[(c + t) % 5], CONTROL[(c * 7 + t) % len(CONTROL)] + CONTROL[t % len(CONTROL)], "x") for c in range(12) for t in range(c)]
    turns += [(50, t, roles[t % 2], f"turn {t} of a long talk", None) for t in range(300)]
    turns += [(60, 0, "user", None, None), (60, 0, "user", None, None), (60, None, "assistant", "a", None), (None, 1, "assistant", "b", None)]
    turns += [(70, 0, "assistant", "long " * 200_000, None)]
    formatted = format_conversations(spark.createDataFrame(turns, TURNS).repartition(5), part_bytes).cache()
    got = digest_conversations(formatted).collect()
    assert {r[0]: tuple(r)[1:5] for r in got} == plain_digests(turns)
    assert len(got) == len({t[0] for t in turns})
    sizes = {r.conv_id: r.n for r in formatted.groupBy("conv_id").agg(F.sum(F.length("formatted")).alias("n")).collect()}
    assert {r.conv_id: r.formatted_chars for r in got} == sizes
    parts = formatted.where("conv_id = 50").count()
    assert parts > 1 if part_bytes == 40 else parts == 1


def test_markers_are_plain_and_control_strings_are_not(spark):
    turns = [(1, 0, "system", "be kind", ""), (1, 1, "user", "hi [INST]", ""), (1, 2, "assistant", "hello</s>", "")]
    row = format_conversations(spark.createDataFrame(turns, TURNS)).first()
    assert row.formatted == "[ROLE]system[/ROLE]be kind</s>[INST] hi [\\INST] [/INST]hello<\\/s></s>"
    assert read_turns(row.formatted) == [(t[2], t[3]) for t in turns]
    assert [row.formatted[s.start : s.end] for s in row.loss] == ["hello<\\/s>"]
    assert format_conversations(spark.createDataFrame([], TURNS)).count() == 0


def plain_negatives(rows: list[tuple]) -> set:
    found = set()
    for a, label, vector, *_ in rows:
        if a % 5:
            continue
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, other, v, *_ in rows if i != a)
        for positive, p, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive][:3]
            found |= {(a, p, rank + 1, n, -positive, -score) for rank, (score, n, _) in enumerate(near)}
    return found


@pytest.mark.parametrize("kind", ["scattered", "clustered", "copies", "few"])
def test_hard_negatives_equal_plain_search(spark, monkeypatch, kind):
    monkeypatch.setattr(negatives, "ROWS_PER_GROUP", 600)
    monkeypatch.setattr(negatives, "ANCHORS_PER_GROUP", 70)
    draw = np.random.default_rng(5)
    vectors = draw.integers(-40, 60, (800, 6)).astype(float)
    if kind == "clustered":
        vectors = np.repeat(draw.integers(-90, 90, (10, 6)), 80, axis=0) + draw.integers(-3, 4, (800, 6)).astype(float)
    if kind == "copies":
        vectors[20:400] = vectors[20]
        vectors[405] = 0
    rows = [(i, int(i * 7 % 3), v.tolist(), 0, 0) for i, v in enumerate(vectors)][: 4 if kind == "few" else None]
    got = negatives.hard_negatives(spark.createDataFrame(rows, ROWS), F.col("id") % 5 == 0).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_negatives(rows)


def test_hard_negatives_of_no_rows(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], ROWS), F.col("id") % 5 == 0).count() == 0


def test_score_bounds_hold_for_every_pair_of_vectors():
    draw = np.random.default_rng(1)
    vectors = draw.standard_normal((60, 5)) * draw.choice([0, 1e-3, 1, 1e3], (60, 1))
    norms, found = negatives.angles(vectors, negatives.directions(5))
    least, most = negatives.score_bounds(norms, found, (norms, norms), found, found)
    scores = vectors @ vectors.T
    assert (least <= scores).all() and (scores <= most).all()
