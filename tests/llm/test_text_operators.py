"""Operators that judge or encode texts, on small made-up corpora with odd rows."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from rowtide.llm import language, pieces, quality, toxicity

DOCS = "doc_id long, text string"

GOOD = ["The river runs past the old mill and the children play.", "She wrote a long letter about the harvest and the rain."]
JUNK = ["BUY!! BUY!! BUY!! NOW!! NOW!!", "click click click click click ###", "WIN!! CASH!! WIN!! CASH!!"]


def graded_rows(n=120):
    """Texts made up for the test: grade 0 is junk, 1 holds an insult, 2 is clean."""
    rows = []
    for i in range(n):
        grade = i % 3
        text = {0: JUNK[i % len(JUNK)], 1: f"{GOOD[i % 2]} You fool number {i}.", 2: f"{GOOD[i % 2]} Page {i}."}[grade]
        rows.append((i, text, grade))
    return rows


def test_grades_are_ordered_and_odd_texts_are_scored(spark):
    rows = graded_rows()
    rated = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.fit_grades(rated, grades=3)
    assert np.all(np.diff(model.thresholds) > 0)
    extra = [(900, None, 5.0), (901, "", 5.0), (902, "word " * 200_000, 5.0), (903, rows[0][1], 5.0), (903, rows[0][1], 5.0)]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t, _ in rows] + extra, "doc_id long, text string, expected_grade double")
    scored = quality.score_grades(docs, model)
    assert scored.columns == ["doc_id", "text", "expected_grade", "keep_probability"]
    found = {r.doc_id: r for r in scored.collect()}
    means = [np.mean([found[i].expected_grade for i, _, g in rows if g == grade]) for grade in range(3)]
    assert means[0] + 0.5 < means[1] < means[2] - 0.3
    assert all((found[i].keep_probability >= 0.5) == (g > 0) for i, _, g in rows)
    assert scored.count() == len(rows) + 5 and all(0 <= found[i].expected_grade <= 2 for i in (900, 901, 902, 903))


def test_nothing_to_learn_from_keeps_everything(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, grade int")
    model = quality.fit_grades(empty, grades=3)
    docs = spark.createDataFrame([(1, "a text"), (2, None)], DOCS)
    assert {r.keep_probability for r in quality.score_grades(docs, model).collect()} == {0.5}
    assert quality.score_grades(docs.limit(0), model).count() == 0
    assert toxicity.score_toxicity(docs, toxicity.fit_sentences(docs.withColumn("toxic", F.lit(None).cast("int")))).where("score >= 0.5").count() == 0


def test_toxic_sentences_are_found_from_document_labels(spark):
    # Insults made up for the test, hidden in one sentence of otherwise equal texts.
    rows = []
    for i in range(200):
        toxic = int(i % 4 == 0)
        insult = f" You {'blorken' if i % 8 else 'blorkest'} thing." if toxic else f" You kind thing {i}."
        rows.append((i, f"{GOOD[i % 2]}{insult} {GOOD[(i + 1) % 2]}", toxic))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_sentences(labelled.where("doc_id % 5 <> 0"))
    odd = spark.createDataFrame([(900, None, None), (901, "", None), (902, "?!", None)], labelled.schema)
    found = {r.doc_id: r for r in toxicity.score_toxicity(labelled.union(odd), model).collect()}
    for i, text, toxic in rows:
        assert (found[i].score >= 0.5) == bool(toxic)
        if toxic:
            worst = found[i].offending[0]
            assert "blork" in text[worst.start : worst.start + worst.length] and len(found[i].offending) == 1
    assert all(found[i].score < 0.01 and not found[i].offending for i in (900, 901, 902))


def plain_ngrams(text):
    """N-grams of each word with its edges, counted one by one."""
    counts, word = {}, ""
    for c in text.lower() + " ":
        if c.isalpha():
            word += c
        elif word:
            for g in list(word) + [f"_{word}_"[i : i + n] for n in (2, 3) for i in range(len(word) + 3 - n)]:
                counts[g] = counts.get(g, 0) + 1
            word = ""
    return counts


def test_ngram_counts_match_a_plain_count():
    text = "Été, the 2 THE's!\nthe"
    grams, counts = language.ngrams(text)

    def name(code):
        parts = []
        while code:
            parts.append(chr(code & ((1 << language.BITS) - 1)))
            code >>= language.BITS
        return "".join(reversed(parts)).replace(chr(language.EDGE), "_")

    assert {name(int(g)): int(n) for g, n in zip(grams, counts, strict=True)} == plain_ngrams(text)


def test_languages_are_told_apart(spark):
    words = {"aa": ["bado", "dobe", "beba"], "zz": ["xyti", "tixo", "yxot"]}
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(rng.choice(words[lang], 30)), lang) for i in range(60) for lang in [["aa", "zz"][i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.language_profiles(docs.where("doc_id < 30"), "text", "lang")
    odd = spark.createDataFrame([(900, None, "aa"), (901, "12 !", None), (902, "", None)], docs.schema)
    found = {r.doc_id: r for r in language.identify(docs.union(odd), profiles).collect()}
    assert all(found[i].lang_pred == lang and 0 < found[i].score <= 1 for i, _, lang in rows)
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"}
    assert {r.lang_pred for r in language.identify(docs, {}).collect()} == {"und"}


ODD_TEXTS = ["", " ", "  two  spaces ", "▁ literal ▁", "tab\tand\nline", "日本語 ①②", "é" * 300, "a" * 5000, "\x00"]


def small_vocabulary():
    texts = ["a", "b", "c", "ab", "abc", "bc", "▁", "▁a", "▁ab", "ca", "▁▁"]
    names = [f"<0x{b:02X}>" for b in range(256)] + texts
    rng = np.random.default_rng(3)
    return pieces.Vocabulary(names, {256 + i: -float(s) for i, s in enumerate(rng.uniform(1, 9, len(texts)))}, list(range(256)))


def test_best_path_equals_an_independent_unigram_encoder():
    vocabulary = small_vocabulary()
    scores = [(p, vocabulary.scores.get(i, -1e6)) for i, p in enumerate(vocabulary.pieces)]
    other = Tokenizer(models.Unigram(scores, unk_id=0, byte_fallback=True))
    codec = pieces.PieceCodec(vocabulary)
    rng = np.random.default_rng(4)
    for _ in range(300):
        text = "".join(rng.choice(list("aabbcc "), rng.integers(1, 30)))
        want = other.encode(" ".join(["", text]).replace(" ", "▁")).ids
        got = codec.encode(text).tolist()
        total = [sum(vocabulary.scores[i] for i in ids) for ids in (want, got)]
        assert total[0] == pytest.approx(total[1]) and codec.decode(np.array(got)) == text


def test_texts_come_back_from_their_pieces(spark):
    vocabulary = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    docs = spark.createDataFrame([*enumerate(ODD_TEXTS), (99, None)], "n_pieces long, text string")
    rows = pieces.encode_documents(docs, vocabulary).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    assert all(r.decoded == r.text and r.n_pieces == len(r.piece_ids or []) for r in rows)
    assert [r.piece_ids for r in rows if r.text is None] == [None]


def test_held_out_documents_follow_the_hash(spark, sf0001):
    rows = toxicity.toxic_documents(spark, sf0001).select("doc_id", "held_out", "score").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
