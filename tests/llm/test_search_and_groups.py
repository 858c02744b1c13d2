"""Searches, groups, repeats, mixes and URL lists against brute-force versions."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import numpy as np
import pytest
import xxhash

from rowtide.llm import curve_search, exact_search, graph, mixing, repeats, simhash, url_filter, vectors

VECTORS = "id long, vector array<double>"


def brute_top(ids, points, queries, k):
    out = {}
    for q in queries:
        scores = points @ points[q]
        order = sorted((i for i in range(len(ids)) if i != q), key=lambda i: (-scores[i], ids[i]))[:k]
        out[int(ids[q])] = [int(ids[i]) for i in order]
    return out


@pytest.mark.parametrize("spread", [3, 40])
def test_exact_search_equals_brute_force_with_many_ties(spark, monkeypatch, spread):
    monkeypatch.setattr(exact_search, "BLOCK", 8)
    rng = np.random.default_rng(spread)
    points = rng.integers(-spread, spread, (300, 6)).astype(float)
    points[100:160] = points[100]
    ids = rng.permutation(3000)[:300]
    frame = spark.createDataFrame([(int(i), p.tolist()) for i, p in zip(ids, points)], VECTORS)
    asked = [i for i in range(300) if ids[i] % 20 == 0]
    found = {}
    for r in exact_search.top_documents(frame, frame.where("id % 20 = 0"), 7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == brute_top(ids, points, asked, 7)


def test_curve_search_recall(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(2000, 16)) * rng.uniform(0.5, 2, (2000, 1))
    frame = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], VECTORS)
    found = {}
    for r in curve_search.nearest(frame, frame.where("id % 20 = 0"), 10).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    want = brute_top(np.arange(2000), points, range(0, 2000, 20), 10)
    assert np.mean([len(found[q] & set(w)) / 10 for q, w in want.items()]) >= 0.9


def test_hilbert_neighbours_touch():
    side = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = curve_search.hilbert_keys(side, 3)
    assert sorted(keys) == list(range(512))
    assert np.all(np.abs(np.diff(side[np.argsort(keys)], axis=0)).sum(axis=1) == 1)


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, [1.0, 2.0]), (1, [0.5, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [1.0]), (None, [1.0, 1.0]), (6, [float("inf"), 1.0]), (7, [0.0, 0.0])]
    frame = spark.createDataFrame(rows, VECTORS)
    assert sorted((r.id, r.vector) for r in vectors.usable_vectors(frame, "id", "vector").collect()) == [(1, [0.5, 2.0]), (7, [0.0, 0.0])]
    none = vectors.usable_vectors(frame.limit(0), "id", "vector")
    assert exact_search.top_documents(none, none, 3).count() == 0 and curve_search.nearest(none, none, 3).count() == 0


def brute_components(links):
    label = {n: n for pair in links for n in pair}
    while True:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (201, 200), (200, 201)]
    found = graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == brute_components([x for x in links if x[0] != x[1]])
    assert graph.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(40)]
    texts = [None, "", "One", "one", "ONE two"]
    for _ in range(25):
        base = list(rng.choice(words, 120))
        texts += [" ".join(base), " ".join(base), " ".join([*base, "end"]), " ".join(["x", *base])]
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, simhash string")
    prints = [plain_simhash(t) for t in texts]
    links = [(i * 3, j * 3) for i in range(len(texts)) for j in range(i, len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3]
    rows = simhash.group_near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == brute_components(links)
    assert all(r.simhash % 2**64 == prints[r.doc_id // 3] for r in rows)
    kept = simhash.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == len(set(brute_components(links).values()))


def brute_repeats(texts, length):
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            window = data[at : at + length]
            gone[at : at + length] |= window in seen
            seen.add(window)
        out[i] = bytes(np.frombuffer(data, np.uint8)[~gone]), int(gone.sum())
    return out


def test_repeated_passages_equal_brute_force(spark, scratch_dir):
    rng = np.random.default_rng(6)
    passage = "".join(rng.choice(list("abcdé "), 260))
    texts = {0: None, 1: "", 2: "short", 3: "ab" * 400, 4: passage, 5: passage, 6: passage[:99], 7: passage[40:141]}
    for i in range(8, 60):
        a, b = sorted(rng.integers(0, 260, 2))
        texts[i] = "".join(rng.choice(list("xyz "), 60)) + passage[a:b] + "".join(rng.choice(list("xyz "), rng.integers(0, 200)))
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    want = brute_repeats(texts, repeats.LENGTH)
    rows = repeats.repeated_bytes(spark, scratch_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_removed, r.kept_sha256) == (want[r.doc_id][1], hashlib.sha256(want[r.doc_id][0]).hexdigest()), r.doc_id
    shorter = repeats.remove_repeats(spark, docs, "").collect()
    assert all(r.n_chars == len(r.text) for r in shorter if r.text is not None)
    assert {r.doc_id: r.text for r in shorter}[5] == ""


def test_a_phrase_in_very_many_texts_is_spread_over_tasks(spark, scratch_dir, monkeypatch):
    rng = np.random.default_rng(10)
    letters = lambda n: "".join(rng.choice(list("abcdefgh "), n))
    phrase, passage = letters(90), letters(60)
    texts = {i: letters(60) + phrase + (passage if i % 50 == 0 else letters(60)) for i in range(6000)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    largest, compare = [], repeats.repeated_spans

    def watched(segments, length):
        largest.append(max((r["count"] for r in segments.groupBy("key").count().collect()), default=0))
        return compare(segments, length)

    monkeypatch.setattr(repeats, "repeated_spans", watched)
    found = {r.doc_id: (r.n_removed, r.kept_sha256) for r in repeats.repeated_bytes(spark, scratch_dir).collect()}
    assert found == {i: (n, hashlib.sha256(kept).hexdigest()) for i, (kept, n) in brute_repeats(texts, repeats.LENGTH).items()}
    assert largest[0] < 4500


def test_anchors_that_share_a_bit_with_a_wide_one_lose_no_repeat(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(repeats, "WIDE", 0)
    monkeypatch.setattr(repeats, "BITS", repeats.PAGE)
    rng = np.random.default_rng(12)
    letters = lambda n: "".join(rng.choice(list("abcdefgh "), n))
    passages = [letters(400) for _ in range(40)]
    texts = {i: letters(1500) + passages[i % 40][i % 90 : 200 + i] + letters(90) for i in range(200)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    wide = repeats.wide_anchors(docs, repeats.LENGTH)
    share = wide.holds(rng.integers(-(2**63), 2**63 - 1, 10_000)).mean()
    assert 0 < share < 0.5
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: (r.n_removed, r.kept_sha256) for r in repeats.repeated_bytes(spark, scratch_dir).collect()}
    assert found == {i: (n, hashlib.sha256(kept).hexdigest()) for i, (kept, n) in brute_repeats(texts, repeats.LENGTH).items()}


def test_rows_that_repeat_an_id_do_not_remove_each_other(spark):
    text = "".join(np.random.default_rng(8).choice(list("abcdef "), 400))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text) for r in repeats.remove_repeats(spark, docs, "").collect()) == [(0, text), (1, text), (1, text), (2, "")]


def test_different_texts_under_one_id_are_told_apart(spark):
    rng = np.random.default_rng(11)
    letters = lambda n: "".join(rng.choice(list("abcdef "), n))
    passage, short, alone = letters(150), letters(120), letters(500)
    rows = [(1, passage), (2, letters(300) + passage), (2, short), (2, alone), (3, "x" + short), (4, alone[200:400] + "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = [(1, passage), (2, rows[1][1][:300]), (2, short), (2, alone), (3, "x"), (4, "y")]
    assert sorted(map(tuple, repeats.remove_repeats(spark, docs, "").collect())) == sorted(want)


def brute_targets(sizes):
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, full = 1.5 * sum(sizes.values()), {}
    while True:
        rest = [s for s in order if s not in full]
        share = {s: (total - sum(full.values())) * weights[s] / sum(weights[x] for x in rest) for s in rest}
        over = [s for s in rest if share[s] > 2 * sizes[s]]
        if not over:
            return share | full
        full |= {s: 2 * sizes[s] for s in over}


def test_mix_meets_its_targets(spark, scratch_dir):
    rng = np.random.default_rng(9)
    names = ["b", "a", None, "c", "é", "Z"]
    rows = [(i, " ".join(["w"] * int(n)) if n else [None, ""][i % 2], names[min(i % 9, 5)]) for i, n in enumerate(rng.choice([0, 1, 7, 90, 2000], 120))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    found = mixing.mixed_words(spark, scratch_dir).collect()
    source, size = {i: s for i, _, s in rows}, {i: len((t or "").split()) for i, t, _ in rows}
    sizes = {s: sum(size[i] for i in size if source[i] == s) for s in names}
    targets = brute_targets(sizes)
    assert len(found) == len(rows)
    for r in found:
        assert r["size"] == size[r.doc_id] and r.target == pytest.approx(targets[source[r.doc_id]]) and r.taken <= 2 * r["size"]
    for s in names:
        assert abs(sum(r.taken for r in found if source[r.doc_id] == s) - targets[s]) <= 1
    assert sorted(found) == sorted(mixing.mixed_words(spark, scratch_dir).collect())
    mixed = mixing.mix_documents(spark, docs, "").collect()
    words = {r.doc_id: 0 for r in found}
    for r in mixed:
        words[r.doc_id] += len(r.text.split())
    assert words == {r.doc_id: r.taken for r in found}


def test_rows_without_an_id_of_their_own_stay_once(spark):
    texts = [" ".join(f"{name}{i}" for i in range(150)) for name in "abcd"]
    rows = [(None, texts[0]), (1, texts[1]), (1, texts[1]), (None, texts[1]), (2, texts[2]), (2, texts[3]), (None, texts[3])]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    kept = simhash.keep_one_of_each_group(spark, docs, "")
    order = lambda found: sorted((r.doc_id or 0, r.text) for r in found.collect())
    assert order(kept) == [(0, texts[0]), (1, texts[1]), (2, texts[2]), (2, texts[3])]


def test_every_row_of_the_mix_counts_by_itself(spark):
    texts = [" ".join(f"{name}{i}" for i in range(150)) for name in "abcd"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in zip([None, None, 1, 1], texts)], "doc_id long, text string, source string")
    mixed = mixing.mix_documents(spark, docs, "").collect()
    assert sum(len(r.text.split()) for r in mixed) == 900
    assert {(r.doc_id, r.text.split()[0][0]) for r in mixed} == {(None, "a"), (None, "b"), (1, "c"), (1, "d")}


def test_listed_paths_keep_their_case(spark):
    entries = spark.createDataFrame([("A.com/Docs", dt.date(2026, 1, 1), "block")], "key string, day date, action string")
    urls = ["http://a.com/Docs/1", "http://A.COM/Docs", "http://a.com/docs/1"]
    captures = spark.createDataFrame([(u, dt.datetime(2026, 1, 2)) for u in urls], "url string, fetched_at timestamp")
    assert {r.url: r.blocked for r in url_filter.judge_captures(captures, entries).collect()} == dict(zip(urls, [True, True, False], strict=True))


def test_captures_are_judged_by_the_list_of_their_day(spark):
    day = lambda n: dt.date(2026, 1, n)
    entries = [("bad.com", day(5), "block"), ("bad.com", day(9), "remove"), ("bad.com/ok", day(5), "allow"), ("x.org", day(2), "block"),
               ("x.org", day(2), "allow"), (None, day(1), "block"), ("y.org", None, "block"), ("z.org", day(1), "typo")]
    entries = spark.createDataFrame(entries, "key string, day date, action string")
    cases = [("http://www.Bad.com/a?b", 4, False), ("http://www.Bad.com/a?b", 5, True), ("https://bad.com", 8, True), ("http://bad.com/x", 9, False),
             ("http://bad.com/ok/page", 6, False), ("http://bad.com/okay", 6, True), ("http://notbad.com/", 6, False), ("http://u@x.org:80/", 2, True),
             ("http://y.org/", 9, False), ("http://z.org/", 9, False), (None, 6, False), ("no url", 6, False), ("http://bad.com/", None, False)]
    rows = [(i, u, None if d is None else dt.datetime(2026, 1, d, 12), "clash") for i, (u, d, _) in enumerate(cases)]
    captures = spark.createDataFrame(rows + rows[:1], "page_id long, url string, fetched_at timestamp, blocked string")
    found = url_filter.judge_captures(captures, entries).collect()
    assert len(found) == len(cases) + 1
    assert {r.page_id: r.blocked for r in found} == {i: b for i, (_, _, b) in enumerate(cases)}
    assert os.path.basename([r.matched_key for r in found if r.page_id == 4][0]) == "ok"
