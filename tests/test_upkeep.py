"""Ranges sized by the data, purged tombstones, repaired rejects, typed copies, topic windows.

The topics in the tests of one table are made up.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import re
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from rowtide.functions.types import strictly_typed
from rowtide.operators.ordering import numbered
from rowtide.plans import replication, tables
from rowtide.sources.topic import RECORD_COLUMNS, read_topic_window
from rowtide.streaming import repair
from rowtide.streaming.replicate import read_all_live, replicate_batch
from rowtide.tables.replica import ReplicaStore
from tests.test_recovery import DAY, frame, live, record, settings


def key_order(keys):
    whole = all(re.fullmatch(r"-?[0-9]+", k) and -(2**63) <= int(k) < 2**63 for k in keys)
    return sorted(keys, key=(lambda k: (int(k), k)) if whole else str)


def check_ranges(ranges, keys, target):
    """Ranges cover ``keys`` in order, without overlap, gap, empty range or one above ``target``."""
    keys, at = key_order(keys), 0
    assert len(ranges) <= 2 * math.ceil(len(keys) / target)
    for r in ranges:
        assert 0 < r.n_rows <= target
        assert (r.min_pk, r.max_pk) == (keys[at], keys[at + r.n_rows - 1])
        at += r.n_rows
    assert at == len(keys)


KEYS = {
    "sparse": [str(i**5) for i in range(60)] + ["9223372036854775807"],
    "text": [f"user-{i * 7919 % 1000:03d}" for i in range(60)],
    "mixed": [str(i) for i in range(30)] + ["x1", "x2"],
}


@pytest.mark.parametrize("kind", KEYS)
def test_a_change_rewrites_only_its_range(spark, scratch_dir, kind):
    store, keys = ReplicaStore(spark, f"{scratch_dir}/store"), KEYS[kind]
    replicate_batch(frame(spark, [record(0, i, k, "a", DAY, 0) for i, k in enumerate(keys)]), 0, store, settings(spark))
    before = live(store)
    store.fit_ranges("d", "t", 10)
    assert live(store) == before
    check_ranges(store.key_ranges("d", "t").first().ranges, keys, 10)

    def files():
        return set(glob.glob(f"{scratch_dir}/store/d/t/dt=*/_range=*/*.parquet"))

    old = files()
    replicate_batch(frame(spark, [record(0, 1000, keys[5], "b", DAY + 1, 1, "UPDATE")]), 1, store, settings(spark))
    changed = {f.rsplit("/", 1)[0] for f in old ^ files()}
    assert len(changed) == 1
    assert dict(live(store))[keys[5]] == "b"

    # Rows that crowd one range make it split; the others keep their files.
    old, low = files(), key_order(keys)[0]
    more = [f"{low}{i:02d}" if kind == "text" else str(-i - 1) for i in range(25)]
    replicate_batch(frame(spark, [record(0, 2000 + i, k, "c", DAY + 2, 2) for i, k in enumerate(more)]), 2, store, settings(spark))
    assert len(old & files()) >= len(old) - 2
    store.fit_ranges("d", "t", 10)
    check_ranges(store.key_ranges("d", "t").first().ranges, keys + more, 10)
    assert len(live(store)) == len(keys + more)


def test_ranges_survive_an_interrupted_cut(spark, scratch_dir):
    store = ReplicaStore(spark, f"{scratch_dir}/store")
    replicate_batch(frame(spark, [record(0, i, i, "a", DAY, 0) for i in range(40)]), 0, store, settings(spark))
    store.fit_ranges("d", "t", 30)

    def crash(*_, **__):
        raise RuntimeError("lost")

    store._overwrite_partitions = crash
    with pytest.raises(RuntimeError):
        store.fit_ranges("d", "t", 5)
    store = ReplicaStore(spark, f"{scratch_dir}/store")
    replicate_batch(frame(spark, [record(0, 100, 7, "b", DAY + 1, 1, "UPDATE")]), 1, store, settings(spark))
    assert live(store) == sorted((str(i), "b" if i == 7 else "a") for i in range(40))


@pytest.mark.parametrize("strategy", ["delete_insert", "merge_on_read"])
def test_purged_tombstones_leave_empty_partitions_and_replays_change_nothing(spark, scratch_dir, strategy):
    store, conf = ReplicaStore(spark, f"{scratch_dir}/store"), settings(spark, strategy)
    rows = [record(0, 1, 1, "a", DAY, 0), record(0, 2, 1, "a", DAY + 1, 0, "DELETE")]
    replicate_batch(frame(spark, rows), 0, store, conf)
    store.purge_tombstones("d", "t", DAY + 1)
    assert store.read_tombstones("d", "t").count() == 1
    store.purge_tombstones("d", "t", DAY + 2)
    assert store.read_stored("d", "t").count() == 0 and store.read_tombstones("d", "t").count() == 0
    replicate_batch(frame(spark, [*rows, record(0, 3, 2, "b", DAY + 5, 1)]), 1, store, conf)
    assert live(store) == [("2", "b")]


def test_repaired_rejects_apply_once_and_others_stay(spark, odd):
    store = replication.new_store(spark, "test-repair")
    replication.replay_into(spark, odd, store)
    topic_rows, conf = tables.messages(spark, odd), tables.settings(spark, odd)
    refused = repair.open_rejects(store).count()
    first = sorted(map(str, repair.replay_rejects(store, topic_rows, conf).collect()))
    rows = sorted(map(str, read_all_live(store).collect()))
    assert first and repair.open_rejects(store).count() == refused - len(first)
    assert sorted(map(str, repair.replay_rejects(store, topic_rows, conf).collect())) == first
    assert sorted(map(str, read_all_live(store).collect())) == rows
    assert repair.open_rejects(store).count() == refused - len(first)


def test_a_repaired_change_loses_against_a_newer_one_and_keeps_its_key(spark, scratch_dir):
    store = ReplicaStore(spark, f"{scratch_dir}/store")

    def keyless(offset, key, value, ts):
        made = record(0, offset, "?", value, ts, 0)
        return made | {"key": f"d.t:{key}".encode(), "value": made["value"].replace(b'"id": "?", ', b"")}

    rows = frame(spark, [keyless(1, "1", "lost", DAY), record(0, 2, 1, "newer", DAY + 1, 0), keyless(3, "2", "found", DAY), keyless(4, "", "x", DAY)])
    replicate_batch(rows, 0, store, settings(spark))
    assert live(store) == [("1", "newer")]
    judged = {r.pk: r.current for r in repair.replay_rejects(store, rows, settings(spark)).collect()}
    assert judged == {"1": False, "2": True}
    assert live(store) == [("1", "newer"), ("2", "found")]
    assert {r.row["id"] for r in read_all_live(store, [("d", "t")]).collect()} == {"1", "2"}


def test_adjoining_windows_share_and_miss_nothing(spark, scratch_dir):
    hours = [0, 5, 3, 7, 2, 9, 8, 12, 11]  # arrival times that run backwards now and then
    frame(spark, [record(i % 2, i, i, "a", DAY, h) for i, h in enumerate(hours)]).write.parquet(f"{scratch_dir}/topic")
    moments = [dt.datetime(2026, 3, 1, h, tzinfo=dt.timezone.utc) for h in (0, 3, 6, 10, 20)]
    windows = [read_topic_window(spark, f"{scratch_dir}/topic", *pair) for pair in zip(moments, moments[1:])]
    assert all(w.columns == RECORD_COLUMNS for w in windows)
    assert sorted(r.offset for w in windows for r in w.collect()) == list(range(len(hours)))


def fits(text: str, kind: str) -> bool:
    """Whether ``text`` is written as a value of ``kind``."""
    if kind in ("int", "bigint"):
        return bool(re.fullmatch(r" *[+-]?[0-9]+ *", text)) and -(2 ** (31 if kind == "int" else 63)) <= int(text) < 2 ** (31 if kind == "int" else 63)
    if kind in ("date", "timestamp_ntz"):
        for form in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M:%S.%f"):
            try:
                return bool(dt.datetime.strptime(text.strip(), form))
            except ValueError:
                continue
        return False
    if kind == "boolean":
        return text in ("0", "1", "true", "false")
    if kind == "binary":
        return all(ord(c) < 256 for c in text)
    if kind == "string":
        return True
    try:
        number = Decimal(text.strip())
    except InvalidOperation:
        return False
    if not number.is_finite() or not kind.startswith("decimal"):
        return number.is_finite()
    digits, places = map(int, re.findall(r"\d+", kind))
    return abs(round(number, places)) < 10 ** (digits - places)


TEXTS = ["", " 7 ", "+7", "1.5", "1e3", "99999999999", "99999999999999999999", "yes", "true", "0", "NaN", "Infinity", "1f", "12.345", "999.999", "é", "ł",
         "0000-00-00", "2026-02-30", "2026", "2026-02-03", " 2026-02-03 ", "2026-02-03 10:11:12", "2026-02-03 10:11:12.5", "2026-02-03 25:00:00"]


@pytest.mark.parametrize("kind", ["int", "bigint", "boolean", "date", "timestamp_ntz", "double", "decimal(5,2)", "binary", "string"])
def test_only_texts_written_as_the_type_convert(spark, kind):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "t string").select("t", strictly_typed(F.col("t"), kind).isNotNull().alias("ok"))
    assert {r.t for r in rows.collect() if r.ok} == {t for t in TEXTS if fits(t, kind)}


def test_positions_are_exact_for_hot_and_null_groups(spark):
    rows = [("hot", i * 37 % 500) for i in range(500)] + [(None, 3), (None, 1), ("one", 5)]
    placed = numbered(spark.createDataFrame(rows, "g string, v int"), ["g"], ["v"]).collect()
    groups = {}
    for r in placed:
        groups.setdefault(r.g, []).append((r._place, r.v))
    assert all([p for p, _ in sorted(g)] == list(range(len(g))) and [v for _, v in sorted(g)] == sorted(v for _, v in g) for g in groups.values())
