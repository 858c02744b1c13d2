"""Odd names, texts and types in a batch: everything else applies, and nothing stops.

The topics and settings here are made up for the tests.
"""

from __future__ import annotations

import json

from rowtide.functions.naming import folder_name
from rowtide.sources.topic import RECORD_SCHEMA
from rowtide.streaming import minute_counts
from rowtide.streaming.replicate import replicate_batch
from rowtide.tables.replica import ReplicaStore
from tests.test_recovery import frame, record, settings


def change(offset, database, table, row, op="INSERT", ts=60_000):
    made = record(0, offset, 1, "", ts, 0)
    body = {"database": database, "table": table, "type": op, "ts": ts, "data": [row],
            "mysqlType": {c: "text" for c in row}, "sqlType": {c: 12 for c in row}}
    return made | {"value": json.dumps(body).encode()}


def rows(store, db, tbl):
    return {(r.dt, r.pk): r.row for r in store.read_live(db, tbl).collect()}


def test_odd_names_apply_and_numbers_as_names_are_refused(spark, scratch_dir):
    store = ReplicaStore(spark, scratch_dir)
    batch = [
        change(1, "d", "users", {"id": "1", "v": "plain"}),
        change(2, "d", "_users_gho", {"id": "1", "v": "shadow"}),
        change(3, "d", "a/../b c", {"id": "1", "v": "path"}),
        change(4, 5, "users", {"id": "9", "v": "refused"}),
        change(5, "5", "users", {"id": "1", "v": "a text of digits"}),
    ]
    replicate_batch(frame(spark, batch), 0, store, settings(spark))
    assert rows(store, "d", "users") == {(None, "1"): {"id": "1", "v": "plain"}}
    assert rows(store, "d", "_users_gho")[None, "1"]["v"] == "shadow"
    assert rows(store, "d", "a/../b c")[None, "1"]["v"] == "path"
    assert rows(store, "5", "users") == {(None, "1"): {"id": "1", "v": "a text of digits"}}
    refused = spark.read.parquet(store.rejects_path).select("offset", "reason").collect()
    assert [tuple(r) for r in refused] == [(4, "malformed")]


def test_columns_that_differ_in_case_or_clash_with_the_replicas_own(spark, scratch_dir):
    store = ReplicaStore(spark, scratch_dir)
    first = [change(1, "d", "t", {"id": "1", "V": "a", "dt": "x", "_pk": "y"}), change(2, "d", "t", {"id": "2", "v": "b"})]
    replicate_batch(frame(spark, first), 0, store, settings(spark))
    replicate_batch(frame(spark, [change(3, "d", "t", {"id": "3", "v": "c", "n~": "z"})]), 1, store, settings(spark))
    assert rows(store, "d", "t") == {
        (None, "1"): {"id": "1", "V": "a", "dt": "x", "_pk": "y"},
        (None, "2"): {"id": "2", "V": "b"},
        (None, "3"): {"id": "3", "V": "c", "n~": "z"},
    }


def test_folder_names_are_safe_and_distinct():
    names = ["users", "_users", "~5fusers", "a b", "a/b", "..", "", "é", "x" * 400, "x" * 401]
    folders = [folder_name(n) for n in names]
    assert folders[0] == "users" and len(set(folders)) == len(names)
    assert all(0 < len(f) <= 200 and f[0] not in "._" and not set(f) & set("/ =*") for f in folders)


def test_numbered_databases_fold_into_one_replica_on_request(spark, scratch_dir):
    batch = [change(1, "shop_00", "orders_05", {"id": "1", "v": "a"}), change(2, "shop_01", "orders_05", {"id": "1", "v": "b"})]
    apart, folded = ReplicaStore(spark, f"{scratch_dir}/apart"), ReplicaStore(spark, f"{scratch_dir}/folded")
    replicate_batch(frame(spark, batch), 0, apart, settings(spark))
    replicate_batch(frame(spark, batch), 0, folded, settings(spark), fold_databases=True)
    assert apart.tables() == [("shop_00", "orders"), ("shop_01", "orders")]
    assert folded.tables() == [("shop", "orders")]
    assert {k: r["v"] for k, r in rows(folded, "shop", "orders").items()} == {("00_05", "1"): "a", ("01_05", "1"): "b"}


def test_minute_counts_tell_followers_the_new_totals(spark, scratch_dir):
    for i in range(2):
        frame(spark, [change(i, "d", "t", {"id": str(i)})]).write.parquet(f"{scratch_dir}/landing/slice={i}")
        source = spark.readStream.schema(RECORD_SCHEMA).parquet(f"{scratch_dir}/landing/slice=*")
        minute_counts.start_minute_counts(
            source, settings(spark), f"{scratch_dir}/minutes", f"{scratch_dir}/checkpoint", {"availableNow": True}
        ).awaitTermination()
    updates = spark.read.parquet(f"{scratch_dir}/minutes/updates").select("batch_id", "n").collect()
    assert sorted(map(tuple, updates)) == [(0, 1), (1, 2)]
