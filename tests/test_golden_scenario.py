"""A small hand-made change topic replicated under every strategy and batching.

The messages below are made up for this test.  They cover: two shards sharing a
key, a lower-case operation, a custom key column with a duplicate in one message,
a DDL message, a shadow ``_new`` table adding a column, a delete, a two-row
update, a late update of a deleted row, malformed JSON, a missing key, and a
delete and re-insert with equal ``ts`` (the higher offset wins).
"""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from rowtide.operators.changes import keyed_records, rejects_of
from rowtide.sources.topic import RECORD_SCHEMA
from rowtide.streaming.replicate import read_all_live, replicate_batch
from rowtide.tables.replica import ReplicaStore

T = '"sqlType":{"id":-5,"amount":3},"mysqlType":{"id":"bigint(20)","amount":"decimal(10,2)"}'
MESSAGES = [
    '{"database":"shop","table":"orders_07","type":"INSERT","ts":1000,"data":[{"id":"1","amount":"10.00"},{"id":"2","amount":"20.00"},{"id":"3","amount":"30.00"}],' + T + "}",
    '{"database":"shop","table":"orders_08","type":"insert","ts":1000,"data":[{"id":"1","amount":"80.00"}],' + T + "}",
    '{"database":"shop","table":"users","type":"INSERT","ts":1000,"data":[{"uid":"7","name":"a"},{"uid":"7","name":"o\'b"}],"sqlType":{"uid":4,"name":12},"mysqlType":{"uid":"int(11)","name":"varchar(32)"}}',
    '{"database":"shop","table":"orders_07","type":"ALTER","ts":1500,"data":null,"sqlType":null,"mysqlType":null}',
    '{"database":"shop","table":"orders_07_new","type":"UPDATE","ts":2000,"data":[{"id":"1","amount":"11.00","note":"gift"}],"sqlType":{"id":-5,"amount":3,"note":12},"mysqlType":{"id":"bigint(20)","amount":"decimal(10,2)","note":"varchar(64)"}}',
    '{"database":"shop","table":"orders_08","type":"DELETE","ts":3000,"data":[{"id":"1","amount":"80.00"}],' + T + "}",
    '{"database":"shop","table":"orders_07","type":"UPDATE","ts":4000,"data":[{"id":"2","amount":"21.00"},{"id":"3","amount":"31.00"}],' + T + "}",
    '{"database":"shop","table":"orders_08","type":"UPDATE","ts":2500,"data":[{"id":"1","amount":"81.00"}],' + T + "}",
    '{"database":"shop","table":',
    '{"database":"shop","table":"orders_07","type":"INSERT","ts":4500,"data":[{"amount":"99.00"}],' + T + "}",
    '{"database":"shop","table":"orders_07","type":"DELETE","ts":5000,"data":[{"id":"2","amount":"21.00"}],' + T + "}",
    '{"database":"shop","table":"orders_07","type":"INSERT","ts":5000,"data":[{"id":"2","amount":"22.00"}],' + T + "}",
]
BATCHES = [[0, 1, 2, 3], [4], [5], [6], [7, 8, 9, 10, 11]]

EXPECTED = {
    ("shop", "orders", "07", "1"): {"id": "1", "amount": "11.00", "note": "gift"},
    ("shop", "orders", "07", "2"): {"id": "2", "amount": "22.00"},
    ("shop", "orders", "07", "3"): {"id": "3", "amount": "31.00"},
    ("shop", "users", None, "7"): {"uid": "7", "name": "o'b"},
}


def topic(spark, offsets):
    rows = [(None, MESSAGES[o].encode(), "t", 0, o, None, 0) for o in offsets]
    return spark.createDataFrame(rows, RECORD_SCHEMA).withColumn("timestamp", F.timestamp_millis(F.col("offset")))


def settings(spark, strategy):
    return spark.createDataFrame(
        [("shop", "users", "uid", strategy, None), ("shop", "orders", None, strategy, None)],
        "db string, tbl string, key_col string, strategy string, bucket_width bigint",
    )


def state(store):
    live = read_all_live(store)
    return {(r.db, r.tbl, r.dt, r.pk): dict(r.row) for r in live.collect()}


@pytest.mark.parametrize("strategy", ["delete_insert", " MERGE ", "Merge_On_Read"])
@pytest.mark.parametrize("batching", ["one", "five", "five_replayed"])
def test_final_state(spark, scratch_dir, strategy, batching):
    store = ReplicaStore(spark, scratch_dir)
    s = settings(spark, strategy)
    batches = [list(itertools.chain(*BATCHES))] if batching == "one" else BATCHES
    for i, offsets in enumerate(batches):
        replicate_batch(topic(spark, offsets), i, store, s)
    if batching == "five_replayed":
        replicate_batch(topic(spark, BATCHES[0] + BATCHES[2]), 0, store, s)
    assert state(store) == EXPECTED


def test_rejects_reasons(spark):
    got = {(r.offset, r.pos, r.reason) for r in rejects_of(keyed_records(topic(spark, range(12)), settings(spark, None))).collect()}
    assert got == {(8, None, "malformed"), (9, 0, "missing_key")}


def test_unknown_strategy_fails_only_for_receiving_tables(spark, scratch_dir):
    store = ReplicaStore(spark, scratch_dir)
    bad = spark.createDataFrame(
        [("shop", "orders", None, "upsert", None), ("crm", "contacts", None, "upsert", None)],
        "db string, tbl string, key_col string, strategy string, bucket_width bigint",
    )
    with pytest.raises(ValueError, match="shop.orders"):
        replicate_batch(topic(spark, [0]), 0, store, bad)
    ok = spark.createDataFrame(
        [("crm", "contacts", None, "upsert", None)], "db string, tbl string, key_col string, strategy string, bucket_width bigint"
    )
    replicate_batch(topic(spark, [0]), 0, store, ok)
    assert len(state(store)) == 3


def test_compaction_keeps_rows_and_limits_files(spark, scratch_dir):
    store = ReplicaStore(spark, scratch_dir)
    s = settings(spark, "merge_on_read")
    for i, offsets in enumerate(BATCHES):
        replicate_batch(topic(spark, offsets), i, store, s)
    before = state(store)
    store.compact("shop", "orders", num_files=1)
    counts = {r.dt: (r.n_rows, r.n_files) for r in store.file_counts("shop", "orders").collect()}
    assert state(store) == before
    assert counts["07"] == (3, 1)
    assert counts["08"][0] == 0


def _files(root):
    import glob
    import os

    return {
        os.path.relpath(p, root)
        for p in glob.glob(os.path.join(root, "**", "*.parquet"), recursive=True)
        if "/_layout" not in p
    }


def test_key_ranges_limit_rewrites(spark, scratch_dir):
    store = ReplicaStore(spark, scratch_dir)
    s = spark.createDataFrame(
        [("shop", "users", "uid", None, None), ("shop", "orders", None, None, 2)],
        "db string, tbl string, key_col string, strategy string, bucket_width bigint",
    )
    replicate_batch(topic(spark, [0, 1, 2]), 0, store, s)
    orders = store.table_path("shop", "orders")
    before = _files(orders)
    assert {p.split("/")[1] for p in before if p.startswith("dt=07/")} == {"_range=0", "_range=1"}
    replicate_batch(topic(spark, [6]), 1, store, s)
    after = _files(orders)
    # Offset 6 updates keys 2 and 3, both in range 1 of shard 07: range 0 and shard 08 keep their files.
    untouched = {p for p in before if not p.startswith("dt=07/_range=1/")}
    assert untouched <= after
    assert {p for p in after if p.startswith("dt=07/_range=1/")}.isdisjoint(before)
    assert state(store)[("shop", "orders", "07", "3")] == {"id": "3", "amount": "31.00"}
