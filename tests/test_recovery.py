"""Late, repeated and interrupted deliveries: no order of events loses or doubles a change.

The topics and settings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from rowtide.plans import replication
from rowtide.sources.topic import RECORD_SCHEMA
from rowtide.streaming import minute_counts
from rowtide.streaming.replicate import read_all_live, read_changelog, replicate_batch, start_replication
from rowtide.tables.replica import ReplicaStore

DAY = 86_400_000


def record(partition, offset, key, value, ts, arrived_hours, op="INSERT"):
    body = {"database": "d", "table": "t", "type": op, "ts": ts, "data": [{"id": str(key), "v": value}],
            "mysqlType": {"id": "int", "v": "text"}, "sqlType": {"id": 4, "v": 12}}
    arrived = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=arrived_hours)
    return {"key": b"", "value": json.dumps(body).encode(), "topic": "x", "partition": partition, "offset": offset,
            "timestamp": arrived, "timestampType": 0}


def frame(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in RECORD_SCHEMA) for r in rows], RECORD_SCHEMA)


def settings(spark, strategy="delete_insert"):
    return spark.createDataFrame([("d", "t", "id", strategy, None)], "db string, tbl string, key_col string, strategy string, bucket_width bigint")


def live(store):
    return sorted((r.pk, r.row["v"]) for r in read_all_live(store, [("d", "t")]).collect())


# One partition is read days behind the other, and one record comes twice.
SLICES = [
    [record(0, 1, 1, "a", DAY, 72)],
    [record(1, 1, 2, "b", DAY + 1, 0), record(0, 1, 1, "a", DAY, 72)],
    [record(1, 2, 3, "c", DAY + 2, 1), record(1, 3, 2, "b2", DAY + 60_000, 1, "UPDATE")],
]


def test_streams_keep_records_of_partitions_that_lag_for_days(spark, scratch_dir):
    landing, store = f"{scratch_dir}/landing", ReplicaStore(spark, f"{scratch_dir}/store")
    for i, rows in enumerate(SLICES):
        frame(spark, rows).write.parquet(f"{landing}/slice={i}")
        source = spark.readStream.schema(RECORD_SCHEMA).parquet(f"{landing}/slice=*")
        start_replication(source, store, settings(spark), f"{scratch_dir}/c1", {"availableNow": True}).awaitTermination()
        minute_counts.start_minute_counts(
            source, settings(spark), f"{scratch_dir}/minutes", f"{scratch_dir}/c2", {"availableNow": True}
        ).awaitTermination()
    assert live(store) == [("1", "a"), ("2", "b2"), ("3", "c")]
    assert read_changelog(store).count() == 4
    assert sorted(r.n for r in minute_counts.read_totals(spark, f"{scratch_dir}/minutes").collect()) == [1, 3]


def test_a_retried_batch_leaves_its_log_files_alone(spark, scratch_dir):
    store = ReplicaStore(spark, scratch_dir)
    for _ in range(2):
        replicate_batch(frame(spark, SLICES[1]), 0, store, settings(spark), run="r-1")
        files = {r[0] for r in read_changelog(store).selectExpr("_metadata.file_path").collect()}
    assert read_changelog(store).count() == 2
    replicate_batch(frame(spark, SLICES[1]), 0, store, settings(spark), run="r-1")
    assert {r[0] for r in read_changelog(store).selectExpr("_metadata.file_path").collect()} == files


@pytest.mark.parametrize("strategy", ["delete_insert", "merge", "merge_on_read"])
def test_new_runs_after_compaction_lose_nothing(spark, scratch_dir, strategy):
    store = ReplicaStore(spark, scratch_dir)
    for i, rows in enumerate(SLICES[:2]):
        replicate_batch(frame(spark, rows), i + 5, store, settings(spark, strategy), run="r-1")
    store.compact("d", "t", 1)
    replicate_batch(frame(spark, SLICES[2]), 0, store, settings(spark, strategy), run="r-2")
    assert live(store) == [("1", "a"), ("2", "b2"), ("3", "c")]
    store.compact("d", "t", 1)
    assert live(store) == [("1", "a"), ("2", "b2"), ("3", "c")]
    assert all(r.n_files == 1 for r in store.file_counts("d", "t").collect())


def test_a_swap_that_stops_half_way_is_finished_by_the_next_write(spark, scratch_dir, monkeypatch):
    store = ReplicaStore(spark, scratch_dir)
    replicate_batch(frame(spark, SLICES[0]), 0, store, settings(spark), run="r-1")

    def stop(rows, path, rebalance=True):
        # Stops with the old partition gone and only a part of the new one in place.
        ReplicaStore._overwrite_partitions(store, rows.where("_pk = '2'"), path)
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, "_overwrite_partitions", stop)
    with pytest.raises(RuntimeError):
        replicate_batch(frame(spark, SLICES[1]), 1, store, settings(spark), run="r-1")
    monkeypatch.undo()
    replicate_batch(frame(spark, SLICES[1]), 1, store, settings(spark), run="r-1")
    replicate_batch(frame(spark, SLICES[2]), 2, store, settings(spark), run="r-1")
    assert live(store) == [("1", "a"), ("2", "b2"), ("3", "c")]


def test_replay_in_several_batches_equals_one_batch(spark, sf0001, scratch_dir):
    topic = spark.read.schema(RECORD_SCHEMA).parquet(f"{sf0001}/binlog_messages.parquet")
    topic.repartition(3).write.parquet(f"{scratch_dir}/binlog_messages.parquet")
    spark.read.parquet(f"{sf0001}/table_settings.parquet").write.parquet(f"{scratch_dir}/table_settings.parquet")

    def rows(live):
        return sorted((r.db, r.tbl, r.dt or "", r.pk, r.ts, sorted(r.row.items())) for r in live.collect())

    in_parts = rows(replication.replay_change_log(spark, scratch_dir, batch_bytes=1))
    assert in_parts and in_parts == rows(replication.replay_change_log(spark, sf0001))
