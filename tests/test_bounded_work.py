"""A batch, a read and a second compaction touch only what they need; undone changes stay undone.

The topics here are made up for the tests.
"""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from rowtide.operators.changes import accepted_changes
from rowtide.plans import incidents, replication
from rowtide.streaming.replicate import read_changelog, replicate_batch, unseen
from rowtide.tables.replica import ReplicaStore
from tests.test_recovery import DAY, frame, live, record, settings


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_reading_waiting_changes_leaves_the_other_rows_in_place(spark, scratch_dir):
    store = ReplicaStore(spark, f"{scratch_dir}/store")
    replicate_batch(frame(spark, [record(0, i, i, "a", DAY, 0) for i in range(30)]), 0, store, settings(spark))
    waiting = [record(0, 50, 3, "b", DAY + 1, 1, "UPDATE"), record(0, 51, 4, "a", DAY + 1, 1, "DELETE"), record(0, 52, 99, "new", DAY + 1, 1)]
    replicate_batch(frame(spark, waiting), 1, store, settings(spark, "merge_on_read"))
    want = {str(i): "a" for i in range(30) if i != 4} | {"3": "b", "99": "new"}
    assert dict(live(store)) == want
    # One side of the union only drops rows that have changes waiting, without sorting the rest.
    kept = plan(store.read_merged("d", "t")).split("Union")[1].split("Window")[0]
    assert "LeftAnti" in kept and "broadcast" in kept


def test_a_batch_looks_only_through_batches_with_the_same_offsets(spark, scratch_dir):
    store, conf = ReplicaStore(spark, f"{scratch_dir}/store"), settings(spark)
    first = [record(0, i, i, "a", DAY, 0) for i in range(10)] + [record(1, 1_000_000 + i, i, "a", DAY, 0) for i in range(10)]
    replicate_batch(frame(spark, first), 0, store, conf, run="s")
    later = [record(0, 100 + i, i, "b", DAY + 1, 1, "UPDATE") for i in range(5)] + [record(1, 1_000_100, 1, "b", DAY + 1, 1)]
    changes = accepted_changes(frame(spark, later), conf).select("partition", "offset", "pos")
    assert "LeftAnti" not in plan(unseen(changes, store.changelog_path, "s", 1))
    again = accepted_changes(frame(spark, [*later, first[3]]), conf).select("partition", "offset", "pos")
    assert unseen(again, store.changelog_path, "s", 1).count() == len(later)
    replicate_batch(frame(spark, [*later, first[3]]), 1, store, conf, run="s")
    assert read_changelog(store).count() == len(first) + len(later)


def test_compacting_again_rewrites_nothing_and_spares_other_partitions(spark, scratch_dir):
    store = ReplicaStore(spark, f"{scratch_dir}/store")

    def sharded(offset, key, shard):
        made = record(0, offset, key, "a", DAY, 0)
        return made | {"value": made["value"].replace(b'"table": "t"', b'"table": "t_%02d"' % shard)}

    replicate_batch(frame(spark, [sharded(i, i, i % 2) for i in range(40)]), 0, store, settings(spark))
    stored = store.read_stored("d", "t")
    stored.where("dt = '01'").repartition(6).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "dt", "_range"
    ).parquet(f"{scratch_dir}/spread")
    for part in glob.glob(f"{scratch_dir}/spread/dt=01/_range=*"):
        name = part.rsplit("/", 1)[1]
        spark.read.parquet(part).repartition(6).write.mode("overwrite").parquet(f"{scratch_dir}/store/d/t/dt=01/{name}")

    def files(shard):
        return set(glob.glob(f"{scratch_dir}/store/d/t/dt={shard}/_range=*/*.parquet"))

    rows, other = live(store), files("00")
    assert len(files("01")) > 2
    store.compact("d", "t", 2)
    assert len(files("01")) <= 2 and files("00") == other and live(store) == rows
    compacted = files("01")
    store.compact("d", "t", 2)
    assert files("01") == compacted


def test_undone_changes_stay_undone_and_later_work_stays(spark, scratch_dir):
    store, conf = ReplicaStore(spark, f"{scratch_dir}/store"), settings(spark)
    rows = [
        record(0, 1, 1, "good", DAY, 0), record(0, 2, 2, "good", DAY, 0), record(0, 3, 3, "good", DAY, 0),
        record(0, 4, 1, "bad", 2 * DAY, 1, "UPDATE"), record(0, 5, 2, "bad", 2 * DAY, 1, "UPDATE"),
        record(0, 6, 3, "bad", 2 * DAY, 1, "DELETE"), record(0, 7, 4, "bad", 2 * DAY, 1),
        record(0, 8, 2, "mended", 3 * DAY, 2, "UPDATE"),
    ]
    topic = frame(spark, rows)
    replicate_batch(topic, 0, store, conf)
    undone = incidents.undone_rows(accepted_changes(topic, conf), DAY, 2 * DAY).cache()
    assert {r.pk: (r.row and r.row["v"], r.conflict) for r in undone.collect()} == {
        "1": ("good", False), "2": ("mended", True), "3": ("good", False), "4": (None, False),
    }
    want = [("1", "good"), ("2", "mended"), ("3", "good")]
    for _ in range(2):
        incidents.apply_undone(undone, store, conf)
        assert live(store) == want
    replicate_batch(topic, 1, store, conf)
    assert live(store) == want
    replicate_batch(frame(spark, [record(0, 20, 1, "next", 4 * DAY, 3, "UPDATE")]), 2, store, conf)
    assert live(store)[0] == ("1", "next")


def test_replays_under_several_strategies_parse_the_topic_once(spark, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    @F.udf("binary")
    def counted(value):
        read.add(1)
        return value

    rows = [record(0, i, i % 20, "a", DAY + i, 0) for i in range(40)]
    rows += [record(0, 50, 3, "b", 2 * DAY, 1, "UPDATE"), record(0, 51, 4, "a", 2 * DAY, 1, "DELETE"), record(0, 51, 4, "a", 2 * DAY, 1, "DELETE")]
    topic = frame(spark, rows)
    monkeypatch.setattr(replication.tables, "messages", lambda *_: topic.withColumn("value", counted("value")))
    monkeypatch.setattr(replication.tables, "settings", lambda *_: settings(spark))
    assert [tuple(r) for r in replication.strategy_equivalence(spark, "").collect()] == [("d", "t", 19, 19, 19, True)]
    assert read.value == len(rows)
