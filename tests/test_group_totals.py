"""Totals per group under moves, deletes, late and repeated records, restarts and crashes.

The topic and settings here are made up for the tests.
"""

from __future__ import annotations

import json

import pytest

from rowtide.sources.topic import RECORD_SCHEMA
from rowtide.streaming.group_totals import read_group_totals, start_group_totals
from rowtide.tables.replica import ReplicaStore
from tests.test_recovery import frame, record, settings

WHAT = (("d", "t"), "place", ["qty"])


def item(offset, key, place, qty, ts, op="UPDATE"):
    made = record(0, offset, key, None, ts, offset, op)
    body = json.loads(made["value"]) | {"data": [{"id": str(key), "place": place, "qty": qty}]}
    body["mysqlType"] = {"id": "int", "place": "text", "qty": "text"}
    return made | {"value": json.dumps(body).encode()}


# Item 1 moves, 2 is deleted and comes back late, 3 has no place, 4 no usable number.
SLICES = [
    [item(1, 1, "a", "5", 10), item(2, 2, "a", "7", 10), item(3, 3, None, "-2", 10), item(4, 4, "b", " 9", 10)],
    [item(5, 1, "b", "6", 20), item(6, 2, "a", "7", 30, "DELETE"), item(1, 1, "a", "5", 10)],
    [item(7, 2, "a", "8", 25), item(5, 1, "b", "6", 20), item(8, 3, None, "9223372036854775807", 40), item(9, 5, None, "9223372036854775807", 40)],
]
WANTED = [
    {("a", 2, 12), (None, 1, -2), ("b", 1, 0)},
    {(None, 1, -2), ("b", 2, 6)},
    {(None, 2, 2 * 9223372036854775807), ("b", 2, 6)},
]


def follow(spark, folder):
    source = spark.readStream.schema(RECORD_SCHEMA).parquet(f"{folder}/landing/slice=*")
    start_group_totals(source, settings(spark), f"{folder}/totals", f"{folder}/c", *WHAT, {"availableNow": True}).awaitTermination()


def totals(spark, folder):
    return {(r.place, r.n_rows, int(r.qty)) for r in read_group_totals(spark, f"{folder}/totals", *WHAT).collect()}


def test_totals_follow_every_batch(spark, scratch_dir):
    assert totals(spark, scratch_dir) == set()
    for i, rows in enumerate(SLICES):
        frame(spark, rows).write.parquet(f"{scratch_dir}/landing/slice={i}")
        follow(spark, scratch_dir)
        assert totals(spark, scratch_dir) == WANTED[i]


@pytest.mark.parametrize("applied", [0, 1, 2])
def test_a_batch_that_stops_anywhere_counts_once(spark, scratch_dir, monkeypatch, applied):
    """Stops before the rows, between rows and totals, or after both were applied."""
    frame(spark, SLICES[0]).write.parquet(f"{scratch_dir}/landing/slice=0")
    follow(spark, scratch_dir)
    frame(spark, SLICES[1]).write.parquet(f"{scratch_dir}/landing/slice=1")
    apply, calls = ReplicaStore.apply, []

    def stop(self, *args, **kw):
        calls.append(self)
        if len(calls) > applied:
            raise RuntimeError("stopped")
        apply(self, *args, **kw)
        if len(calls) == 2:
            raise RuntimeError("stopped")

    monkeypatch.setattr(ReplicaStore, "apply", stop)
    with pytest.raises(Exception, match="stopped"):
        follow(spark, scratch_dir)
    monkeypatch.undo()
    follow(spark, scratch_dir)
    assert totals(spark, scratch_dir) == WANTED[1]
