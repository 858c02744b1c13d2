"""One key carrying a third of all changes (made-up topic for this test)."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from rowtide.operators import versions
from rowtide.operators.changes import accepted_changes
from rowtide.sources.topic import RECORD_SCHEMA

N = 3000


@pytest.fixture(scope="module")
def hot_topic(spark):
    records = []
    for i in range(N):
        key = "1" if i % 3 == 0 else str(1000 + i)
        op = "INSERT" if key != "1" or i == 0 else "UPDATE"
        env = {
            "type": op, "database": "inv", "table": "stock", "ts": 1000 + i, "data": [{"sku_id": key, "qty": str(i)}],
            "mysqlType": {"sku_id": "bigint(20)", "qty": "int(11)"}, "sqlType": {"sku_id": -5, "qty": 4},
        }
        # Arrival order is reversed for every tenth hot-key change, making it late.
        arrival = i - 50 if key == "1" and i % 30 == 0 and i > 0 else i
        records.append((None, json.dumps(env).encode(), "t", i % 4, i, None, 0, arrival))
    df = spark.createDataFrame([r[:7] for r in records], RECORD_SCHEMA)
    arrivals = spark.createDataFrame([(r[4], r[7]) for r in records], "offset bigint, arrival bigint")
    df = df.drop("timestamp").join(arrivals, "offset").withColumn("timestamp", F.timestamp_millis("arrival")).drop("arrival")
    settings = spark.createDataFrame([("inv", "stock", "sku_id", None, None)], "db string, tbl string, key_col string, strategy string, bucket_width bigint")
    return accepted_changes(df.select(*[f.name for f in RECORD_SCHEMA.fields]), settings)


def test_hot_key_final_state(spark, hot_topic):
    live = {r.pk: dict(r.row) for r in versions.live_state(hot_topic).collect()}
    assert len(live) == 1 + (N - N // 3)
    assert live["1"] == {"sku_id": "1", "qty": str(N - 3)}


def test_hot_key_history_chain(spark, hot_topic):
    hist = sorted((r.valid_from, r.valid_to) for r in versions.row_history(hot_topic, bucket_ms=7).where("pk = '1'").collect())
    assert len(hist) == N // 3
    assert all(a[1] == b[0] for a, b in zip(hist, hist[1:]))
    assert hist[-1][1] is None


def test_hot_key_late_changes(spark, hot_topic):
    hot = [(r.ts, r.partition, r.offset, r.timestamp) for r in hot_topic.where("pk = '1'").collect()]
    # A change is late when a newer version of its key arrived strictly earlier.
    want = {c[2] for c in hot if any(o[:3] > c[:3] and o[3] < c[3] for o in hot)}
    late = {r.offset for r in versions.late_changes(hot_topic, bucket_ms=7).collect()}
    assert want and late == want
