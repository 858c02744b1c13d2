"""Random change histories against a dictionary model of the replicas.

Histories are made up by the test: a few keys over two shards and an unsharded
table, random operations and source times (ties included), random copies of
records, split into random batches applied with a random strategy.  Whatever the
batching, order or strategy, the replicas must equal the model: per identity the
highest ``(ts, partition, offset, pos)`` wins and a winning DELETE leaves no row.
"""

from __future__ import annotations

import json
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowtide.sources.topic import RECORD_SCHEMA
from rowtide.streaming.replicate import read_all_live, replicate_batch
from rowtide.tables.replica import ReplicaStore

TYPES = {"id": "bigint(20)", "v": "varchar(8)"}
TABLES = [("shop", "orders_01"), ("shop", "orders_02"), ("shop", "users")]


def message(op, db, table, ts, rows):
    return json.dumps(
        {"type": op, "database": db, "table": table, "ts": ts, "data": rows, "mysqlType": TYPES, "sqlType": {"id": -5, "v": 12}}
    )


history = st.lists(
    st.tuples(
        st.sampled_from(["INSERT", "UPDATE", "DELETE", "insert"]),
        st.sampled_from(range(len(TABLES))),
        st.integers(0, 6),
        st.lists(st.integers(1, 4), min_size=1, max_size=3),
        st.integers(0, 1),
    ),
    min_size=1,
    max_size=25,
)


def model(records):
    best = {}
    for part, offset, msg in records:
        env = json.loads(msg)
        table = env["table"]
        tbl, dt = ("orders", table.split("_")[1]) if table.startswith("orders_") else (table, None)
        for pos, row in enumerate(env["data"]):
            ident = (env["database"], tbl, dt, row["id"])
            version = (env["ts"], part, offset, pos)
            if ident not in best or version > best[ident][0]:
                best[ident] = (version, env["type"].upper(), {k: v for k, v in row.items() if v is not None})
    return {k: v[2] for k, v in best.items() if v[1] != "DELETE"}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    steps=history,
    seed=st.integers(0, 10**6),
    strategy=st.sampled_from(["delete_insert", "merge", "merge_on_read"]),
)
def test_any_batching_gives_the_model(spark, tmp_path_factory, steps, seed, strategy):
    rnd = random.Random(seed)
    records = []
    for i, (op, t, ts, keys, part) in enumerate(steps):
        db, table = TABLES[t]
        rows = [{"id": str(k), "v": rnd.choice(["a", "b", None])} for k in keys]
        records.append((part, 10 * i, message(op, db, table, ts, rows)))
    delivered = records + [rnd.choice(records) for _ in range(len(records) // 4)]
    rnd.shuffle(delivered)
    cuts = sorted(rnd.sample(range(1, len(delivered)), min(3, len(delivered) - 1))) if len(delivered) > 1 else []
    batches = [delivered[a:b] for a, b in zip([0, *cuts], [*cuts, len(delivered)])]

    spark_settings = spark.createDataFrame(
        [("shop", "orders", None, strategy, None), ("shop", "users", None, strategy, None)],
        "db string, tbl string, key_col string, strategy string, bucket_width bigint",
    )
    store = ReplicaStore(spark, str(tmp_path_factory.mktemp("prop")))
    for b, batch in enumerate(batches):
        rows = [(None, m.encode(), "t", p, o, None, 0) for p, o, m in batch]
        df = spark.createDataFrame(rows, RECORD_SCHEMA).withColumn("timestamp", F.timestamp_millis(F.col("offset")))
        replicate_batch(df, b, store, spark_settings)
    live = read_all_live(store)
    got = {} if live is None else {(r.db, r.tbl, r.dt, r.pk): dict(r.row) for r in live.collect()}
    assert got == model(records)


def test_model_sanity():
    recs = [(0, 0, message("INSERT", "shop", "users", 1, [{"id": "1", "v": "a"}])),
            (0, 1, message("DELETE", "shop", "users", 1, [{"id": "1", "v": "a"}]))]
    assert model(recs) == {}
