"""Jobs that write replicas against the SQL statements of their results."""

from __future__ import annotations

import pytest

from rowtide.plans import replication
from tests.compare import assert_same, duck

JOBS = [
    "apply_changes", "apply_delete", "apply_insert", "changes_per_minute_stream", "delete_by_key",
    "evolve_schema", "merge_on_read", "orders_daily_revenue", "orders_revenue_by_shard_status", "quarantine_rejects",
    "replay_change_log", "scan_partition", "scan_table", "seed_replica_from_snapshot", "sink_append", "sink_fanout",
    "sink_partitioned", "stock_totals_stream", "strategy_equivalence", "stream_downstream", "stream_replicate", "stream_resume",
    "update_delete_insert", "update_merge",
]


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, odd, name):
    assert_same(getattr(replication, name)(spark, odd), duck(odd), getattr(replication, f"{name.upper()}_SQL"))


def test_batch_metrics_add_up_to_the_change_log(spark, odd):
    counted = replication.batch_metrics(spark, odd).groupBy("db", "tbl", "op").sum("n").collect()
    per_op = f"SELECT db, tbl, op, count(*) FROM ({replication.SINK_APPEND_SQL}) GROUP BY ALL"
    assert sorted(map(tuple, counted)) == sorted(duck(odd).execute(per_op).fetchall())


def test_followers_may_skip_deletes(spark, odd):
    kept = replication.stream_downstream(spark, odd, skip_deletes=True)
    everything = f"SELECT * FROM ({replication.STREAM_DOWNSTREAM_SQL}) WHERE op <> 'DELETE'"
    assert_same(kept, duck(odd), everything)
