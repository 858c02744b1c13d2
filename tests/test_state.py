"""State jobs against their reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from rowtide.plans import state
from tests.compare import assert_same, duck

CASES = [
    ("latest_per_key", state.latest_per_key, state.LATEST_PER_KEY_SQL),
    ("replica_state", state.replica_state, state.REPLICA_STATE_SQL),
    ("point_in_time_state", state.point_in_time_state, state.POINT_IN_TIME_STATE_SQL),
    ("net_changes_between", state.net_changes_between, state.NET_CHANGES_BETWEEN_SQL),
    ("row_history", state.row_history, state.ROW_HISTORY_SQL),
    ("late_changes_report", state.late_changes_report, state.LATE_CHANGES_REPORT_SQL),
    ("shard_key_collisions", state.shard_key_collisions, state.SHARD_KEY_COLLISIONS_SQL),
    ("key_changing_updates", state.key_changing_updates, state.KEY_CHANGING_UPDATES_SQL),
    ("table_freshness", state.table_freshness, state.TABLE_FRESHNESS_SQL),
    ("hot_keys_top", state.hot_keys_top, state.HOT_KEYS_TOP_SQL),
    ("count_rows", state.count_rows, state.COUNT_ROWS_SQL),
    ("hot_row_final_state", state.hot_row_final_state, state.HOT_ROW_FINAL_STATE_SQL),
    ("events_daily_counts", state.events_daily_counts, state.EVENTS_DAILY_COUNTS_SQL),
    ("key_lifecycle", state.key_lifecycle, state.KEY_LIFECYCLE_SQL),
    ("delete_reinsert_pairs", state.delete_reinsert_pairs, state.DELETE_REINSERT_PAIRS_SQL),
    ("replica_at_offsets", state.replica_at_offsets, state.REPLICA_AT_OFFSETS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, job, sql, folder_name, sf001, odd):
    folder = sf001 if folder_name == "sf0.01" else odd
    n = assert_same(job(spark, folder), duck(folder), sql)
    assert n >= 0
