"""Physical-plan properties the jobs rely on at scale (planning only, nothing runs)."""

from __future__ import annotations

import re

import pytest

from rowtide.operators import versions
from rowtide.operators.changes import IDENTITY, POSITION, VERSION, distinct_changes
from rowtide.plans import state, tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_per_key_reduces_before_the_shuffle(spark, sf001):
    p = plan(state.latest_per_key(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p and "Final" in p
    # The partial limit sits below the exchange on the identity.
    first_partial = p.index("Partial")
    assert p.rfind("Exchange hashpartitioning(db", 0, first_partial) != -1


def test_settings_are_broadcast_not_shuffled_against_changes(spark, sf001):
    p = plan(tables.changes(spark, sf001))
    assert "BroadcastHashJoin" in p


def test_json_is_parsed_once(spark, sf001):
    ch = tables.changes(spark, sf001).select(*IDENTITY, *VERSION, "op", "image")
    p = plan(versions.live_state(ch))
    assert p.count("from_json(") == 1


def test_state_comparison_aggregates_partially(spark, sf001):
    p = plan(state.net_changes_between(spark, sf001))
    assert "partial_max_by" in p


@pytest.mark.parametrize("job", [state.row_history, state.late_changes_report], ids=lambda j: j.__name__)
def test_histories_meet_their_summaries_without_another_shuffle(spark, sf001, job):
    """One exchange each for the changes, the summary's two steps and its way back."""
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*pk#", plan(job(spark, sf001)))) <= 4


def test_distinct_changes_use_a_hash_aggregate(spark, sf001):
    changes = distinct_changes(tables.changes(spark, sf001).select(*POSITION, *IDENTITY, "op"))
    assert re.search(r"(\w+Aggregate)\(", plan(changes)).group(1) == "HashAggregate"
