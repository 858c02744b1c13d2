"""Splitting key histories into time buckets must not change any result."""

from __future__ import annotations

import collections

from rowtide.functions.keys import range_width
from rowtide.operators import versions
from rowtide.plans import tables
from tests.compare import norm

ONE_BUCKET = 10**15


def rows(df):
    return collections.Counter(tuple(norm(x) for x in r) for r in df.collect())


def test_row_history_same_for_any_bucket_width(spark, sf001):
    ch = tables.changes(spark, sf001)
    assert rows(versions.row_history(ch, bucket_ms=1)) == rows(versions.row_history(ch, bucket_ms=ONE_BUCKET))


def test_late_changes_same_for_any_bucket_width(spark, odd):
    ch = tables.changes(spark, odd)
    assert rows(versions.late_changes(ch, bucket_ms=1)) == rows(versions.late_changes(ch, bucket_ms=ONE_BUCKET))


def test_range_width_rules():
    assert range_width(10, 1, 10) == 1_000_000
    assert range_width(3_000_000, 0, 2_999_999) == 1_000_000
    assert range_width(2_000_000, 0, 9_999_999) == 5_000_000
    assert range_width(5, 500_000_000, 500_000_004, target_rows=2) == 2
