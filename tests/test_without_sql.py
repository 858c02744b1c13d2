"""Jobs whose result no single SQL statement fixes, checked against brute force:
exact counts for the estimates, stated error bounds, and round trips."""

from __future__ import annotations

import collections
import json
import os

import pyarrow.parquet as pq
import pytest

from rowtide.plans import replication, routing
from rowtide.plans.reference_sql import ACCEPTED_CTE, LATEST_CTE, with_ctes
from tests.compare import duck, norm

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def raw_records(folder):
    t = pq.read_table(os.path.join(folder, "binlog_messages.parquet")).to_pylist()
    return t


def _exact(folder, body):
    return duck(folder).execute(with_ctes(ACCEPTED_CTE, body)).fetchall()


def test_approx_hot_keys_bounds(spark, folder):
    counts = _exact(folder, "SELECT db, tbl, dt, pk, count(*) FROM accepted GROUP BY ALL")
    total = sum(r[4] for r in counts)
    true = {r[:4]: r[4] / total for r in counts}
    got = {(r.db, r.tbl, r.dt, r.pk): r.share for r in routing.approx_hot_keys(spark, folder).collect()}
    assert {k for k, v in true.items() if v >= 0.01} <= set(got)
    for k, share in got.items():
        assert true[k] >= 0.005
        assert abs(share - true[k]) <= 0.005


def test_approx_distinct_keys_within_five_percent(spark, folder):
    exact = {(r[0], r[1]): r[2] for r in _exact(folder, "SELECT db, tbl, count(DISTINCT (dt, pk)) FROM accepted GROUP BY ALL")}
    got = {(r.db, r.tbl): r.keys for r in routing.approx_distinct_keys(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_batch_metrics_sum_to_accepted_changes(spark, folder):
    want = {(r[0], r[1], r[2]): r[3] for r in _exact(folder, "SELECT db, tbl, op, count(*) FROM accepted GROUP BY ALL")}
    got = collections.Counter()
    for r in replication.batch_metrics(spark, folder).collect():
        assert r.n > 0
        got[(r.db, r.tbl, r.op)] += r.n
    assert dict(got) == want


def test_compact_table_keeps_rows_and_limits_files(spark, folder):
    live = duck(folder).execute(with_ctes(LATEST_CTE, "SELECT db, tbl, dt, count(*) FROM live GROUP BY ALL")).fetchall()
    want = {(r[0], r[1], r[2]): r[3] for r in live}
    got = {(r.db, r.tbl, r.dt): (r.n_rows, r.n_files) for r in replication.compact_table(spark, folder).collect()}
    assert {k: v[0] for k, v in got.items() if v[0]} == want
    assert all(1 <= files <= 16 for _, files in got.values())


def test_compact_partition_rewrites_one_partition(spark, folder):
    live = duck(folder).execute(
        with_ctes(LATEST_CTE, "SELECT dt, count(*) FROM live WHERE db = 'shop_01' AND tbl = 'orders' GROUP BY dt")
    ).fetchall()
    got = {r.dt: (r.n_rows, r.n_files) for r in replication.compact_partition(spark, folder, num_files=2).collect()}
    assert {k: v[0] for k, v in got.items() if v[0]} == dict(live)
    assert got["05"][1] <= 2


def _as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _as_int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def _python_envelope(r):
    try:
        env = json.loads(r["value"].decode("utf-8"))
    except (AttributeError, UnicodeDecodeError, ValueError):
        return None
    if not isinstance(env, dict):
        return None
    data = env.get("data")
    if isinstance(data, list) and all(isinstance(x, dict) for x in data):
        data = tuple(norm({k: _as_text(v) for k, v in x.items()}) for x in data)
    else:
        data = None
    mt = env.get("mysqlType")
    mt = norm({k: _as_text(v) for k, v in mt.items()}) if isinstance(mt, dict) else None
    stype = env.get("sqlType")
    if isinstance(stype, dict) and all(_as_int(v) is not None or v is None for v in stype.values()):
        stype = norm(stype)
    else:
        stype = None
    return (
        r["partition"], r["offset"], _as_text(env.get("type")), _as_text(env.get("database")), _as_text(env.get("table")),
        _as_int(env.get("ts")), _as_int(env.get("es")), data, mt, stype,
    )


def _typed_users_expected(row):
    import datetime as dt
    import decimal

    def as_int(text, bits):
        try:
            v = int(text.strip())
        except (AttributeError, ValueError):
            return None
        return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None

    def as_dec(text):
        try:
            v = decimal.Decimal(text.strip()).quantize(decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP)
        except (AttributeError, decimal.InvalidOperation):
            return None
        return v if abs(v) < decimal.Decimal(10) ** 16 else None

    def as_ts(text):
        try:
            return dt.datetime.fromisoformat(text.strip())
        except (AttributeError, ValueError):
            return None

    def as_date(text):
        try:
            return dt.date.fromisoformat(text.strip())
        except (AttributeError, ValueError):
            return None

    g = row.get
    return (
        as_int(g("uid"), 64), g("name"), g("email"), as_dec(g("balance")), as_int(g("is_vip"), 32), g("profile"),
        as_ts(g("last_login")), None if g("avatar") is None else g("avatar").encode("latin-1", errors="replace"),
        as_date(g("birthday")),
    )
