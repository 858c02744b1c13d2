"""Jobs over replica state computed from the change topic: newest versions, states
at a moment, histories and per-key reports.  None of them writes files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.operators import versions
from rowtide.operators.changes import IDENTITY, VERSION, distinct_changes
from rowtide.plans import tables
from rowtide.plans.reference_sql import ACCEPTED_CTE, LATEST_CTE, with_ctes
from rowtide.session import small_side

DEFAULT_AS_OF = 1772668800000  # 2026-03-05 00:00 UTC, in ms
DEFAULT_T1 = 1772582400000  # 2026-03-04 00:00 UTC
DEFAULT_T2 = 1772668800000  # 2026-03-05 00:00 UTC


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Newest change per row identity across operations, messages and batches."""
    ch = tables.changes(spark, folder).select(*IDENTITY, *VERSION, "op")
    return versions.latest_per_key(ch).select(*IDENTITY, "op", *VERSION)


LATEST_PER_KEY_SQL = with_ctes(
    LATEST_CTE, 'SELECT db, tbl, dt, pk, op, ts, "partition", "offset", pos FROM latest'
)


def replica_state(spark: SparkSession, folder: str) -> DataFrame:
    """All live replica rows after the whole topic: ``db, tbl, dt, pk, ts, row``."""
    return versions.live_state(tables.changes(spark, folder))


REPLICA_STATE_SQL = with_ctes(LATEST_CTE, "SELECT db, tbl, dt, pk, ts, row FROM live")


def point_in_time_state(spark: SparkSession, folder: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Every replica as it stood at source time ``as_of`` (ms)."""
    return versions.state_at(tables.changes(spark, folder), as_of)


POINT_IN_TIME_STATE_SQL = with_ctes(
    ACCEPTED_CTE,
    f"""
SELECT db, tbl, dt, pk, ts, image AS row FROM accepted WHERE ts <= {DEFAULT_AS_OF}
QUALIFY row_number() OVER (PARTITION BY db, tbl, dt, pk
                           ORDER BY ts DESC, "partition" DESC, "offset" DESC, pos DESC) = 1
    AND op <> 'DELETE'
""",
)


def net_changes_between(
    spark: SparkSession, folder: str, t1: int = DEFAULT_T1, t2: int = DEFAULT_T2
) -> DataFrame:
    """Rows inserted, deleted or updated between source times ``t1`` and ``t2``."""
    return versions.net_changes(tables.changes(spark, folder), t1, t2)


NET_CHANGES_BETWEEN_SQL = with_ctes(
    ACCEPTED_CTE,
    f""",
s1 AS (
  SELECT db, tbl, dt, pk, op <> 'DELETE' AS live, image FROM accepted WHERE ts <= {DEFAULT_T1}
  QUALIFY row_number() OVER (PARTITION BY db, tbl, dt, pk ORDER BY ts DESC, "partition" DESC, "offset" DESC, pos DESC) = 1
), s2 AS (
  SELECT db, tbl, dt, pk, op <> 'DELETE' AS live, image FROM accepted WHERE ts <= {DEFAULT_T2}
  QUALIFY row_number() OVER (PARTITION BY db, tbl, dt, pk ORDER BY ts DESC, "partition" DESC, "offset" DESC, pos DESC) = 1
), j AS (
  SELECT coalesce(s2.db, s1.db) AS db, coalesce(s2.tbl, s1.tbl) AS tbl, coalesce(s2.dt, s1.dt) AS dt,
         coalesce(s2.pk, s1.pk) AS pk, coalesce(s1.live, false) AS l1, coalesce(s2.live, false) AS l2,
         s1.image AS i1, s2.image AS i2
  FROM s1 FULL OUTER JOIN s2
    ON s1.db = s2.db AND s1.tbl = s2.tbl AND s1.dt IS NOT DISTINCT FROM s2.dt AND s1.pk = s2.pk
)
SELECT db, tbl, dt, pk,
       CASE WHEN NOT l1 AND l2 THEN 'inserted' WHEN l1 AND NOT l2 THEN 'deleted' ELSE 'updated' END AS change
FROM j
WHERE (l1 <> l2) OR (l1 AND l2 AND list_sort(map_entries(i1)) <> list_sort(map_entries(i2)))
""",
)


def row_history(spark: SparkSession, folder: str) -> DataFrame:
    """One validity interval per row version, for audits and as-of joins."""
    return versions.row_history(tables.changes(spark, folder))


ROW_HISTORY_SQL = with_ctes(
    ACCEPTED_CTE,
    """
SELECT "partition", "offset", pos, db, tbl, dt, pk, valid_from, valid_to, row FROM (
  SELECT "partition", "offset", pos, db, tbl, dt, pk, op, ts AS valid_from,
         lead(ts) OVER (PARTITION BY db, tbl, dt, pk ORDER BY ts, "partition", "offset", pos) AS valid_to,
         image AS row
  FROM accepted
) WHERE op <> 'DELETE'
""",
)


def late_changes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Changes that arrived after a newer version of the same row."""
    return versions.late_changes(tables.changes(spark, folder))


LATE_CHANGES_REPORT_SQL = with_ctes(
    ACCEPTED_CTE,
    """
SELECT a."partition", a."offset", a.pos, a.db, a.tbl, a.dt, a.pk, a.ts, max(b.ts) AS newer_ts
FROM accepted a JOIN accepted b
  ON a.db = b.db AND a.tbl = b.tbl AND a.dt IS NOT DISTINCT FROM b.dt AND a.pk = b.pk
 AND b."timestamp" < a."timestamp"
 AND (b.ts, b."partition", b."offset", b.pos) > (a.ts, a."partition", a."offset", a.pos)
GROUP BY ALL
""",
)


def shard_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Keys live in two or more shards of one logical table."""
    live = versions.live_state(tables.changes(spark, folder)).where(F.col("dt").isNotNull())
    return (
        live.groupBy("db", "tbl", "pk")
        .agg(F.array_sort(F.collect_set("dt")).alias("shards"))
        .select("db", "tbl", "pk", F.size("shards").cast("bigint").alias("n_shards"), "shards")
        .where(F.col("n_shards") >= 2)
    )


SHARD_KEY_COLLISIONS_SQL = with_ctes(
    LATEST_CTE,
    """
SELECT db, tbl, pk, count(DISTINCT dt) AS n_shards, list_sort(list(DISTINCT dt)) AS shards
FROM live WHERE dt IS NOT NULL GROUP BY db, tbl, pk HAVING count(DISTINCT dt) >= 2
""",
)


def key_changing_updates(spark: SparkSession, folder: str) -> DataFrame:
    """UPDATEs whose prior image holds a different key value than the new one."""
    ch = tables.changes(spark, folder)
    old_pk = F.try_element_at(F.col("old_row"), F.col("key_col"))
    has_key = F.coalesce(F.array_contains(F.map_keys(F.col("old_row")), F.col("key_col")), F.lit(False))
    return distinct_changes(
        ch.where((F.col("op") == "UPDATE") & has_key & ~old_pk.eqNullSafe(F.col("pk"))).select(
            "partition", "offset", "pos", "db", "tbl", "dt", old_pk.alias("old_pk"), "pk"
        )
    )


KEY_CHANGING_UPDATES_SQL = with_ctes(
    ACCEPTED_CTE,
    """
SELECT "partition", "offset", pos, db, tbl, dt, old[pos + 1][key_col] AS old_pk, pk
FROM accepted
WHERE op = 'UPDATE' AND old IS NOT NULL AND len(old) > pos
  AND list_contains(map_keys(old[pos + 1]), key_col)
  AND old[pos + 1][key_col] IS DISTINCT FROM pk
""",
)


def table_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per logical table: newest applied source time, newest arrival, change count."""
    ch = distinct_changes(tables.changes(spark, folder).select("partition", "offset", "pos", "db", "tbl", "ts", "timestamp"))
    return ch.groupBy("db", "tbl").agg(
        F.max("ts").alias("last_ts"), F.max("timestamp").alias("last_arrival"), F.count(F.lit(1)).alias("n")
    )


TABLE_FRESHNESS_SQL = with_ctes(
    ACCEPTED_CTE,
    'SELECT db, tbl, max(ts) AS last_ts, max("timestamp") AS last_arrival, count(*) AS n FROM accepted GROUP BY db, tbl',
)


def change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted changes per identity (copies at one position counted once)."""
    ch = distinct_changes(tables.changes(spark, folder).select("partition", "offset", "pos", *IDENTITY))
    return ch.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("n"))


def hot_keys_top(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` identities with the most changes; rank 1 is the busiest."""
    counts = change_counts(spark, folder)
    order = [F.col("n").desc(), F.col("db").asc(), F.col("tbl").asc(), F.col("dt").asc_nulls_first(), F.col("pk").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        *IDENTITY,
        "n",
    )


HOT_KEYS_TOP_SQL = with_ctes(
    ACCEPTED_CTE,
    """
SELECT CAST(row_number() OVER (ORDER BY n DESC, db, tbl, dt NULLS FIRST, pk) AS INTEGER) AS rank, db, tbl, dt, pk, n
FROM (SELECT db, tbl, dt, pk, count(*) AS n FROM accepted GROUP BY ALL)
QUALIFY rank <= 20
""",
)


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Live rows of every logical table that received changes (0 when all deleted)."""
    latest = versions.latest_per_key(tables.changes(spark, folder).select(*IDENTITY, *VERSION, "op"))
    return latest.groupBy("db", "tbl").agg(F.count(F.when(F.col("op") != "DELETE", 1)).alias("n_rows"))


COUNT_ROWS_SQL = with_ctes(
    LATEST_CTE, "SELECT db, tbl, count(*) FILTER (WHERE op <> 'DELETE') AS n_rows FROM latest GROUP BY db, tbl"
)


def hot_row_final_state(spark: SparkSession, folder: str) -> DataFrame:
    """Final stock level of every item, including the heavily updated one."""
    live = versions.live_state(tables.changes(spark, folder).where((F.col("db") == "inv") & (F.col("tbl") == "stock")))
    return live.select(
        F.col("row")["sku_id"].alias("sku_id"),
        F.col("row")["qty"].try_cast("bigint").alias("qty"),
        F.col("row")["version"].try_cast("bigint").alias("version"),
        "ts",
    )


HOT_ROW_FINAL_STATE_SQL = with_ctes(
    LATEST_CTE,
    """
SELECT row['sku_id'] AS sku_id, TRY_CAST(row['qty'] AS BIGINT) AS qty, TRY_CAST(row['version'] AS BIGINT) AS version, ts
FROM live WHERE db = 'inv' AND tbl = 'stock'
""",
)


def events_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Live log events per daily shard and level (level text as stored)."""
    live = versions.live_state(tables.changes(spark, folder).where(F.col("tbl") == "events"))
    return live.groupBy("dt", F.col("row")["level"].alias("level")).agg(F.count(F.lit(1)).alias("n"))


EVENTS_DAILY_COUNTS_SQL = with_ctes(
    LATEST_CTE, "SELECT dt, row['level'] AS level, count(*) AS n FROM live WHERE tbl = 'events' GROUP BY ALL"
)


def key_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Per row identity: first and last source time, changes, deletes, and whether it is live.

    One aggregation with partial aggregation before the shuffle, so a key with a
    large share of all changes costs one row per map task.
    """
    ch = distinct_changes(tables.changes(spark, folder).select("partition", "offset", "pos", *IDENTITY, "ts", "op"))
    return ch.groupBy(*IDENTITY).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_changes"),
        F.count(F.when(F.col("op") == "DELETE", 1)).alias("n_deletes"),
        (F.max_by("op", versions.version_struct()) != "DELETE").alias("live"),
    )


KEY_LIFECYCLE_SQL = with_ctes(
    ACCEPTED_CTE,
    """
SELECT db, tbl, dt, pk, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_changes,
       count(*) FILTER (WHERE op = 'DELETE') AS n_deletes,
       arg_max(op, (ts, "partition", "offset", pos)) <> 'DELETE' AS live
FROM accepted GROUP BY db, tbl, dt, pk
""",
)


def delete_reinsert_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Keys deleted and inserted again at the same source time, an ordering hazard.

    One row per (identity, ts) holding both a DELETE and an INSERT: their counts and
    the op that wins at that ts by (partition, offset, pos).
    """
    ch = distinct_changes(tables.changes(spark, folder).select("partition", "offset", "pos", *IDENTITY, "ts", "op"))
    per_ts = ch.groupBy(*IDENTITY, "ts").agg(
        F.count(F.when(F.col("op") == "DELETE", 1)).alias("n_deletes"),
        F.count(F.when(F.col("op") == "INSERT", 1)).alias("n_inserts"),
        F.max_by("op", F.struct("partition", "offset", "pos")).alias("winner"),
    )
    return per_ts.where((F.col("n_deletes") > 0) & (F.col("n_inserts") > 0))


DELETE_REINSERT_PAIRS_SQL = with_ctes(
    ACCEPTED_CTE,
    """
SELECT db, tbl, dt, pk, ts, count(*) FILTER (WHERE op = 'DELETE') AS n_deletes,
       count(*) FILTER (WHERE op = 'INSERT') AS n_inserts,
       arg_max(op, ("partition", "offset", pos)) AS winner
FROM accepted GROUP BY db, tbl, dt, pk, ts
HAVING count(*) FILTER (WHERE op = 'DELETE') > 0 AND count(*) FILTER (WHERE op = 'INSERT') > 0
""",
)


def consumer_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Default consumer positions: the middle offset of each topic partition."""
    per = tables.messages(spark, folder).groupBy("partition").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi")
    )
    return per.select("partition", F.expr("(_lo + _hi) div 2").alias("position"))


def replica_at_offsets(spark: SparkSession, folder: str, positions: dict[int, int] | None = None) -> DataFrame:
    """Replicas as a consumer at the given per-partition positions sees them.

    Only changes at offsets below their partition's position count; partitions
    without a position contribute nothing.  Positions are one row per topic
    partition, broadcast after a size check.
    """
    if positions is None:
        pos = consumer_positions(spark, folder)
    else:
        pos = spark.createDataFrame([(int(p), int(o)) for p, o in positions.items()], "partition int, position bigint")
    ch = tables.changes(spark, folder)
    seen = ch.join(small_side(pos), "partition").where(F.col("offset") < F.col("position"))
    return versions.live_state(seen)


REPLICA_AT_OFFSETS_SQL = with_ctes(
    ACCEPTED_CTE,
    """,
pos AS (SELECT "partition", (min("offset") + max("offset")) // 2 AS position FROM binlog_messages GROUP BY "partition")
SELECT db, tbl, dt, pk, ts, image AS row FROM accepted a JOIN pos USING ("partition")
WHERE a."offset" < pos.position
QUALIFY row_number() OVER (PARTITION BY db, tbl, dt, pk
                           ORDER BY ts DESC, "partition" DESC, "offset" DESC, pos DESC) = 1
    AND op <> 'DELETE'
""",
)


def lost_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Updates whose before image contradicts the row's preceding version: changes were lost or misordered."""
    return versions.lost_changes(tables.changes(spark, folder))


LOST_CHANGE_AUDIT_SQL = with_ctes(
    ACCEPTED_CTE,
    """,
placed AS (
  SELECT *, old[pos + 1] AS old_row,
         arg_max({'ts': ts, 'op': op, 'row': row}, {'ts': ts, 'p': "partition", 'o': "offset", 'i': pos}) OVER (
           PARTITION BY db, tbl, dt, pk ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM accepted
), judged AS (
  SELECT *, CASE WHEN prev.op = 'DELETE' THEN []::VARCHAR[]
                 ELSE list_sort(list_filter(map_keys(old_row), lambda c: old_row[c] IS DISTINCT FROM prev.row[c])) END AS columns
  FROM placed WHERE op = 'UPDATE' AND old_row IS NOT NULL AND prev IS NOT NULL
)
SELECT "partition", "offset", pos, db, tbl, dt, pk, ts, prev.ts AS prev_ts, columns
FROM judged WHERE prev.op = 'DELETE' OR len(columns) > 0
""",
)


def order_status_flow(spark: SparkSession, folder: str) -> DataFrame:
    """How often orders move from one status to another, and the mean time they take (ms)."""
    orders = tables.changes(spark, folder).where(F.col("tbl") == "orders")
    return versions.value_flow(orders, "status").withColumnsRenamed({"from_value": "from_status", "to_value": "to_status"})


ORDER_STATUS_FLOW_SQL = with_ctes(
    ACCEPTED_CTE,
    """,
versions AS (
  SELECT db, dt, pk, ts, op, row['status'] AS status,
         row_number() OVER w AS nth, lag(op) OVER w AS prev_op, lag(row['status']) OVER w AS prev_status
  FROM accepted WHERE tbl = 'orders'
  WINDOW w AS (PARTITION BY db, dt, pk ORDER BY ts, "partition", "offset", pos)
), starts AS (
  SELECT *, lag(ts) OVER (PARTITION BY db, dt, pk ORDER BY nth) AS prev_start FROM versions
  WHERE op <> 'DELETE' AND (prev_op IS NULL OR prev_op = 'DELETE' OR status IS DISTINCT FROM prev_status)
)
SELECT prev_status AS from_status, status AS to_status, count(*) AS n, avg(ts - prev_start) AS mean_ms
FROM starts WHERE prev_op <> 'DELETE' GROUP BY ALL
""",
)
