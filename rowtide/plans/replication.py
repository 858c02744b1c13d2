"""Jobs that write replicas: replay, streaming, strategies, sinks, compaction and
seeding.  Each run writes under a fresh folder of the session's shared folder
(``spark.checkpoint.dir``) and returns the written result read back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import versions
from rowtide.operators.changes import IDENTITY, VERSION, accepted_changes
from rowtide.plans import tables
from rowtide.plans.reference_sql import ACCEPTED_CTE, FOLDED_LATEST_CTE, KEYED_ROWS_CTE, LATEST_CTE, with_ctes
from rowtide.session import new_run_dir
from rowtide.sources.snapshot import SEED_TS, snapshot_changes
from rowtide.sources.topic import RECORD_SCHEMA, read_topic_stream, single_file_glob
from rowtide.streaming import group_totals, minute_counts
from rowtide.streaming.replicate import (
    ParsedBatch,
    apply_batch,
    parsed_batch,
    read_all_live,
    read_changelog,
    replicate_batch,
    start_replication,
)
from rowtide.tables.replica import ReplicaStore

DEFAULT_CUT = 1772582400000  # 2026-03-04 00:00 UTC, in ms

REPLAY_BATCH_BYTES = 256 << 30

_EMPTY_STATE = "db string, tbl string, dt string, pk string, ts bigint, row map<string,string>"


def new_store(spark: SparkSession, purpose: str) -> ReplicaStore:
    return ReplicaStore(spark, new_run_dir(spark, purpose))


def _live_or_empty(spark: SparkSession, store: ReplicaStore, targets=None) -> DataFrame:
    live = read_all_live(store, targets)
    return live if live is not None else spark.createDataFrame([], _EMPTY_STATE)


def table_names(targets: list[dict]) -> list[tuple[str, str]]:
    return [(t["db"], t["tbl"]) for t in targets]


def topic_stream(spark: SparkSession, folder: str, **limits: int) -> DataFrame:
    """The folder's topic as a streaming source with the declared record schema."""
    return read_topic_stream(spark, single_file_glob(tables.table_path(folder, "binlog_messages")), **limits)


def replay_into(spark: SparkSession, folder: str, store: ReplicaStore, batch_id: int = 0, **kw) -> list[dict]:
    """Apply the whole topic, bounded, as one batch."""
    return replicate_batch(tables.messages(spark, folder), batch_id, store, tables.settings(spark, folder), **kw)


def replay_change_log(spark: SparkSession, folder: str, batch_bytes: int = REPLAY_BATCH_BYTES) -> DataFrame:
    """Rebuild all replicas from the whole retained topic in one bounded run.

    The topic's files are applied in batches of up to ``batch_bytes``, so what a batch keeps
    at hand does not grow with the topic.
    """
    store = new_store(spark, "replay")
    source = topic_stream(spark, folder, max_bytes_per_trigger=batch_bytes)
    run_stream(spark, source, folder, store, f"{store.root}/_checkpoint")
    return _live_or_empty(spark, store)


def run_stream(
    spark: SparkSession, source: DataFrame, folder: str, store: ReplicaStore, checkpoint: str, fold_databases: bool = False
) -> None:
    settings = tables.settings(spark, folder)
    query = start_replication(source, store, settings, checkpoint, {"availableNow": True}, fold_databases)
    query.awaitTermination()


def stream_replicate(spark: SparkSession, folder: str) -> DataFrame:
    """Follow the topic as a stream (run until caught up) and read all replicas."""
    store = new_store(spark, "stream")
    run_stream(spark, topic_stream(spark, folder), folder, store, f"{store.root}/_checkpoint")
    return _live_or_empty(spark, store)


def replicate_folded_databases(spark: SparkSession, folder: str) -> DataFrame:
    """Follow the topic with one replica for each table that numbered databases share."""
    store = new_store(spark, "folded")
    run_stream(spark, topic_stream(spark, folder), folder, store, f"{store.root}/_checkpoint", fold_databases=True)
    return _live_or_empty(spark, store)


def stream_resume(spark: SparkSession, folder: str, parts: int = 3) -> DataFrame:
    """Stop and restart the stream on one checkpoint while the topic grows.

    The topic is delivered into a landing folder in ``parts`` arrival-ordered
    slices; after each slice the stream runs until caught up and stops, then
    restarts from its checkpoint.
    """
    store = new_store(spark, "resume")
    landing = f"{store.root}/_landing"
    checkpoint = f"{store.root}/_checkpoint"
    msgs = tables.messages(spark, folder)
    bounds = msgs.select(F.unix_micros("timestamp").alias("t")).agg(F.min("t"), F.max("t")).first()
    lo, hi = int(bounds[0]), int(bounds[1]) + 1
    step = (hi - lo + parts - 1) // parts
    for i in range(parts):
        slice_ = msgs.where((F.unix_micros("timestamp") >= lo + i * step) & (F.unix_micros("timestamp") < lo + (i + 1) * step))
        slice_.write.mode("overwrite").parquet(f"{landing}/slice={i}")
        source = spark.readStream.schema(RECORD_SCHEMA).parquet(f"{landing}/slice=*")
        run_stream(spark, source, folder, store, checkpoint)
    return _live_or_empty(spark, store)


def batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted changes each micro-batch applied per table and operation."""
    store = new_store(spark, "metrics")
    run_stream(spark, topic_stream(spark, folder), folder, store, f"{store.root}/_checkpoint")
    return spark.read.schema("db string, tbl string, op string, n bigint, batch_id bigint").parquet(
        store.metrics_path
    ).select("batch_id", "db", "tbl", "op", "n").where(F.col("n") > 0)


def apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all operations with each table's own strategy; report it per row."""
    store = new_store(spark, "apply")
    targets = replay_into(spark, folder, store)
    out = None
    for t in targets:
        live = store.read_live(t["db"], t["tbl"])
        if live is None:
            continue
        live = live.withColumn("strategy", F.lit(t["strategy"]))
        out = live if out is None else out.unionByName(live)
    if out is None:
        return spark.createDataFrame([], _EMPTY_STATE + ", strategy string")
    return out


def _base_then(
    spark: SparkSession, folder: str, purpose: str, cut: int, then: Column | None, strategy: str
) -> tuple[ReplicaStore, list[dict]]:
    """Replicas from changes before ``cut``, then the chosen later changes applied."""
    store = new_store(spark, purpose)
    base = replay_into(spark, folder, store, 0, strategy_override="delete_insert", change_filter=F.col("ts") < F.lit(cut))
    later = F.col("ts") >= F.lit(cut)
    if then is not None:
        later = later & then
    more = replay_into(spark, folder, store, 1, strategy_override=strategy, change_filter=later)
    names = sorted(set(table_names(base)) | set(table_names(more)))
    return store, names


def apply_insert(spark: SparkSession, folder: str, cut: int = DEFAULT_CUT) -> DataFrame:
    """Later INSERTs applied as upserts onto the replicas as of ``cut``."""
    store, names = _base_then(spark, folder, "insert", cut, F.col("op") == "INSERT", "delete_insert")
    return _live_or_empty(spark, store, names)


def update_delete_insert(spark: SparkSession, folder: str, cut: int = DEFAULT_CUT) -> DataFrame:
    """Later UPDATEs applied by deleting the stored row and adding the new image."""
    store, names = _base_then(spark, folder, "delete-insert", cut, F.col("op") == "UPDATE", "delete_insert")
    return _live_or_empty(spark, store, names)


def update_merge(spark: SparkSession, folder: str, cut: int = DEFAULT_CUT) -> DataFrame:
    """Later UPDATEs merged as upserts of whole newer rows."""
    store, names = _base_then(spark, folder, "merge", cut, F.col("op") == "UPDATE", "merge")
    return _live_or_empty(spark, store, names)


def merge_on_read(spark: SparkSession, folder: str, cut: int = DEFAULT_CUT) -> DataFrame:
    """Later changes kept in side tables and merged with the replicas when read."""
    store, names = _base_then(spark, folder, "merge-on-read", cut, None, "merge_on_read")
    return _live_or_empty(spark, store, names)


def delete_by_key(spark: SparkSession, folder: str, cut: int = DEFAULT_CUT) -> DataFrame:
    """Replicas as of ``cut`` with the rows named by later DELETEs removed, per shard."""
    store = new_store(spark, "delete-by-key")
    base = replay_into(spark, folder, store, 0, strategy_override="delete_insert", change_filter=F.col("ts") < F.lit(cut))
    ch = accepted_changes(tables.messages(spark, folder), tables.settings(spark, folder))
    deletes = versions.latest_per_key(
        ch.where((F.col("ts") >= F.lit(cut)) & (F.col("op") == "DELETE")).select(*IDENTITY, *VERSION)
    )
    deletes.write.parquet(f"{store.root}/_deletes")  # parsed once for all tables
    deletes = spark.read.schema(deletes.schema).parquet(f"{store.root}/_deletes")
    named = sorted((r["db"], r["tbl"]) for r in deletes.select("db", "tbl").distinct().collect())
    for db, tbl in named:
        store.delete_keys(db, tbl, deletes.where((F.col("db") == db) & (F.col("tbl") == tbl)))
    return _live_or_empty(spark, store, sorted(set(table_names(base)) | set(named)))


def apply_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Tombstones that the replicas keep after the whole topic was applied."""
    store = new_store(spark, "apply-delete")
    found = [store.read_tombstones(*name) for name in table_names(replay_into(spark, folder, store))]
    if not found:
        return spark.createDataFrame([], "db string, tbl string, dt string, pk string, deleted_ts bigint")
    return reduce(DataFrame.unionByName, found)


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Refused records or row images with their reason, as stored next to the replicas."""
    store = new_store(spark, "rejects")
    replay_into(spark, folder, store)
    return spark.read.schema(
        "partition int, offset bigint, pos int, reason string, value string, run string, batch_id bigint"
    ).parquet(store.rejects_path).drop("run", "batch_id")


def sink_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Orders replicas written partitioned by shard and read back: live rows per (db, dt)."""
    store = new_store(spark, "partitioned")
    targets = [t for t in replay_into(spark, folder, store) if t["tbl"] == "orders"]
    live = _live_or_empty(spark, store, table_names(targets))
    return live.groupBy("db", "dt").agg(F.count(F.lit(1)).alias("n_rows"))


def sink_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """One batch fanned out to one replica folder per logical table."""
    store = new_store(spark, "fanout")
    targets = replay_into(spark, folder, store)
    live = _live_or_empty(spark, store, table_names(targets))
    per = live.groupBy("db", "tbl").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("dt").alias("n_dt"))
    names = spark.createDataFrame(table_names(targets), "db string, tbl string")
    return names.join(per, ["db", "tbl"], "left").select(
        "db", "tbl", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("n_dt", F.lit(0)).alias("n_dt")
    )


def sink_append(spark: SparkSession, folder: str) -> DataFrame:
    """The change log after the topic was applied, with the batch written twice."""
    store = new_store(spark, "changelog")
    replay_into(spark, folder, store, 0)
    replay_into(spark, folder, store, 0)
    return read_changelog(store).select("partition", "offset", "pos", "db", "tbl", "dt", "op", "pk", "ts")


def scan_table(spark: SparkSession, folder: str, db: str = "inv", tbl: str = "stock") -> DataFrame:
    """One replica as consumers read it, tombstones hidden."""
    store = new_store(spark, "scan")
    replay_into(spark, folder, store)
    live = store.read_live(db, tbl)
    return live.select("pk", "ts", "row")


def scan_partition(
    spark: SparkSession, folder: str, db: str = "shop_01", tbl: str = "orders", dt: str = "05"
) -> DataFrame:
    """One shard partition of a replica; the filter prunes every other partition's files."""
    store = new_store(spark, "scan-partition")
    replay_into(spark, folder, store)
    return store.read_live(db, tbl).where(F.col("dt") == F.lit(dt)).select("pk", "ts", "row")


def compact_partition(
    spark: SparkSession, folder: str, dt: str = "05", num_files: int = 16, db: str = "shop_01", tbl: str = "orders"
) -> DataFrame:
    """Rewrite one partition into at most ``num_files`` files; rows unchanged."""
    store = new_store(spark, "compact-partition")
    replay_into(spark, folder, store)
    store.compact(db, tbl, num_files, dt=dt, only_dt=True)
    return store.file_counts(db, tbl).select(F.col("dt"), "n_rows", "n_files")


def compact_table(spark: SparkSession, folder: str, num_files: int = 16) -> DataFrame:
    """Rewrite every replica into at most ``num_files`` files per partition."""
    store = new_store(spark, "compact-table")
    targets = replay_into(spark, folder, store)

    def compact_one(name: tuple[str, str]) -> DataFrame:
        db, tbl = name
        store.compact(db, tbl, num_files)
        return store.file_counts(db, tbl).select(F.lit(db).alias("db"), F.lit(tbl).alias("tbl"), "dt", "n_rows", "n_files")

    with ThreadPoolExecutor(max_workers=8) as pool:
        parts = list(pool.map(compact_one, table_names(targets)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_downstream(spark: SparkSession, folder: str, skip_deletes: bool = False) -> DataFrame:
    """What a consumer following the change log as a stream reads (after a compaction)."""
    store = new_store(spark, "downstream")
    targets = replay_into(spark, folder, store)
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(lambda t: store.compact(*t), table_names(targets)))
    follow = spark.readStream.schema(
        "partition int, offset bigint, pos int, db string, tbl string, dt string, op string, pk string, ts bigint"
    ).parquet(f"{store.changelog_path}/run=*/batch_id=*")
    if skip_deletes:
        follow = follow.where(F.col("op") != "DELETE")
    out = f"{store.root}/_consumer"
    q = (
        follow.writeStream.format("parquet")
        .option("path", f"{out}/data")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(
        "partition int, offset bigint, pos int, db string, tbl string, dt string, op string, pk string, ts bigint"
    ).parquet(f"{out}/data").select("db", "tbl", "dt", "pk", "op", "ts", "partition", "offset", "pos")


def changes_per_minute_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Change counts per table and source-time minute, kept up to date by a stream."""
    root = new_run_dir(spark, "minutes")
    q = minute_counts.start_minute_counts(
        topic_stream(spark, folder), tables.settings(spark, folder), root, f"{root}/_checkpoint", {"availableNow": True}
    )
    q.awaitTermination()
    return minute_counts.read_totals(spark, root)


def stock_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Items, quantity and reserved quantity per warehouse, kept current by a stream.

    Items that move to another warehouse or disappear leave the totals of the old one.
    """
    root, what = new_run_dir(spark, "stock-totals"), (("inv", "stock"), "warehouse_id", ["qty", "reserved"])
    source, settings = topic_stream(spark, folder), tables.settings(spark, folder)
    group_totals.start_group_totals(source, settings, root, f"{root}/_checkpoint", *what, {"availableNow": True}).awaitTermination()
    return group_totals.read_group_totals(spark, root, *what).withColumnRenamed("n_rows", "n_items")


def evolve_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Orders replicas' ``note`` column, added mid-stream; older rows read null."""
    store = new_store(spark, "evolve")
    targets = [t for t in replay_into(spark, folder, store) if t["tbl"] == "orders"]
    live = _live_or_empty(spark, store, table_names(targets))
    return live.select("db", "dt", "pk", F.col("row")["note"].alias("note"))


def seeded_orders_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot seeds plus the feed's orders changes."""
    seeds = snapshot_changes(tables.snapshot(spark, folder))
    feed = accepted_changes(tables.messages(spark, folder), tables.settings(spark, folder)).where(
        F.col("tbl") == "orders"
    )
    cols = [*IDENTITY, *VERSION, "op", "image"]
    return seeds.select(*cols).unionByName(feed.select(*cols))


def seed_replica_from_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the orders replicas from the snapshot (twice: a repeat changes nothing),
    then apply the feed's orders changes on top."""
    store = new_store(spark, "seed")
    seeds = snapshot_changes(tables.snapshot(spark, folder))
    apply_batch(seeds, -1, store, tables.settings(spark, folder))
    apply_batch(seeds, -1, store, tables.settings(spark, folder))
    targets = replay_into(spark, folder, store, 0, change_filter=F.col("tbl") == "orders")
    names = sorted(set(table_names(targets)) | {(r["db"], "orders") for r in seeds.select("db").distinct().collect()})
    live = _live_or_empty(spark, store, names).where(F.col("tbl") == "orders")
    return live.select(
        "db",
        "dt",
        "pk",
        F.col("row")["status"].alias("status"),
        F.col("row")["amount"].try_cast("decimal(12,2)").alias("amount"),
        F.col("row")["note"].alias("note"),
        F.when(F.col("ts") != F.lit(SEED_TS), F.col("ts")).alias("ts"),
    )


def seeded_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Live orders after seeding and replay, computed without writing."""
    return versions.live_state(seeded_orders_changes(spark, folder))


def orders_revenue_by_shard_status(spark: SparkSession, folder: str) -> DataFrame:
    """Order count and exact revenue per shard and status, over all databases."""
    live = seeded_orders(spark, folder)
    amount = F.col("row")["amount"].try_cast("decimal(12,2)")
    return live.groupBy("dt", F.col("row")["status"].alias("status")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(amount).cast("decimal(22,2)").alias("revenue")
    )


def orders_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily live order count and revenue by creation date."""
    live = seeded_orders(spark, folder)
    day = F.try_to_date(F.substring(F.col("row")["created_at"], 1, 10), "yyyy-MM-dd")
    amount = F.col("row")["amount"].try_cast("decimal(12,2)")
    return (
        live.select(day.alias("day"), amount.alias("amount"))
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").cast("decimal(22,2)").alias("revenue"))
    )



# Reference statements of the write-based jobs' results (DuckDB dialect).
REPLAY_CHANGE_LOG_SQL = with_ctes(LATEST_CTE, "SELECT db, tbl, dt, pk, ts, row FROM live")

APPLY_CHANGES_SQL = with_ctes(
    LATEST_CTE,
    """
SELECT l.db, l.tbl, l.dt, l.pk, l.ts, l.row,
       coalesce(lower(trim(s.strategy)), 'delete_insert') AS strategy
FROM live l LEFT JOIN (SELECT DISTINCT ON (db, tbl) db, tbl, strategy FROM table_settings) s
  ON l.db = s.db AND l.tbl = s.tbl
""",
)


def _after_cut_sql(later: str) -> str:
    return with_ctes(
        ACCEPTED_CTE,
        f"""
SELECT db, tbl, dt, pk, ts, image AS row FROM accepted
WHERE ts < {DEFAULT_CUT} OR (ts >= {DEFAULT_CUT} AND {later})
QUALIFY row_number() OVER (PARTITION BY db, tbl, dt, pk
                           ORDER BY ts DESC, "partition" DESC, "offset" DESC, pos DESC) = 1
    AND op <> 'DELETE'
""",
    )


APPLY_INSERT_SQL = _after_cut_sql("op = 'INSERT'")
UPDATE_DELETE_INSERT_SQL = _after_cut_sql("op = 'UPDATE'")
UPDATE_MERGE_SQL = UPDATE_DELETE_INSERT_SQL
MERGE_ON_READ_SQL = _after_cut_sql("true")

DELETE_BY_KEY_SQL = with_ctes(
    ACCEPTED_CTE,
    f""",
base AS (
  SELECT db, tbl, dt, pk, ts, op, image AS row FROM accepted WHERE ts < {DEFAULT_CUT}
  QUALIFY row_number() OVER (PARTITION BY db, tbl, dt, pk
                             ORDER BY ts DESC, "partition" DESC, "offset" DESC, pos DESC) = 1
), keys AS (
  SELECT DISTINCT db, tbl, dt, pk FROM accepted WHERE ts >= {DEFAULT_CUT} AND op = 'DELETE'
)
SELECT b.db, b.tbl, b.dt, b.pk, b.ts, b.row FROM base b
WHERE b.op <> 'DELETE' AND NOT EXISTS (
  SELECT 1 FROM keys k WHERE k.db = b.db AND k.tbl = b.tbl AND k.dt IS NOT DISTINCT FROM b.dt AND k.pk = b.pk)
""",
)

APPLY_DELETE_SQL = with_ctes(
    LATEST_CTE, "SELECT db, tbl, dt, pk, ts AS deleted_ts FROM latest WHERE op = 'DELETE'"
)

QUARANTINE_REJECTS_SQL = with_ctes(
    KEYED_ROWS_CTE,
    """,
m AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", txt FROM _obj
  WHERE txt IS NULL OR j IS NULL OR json_type(j, '$.type') IS DISTINCT FROM 'VARCHAR'
     OR json_type(j, '$.database') IS DISTINCT FROM 'VARCHAR' OR json_type(j, '$.table') IS DISTINCT FROM 'VARCHAR'
     OR json_type(j, '$.ts') NOT IN ('BIGINT', 'UBIGINT') OR json_type(j, '$.ts') IS NULL
), d AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", txt FROM envelopes
  WHERE op IN ('INSERT', 'UPDATE', 'DELETE') AND coalesce(named, false) AND ts IS NOT NULL
    AND (data IS NULL OR len(data) = 0)
), k AS (
  SELECT DISTINCT ON (r."partition", r."offset", r.pos) r."partition", r."offset", r.pos, e.txt
  FROM keyed_rows r JOIN envelopes e ON r."partition" = e."partition" AND r."offset" = e."offset"
  WHERE r.well_formed AND r.pk IS NULL
)
SELECT "partition", "offset", CAST(NULL AS INTEGER) AS pos, 'malformed' AS reason, txt AS value FROM m
UNION ALL SELECT "partition", "offset", CAST(NULL AS INTEGER), 'no_rows', txt FROM d
UNION ALL SELECT "partition", "offset", CAST(pos AS INTEGER), 'missing_key', txt FROM k
""",
)

REPLICATE_FOLDED_DATABASES_SQL = with_ctes(FOLDED_LATEST_CTE, "SELECT db, tbl, dt, pk, ts, row FROM live")
STREAM_REPLICATE_SQL = REPLAY_CHANGE_LOG_SQL
STREAM_RESUME_SQL = REPLAY_CHANGE_LOG_SQL

SINK_PARTITIONED_SQL = with_ctes(
    LATEST_CTE, "SELECT db, dt, count(*) AS n_rows FROM live WHERE tbl = 'orders' GROUP BY db, dt"
)

SINK_FANOUT_SQL = with_ctes(
    LATEST_CTE,
    """
SELECT t.db, t.tbl, count(l.pk) AS n_rows, count(DISTINCT l.dt) AS n_dt
FROM (SELECT DISTINCT db, tbl FROM accepted) t
LEFT JOIN live l ON l.db = t.db AND l.tbl = t.tbl
GROUP BY t.db, t.tbl
""",
)

SINK_APPEND_SQL = with_ctes(
    ACCEPTED_CTE, 'SELECT "partition", "offset", pos, db, tbl, dt, op, pk, ts FROM accepted'
)

STREAM_DOWNSTREAM_SQL = with_ctes(
    ACCEPTED_CTE, 'SELECT db, tbl, dt, pk, op, ts, "partition", "offset", pos FROM accepted'
)

SCAN_TABLE_SQL = with_ctes(LATEST_CTE, "SELECT pk, ts, row FROM live WHERE db = 'inv' AND tbl = 'stock'")

SCAN_PARTITION_SQL = with_ctes(
    LATEST_CTE, "SELECT pk, ts, row FROM live WHERE db = 'shop_01' AND tbl = 'orders' AND dt = '05'"
)

EVOLVE_SCHEMA_SQL = with_ctes(
    LATEST_CTE, "SELECT db, dt, pk, row['note'] AS note FROM live WHERE tbl = 'orders'"
)

CHANGES_PER_MINUTE_STREAM_SQL = with_ctes(
    ACCEPTED_CTE,
    """
SELECT db, tbl, make_timestamp((ts - ts % 60000) * 1000) AS window_start,
       count(*) AS n, count(*) FILTER (WHERE op = 'DELETE') AS n_deletes
FROM accepted GROUP BY ALL
""",
)

STOCK_TOTALS_STREAM_SQL = with_ctes(
    LATEST_CTE,
    r"""
SELECT row['warehouse_id'] AS warehouse_id, count(*) AS n_items,
       CAST(coalesce(sum(CASE WHEN regexp_matches(row['qty'], '^-?[0-9]+\z') THEN TRY_CAST(row['qty'] AS BIGINT) END), 0)
            AS DECIMAL(38,0)) AS qty,
       CAST(coalesce(sum(CASE WHEN regexp_matches(row['reserved'], '^-?[0-9]+\z') THEN TRY_CAST(row['reserved'] AS BIGINT) END), 0)
            AS DECIMAL(38,0)) AS reserved
FROM live WHERE db = 'inv' AND tbl = 'stock' GROUP BY ALL
""",
)

_SEEDED_CTE = ACCEPTED_CTE + r""",
seeded AS (
  SELECT source_db AS db,
         CASE WHEN regexp_matches(source_table, '^(.*)_([0-9]+)\z') THEN regexp_extract(source_table, '^(.*)_([0-9]+)\z', 2) END AS dt,
         CAST(id AS VARCHAR) AS pk, -1::BIGINT AS ts, -1 AS "partition", -1::BIGINT AS "offset", -1 AS pos, 'INSERT' AS op,
         status, CAST(amount AS VARCHAR) AS amount, CAST(NULL AS VARCHAR) AS note,
         strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS created_at
  FROM order_snapshot
  UNION ALL
  SELECT db, dt, pk, ts, "partition", "offset", pos, op, image['status'], image['amount'], image['note'], image['created_at']
  FROM accepted WHERE tbl = 'orders'
), seeded_live AS (
  SELECT * FROM seeded
  QUALIFY row_number() OVER (PARTITION BY db, dt, pk ORDER BY ts DESC, "partition" DESC, "offset" DESC, pos DESC) = 1
      AND op <> 'DELETE'
)"""

SEED_REPLICA_FROM_SNAPSHOT_SQL = with_ctes(
    _SEEDED_CTE,
    "SELECT db, dt, pk, status, TRY_CAST(amount AS DECIMAL(12,2)) AS amount, note, CASE WHEN ts <> -1 THEN ts END AS ts FROM seeded_live",
)

ORDERS_REVENUE_BY_SHARD_STATUS_SQL = with_ctes(
    _SEEDED_CTE,
    "SELECT dt, status, count(*) AS n, CAST(sum(TRY_CAST(amount AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS revenue FROM seeded_live GROUP BY ALL",
)

ORDERS_DAILY_REVENUE_SQL = with_ctes(
    _SEEDED_CTE,
    """
SELECT TRY_CAST(left(created_at, 10) AS DATE) AS day, count(*) AS n,
       CAST(sum(TRY_CAST(amount AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS revenue
FROM seeded_live WHERE TRY_CAST(left(created_at, 10) AS DATE) IS NOT NULL GROUP BY ALL
""",
)


def strategy_equivalence(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the topic under each strategy and compare the replicas table by table.

    Each replica is summarised by its live row count and an order-independent
    fingerprint (XOR of row hashes over shard, key, ts and sorted row entries);
    ``identical`` is true when all three strategies agree.  The topic is parsed once;
    the three replays run concurrently into separate folders.
    """
    strategies = ["delete_insert", "merge", "merge_on_read"]

    def summary(strategy: str, parsed: ParsedBatch) -> DataFrame:
        store = new_store(spark, f"equivalence-{strategy.replace('_', '-')}")
        targets = replay_into(spark, folder, store, strategy_override=strategy, parsed=parsed)
        live = _live_or_empty(spark, store, table_names(targets))
        h = F.xxhash64("dt", "pk", "ts", F.sort_array(F.map_entries("row")))
        return live.groupBy("db", "tbl").agg(
            F.count(F.lit(1)).alias(f"n_{strategy}"), F.bit_xor(h).alias(f"_f_{strategy}")
        )

    with (
        parsed_batch(tables.messages(spark, folder), tables.settings(spark, folder)) as parsed,
        ThreadPoolExecutor(max_workers=3) as pool,
    ):
        a, b, c = pool.map(lambda strategy: summary(strategy, parsed), strategies)
    joined = a.join(b, ["db", "tbl"], "full_outer").join(c, ["db", "tbl"], "full_outer")
    same = F.coalesce(
        (F.col("n_delete_insert") == F.col("n_merge"))
        & (F.col("n_merge") == F.col("n_merge_on_read"))
        & (F.col("_f_delete_insert") == F.col("_f_merge"))
        & (F.col("_f_merge") == F.col("_f_merge_on_read")),
        F.lit(False),
    )
    return joined.select("db", "tbl", "n_delete_insert", "n_merge", "n_merge_on_read", same.alias("identical"))


STRATEGY_EQUIVALENCE_SQL = with_ctes(
    LATEST_CTE,
    """
SELECT db, tbl, count(*) AS n_delete_insert, count(*) AS n_merge, count(*) AS n_merge_on_read, true AS identical
FROM live GROUP BY db, tbl
""",
)
