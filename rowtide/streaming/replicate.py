"""Micro-batch replication: one batch of topic records applied to every replica.

The same batch function serves a Structured Streaming query (``foreachBatch``) and
a bounded replay of the whole topic.  Per batch it:

1. parses, routes and keys the records once and persists the accepted changes (several
   stores can share them, see :func:`parsed_batch`);
2. checks every receiving table's strategy before writing anything (an unknown
   strategy stops the batch, so nothing is half-applied);
3. writes the batch's change log, rejects and metrics, each to a folder of its own
   that a retry leaves as it is; positions that earlier batches logged are skipped;
4. keeps the newest change per key within the batch and applies it to each
   replica with the table's strategy; stored versions guard against older
   changes, so a retried or replayed batch changes nothing.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from rowtide.operators.changes import (
    DEFAULT_STRATEGY,
    IDENTITY,
    STRATEGIES,
    VERSION,
    changes_of,
    distinct_changes,
    keyed_records,
    normalize_settings,
    rejects_of,
)
from rowtide.functions.keys import DEFAULT_TARGET_ROWS, integer_key, range_width
from rowtide.operators.versions import latest_per_key
from rowtide.session import is_complete, spread
from rowtide.tables.replica import ReplicaStore

CHANGELOG_COLUMNS = ["partition", "offset", "pos", "db", "tbl", "dt", "op", "pk", "ts"]
NOTE_SCHEMA = "partition int, first bigint, last bigint, run string, batch_id bigint"
POSITION_SCHEMA = "partition int, offset bigint, pos int, run string, batch_id bigint"


def run_name(checkpoint: str | None = None) -> str:
    """Names one series of batch numbers: a stream by its checkpoint, a replay by chance."""
    return "r-" + (hashlib.sha256(checkpoint.encode()).hexdigest() if checkpoint else uuid.uuid4().hex)[:16]


def unseen(rows: DataFrame, path: str, run: str, batch_id: int) -> DataFrame:
    """``rows`` without the topic positions that other batches already wrote under ``path``.

    Transport may deliver a record again in any later batch.  Each batch notes, before it
    writes, which offsets it has of every topic partition.  Only batches whose notes meet those of
    this one are looked through, which are none unless something came twice.
    """
    spark, notes = rows.sparkSession, f"{path}_offsets"
    spans = rows.groupBy("partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).collect()
    if not spans:
        return rows
    own = spark.createDataFrame(spans, "partition int, first bigint, last bigint").coalesce(1)
    own.write.mode("overwrite").parquet(f"{notes}/run={run}/batch_id={int(batch_id)}")
    meets = [(F.col("partition") == s["partition"]) & (F.col("first") <= s["last"]) & (F.col("last") >= s["first"]) for s in spans]
    others = ~((F.col("run") == run) & (F.col("batch_id") == batch_id))
    noted = spark.read.schema(NOTE_SCHEMA).parquet(notes).where(others & reduce(or_, meets))
    met = [(F.col("run") == r["run"]) & (F.col("batch_id") == r["batch_id"]) for r in noted.select("run", "batch_id").distinct().collect()]
    if not met:
        return rows
    try:
        written = spark.read.schema(POSITION_SCHEMA).parquet(path).where(reduce(or_, met))
    except AnalysisException:
        return rows
    same = [rows[c].eqNullSafe(written[c]) for c in ("partition", "offset", "pos")]
    return rows.join(written, same[0] & same[1] & same[2], "left_anti")


def write_once(rows: DataFrame, folder: str, partition_by: str | None = None) -> None:
    """Write a batch's folder unless an earlier try finished it: followers read each file once."""
    if not is_complete(rows.sparkSession, folder):
        rows.write.mode("overwrite").parquet(folder, partitionBy=partition_by)


def plan_targets(changes: DataFrame, settings: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> list[dict]:
    """Receiving tables with their strategy, key column, declared columns and shards.

    Also proposes each table's key-range width, used if the table is new: the
    settings' ``bucket_width``, else one sized from the batch's keys so a range
    holds about ``target_rows`` rows (tables with non-integer keys get none).  The
    outermost keys on either side do not count, as one outlier would stretch every range.
    Only names and a few numbers per table reach the driver.
    """
    k = integer_key(F.col("pk"))
    per_table = changes.groupBy("db", "tbl", "key_col").agg(
        F.array_distinct(F.flatten(F.collect_set(F.map_keys("mysql_type")))).alias("columns"),
        F.collect_set("dt").alias("dts"),
        F.max(F.col("dt").isNull()).alias("has_unsharded"),
        F.count(k).alias("_n_int"),
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(k, [0.05, 0.95]).alias("_usual_keys"),
    )
    s = normalize_settings(settings).select("db", "tbl", "strategy", "bucket_width")
    rows = per_table.join(s, ["db", "tbl"], "left").collect()
    targets = []
    for r in rows:
        strategy = r["strategy"] or DEFAULT_STRATEGY
        dts = list(r["dts"]) + ([None] if r["has_unsharded"] else [])
        width = r["bucket_width"]
        if not width and r["_n_int"] and r["_n_int"] == r["_n"]:
            width = range_width(r["_n_int"], *r["_usual_keys"], target_rows)
        targets.append(
            {
                "db": r["db"],
                "tbl": r["tbl"],
                "key_col": r["key_col"],
                "strategy": strategy,
                "columns": [c for c in (r["columns"] or []) if c is not None],
                "dts": dts,
                "range_width": width,
            }
        )
    unknown = sorted(f"{t['db']}.{t['tbl']}={t['strategy']}" for t in targets if t["strategy"] not in STRATEGIES)
    if unknown:
        raise ValueError(f"unknown update strategy for tables receiving changes: {', '.join(unknown)}")
    return sorted(targets, key=lambda t: (t["db"], t["tbl"]))


def newest_changes(changes: DataFrame) -> DataFrame:
    """The newest change of each identity, with the columns that replicas store."""
    return latest_per_key(changes.select(*IDENTITY, *VERSION, "op", "image"))


@dataclass(frozen=True)
class ParsedBatch:
    """What replicas take from one batch of topic records; made by :func:`parsed_batch`."""

    targets: list[dict]
    refused: DataFrame
    log: DataFrame
    newest: DataFrame


@contextmanager
def parsed_batch(
    messages: DataFrame, settings: DataFrame, change_filter: Column | None = None, fold_databases: bool = False
) -> Iterator[ParsedBatch]:
    """Parse one batch of topic records for any number of stores, and keep it until the block ends.

    Stores that each parse the same records would share Spark's cached copy only until the first
    of them lets go of it.  What stores take is complete before anyone writes: many jobs that
    ask for it at once could each work it out on another executor.  The parsed records, which
    are by far the largest part, are let go before that.
    """
    records = keyed_records(spread(messages), settings, fold_databases).persist(StorageLevel.MEMORY_AND_DISK)
    kept = [records]
    try:
        changes = changes_of(records)
        if change_filter is not None:
            changes = changes.where(change_filter)
        targets = plan_targets(changes, settings)
        taken = rejects_of(records), distinct_changes(changes.select(*CHANGELOG_COLUMNS)), newest_changes(changes)
        for frame in taken:
            kept.append(frame.persist(StorageLevel.MEMORY_AND_DISK))
            frame.count()
        kept.pop(0).unpersist()
        yield ParsedBatch(targets, *taken)
    finally:
        for frame in kept:
            frame.unpersist()


def apply_newest(
    newest: DataFrame,
    targets: list[dict],
    batch_id: int,
    store: ReplicaStore,
    run: str,
    max_workers: int = 8,
    side_jobs: list | None = None,
) -> None:
    """Write a batch's newest changes to their replicas.

    Each receiving table is written by its own Spark job; up to ``max_workers``
    of them run concurrently, together with any ``side_jobs`` (callables writing
    the batch's change log, rejects and metrics).
    """

    def apply_one(t: dict) -> None:
        rows = newest.where((F.col("db") == t["db"]) & (F.col("tbl") == t["tbl"]))
        store.apply(
            t["db"], t["tbl"], rows, t["columns"], t["dts"], t["strategy"], int(batch_id), t["key_col"], t["range_width"], run
        )

    jobs = [lambda t=t: apply_one(t) for t in targets] + list(side_jobs or [])
    with ThreadPoolExecutor(max_workers=max(1, max_workers)) as pool:
        for f in [pool.submit(j) for j in jobs]:
            f.result()


def with_strategy(targets: list[dict], strategy: str | None) -> list[dict]:
    """The same targets, all with ``strategy`` if one is given."""
    return targets if strategy is None else [t | {"strategy": strategy} for t in targets]


def apply_batch(
    changes: DataFrame,
    batch_id: int,
    store: ReplicaStore,
    settings: DataFrame,
    strategy_override: str | None = None,
    max_workers: int = 8,
    run: str | None = None,
) -> list[dict]:
    """Apply accepted changes (any number per key) to their replicas."""
    targets = with_strategy(plan_targets(changes, settings), strategy_override)
    newest = newest_changes(changes).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        apply_newest(newest, targets, batch_id, store, run or run_name(), max_workers)
    finally:
        newest.unpersist()
    return targets


def replicate_batch(
    messages: DataFrame,
    batch_id: int,
    store: ReplicaStore,
    settings: DataFrame,
    strategy_override: str | None = None,
    change_filter: Column | None = None,
    max_workers: int = 8,
    run: str | None = None,
    fold_databases: bool = False,
    parsed: ParsedBatch | None = None,
) -> list[dict]:
    """Apply one batch of topic records to all replicas under ``store``.

    ``change_filter`` optionally restricts which accepted changes are applied.  ``run``
    names the series that ``batch_id`` counts in; without it the batch is a series of its own.
    ``fold_databases`` makes one replica of a table that numbered databases share.
    ``parsed`` passes these records as :func:`parsed_batch` has them, filtered and folded there.
    """
    if parsed is None:
        with parsed_batch(messages, settings, change_filter, fold_databases) as parsed:
            return replicate_batch(messages, batch_id, store, settings, strategy_override, None, max_workers, run, parsed=parsed)
    run, bid = run or run_name(), int(batch_id)
    own = f"run={run}/batch_id={bid}"
    log = unseen(parsed.log, store.changelog_path, run, bid)
    counts = log.groupBy("db", "tbl", "op").agg(F.count(F.lit(1)).alias("n"))
    refused = unseen(parsed.refused, store.rejects_path, run, bid)
    side_jobs = [
        lambda: write_once(log, f"{store.changelog_path}/{own}"),
        lambda: write_once(refused, f"{store.rejects_path}/{own}"),
        lambda: write_once(counts, f"{store.metrics_path}/{own}"),
    ]
    targets = with_strategy(parsed.targets, strategy_override)
    apply_newest(parsed.newest, targets, bid, store, run, max_workers, side_jobs)
    return targets


def start_replication(
    source: DataFrame,
    store: ReplicaStore,
    settings: DataFrame,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
    fold_databases: bool = False,
) -> StreamingQuery:
    """Start the replication stream over a streaming DataFrame of topic records.

    No record is dropped for being late, however far topic partitions drift apart.
    Copies made by at-least-once delivery are absorbed by stored versions in the replicas
    and by topic position in the change log, rejects and metrics.  The checkpoint
    makes a restarted query resume after its last committed batch.
    """
    series = run_name(checkpoint)

    def run(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            replicate_batch(batch, batch_id, store, settings, run=series, fold_databases=fold_databases)

    writer = source.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**dict(trigger or {"processingTime": "20 seconds"}))
    return writer.start()


def read_all_live(store: ReplicaStore, targets: list[tuple[str, str]] | None = None) -> DataFrame | None:
    """Union of all replicas' live rows: ``db, tbl, dt, pk, ts, row``.

    Each replica's schema is resolved by its own small job; they run concurrently.
    """
    names = targets if targets is not None else store.tables()
    with ThreadPoolExecutor(max_workers=8) as pool:
        frames = [f for f in pool.map(lambda t: store.read_live(*t), names) if f is not None]
    out = None
    for live in frames:
        out = live if out is None else out.unionByName(live)
    return out


def read_changelog(store: ReplicaStore) -> DataFrame:
    """The change log as a bounded table (one folder per batch)."""
    return store.spark.read.schema(
        "partition int, offset bigint, pos int, db string, tbl string, dt string, op string, pk string, ts bigint, run string, batch_id bigint"
    ).parquet(store.changelog_path)

