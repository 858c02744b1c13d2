"""Jobs for when something went wrong: undo what a faulty release wrote, and check that a
snapshot and the change feed join without a gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.naming import logical_table, table_shard
from rowtide.operators.changes import IDENTITY, VERSION
from rowtide.operators.versions import comparable_row, version_struct
from rowtide.plans import tables
from rowtide.plans.reference_sql import ACCEPTED_CTE, with_ctes
from rowtide.plans.replication import new_store, replay_into
from rowtide.plans.state import DEFAULT_T1, DEFAULT_T2
from rowtide.streaming.replicate import apply_batch
from rowtide.tables.replica import ReplicaStore

ROW = "map<string,string>"


def _same(a: Column, b: Column) -> Column:
    """True when two states agree: both without a row, or with equal fields."""
    return comparable_row(a).eqNullSafe(comparable_row(b))


def undone_rows(changes: DataFrame, t1: int, t2: int) -> DataFrame:
    """Rows that changed between ``t1`` and ``t2`` (ms) as they are once that is undone.

    Columns are the identity, ``row`` (null: no row is left), ``conflict`` and what
    ``apply_undone`` needs.  A row that lives before, after and now is decided field by field,
    any other as a whole: what still is as the window left it goes back, later work stays.
    ``conflict`` marks rows that did not go back in full.
    """
    image = F.when(F.col("op") != "DELETE", F.col("image"))
    base = changes.select(*IDENTITY, *VERSION, "key_col", F.struct(image.alias("row")).alias("state"), version_struct().alias("version"))

    def at(moment: int | None, name: str) -> Column:
        seen = F.lit(True) if moment is None else F.col("ts") <= F.lit(int(moment))
        return F.max_by(F.when(seen, F.col("state")), F.when(seen, F.col("version"))).alias(name)

    states = base.groupBy(*IDENTITY).agg(
        at(t1, "before"), at(t2, "after"), at(None, "now"), F.max("version").alias("version"), F.first("key_col").alias("key_col")
    )
    before, after, now = (F.col(f"{name}.row") for name in ("before", "after", "now"))
    changed = states.where(~_same(before, after))

    def field(row: Column, name: Column) -> Column:
        return F.try_element_at(row, name)

    names = F.array_distinct(F.concat(F.map_keys(before), F.map_keys(after), F.map_keys(now)))
    fields = F.transform(
        names,
        lambda n: F.struct(
            n.alias("name"), F.when(field(now, n).eqNullSafe(field(after, n)), field(before, n)).otherwise(field(now, n)).alias("value")
        ),
    )
    by_field = F.map_from_entries(F.filter(fields, lambda f: f["value"].isNotNull()))
    stuck = F.exists(
        names,
        lambda n: ~field(before, n).eqNullSafe(field(after, n)) & ~field(now, n).eqNullSafe(field(after, n)) & ~field(now, n).eqNullSafe(field(before, n)),
    )
    lives = before.isNotNull() & after.isNotNull() & now.isNotNull()
    whole = F.when(_same(now, after), before).otherwise(now)
    return changed.select(
        *IDENTITY,
        F.when(lives, by_field).otherwise(whole).alias("row"),
        F.when(lives, stuck).otherwise(~_same(whole, before)).alias("conflict"),
        "key_col",
        "version",
    )


def apply_undone(undone: DataFrame, store: ReplicaStore, settings: DataFrame) -> None:
    """Write undone rows to the replicas, each right above the newest version of its row.

    So every change made until now stays below them, however often it is replayed, and every
    later one wins.
    """
    version = [F.col(f"version.{c}").alias(c) for c in VERSION[:-1]]
    apply_batch(
        undone.select(
            *IDENTITY,
            *version,
            (F.col("version.pos") + 1).alias("pos"),
            "key_col",
            F.when(F.col("row").isNull(), "DELETE").otherwise("UPDATE").alias("op"),
            F.coalesce("row", F.create_map().cast(ROW)).alias("image"),
            F.coalesce(F.transform_values("row", lambda name, value: F.lit("text")), F.create_map().cast(ROW)).alias("mysql_type"),
        ),
        0,
        store,
        settings,
    )


def undo_changes(spark: SparkSession, folder: str, t1: int = DEFAULT_T1, t2: int = DEFAULT_T2) -> DataFrame:
    """Undo in the replicas what was written between two moments, keeping the work done since."""
    store = new_store(spark, "undo")
    replay_into(spark, folder, store)
    undone = undone_rows(tables.changes(spark, folder), t1, t2)
    undone.write.parquet(f"{store.root}/_undone")
    undone = spark.read.schema(undone.schema).parquet(f"{store.root}/_undone")
    apply_undone(undone, store, tables.settings(spark, folder))
    return undone.select(*IDENTITY, "row", "conflict")


UNDO_CHANGES_SQL = with_ctes(
    ACCEPTED_CTE,
    f""",
versions AS (
  SELECT db, tbl, dt, pk, ts, {{'live': op <> 'DELETE', 'row': CASE WHEN op <> 'DELETE' THEN image END}} AS state,
         {{'ts': ts, 'p': "partition", 'o': "offset", 'i': pos}} AS version
  FROM accepted
), states AS (
  SELECT db, tbl, dt, pk, arg_max(state, version) FILTER (WHERE ts <= {DEFAULT_T1}) AS b,
         arg_max(state, version) FILTER (WHERE ts <= {DEFAULT_T2}) AS a, arg_max(state, version) AS n
  FROM versions GROUP BY ALL
), compared AS (
  SELECT db, tbl, dt, pk, b.row AS b, a.row AS a, n.row AS n,
         list_sort(map_entries(b.row)) AS be, list_sort(map_entries(a.row)) AS ae, list_sort(map_entries(n.row)) AS ne
  FROM states
), changed AS (
  SELECT *, list_distinct(list_concat(map_keys(b), map_keys(a), map_keys(n))) AS names,
         b IS NOT NULL AND a IS NOT NULL AND n IS NOT NULL AS lives
  FROM compared WHERE be IS DISTINCT FROM ae
)
SELECT db, tbl, dt, pk,
  CASE WHEN lives THEN map_from_entries(list_filter(list_transform(names, lambda f:
         {{'key': f, 'value': CASE WHEN n[f] IS NOT DISTINCT FROM a[f] THEN b[f] ELSE n[f] END}}), lambda e: e.value IS NOT NULL))
       WHEN ne IS NOT DISTINCT FROM ae THEN b ELSE n END AS row,
  CASE WHEN lives THEN len(list_filter(names, lambda f: b[f] IS DISTINCT FROM a[f] AND n[f] IS DISTINCT FROM a[f]
                                                     AND n[f] IS DISTINCT FROM b[f])) > 0
       WHEN ne IS NOT DISTINCT FROM ae THEN false ELSE ne IS DISTINCT FROM be END AS conflict
FROM changed
""",
)


# Snapshot columns that an order's first change is compared with, by how they are written.
NUMBERS, TEXTS, TIMES = ["user_id", "amount"], ["status", "remark"], ["created_at", "updated_at"]


def _contradicts(name: str, text: Column) -> Column:
    """True when the feed's ``text`` for a column is not what the snapshot row has."""
    stored = F.col(f"_s_{name}")
    if name in NUMBERS:
        same = F.trim(text).try_cast("decimal(38,18)") == stored.cast("decimal(38,18)")
    elif name in TIMES:
        full = F.date_format(F.to_utc_timestamp(stored, F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS")
        written = F.trim(text)
        digits = F.greatest(F.length(written), F.lit(19))
        same = F.rpad(full, digits, "0") == written
    else:
        same = text == stored
    return F.when(text.isNull() | stored.isNull(), text.isNotNull() | stored.isNotNull()).otherwise(~F.coalesce(same, F.lit(False)))


def handover_problems(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders whose first change does not fit the snapshot: ``db, dt, pk, problem, fields``.

    ``unexpected``: inserted though the snapshot has it; ``missing``: updated or deleted though it
    lacks it; ``differs``: the before image contradicts the snapshot in ``fields``.
    """
    version = version_struct()
    first = changes.groupBy("db", "dt", "pk").agg(F.min_by(F.struct("op", "row", "old_row"), version).alias("first"))
    first = first.select("db", "dt", "pk", "first.*")
    stored = snapshot.where(logical_table("source_table") == "orders").select(
        F.col("source_db").alias("_s_db"), table_shard("source_table").alias("_s_dt"), F.col("id").cast("string").alias("_s_pk"),
        *[F.col(c).alias(f"_s_{c}") for c in NUMBERS + TEXTS + TIMES],
    )
    same = (F.col("db") == F.col("_s_db")) & F.col("dt").eqNullSafe(F.col("_s_dt")) & (F.col("pk") == F.col("_s_pk"))
    joined = first.join(stored, same, "left")
    kept = F.map_filter("row", lambda name, _: ~F.array_contains(F.map_keys("old_row"), name))
    image = F.when(F.col("op") == "DELETE", F.col("row")).otherwise(F.map_concat(kept, F.col("old_row")))
    differing = F.array_compact(
        F.array(*[
            F.when(F.map_contains_key("image", F.lit(c)) & _contradicts(c, F.try_element_at("image", F.lit(c))), F.lit(c))
            for c in sorted(NUMBERS + TEXTS + TIMES)
        ])
    )
    known, inserted = F.col("_s_pk").isNotNull(), F.col("op") == "INSERT"
    judged = joined.withColumn("image", image).withColumn("differing", differing)
    problem = (
        F.when(inserted & known, "unexpected").when(~inserted & ~known, "missing")
        .when(~inserted & known & F.col("image").isNotNull() & (F.size("differing") > 0), "differs")
    )
    fields = F.when(F.col("problem") == "differs", F.col("differing"))
    return judged.withColumn("problem", problem).where("problem is not null").select("db", "dt", "pk", "problem", fields.alias("fields"))


def snapshot_handover_check(spark: SparkSession, folder: str) -> DataFrame:
    """Orders for which the bulk snapshot and the start of the change feed do not agree."""
    changes = tables.changes(spark, folder).where(F.col("tbl") == "orders")
    return handover_problems(tables.snapshot(spark, folder), changes)


SNAPSHOT_HANDOVER_CHECK_SQL = with_ctes(
    ACCEPTED_CTE,
    r""",
firsts AS (
  SELECT db, dt, pk, op, row, old[pos + 1] AS old_row FROM accepted WHERE tbl = 'orders'
  QUALIFY row_number() OVER (PARTITION BY db, dt, pk ORDER BY ts, "partition", "offset", pos) = 1
), snap AS (
  SELECT *, regexp_extract(source_table, '^(.*)_([0-9]+)\z', 2) AS s_dt, CAST(id AS VARCHAR) AS s_pk,
         strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS c, strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS u
  FROM order_snapshot
), joined AS (
  SELECT f.*, s.*, CASE WHEN op = 'DELETE' THEN row WHEN old_row IS NOT NULL THEN map_concat(row, old_row) END AS image
  FROM firsts f LEFT JOIN snap s ON f.db = s.source_db AND coalesce(f.dt, '') = s.s_dt AND f.pk = s.s_pk
), judged AS (
  SELECT *, list_filter([
    CASE WHEN list_contains(map_keys(image), 'amount') AND TRY_CAST(trim(image['amount']) AS DECIMAL(38,18)) IS DISTINCT FROM amount THEN 'amount' END,
    CASE WHEN list_contains(map_keys(image), 'created_at') AND trim(image['created_at']) IS DISTINCT FROM left(c, greatest(19, length(trim(image['created_at'])))) THEN 'created_at' END,
    CASE WHEN list_contains(map_keys(image), 'remark') AND image['remark'] IS DISTINCT FROM remark THEN 'remark' END,
    CASE WHEN list_contains(map_keys(image), 'status') AND image['status'] IS DISTINCT FROM status THEN 'status' END,
    CASE WHEN list_contains(map_keys(image), 'updated_at') AND trim(image['updated_at']) IS DISTINCT FROM left(u, greatest(19, length(trim(image['updated_at'])))) THEN 'updated_at' END,
    CASE WHEN list_contains(map_keys(image), 'user_id') AND TRY_CAST(trim(image['user_id']) AS DECIMAL(38,18)) IS DISTINCT FROM user_id THEN 'user_id' END
  ], lambda x: x IS NOT NULL) AS differing
  FROM joined
)
SELECT db, dt, pk, CASE WHEN op = 'INSERT' THEN 'unexpected' WHEN s_pk IS NULL THEN 'missing' ELSE 'differs' END AS problem,
       CASE WHEN op <> 'INSERT' AND s_pk IS NOT NULL THEN differing END AS fields
FROM judged
WHERE (op = 'INSERT' AND s_pk IS NOT NULL) OR (op <> 'INSERT' AND s_pk IS NULL) OR (op <> 'INSERT' AND image IS NOT NULL AND len(differing) > 0)
""",
)
