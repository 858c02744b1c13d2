"""Jobs over routing and keys: logical tables, shards, key columns, target groups,
projected rows and key-range layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions import naming
from rowtide.functions.keys import DEFAULT_TARGET_ROWS, integer_key, key_range
from rowtide.operators import envelope, versions
from rowtide.operators.changes import IDENTITY, VERSION, distinct_changes, keyed_rows
from rowtide.plans import tables
from rowtide.plans.reference_sql import ACCEPTED_CTE, ENVELOPES_CTE, KEYED_ROWS_CTE, LATEST_CTE, with_ctes

DEFAULT_RANGE_WIDTH = 2_000_000

# Columns of the orders tables, in source order, as projected by ``project_rows``.
ORDERS_COLUMNS = ["id", "user_id", "amount", "status", "remark", "created_at", "updated_at", "note"]


def _dml(spark: SparkSession, folder: str) -> DataFrame:
    return envelope.dml_messages(envelope.parse_envelope(tables.messages(spark, folder)))


def normalize_table_name(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct table name and its name with one trailing ``_new`` removed."""
    return _dml(spark, folder).select("table").distinct().select("table", naming.base_table("table").alias("base"))


NORMALIZE_TABLE_NAME_SQL = with_ctes(
    ENVELOPES_CTE, r"""SELECT DISTINCT "table", regexp_replace("table", '_new\z', '') AS base FROM dml"""
)


def route_table_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct physical (database, table) with its logical table and shard."""
    names = _dml(spark, folder).select("database", "table").distinct()
    return names.select(
        "database", "table", naming.logical_table("table").alias("tbl"), naming.table_shard("table").alias("dt")
    )


ROUTE_TABLE_SHARDS_SQL = with_ctes(
    ENVELOPES_CTE,
    r"""
SELECT DISTINCT database, "table",
  CASE WHEN regexp_matches(b, '^(.*)_([0-9]+)\z') THEN regexp_extract(b, '^(.*)_([0-9]+)\z', 1) ELSE b END AS tbl,
  CASE WHEN regexp_matches(b, '^(.*)_([0-9]+)\z') THEN regexp_extract(b, '^(.*)_([0-9]+)\z', 2) END AS dt
FROM (SELECT database, "table", regexp_replace("table", '_new\z', '') AS b FROM dml)
""",
)


def route_database_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Folds sharded databases too: ``(shop_01, orders_05)`` -> ``(shop, orders, 01_05)``."""
    names = _dml(spark, folder).select("database", "table").distinct()
    return names.select(
        "database",
        "table",
        naming.routed_database("database").alias("db"),
        naming.logical_table("table").alias("tbl"),
        naming.database_and_table_shard("database", "table").alias("dt"),
    )


def extract_key(spark: SparkSession, folder: str) -> DataFrame:
    """Key column and key value of every row image of every row-change record."""
    rows = keyed_rows(tables.messages(spark, folder), tables.settings(spark, folder))
    return distinct_changes(rows.select("partition", "offset", "pos", "db", "tbl", "dt", "key_col", "pk"))


EXTRACT_KEY_SQL = with_ctes(
    KEYED_ROWS_CTE,
    'SELECT DISTINCT ON ("partition", "offset", pos) "partition", "offset", pos, db, tbl, dt, key_col, pk FROM keyed_rows',
)


def _counted(spark: SparkSession, folder: str, by: list[str]) -> DataFrame:
    ch = distinct_changes(tables.changes(spark, folder).select("partition", "offset", "pos", *by))
    return ch.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))


def add_shard_column(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted changes per (db, tbl, dt); dt is the shard text, null when unsharded."""
    return _counted(spark, folder, ["db", "tbl", "dt"])


ADD_SHARD_COLUMN_SQL = with_ctes(ACCEPTED_CTE, "SELECT db, tbl, dt, count(*) AS n FROM accepted GROUP BY ALL")


def list_targets(spark: SparkSession, folder: str) -> DataFrame:
    """The (db, tbl, dt, op) groups present among the changes, with their sizes."""
    return _counted(spark, folder, ["db", "tbl", "dt", "op"])


LIST_TARGETS_SQL = with_ctes(ACCEPTED_CTE, "SELECT db, tbl, dt, op, count(*) AS n FROM accepted GROUP BY ALL")


def select_target(
    spark: SparkSession, folder: str, db: str = "shop_01", tbl: str = "orders", dt: str | None = "05"
) -> DataFrame:
    """Changes of one target table and shard; names compare exactly, null equals null."""
    ch = tables.changes(spark, folder)
    pick = (F.col("db") == F.lit(db)) & (F.col("tbl") == F.lit(tbl)) & F.col("dt").eqNullSafe(F.lit(dt))
    return distinct_changes(ch.where(pick).select("partition", "offset", "pos", "op", "pk"))


SELECT_TARGET_SQL = with_ctes(
    ACCEPTED_CTE,
    """SELECT "partition", "offset", pos, op, pk FROM accepted WHERE db = 'shop_01' AND tbl = 'orders' AND dt = '05'""",
)


def declared(column: str) -> Column:
    """A row image's text for ``column`` when its mysqlType declares it, else null."""
    named = F.coalesce(F.array_contains(F.map_keys("mysql_type"), F.lit(column)), F.lit(False))
    return F.when(named, F.try_element_at(F.col("row"), F.lit(column)))


def project_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each orders change's image as named string columns."""
    ch = tables.changes(spark, folder).where(F.col("tbl") == "orders")
    return distinct_changes(
        ch.select("partition", "offset", "pos", *[declared(c).alias(c) for c in ORDERS_COLUMNS])
    )


PROJECT_ROWS_SQL = with_ctes(
    ACCEPTED_CTE,
    "SELECT \"partition\", \"offset\", pos, "
    + ", ".join(f"CASE WHEN list_contains(map_keys(mysql_type), '{c}') THEN row['{c}'] END AS {c}" for c in ORDERS_COLUMNS)
    + " FROM accepted WHERE tbl = 'orders'",
)


def key_range_partition(spark: SparkSession, folder: str, width: int = DEFAULT_RANGE_WIDTH) -> DataFrame:
    """Key-range partition value of every orders change (null for non-integer keys)."""
    ch = tables.changes(spark, folder).where(F.col("tbl") == "orders")
    return distinct_changes(
        ch.select("partition", "offset", "pos", key_range(F.col("dt"), integer_key(F.col("pk")), width).alias("range_dt"))
    )


KEY_RANGE_PARTITION_SQL = with_ctes(
    ACCEPTED_CTE,
    f"""
SELECT "partition", "offset", pos,
       CASE WHEN regexp_matches(pk, '^-?[0-9]+$') AND TRY_CAST(pk AS BIGINT) IS NOT NULL
            THEN concat_ws('-', dt, CAST(floor(TRY_CAST(pk AS HUGEINT) / {DEFAULT_RANGE_WIDTH}) AS BIGINT)::VARCHAR) END AS range_dt
FROM accepted WHERE tbl = 'orders'
""",
)


def size_partitions(spark: SparkSession, folder: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """A key-range width per logical table so each range holds about ``target_rows`` live rows."""
    latest = versions.latest_per_key(tables.changes(spark, folder).select(*IDENTITY, *VERSION, "op"))
    live = latest.where(F.col("op") != "DELETE").select("db", "tbl", integer_key(F.col("pk")).alias("k"))
    stats = live.where(F.col("k").isNotNull()).groupBy("db", "tbl").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("k").alias("min_key"), F.max("k").alias("max_key")
    )
    t = F.lit(int(target_rows)).cast("decimal(38,0)")
    parts = F.ceil(F.col("n_rows").cast("decimal(38,0)") / t)
    span = F.col("max_key").cast("decimal(38,0)") - F.col("min_key").cast("decimal(38,0)") + F.lit(1)
    return stats.select("db", "tbl", "n_rows", "min_key", "max_key", F.ceil(span / parts).cast("bigint").alias("width"))


SIZE_PARTITIONS_SQL = with_ctes(
    LATEST_CTE,
    f"""
SELECT db, tbl, count(*) AS n_rows, min(k) AS min_key, max(k) AS max_key,
       CAST(ceil((max(k)::HUGEINT - min(k) + 1) / ceil(count(*) / {DEFAULT_TARGET_ROWS}::DOUBLE)) AS BIGINT) AS width
FROM (SELECT db, tbl, TRY_CAST(pk AS BIGINT) AS k FROM live WHERE regexp_matches(pk, '^-?[0-9]+$'))
WHERE k IS NOT NULL GROUP BY db, tbl
""",
)


def approx_hot_keys(
    spark: SparkSession, folder: str, threshold: float = 0.01, max_items: int = 10_000
) -> DataFrame:
    """Row identities taking at least ``threshold`` of all accepted changes, in bounded memory.

    A frequent-items sketch (``approx_top_k``) tracking ``max_items`` identities runs
    in each task and sketches are merged, so memory per task is bounded whatever the
    number of keys; its count error is at most ``3.5 / max_items`` of all changes
    (0.035% by default).  The same aggregation counts all changes.  Identities are
    reported from ``0.75 * threshold``, so every key at the threshold is reported
    and none below half of it.
    """
    ch = distinct_changes(tables.changes(spark, folder).select("partition", "offset", "pos", *IDENTITY))
    key = F.to_json(F.struct(*IDENTITY))
    k = int(2 / threshold)
    summary = ch.select(key.alias("_key")).agg(
        F.expr(f"approx_top_k(_key, {k}, {int(max_items)})").alias("_top"), F.count(F.lit(1)).alias("_total")
    )
    items = summary.select(F.inline("_top"), "_total")
    ident = F.from_json("item", "db string, tbl string, dt string, pk string")
    return items.where(F.col("count") >= F.lit(0.75 * threshold) * F.col("_total")).select(
        ident.alias("_id"), (F.col("count") / F.col("_total")).alias("share")
    ).select("_id.db", "_id.tbl", "_id.dt", "_id.pk", "share")


def approx_distinct_keys(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (dt, pk) per logical table, by HyperLogLog++."""
    ch = tables.changes(spark, folder).select("db", "tbl", "dt", "pk")
    return ch.groupBy("db", "tbl").agg(
        F.approx_count_distinct(F.xxhash64("dt", "pk"), rsd).cast("double").alias("keys")
    )


ROUTE_DATABASE_SHARDS_SQL = with_ctes(
    ENVELOPES_CTE,
    r"""
SELECT database, "table",
  CASE WHEN regexp_matches(database, '^(.*)_([0-9]+)\z') THEN regexp_extract(database, '^(.*)_([0-9]+)\z', 1) ELSE database END AS db,
  CASE WHEN regexp_matches(b, '^(.*)_([0-9]+)\z') THEN regexp_extract(b, '^(.*)_([0-9]+)\z', 1) ELSE b END AS tbl,
  nullif(concat_ws('_',
    CASE WHEN regexp_matches(database, '^(.*)_([0-9]+)\z') THEN regexp_extract(database, '^(.*)_([0-9]+)\z', 2) END,
    CASE WHEN regexp_matches(b, '^(.*)_([0-9]+)\z') THEN regexp_extract(b, '^(.*)_([0-9]+)\z', 2) END), '') AS dt
FROM (SELECT DISTINCT database, "table", regexp_replace("table", '_new\z', '') AS b FROM dml)
""",
)
