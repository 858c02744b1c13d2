"""Bulk source snapshots as changes that sort before every change of the feed.

A snapshot row becomes an INSERT with version ``(SEED_TS, -1, -1, -1)``: any feed
change of the same identity is newer, and seeding twice is a no-op because equal
versions never replace each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.naming import logical_table, table_shard

SEED_TS = -1

# Source column types of the orders snapshot, as the feed declares them.
ORDERS_SNAPSHOT_TYPES = {
    "id": "bigint(20)",
    "user_id": "bigint(20) unsigned",
    "amount": "decimal(12,2)",
    "status": "varchar(16)",
    "remark": "text",
    "created_at": "datetime",
    "updated_at": "datetime(3)",
}


def _text(col: str, kind: str):
    """Source text of a snapshot value; times are rendered in UTC whatever the session zone."""
    c = F.col(col)
    if kind.startswith("datetime"):
        utc = F.to_utc_timestamp(c, F.current_timezone())
        return F.date_format(utc, "yyyy-MM-dd HH:mm:ss.SSS" if kind.startswith("datetime(3)") else "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def snapshot_changes(
    snapshot: DataFrame,
    key_col: str = "id",
    column_types: dict[str, str] | None = None,
) -> DataFrame:
    """Snapshot rows (``source_db``, ``source_table`` plus source columns) as INSERT changes.

    Columns match :func:`rowtide.operators.changes.accepted_changes` where replicas
    need them: identity, version, ``op``, ``image``, ``mysql_type`` and ``key_col``.
    """
    types = column_types or ORDERS_SNAPSHOT_TYPES
    names = [c for c in types if c in snapshot.columns]
    image = F.map_filter(
        F.map_from_arrays(F.array(*[F.lit(c) for c in names]), F.array(*[_text(c, types[c]) for c in names])),
        lambda k, v: v.isNotNull(),
    )
    mysql_type = F.create_map(*[x for c in names for x in (F.lit(c), F.lit(types[c]))])
    return snapshot.select(
        F.lit(-1).cast("int").alias("partition"),
        F.lit(-1).cast("bigint").alias("offset"),
        F.lit(-1).cast("int").alias("pos"),
        F.col("source_db").alias("db"),
        logical_table("source_table").alias("tbl"),
        table_shard("source_table").alias("dt"),
        F.col(key_col).cast("string").alias("pk"),
        F.lit(key_col).alias("key_col"),
        F.lit("INSERT").alias("op"),
        F.lit(SEED_TS).cast("bigint").alias("ts"),
        image.alias("image"),
        mysql_type.alias("mysql_type"),
    )
