"""From parsed envelopes to keyed changes, and the records that are refused.

A change's identity is ``(db, tbl, dt, pk)``: the database as given, the logical
table, the shard value (null when unsharded) and the key value as text.  Its
version is ``(ts, partition, offset, pos)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.naming import database_and_table_shard, logical_table, routed_database, table_shard
from rowtide.operators.envelope import named_image, parse_envelope
from rowtide.session import small_side

IDENTITY = ["db", "tbl", "dt", "pk"]
VERSION = ["ts", "partition", "offset", "pos"]
POSITION = ["partition", "offset", "pos"]

DEFAULT_KEY = "id"
DEFAULT_STRATEGY = "delete_insert"
STRATEGIES = ("delete_insert", "merge", "merge_on_read")


def normalize_settings(settings: DataFrame) -> DataFrame:
    """Per-table settings with defaults applied: one row per ``(db, tbl)``.

    ``strategy`` is trimmed and lower-cased, null meaning ``delete_insert``;
    ``key_col`` keeps its text, null meaning ``id``.
    """
    return settings.select(
        "db",
        "tbl",
        F.col("key_col").alias("key_col"),
        F.coalesce(F.lower(F.trim("strategy")), F.lit(DEFAULT_STRATEGY)).alias("strategy"),
        F.col("bucket_width").cast("bigint").alias("bucket_width"),
    ).dropDuplicates(["db", "tbl"])


def route(df: DataFrame, fold_databases: bool = False) -> DataFrame:
    """Add ``db``, ``tbl`` and ``dt`` from the physical ``database`` and ``table``.

    With ``fold_databases``, numbered databases form one (``shop_01`` becomes ``shop``) and
    their number leads ``dt``, as in ``01_05``.
    """
    db, dt = F.col("database"), table_shard("table")
    if fold_databases:
        db, dt = routed_database("database"), database_and_table_shard("database", "table")
    return df.select("*", db.alias("db"), logical_table("table").alias("tbl"), dt.alias("dt"))


def key_lookup(settings: DataFrame) -> DataFrame:
    """``(_s_db, _s_tbl, _s_key)``: tables whose key column is not the default."""
    return small_side(
        normalize_settings(settings)
        .where(F.col("key_col").isNotNull())
        .select(F.col("db").alias("_s_db"), F.col("tbl").alias("_s_tbl"), F.col("key_col").alias("_s_key")),
        bound=settings,
    )


def with_key_col(routed: DataFrame, settings: DataFrame) -> DataFrame:
    """Add ``key_col``: from settings for exactly this ``(db, tbl)``, else ``id``.

    Settings are a small dimension: they are broadcast after a row-count check, so
    the change stream is never shuffled for this lookup.
    """
    keys = key_lookup(settings)
    joined = routed.join(keys, (routed["db"] == keys["_s_db"]) & (routed["tbl"] == keys["_s_tbl"]), "left")
    return joined.select(*routed.columns, F.coalesce(F.col("_s_key"), F.lit(DEFAULT_KEY)).alias("key_col"))


def with_key(routed: DataFrame, settings: DataFrame) -> DataFrame:
    """Add ``key_col`` and ``pk``, the row image's text for the key column."""
    return with_key_col(routed, settings).select("*", F.try_element_at(F.col("row"), F.col("key_col")).alias("pk"))


def keyed_records(messages: DataFrame, settings: DataFrame, fold_databases: bool = False) -> DataFrame:
    """Parsed, routed records with their key column, and the reason they are refused.

    The record text is kept only for refused records, so a persisted copy of this
    frame stays close to the size of the accepted changes.  Everything a batch
    needs (changes, rejects, targets) derives from it without parsing again.
    """
    parsed = parse_envelope(messages)
    keyed = with_key_col(route(parsed, fold_databases), settings)
    dml = F.col("well_formed") & F.col("is_dml")
    no_rows = dml & (F.col("data").isNull() | (F.size("data") == 0))
    missing = dml & F.coalesce(
        F.exists("data", lambda r: F.try_element_at(r, F.col("key_col")).isNull()), F.lit(False)
    )
    reason = F.when(~F.col("well_formed"), "malformed").when(no_rows, "no_rows").when(missing, "missing_key")
    return keyed.select(
        "partition",
        "offset",
        "timestamp",
        "is_object",
        "is_dml",
        "well_formed",
        "op",
        "database",
        "table",
        "db",
        "tbl",
        "dt",
        "key_col",
        "ts",
        "es",
        F.when(dml, F.col("data")).alias("data"),
        F.when(dml, F.col("old")).alias("old"),
        "mysql_type",
        "sql_type",
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("value")).alias("value"),
    )


def rows_of(records: DataFrame) -> DataFrame:
    """One keyed change per row image of the row-change records (``pk`` may be null)."""
    return (
        records.where(F.col("is_dml"))
        .select(
            "partition", "offset", "timestamp", "op", "database", "table", "db", "tbl", "dt", "key_col",
            "ts", "es", "mysql_type", "sql_type", "old", "well_formed",
            F.posexplode("data").alias("pos", "row"),
        )
        .select(
            "*",
            F.try_element_at(F.col("row"), F.col("key_col")).alias("pk"),
            F.try_element_at(F.col("old"), F.col("pos") + 1).alias("old_row"),
        )
        .drop("old")
    )


def keyed_rows(messages: DataFrame, settings: DataFrame) -> DataFrame:
    """Every row image of every row-change record, routed and keyed (``pk`` may be null)."""
    return rows_of(keyed_records(messages, settings))


def changes_of(records: DataFrame) -> DataFrame:
    """Accepted changes from keyed records (see :func:`accepted_changes`)."""
    return rows_of(records).where(F.col("well_formed") & F.col("pk").isNotNull()).select(
        "partition",
        "offset",
        "pos",
        "timestamp",
        "db",
        "tbl",
        "dt",
        "pk",
        "key_col",
        "op",
        "ts",
        "es",
        "row",
        named_image().alias("image"),
        "old_row",
        "mysql_type",
        "sql_type",
        "table",
    )


def accepted_changes(messages: DataFrame, settings: DataFrame) -> DataFrame:
    """Changes the replicator applies: well-formed row-change records, key present.

    Columns: ``partition``, ``offset``, ``pos``, ``timestamp``, ``db``, ``tbl``,
    ``dt``, ``pk``, ``key_col``, ``op``, ``ts``, ``es``, ``row`` (full image),
    ``image`` (fields declared in mysqlType, nulls omitted), ``old_row``,
    ``mysql_type``, ``sql_type``, ``table`` (physical name).

    Records repeated at one topic position are *not* removed here: operators that
    keep the newest version per key absorb copies inside their own shuffle, and
    counting operators call :func:`distinct_changes` on the columns they need.
    """
    return changes_of(keyed_records(messages, settings))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One change per ``(partition, offset, pos)``; select needed columns first, without maps.

    Records repeated at one position are equal, so whole rows are compared: that plans a
    hash aggregate, where picking one row per position would sort.
    """
    return changes.distinct()


def rejects_of(records: DataFrame, *more: str) -> DataFrame:
    """Records (or row images) the replicator refuses, with a reason, from keyed records.

    - ``malformed``: null value, invalid UTF-8, not a JSON object, or no string
      type, database, table or integer ts;
    - ``no_rows``: a row-change record whose ``data`` is null or empty;
    - ``missing_key``: a row image whose key value is absent or null.

    Non-row records (DDL and the like) are skipped, not refused.  ``more`` names further
    columns of ``records`` to keep.
    """
    keyless = F.filter(
        F.transform(
            "data", lambda r, i: F.when(F.try_element_at(r, F.col("key_col")).isNull(), i.cast("int"))
        ),
        lambda i: i.isNotNull(),
    )
    refused = F.when(F.col("reason") == "missing_key", keyless).otherwise(F.array(F.lit(None).cast("int")))
    return (
        records.where(F.col("reason").isNotNull())
        .select("partition", "offset", F.explode(refused).alias("pos"), "reason", "value", *more)
        .distinct()
    )
