"""Applying changes that were refused, once what they lacked is known.

A change without a value in its key column is refused.  Producers also write the key into
the transport record, as ``<database>.<table>:<key>``, so most such changes can be repaired.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rowtide.operators.changes import DEFAULT_KEY, POSITION, distinct_changes, keyed_records, rows_of
from rowtide.operators.envelope import named_image
from rowtide.session import new_run_dir, small_side
from rowtide.streaming.replicate import CHANGELOG_COLUMNS, apply_batch, run_name, unseen, write_once
from rowtide.tables.replica import ReplicaStore

REJECTS_SCHEMA = "partition int, offset bigint, pos int, reason string, value string, run string, batch_id bigint"


def open_rejects(store: ReplicaStore) -> DataFrame:
    """Refused records that are still in quarantine: those whose change was never logged as applied."""
    rejects = store.spark.read.schema(REJECTS_SCHEMA).parquet(store.rejects_path)
    try:
        log = store.spark.read.schema("partition int, offset bigint, pos int").parquet(store.changelog_path)
    except AnalysisException:
        return rejects
    return rejects.join(log, POSITION, "left_anti").select(rejects.columns)


def recovered_changes(messages: DataFrame, rejects: DataFrame, settings: DataFrame) -> DataFrame:
    """Changes refused for a missing key, with the key that their transport record names.

    Only the first row image of a record can be repaired, as the transport key is that row's.
    The result has the columns that replication needs; rows carry the key in their key column.
    """
    at = ["partition", "offset"]
    wanted = rejects.where((F.col("reason") == "missing_key") & (F.col("pos") == 0)).select(*at).distinct()
    named = messages.join(small_side(wanted), at, "left_semi")
    keys = named.select(*at, F.col("key").cast("string").alias("_named")).where(F.is_valid_utf8("_named")).distinct()
    keyless = rows_of(keyed_records(named, settings)).where(F.col("well_formed") & F.col("pk").isNull() & (F.col("pos") == 0))
    prefix = F.concat("database", F.lit("."), "table", F.lit(":"))
    found = keyless.join(keys, at).where(F.startswith("_named", prefix) & (F.length("_named") > F.length(prefix)))
    key = F.substr("_named", F.length(prefix) + 1)

    def with_key(fields: Column, value: Column) -> Column:
        others = F.map_filter(fields, lambda name, _: name != F.col("key_col"))
        return F.map_concat(F.coalesce(others, F.create_map().cast("map<string,string>")), F.create_map("key_col", value))

    declared = F.coalesce(F.try_element_at("mysql_type", F.col("key_col")), F.lit("text"))
    return found.select(
        *POSITION, "db", "tbl", "dt", "key_col", "op", "ts",
        key.alias("pk"), with_key(named_image(), key).alias("image"), with_key(F.col("mysql_type"), declared).alias("mysql_type"),
    )


def replay_rejects(store: ReplicaStore, messages: DataFrame, settings: DataFrame) -> DataFrame:
    """Repair and apply refused changes; returns them with ``current``, true where one decides its row.

    They keep their old versions, so newer changes win and a second run alters nothing.
    Repaired changes enter the change log, which takes them out of quarantine.
    """
    spark = store.spark
    rejects = spark.read.schema(REJECTS_SCHEMA).parquet(store.rejects_path)
    path = new_run_dir(spark, "recovered")
    recovered = recovered_changes(messages, rejects, settings)
    recovered.write.parquet(path)
    recovered = spark.read.schema(recovered.schema).parquet(path)
    run = run_name()
    targets = apply_batch(recovered, 0, store, settings, run=run)
    log = unseen(distinct_changes(recovered.select(*CHANGELOG_COLUMNS)), store.changelog_path, run, 0)
    write_once(log, f"{store.changelog_path}/run={run}/batch_id=0")

    listed = distinct_changes(recovered.select(*POSITION, "db", "tbl", "dt", "pk", "op", "ts"))

    def judged(db: str, tbl: str) -> DataFrame:
        own = listed.where((F.col("db") == db) & (F.col("tbl") == tbl))
        stored = store.read_merged(db, tbl).select("_pk", F.col("dt").alias("_dt"), "_ts", "_partition", "_offset", "_pos")
        same_row = (F.col("pk") == F.col("_pk")) & F.col("dt").eqNullSafe(F.col("_dt"))
        same_version = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_{c}") for c in ("ts", *POSITION)])
        current = F.coalesce(same_version, F.lit(False)).alias("current")
        return own.join(stored, same_row, "left").select("partition", "offset", "db", "tbl", "dt", "pk", "op", "ts", current)

    empty = listed.where(F.lit(False)).select("partition", "offset", "db", "tbl", "dt", "pk", "op", "ts", F.lit(False).alias("current"))
    return reduce(DataFrame.unionByName, [judged(t["db"], t["tbl"]) for t in targets], empty)
