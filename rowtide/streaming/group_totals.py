"""Totals per group of one replicated table, kept current from the change stream.

A batch compares the rows it changes with how they stood before: what a row added to its old
group is taken out, what it adds now goes to its new one.  Rows and totals are both kept as
replicas, so a batch reads and rewrites only the key ranges that it touches.

The new totals of a batch are written to ``updates`` before anything is applied.  A retried
batch finds them there, and applying rows or totals again changes nothing, so a crash at
any point neither loses nor doubles a change.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.operators.changes import IDENTITY, VERSION, accepted_changes
from rowtide.operators.versions import latest_per_key
from rowtide.session import is_complete, spread
from rowtide.streaming.replicate import apply_batch, run_name
from rowtide.tables.replica import ReplicaStore, stored_column, to_stored

TOTAL = "decimal(38,0)"


def whole_number(text: Column) -> Column:
    """The text as a 64-bit whole number; null for any other text."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))


def group_key(group: Column) -> Column:
    """A key for each group; the null group has one of its own."""
    return F.coalesce(F.concat(F.lit("="), group), F.lit(""))


def total_changes(incoming: DataFrame, stored: DataFrame, group: str, sums: list[str]) -> DataFrame:
    """What newer versions of rows add to each group's totals: ``group, n_rows`` and ``sums``.

    Both sides are stored rows, at most one for each key.  Versions that are not newer than the
    stored one change nothing.
    """
    new, old = incoming.alias("new"), stored.alias("old")
    same = (F.col("new._pk") == F.col("old._pk")) & F.col("new.dt").eqNullSafe(F.col("old.dt"))
    versions = [F.struct(*[F.col(f"{side}.{c}") for c in ("_ts", "_partition", "_offset", "_pos")]) for side in ("new", "old")]
    newer = F.col("old._pk").isNull() | (versions[0] > versions[1])

    def share(side: str, sign: int) -> Column:
        numbers = [whole_number(F.col(f"{side}.`{stored_column(c)}`")).cast("decimal(20,0)") for c in sums]
        return F.struct(
            (~F.col(f"{side}._deleted")).alias("counts"),
            F.col(f"{side}.`{stored_column(group)}`").alias("group"),
            F.lit(sign).alias("n_rows"),
            F.array(*[n if sign > 0 else -n for n in numbers]).alias("numbers"),
        )

    shares = new.join(old, same, "left").where(newer).select(F.explode(F.array(share("new", 1), share("old", -1))).alias("s"))
    totals = [F.coalesce(F.sum(F.col("s.numbers")[i]), F.lit(0)).cast(TOTAL).alias(c) for i, c in enumerate(sums)]
    return shares.where("s.counts").groupBy(F.col("s.group").alias(group)).agg(F.sum("s.n_rows").alias("n_rows"), *totals)


def new_totals(changed: DataFrame, totals: ReplicaStore, db: str, tbl: str, group: str, sums: list[str]) -> DataFrame:
    """The totals of the groups in ``changed`` after the change, and their next ``version``."""
    keyed = changed.withColumn("pk", group_key(F.col(group))).withColumn("dt", F.lit(None).cast("string"))
    names = ["n_rows", *sums]
    stored = totals.read_touched(db, tbl, keyed, [stored_column(c) for c in names]).alias("old")
    joined = keyed.alias("new").join(stored, F.col("new.pk") == F.col("old._pk"), "left")

    def total(name: str) -> Column:
        before = F.coalesce(F.col(f"old.`{stored_column(name)}`").cast(TOTAL), F.lit(0))
        return (F.col(f"new.`{name}`") + before).cast("bigint" if name == "n_rows" else TOTAL).alias(name)

    version = (F.coalesce("old._ts", F.lit(0)) + 1).alias("version")
    return joined.select(F.col(f"new.`{group}`").alias(group), *map(total, names), version)


def _as_changes(updates: DataFrame, group: str, names: list[str]) -> DataFrame:
    """New totals as changes of a replica with a row for each group; empty groups are deleted."""
    image = F.create_map(*[x for c in (group, *names) for x in (F.lit(c), F.col(f"`{c}`").cast("string"))])
    return updates.select(
        group_key(F.col(f"`{group}`")).alias("pk"),
        F.lit(None).cast("string").alias("dt"),
        F.col("version").alias("ts"),
        F.lit(0).alias("partition"),
        F.lit(0).cast("bigint").alias("offset"),
        F.lit(0).alias("pos"),
        F.when(F.col("n_rows") == 0, "DELETE").otherwise("UPDATE").alias("op"),
        image.alias("image"),
    )


def start_group_totals(
    source: DataFrame,
    settings: DataFrame,
    root: str,
    checkpoint: str,
    table: tuple[str, str],
    group: str,
    sums: list[str],
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start keeping, for each value of column ``group``, the live rows and the sums of ``sums``.

    ``source`` streams topic records and ``table`` names the ``(db, tbl)`` to follow.  Texts that
    are not 64-bit whole numbers add nothing to a sum.
    """
    spark, series, (db, tbl) = source.sparkSession, run_name(checkpoint), table
    rows, totals = ReplicaStore(spark, f"{root}/rows"), ReplicaStore(spark, f"{root}/totals")
    columns = [stored_column(c) for c in (group, *sums)]

    def apply(changes: DataFrame, batch_id: int) -> None:
        folder = f"{root}/updates/run={series}/batch_id={batch_id}"
        if not is_complete(spark, folder):
            newest = latest_per_key(changes.select(*IDENTITY, *VERSION, "op", "image"))
            changed = total_changes(to_stored(newest, columns), rows.read_touched(db, tbl, newest, columns), group, sums)
            new_totals(changed, totals, db, tbl, group, sums).write.mode("overwrite").parquet(folder)
        apply_batch(changes, batch_id, rows, settings, "delete_insert", run=series)
        updates = _as_changes(spark.read.parquet(folder), group, ["n_rows", *sums])
        totals.apply(db, tbl, updates, [group, "n_rows", *sums], [None], "delete_insert", batch_id, run=series)

    def run(batch: DataFrame, batch_id: int) -> None:
        own = (F.col("db") == db) & (F.col("tbl") == tbl)
        changes = accepted_changes(spread(batch), settings).where(own).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not changes.isEmpty():
                apply(changes, batch_id)
        finally:
            changes.unpersist()

    writer = source.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "20 seconds"})).start()


def read_group_totals(spark: SparkSession, root: str, table: tuple[str, str], group: str, sums: list[str]) -> DataFrame:
    """The current totals: ``group, n_rows`` and ``sums``, one row for each group with live rows."""
    live = ReplicaStore(spark, f"{root}/totals").read_live(*table)
    if live is None:
        return spark.createDataFrame([], f"`{group}` string, n_rows bigint" + "".join(f", `{c}` {TOTAL}" for c in sums))
    row = F.col("row")
    return live.select(
        row[group].alias(group), row["n_rows"].cast("bigint").alias("n_rows"), *[row[c].cast(TOTAL).alias(c) for c in sums]
    )
