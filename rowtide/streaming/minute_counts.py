"""Continuous change counts per table and minute of source time.

State lives in Parquet files partitioned by day of the minute, not in the stream's
memory, so no record is dropped for being late: a late change counts in its own (old)
minute.  A batch only adds files, and a minute's total is the sum over batches, so no
crash can lose a count.  Every batch also writes the new totals of the minutes that it
changed to ``updates``, for followers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.operators.changes import POSITION, accepted_changes, distinct_changes
from rowtide.streaming.replicate import run_name, unseen, write_once

_COUNTS_SCHEMA = "db string, tbl string, window_start timestamp, n bigint, n_deletes bigint, day string"
_WINDOW = ["db", "tbl", "window_start"]


def minute_of(ts_ms) -> F.Column:
    return F.timestamp_millis(ts_ms - F.pmod(ts_ms, F.lit(60_000)))


def batch_counts(changes: DataFrame) -> DataFrame:
    return changes.groupBy("db", "tbl", minute_of(F.col("ts")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("op") == "DELETE", 1)).alias("n_deletes")
    )


def add_batch(spark: SparkSession, root: str, counts: DataFrame, own: str) -> None:
    """Add one batch's counts, then write the new totals of the minutes it changed.

    Both folders are written once, so a retried batch changes nothing.
    """
    day = F.date_format("window_start", "yyyy-MM-dd")
    write_once(counts.withColumn("day", day), f"{root}/counts/{own}", partition_by="day")
    mine = spark.read.schema(_COUNTS_SCHEMA).parquet(f"{root}/counts/{own}")
    days = [r["day"] for r in mine.select("day").distinct().collect()]
    if days:
        stored = spark.read.schema(_COUNTS_SCHEMA).parquet(f"{root}/counts").where(F.col("day").isin(days))
        write_once(_totals(stored.join(mine.select(*_WINDOW), _WINDOW, "left_semi")), f"{root}/updates/{own}")


def start_minute_counts(
    source: DataFrame,
    settings: DataFrame,
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the per-minute count stream over streaming topic records.

    The positions of counted changes are kept in ``counted``, so a record that is
    delivered again, in whatever batch, counts once.
    """
    spark, series = source.sparkSession, run_name(checkpoint)

    def run(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        changes = distinct_changes(accepted_changes(batch, settings).select(*POSITION, "db", "tbl", "ts", "op"))
        own = f"run={series}/batch_id={batch_id}"
        write_once(unseen(changes, f"{root}/counted", series, batch_id), f"{root}/counted/{own}")
        add_batch(spark, root, batch_counts(spark.read.schema(changes.schema).parquet(f"{root}/counted/{own}")), own)

    writer = source.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "20 seconds"})).start()


def _totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_WINDOW).agg(F.sum("n").alias("n"), F.sum("n_deletes").alias("n_deletes"))


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """Changes and deletes per table and minute, over all batches so far."""
    return _totals(spark.read.schema(_COUNTS_SCHEMA).parquet(f"{root}/counts"))
