"""Positions in a sorted order, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.session import new_run_dir, small_side

# ``monotonically_increasing_id`` keeps the partition above this many bits, the row's number below.
_ROW_BITS = 33


def numbered(rows: DataFrame, groups: list[str], order: list[str], name: str = "_place") -> DataFrame:
    """``rows`` with the position from 0 that each has in its group, sorted by ``order``.

    A window over the group would sort all of it in one task.  Here ranges of the order are
    sorted side by side and written; a summary with one row for each range and group then tells
    how many rows of the group come before.  ``groups`` may hold nulls; ties get any order.
    """
    spark = rows.sparkSession
    by = [F.col(c) for c in [*groups, *order]]
    placed = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_id", F.monotonically_increasing_id())
    path = new_run_dir(spark, "ordered")
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path).withColumn("_part", F.shiftright("_id", _ROW_BITS))
    pieces = placed.groupBy("_part", *groups).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    renamed = [F.col(c).alias(f"_of_{c}") for c in groups]
    pieces = small_side(pieces.select(F.col("_part").alias("_in_part"), *renamed, "_first", "_before"))
    same = F.col("_part") == F.col("_in_part")
    for column in groups:
        same = same & F.col(column).eqNullSafe(F.col(f"_of_{column}"))
    place = (F.col("_id") - F.col("_first") + F.col("_before")).alias(name)
    return placed.join(pieces, same).select(*rows.columns, place)
