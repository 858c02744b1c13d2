"""Key ranges that follow the data.

A boundary table lists, for each ``dt`` of a replica, the first key of every range:
``dt, as_numbers, first_pk, range``.  The first range of a ``dt`` has no first key and takes
everything below the second.  Keys order as numbers while all live keys of the ``dt`` are
64-bit integers (others come first then), else by code point.  Cut points are keys that
exist, so sparse keys, outliers and text keys fill their ranges like any others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.keys import integer_key
from rowtide.operators.ordering import numbered
from rowtide.session import small_side

BOUNDS_SCHEMA = "dt string, as_numbers boolean, first_pk string, range bigint"

# New ranges are filled to this share, so that they can grow before they are cut again.
FILL = 0.75

# Boundaries are looked up in groups of this many: first the group, then the range.
_GROUP = 256


def order_key(pk: Column, as_numbers: Column) -> Column:
    """What keys are sorted by; equal numbers are sorted by their text."""
    return F.struct(F.when(as_numbers, integer_key(pk)).alias("number"), pk.alias("text"))


def with_range(rows: DataFrame, bounds: DataFrame, pk: str = "_pk", dt: str = "dt", name: str = "_range") -> DataFrame:
    """``rows`` with the range that holds each key; range 0 for a ``dt`` without boundaries."""
    first = order_key(F.col("first_pk"), F.col("as_numbers"))
    in_order = Window.partitionBy("dt").orderBy("first")
    steps = bounds.select("dt", "as_numbers", first.alias("first"), "range")
    groups = (
        steps.withColumn("group", F.floor((F.row_number().over(in_order) - 1) / F.lit(_GROUP)))
        .groupBy("dt", "as_numbers", "group")
        .agg(F.array_sort(F.collect_list(F.struct("first", "range"))).alias("steps"))
        .groupBy(F.col("dt").alias("_b_dt"), F.col("as_numbers").alias("_b_numbers"))
        .agg(F.array_sort(F.collect_list(F.struct(F.col("steps")[0]["first"].alias("first"), "steps"))).alias("_b_groups"))
    )
    joined = rows.join(small_side(groups, bound=bounds), rows[dt].eqNullSafe(F.col("_b_dt")), "left")
    key = order_key(F.col(pk), F.col("_b_numbers"))

    def last(found: Column) -> Column:
        return F.try_element_at(F.filter(found, lambda step: step["first"] <= key), F.lit(-1))

    place = F.coalesce(last(last(F.col("_b_groups"))["steps"])["range"], F.lit(0))
    return joined.select(*[place.alias(name) if c == name else rows[c] for c in rows.columns])


def cut_points(keys: DataFrame, target_rows: int) -> DataFrame:
    """First keys of even pieces of each ``(dt, region)``: ``dt, region, as_numbers, piece, first_pk``.

    ``keys`` has a row for each live key: ``dt, region, as_numbers, pk``.  No piece holds more
    than ``target_rows`` keys.
    """
    number = order_key(F.col("pk"), F.col("as_numbers"))["number"]
    region = ["dt", "region", "as_numbers"]
    placed = numbered(keys.withColumn("number", number), region, ["number", "pk"])
    sizes = placed.groupBy(*[F.col(c).alias(f"_{c}") for c in region]).agg(F.count(F.lit(1)).alias("_n"))
    pieces = F.ceil(F.col("_n") / F.lit(max(1, int(target_rows * FILL))))
    same = F.col("dt").eqNullSafe(F.col("_dt")) & F.col("region").eqNullSafe(F.col("_region"))
    joined = placed.join(small_side(sizes), same)

    def piece(place: Column) -> Column:
        return F.floor(place * pieces / F.col("_n"))

    starts = joined.where((F.col("_place") == 0) | (piece(F.col("_place")) > piece(F.col("_place") - 1)))
    return starts.select(*region, piece(F.col("_place")).alias("piece"), F.col("pk").alias("first_pk"))
