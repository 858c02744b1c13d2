"""Key texts as integers, and key ranges for replica layout."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rows a key range should hold when its width is chosen from the data.
DEFAULT_TARGET_ROWS = 1_000_000


def integer_key(pk: Column) -> Column:
    """The key as a 64-bit integer when its text is a base-10 integer, else null."""
    return F.when(pk.rlike(r"^-?[0-9]+\z"), pk.try_cast("bigint"))


def range_index(pk: Column, width: int | None) -> Column:
    """``floor(key / width)`` for integer keys; null without a width or an integer key."""
    if not width:
        return F.lit(None).cast("bigint")
    return F.floor(integer_key(pk).cast("decimal(20,0)") / F.lit(int(width))).cast("bigint")


def key_range(dt: Column, key: Column, width: int) -> Column:
    """``<dt>-<floor(key / width)>``, or just the number when ``dt`` is null."""
    bucket = F.floor(key.cast("decimal(20,0)") / F.lit(int(width))).cast("bigint")
    return F.when(key.isNotNull(), F.concat_ws("-", dt, bucket.cast("string")))


def range_width(n_rows: int, min_key: int, max_key: int, target_rows: int = DEFAULT_TARGET_ROWS) -> int:
    """Width giving about ``target_rows`` keys per range: ``ceil(span / ceil(n / target))``.

    Never below ``target_rows``, so a table created from a small first batch does
    not get a range per key.
    """
    parts = max(1, math.ceil(n_rows / target_rows))
    span = max_key - min_key + 1
    return max(int(target_rows), math.ceil(span / parts))
