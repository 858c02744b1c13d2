"""Version order over changes: newest per key, states in time, histories.

Versions order by ``(ts, partition, offset, pos)``; the highest wins per identity
and a winning DELETE leaves no row.

Keeping the newest change per key is written as ``row_number() == 1`` over the
identity.  Spark plans it as a partial ``WindowGroupLimit`` before the shuffle and a
final one after it, so a key that takes a large share of all changes is reduced to
one row per map task before it is exchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.operators.changes import IDENTITY, POSITION, VERSION


def newest_first() -> list[Column]:
    return [F.col(c).desc() for c in VERSION]


def version_struct() -> Column:
    return F.struct(*[F.col(c) for c in VERSION])


def latest_per_key(changes: DataFrame, identity: list[str] = IDENTITY) -> DataFrame:
    """The change with the highest version for each identity, deletes included."""
    w = Window.partitionBy(*identity).orderBy(*newest_first())
    return changes.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def live_rows(latest: DataFrame) -> DataFrame:
    """Replica rows from newest changes: deletes dropped, ``row`` is the named image."""
    return latest.where(F.col("op") != "DELETE").select(*IDENTITY, "ts", F.col("image").alias("row"))


def live_state(changes: DataFrame) -> DataFrame:
    """One row per live identity: ``db, tbl, dt, pk, ts, row``."""
    return live_rows(latest_per_key(changes.select(*IDENTITY, *VERSION, "op", "image")))


def state_at(changes: DataFrame, as_of: int) -> DataFrame:
    """The replicas as they stood at source time ``as_of`` (changes with ``ts <= as_of``)."""
    return live_state(changes.where(F.col("ts") <= F.lit(as_of)))


def comparable_row(image: Column) -> Column:
    """A map made comparable: its entries sorted by key (maps have no equality)."""
    return F.array_sort(F.map_entries(image))


def net_changes(changes: DataFrame, t1: int, t2: int) -> DataFrame:
    """Identities whose state differs between source times ``t1`` and ``t2``.

    One aggregation computes both states: ``max_by`` with a filter per moment.  It
    combines partially before the shuffle, so hot keys do not concentrate.
    """
    base = changes.where(F.col("ts") <= F.lit(max(t1, t2))).select(
        *IDENTITY,
        version_struct().alias("_v"),
        F.when(F.col("op") != "DELETE", comparable_row(F.col("image"))).alias("_img"),
        (F.col("op") != "DELETE").alias("_live"),
        "ts",
    )
    snap = F.struct("_live", "_img")
    agg = base.groupBy(*IDENTITY).agg(
        F.max_by(F.when(F.col("ts") <= F.lit(t1), snap), F.when(F.col("ts") <= F.lit(t1), F.col("_v"))).alias("_s1"),
        F.max_by(F.when(F.col("ts") <= F.lit(t2), snap), F.when(F.col("ts") <= F.lit(t2), F.col("_v"))).alias("_s2"),
    )
    live1 = F.coalesce(F.col("_s1._live"), F.lit(False))
    live2 = F.coalesce(F.col("_s2._live"), F.lit(False))
    change = (
        F.when(~live1 & live2, "inserted")
        .when(live1 & ~live2, "deleted")
        .when(live1 & live2 & (F.col("_s1._img") != F.col("_s2._img")), "updated")
    )
    return agg.select(*IDENTITY, change.alias("change")).where(F.col("change").isNotNull())


DEFAULT_BUCKET_MS = 60_000

# An identity and a span of time.  ``_dt`` is never null, so plain joins on these columns
# find their rows where the window before them left them.
BUCKET = ["db", "tbl", "_dt", "pk", "_b"]


def shard_key() -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col("dt")), F.lit("")).alias("_dt")


def row_history(changes: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """One interval of validity per INSERT/UPDATE version of each identity.

    ``valid_from`` is the version's ts, ``valid_to`` the ts of the identity's next
    version of any op (null when none).

    A key's history is split into ``bucket_ms`` buckets of source time, so a key
    with a large share of all changes is spread over one group per bucket.  The
    next version inside a bucket comes from a window over the bucket; for a
    bucket's last version it is the first version of the key's next non-empty
    bucket, found over a per-bucket summary whose size is bounded by time span,
    not by the number of changes.
    """
    b = F.floor(F.col("ts") / F.lit(int(bucket_ms))).cast("bigint")
    base = changes.select(*POSITION, *IDENTITY, "ts", "op", "image", shard_key(), b.alias("_b"))
    in_order = Window.partitionBy(*BUCKET).orderBy(*[F.col(c) for c in VERSION])
    # Of records repeated at one topic position, the last is kept: its successor is another version.
    inside = base.withColumn("_next", F.lead(version_struct()).over(in_order)).where(
        F.col("_next").isNull() | (F.col("_next") != version_struct())
    )
    firsts = base.groupBy(*BUCKET).agg(F.min("ts").alias("_first_ts"))
    nexts = firsts.select(
        *BUCKET, F.lead("_first_ts").over(Window.partitionBy(*BUCKET[:-1]).orderBy("_b")).alias("_next_bucket_ts")
    )
    return inside.join(nexts, BUCKET).where(F.col("op") != "DELETE").select(
        *POSITION,
        *IDENTITY,
        F.col("ts").alias("valid_from"),
        F.coalesce("_next.ts", "_next_bucket_ts").alias("valid_to"),
        F.col("image").alias("row"),
    )


def late_changes(changes: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Changes that arrived after a newer version of the same identity.

    For each change, the newest version among changes of its identity that arrived
    strictly earlier is a running maximum over arrival time; the change is late when
    that version is higher than its own, and ``newer_ts`` is that version's ts (the
    greatest ts among all such newer, earlier arrivals).

    The running maximum is split by ``bucket_ms`` buckets of arrival time: a window
    inside each bucket, plus the maximum over the key's earlier buckets from a
    per-bucket summary, so a hot key is spread over many groups.
    """
    arrival = F.unix_micros("timestamp")
    b = F.floor(arrival / F.lit(int(bucket_ms) * 1000)).cast("bigint")
    base = changes.select(
        *POSITION, *IDENTITY, "ts", arrival.alias("_arrival"), b.alias("_b"), shard_key(), version_struct().alias("_v")
    )
    w_in = Window.partitionBy(*BUCKET).orderBy("_arrival").rangeBetween(Window.unboundedPreceding, -1)
    inside = base.withColumn("_max_in", F.max("_v").over(w_in))
    per_bucket = base.groupBy(*BUCKET).agg(F.max("_v").alias("_bmax"))
    w_prev = Window.partitionBy(*BUCKET[:-1]).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prev = per_bucket.select(*BUCKET, F.max("_bmax").over(w_prev).alias("_max_prev"))
    joined = inside.join(prev, BUCKET).withColumn("_newest_before", F.greatest("_max_in", "_max_prev"))
    return (
        joined.where(F.col("_newest_before") > F.col("_v"))
        .select(*POSITION, *IDENTITY, "ts", F.col("_newest_before.ts").alias("newer_ts"))
        .dropDuplicates(POSITION)
    )


def with_previous(
    changes: DataFrame, carried: Column, name: str, earlier_ts: bool = False, bucket_ms: int = DEFAULT_BUCKET_MS
) -> DataFrame:
    """``changes`` with ``carried`` (a struct) of the preceding version of the same identity.

    With ``earlier_ts`` that is the newest version with a strictly lower ts.  Null when there is
    none.  Like the histories above this goes by buckets of source time, so a key with a large
    share of all changes is spread over many groups.
    """
    b = F.floor(F.col("ts") / F.lit(int(bucket_ms))).cast("bigint")
    base = changes.select("*", shard_key(), b.alias("_b"), carried.alias("_carried"))
    if earlier_ts:
        before = Window.partitionBy(*BUCKET).orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
        inside = F.max_by("_carried", version_struct()).over(before)
    else:
        inside = F.lag("_carried").over(Window.partitionBy(*BUCKET).orderBy(*[F.col(c) for c in VERSION]))
    lasts = base.groupBy(*BUCKET).agg(F.max_by("_carried", version_struct()).alias("_last"))
    earlier = F.lag("_last").over(Window.partitionBy(*BUCKET[:-1]).orderBy("_b"))
    joined = base.withColumn("_inside", inside).join(lasts.select(*BUCKET, earlier.alias("_earlier")), BUCKET)
    return joined.select(*changes.columns, F.coalesce("_inside", "_earlier").alias(name))


def lost_changes(changes: DataFrame) -> DataFrame:
    """Updates whose before image contradicts the newest version with a lower ts.

    ``columns`` names the fields of the before image that differ from that version's row; it is
    empty when that version is a DELETE.  An absent field equals null.
    """
    needed = changes.select(*POSITION, *IDENTITY, "ts", "op", "row", "old_row")
    placed = with_previous(needed, F.struct("ts", "op", "row"), "_before", earlier_ts=True)
    before = F.col("_before.row")
    differing = F.filter(
        F.map_keys("old_row"),
        lambda c: ~F.try_element_at(F.col("old_row"), c).eqNullSafe(F.try_element_at(before, c)),
    )
    deleted = F.col("_before.op") == "DELETE"
    columns = F.when(deleted, F.array().cast("array<string>")).otherwise(F.array_sort(differing))
    found = placed.where((F.col("op") == "UPDATE") & F.col("old_row").isNotNull() & F.col("_before").isNotNull())
    found = found.select(*POSITION, *IDENTITY, "ts", F.col("_before.ts").alias("prev_ts"), columns.alias("columns"), deleted.alias("_deleted"))
    return found.where(F.col("_deleted") | (F.size("columns") > 0)).drop("_deleted").distinct()


def value_flow(changes: DataFrame, column: str) -> DataFrame:
    """How rows move between the values of ``column``: ``from_value, to_value, n, mean_ms``.

    Neighbouring versions with one value form a stay.  A move is a stay directly followed by one
    with another value; ``mean_ms`` is the mean time between their starts.  A DELETE ends a stay
    without a move; null is a value of its own.
    """
    versions = changes.select(*IDENTITY, *VERSION, "op", F.try_element_at(F.col("row"), F.lit(column)).alias("value"))
    placed = with_previous(versions, F.struct("op", "value"), "_before")
    live_before = F.coalesce(F.col("_before.op") != "DELETE", F.lit(False))
    starts = placed.where((F.col("op") != "DELETE") & ~(live_before & F.col("value").eqNullSafe(F.col("_before.value"))))
    starts = starts.withColumn("_moved", live_before)
    moves = with_previous(starts, F.struct("ts"), "_start").where("_moved")
    return moves.groupBy(F.col("_before.value").alias("from_value"), F.col("value").alias("to_value")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("ts") - F.col("_start.ts")).alias("mean_ms")
    )
