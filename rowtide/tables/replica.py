"""Replica storage on plain Parquet, one folder per logical table.

Layout under a root folder::

    <root>/<db>/<tbl>/dt=<shard>/_range=<k>/*.parquet  replica (dt null: unsharded)
    <root>/<db>/<tbl>/_layout/                      key-range width and column list
    <root>/<db>/<tbl>/_ranges/<n>/                  boundaries of key ranges cut by amount of data
    <root>/_side/<db>/<tbl>/batch_id=<n>/           merge-on-read side table
    <root>/_folds/<db>/<tbl>/                        batches folded into the replica
    <root>/_changelog/batch_id=<n>/                  accepted changes per batch
    <root>/_rejects/batch_id=<n>/                    refused records per batch
    <root>/_metrics/batch_id=<n>/                    change counts per batch
    <root>/_maintenance/<db>/<tbl>/                  rewrites that carry no data change

A replica row holds every source column as a nullable string, the key text
``_pk``, its version ``_ts, _partition, _offset, _pos`` and ``_deleted``.  Deleted
rows stay as tombstones so an older change arriving late cannot revive them; readers
hide them.  Each shard is split into key ranges (``_range = floor(key / width)``
for integer keys, one range otherwise), so a batch rewrites only the
``(dt, _range)`` partitions it touches, by dynamic partition overwrite, keeping
the newer of stored and incoming versions; replaying any batch is harmless.  The
width comes from the table's settings or is chosen once, when the table is
created, from the keys of its first batch.  ``fit_ranges`` replaces the fixed width by
boundaries that follow the data (see ``tables.ranges``), for keys of any kind.

What this gives up against a transactional table format: a partition swap is not
atomic across partitions and readers are not isolated from it.  Run one writer per
table and compact between batches.  Before partitions are replaced, their new
content is written aside in full; the next write to the table puts back whatever a
crash left missing.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from rowtide.functions.keys import DEFAULT_TARGET_ROWS, integer_key, range_index
from rowtide.functions.naming import folder_name
from rowtide.operators.changes import STRATEGIES
from rowtide.operators.versions import latest_per_key
from rowtide.session import complete_folders, new_run_dir, partition_folder, remove_written, small_side
from rowtide.tables.ranges import BOUNDS_SCHEMA, cut_points, order_key, with_range

SHARD = "dt"
RANGE = "_range"
META = ["_pk", "_ts", "_partition", "_offset", "_pos", "_deleted"]
_META_TYPES = {
    "_pk": T.StringType(),
    "_ts": T.LongType(),
    "_partition": T.IntegerType(),
    "_offset": T.LongType(),
    "_pos": T.IntegerType(),
    "_deleted": T.BooleanType(),
}
_RESERVED = set(META) | {SHARD, RANGE, "batch_id"}
_LAYOUT_SCHEMA = "range_width bigint, columns array<string>"
_FOLDED_SCHEMA = "run string, batch_id bigint"

_TARGET_SCHEMA = "target_rows bigint, at bigint"

# Ends the name of content written aside that replaces all ranges of its ``dt`` values.
_WHOLE = "-whole"


def stored_column(column: str) -> str:
    """The replica column for a source column; ``~`` sets it apart from the replica's own."""
    return f"{column}~" if column.lower() in _RESERVED or column.endswith("~") else column


def source_column(column: str) -> str:
    """The source column that a replica column holds."""
    return column.removesuffix("~")


def order_columns(columns: Iterable[str], key_col: str | None) -> list[str]:
    """Key column first, then the others by name (code-point order).

    Of names that differ only in case, which mean one column at the source, the first counts.
    """
    cols = sorted({c.lower(): c for c in reversed(list(columns))}.values())
    if key_col in cols:
        cols.remove(key_col)
        cols.insert(0, key_col)
    return cols


def to_stored(
    changes: DataFrame, columns: list[str], width: int | None = None, declared: Iterable[str] = ()
) -> DataFrame:
    """Changes (with ``image``) as replica rows: payload columns plus metadata.

    ``declared`` holds the source columns as these changes spell them.
    """
    deleted = F.col("op") == "DELETE"
    spellings: dict[str, set[str]] = {}
    for name in [*declared, *map(source_column, columns)]:
        spellings.setdefault(name.lower(), set()).add(name)

    def value(column: str) -> Column:
        names = sorted(spellings[source_column(column).lower()])
        return F.coalesce(*[F.try_element_at(F.col("image"), F.lit(n)) for n in names])

    payload = [F.when(~deleted, value(c)).alias(c) for c in columns]
    return changes.select(
        F.col("pk").alias("_pk"),
        *payload,
        F.col("ts").alias("_ts"),
        F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"),
        F.col("pos").alias("_pos"),
        deleted.alias("_deleted"),
        F.col("dt").alias(SHARD),
        range_index(F.col("pk"), width).alias(RANGE),
    )


def align(df: DataFrame, columns: list[str]) -> DataFrame:
    """Stored rows with exactly ``columns`` as payload (missing ones read as null)."""
    have = set(df.columns)
    payload = [F.col(c) if c in have else F.lit(None).cast("string").alias(c) for c in columns]
    rng = F.col(RANGE) if RANGE in have else F.lit(None).cast("bigint").alias(RANGE)
    return df.select(F.col("_pk"), *payload, *[F.col(c) for c in META[1:]], F.col(SHARD), rng)


def payload_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in _RESERVED]


def row_map(columns: list[str]) -> Column:
    """Payload columns as a map of the non-null ones."""
    if not columns:
        return F.create_map().cast("map<string,string>")
    m = F.map_from_arrays(F.array(*[F.lit(source_column(c)) for c in columns]), F.array(*[F.col(c) for c in columns]))
    return F.map_filter(m, lambda k, v: v.isNotNull())


def _in(col: str, values: list) -> Column:
    present = [v for v in values if v is not None]
    cond = F.col(col).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(col).isNull()
    return cond


def parts_filter(parts: list[tuple[str | None, int | None]]) -> Column:
    """Predicate selecting exactly the given ``(dt, _range)`` partitions (prunable)."""
    by_dt: dict = {}
    for dt, rng in parts:
        by_dt.setdefault(dt, []).append(rng)
    cond = F.lit(False)
    for dt, ranges in by_dt.items():
        shard = F.col(SHARD).isNull() if dt is None else F.col(SHARD) == F.lit(dt)
        cond = cond | (shard & _in(RANGE, ranges))
    return cond


def shard_filter(dts: list[str | None]) -> Column:
    """Predicate selecting the given ``dt`` partitions (null selects the unsharded one)."""
    values = [d for d in dts if d is not None]
    cond = F.col(SHARD).isin(values) if values else F.lit(False)
    if any(d is None for d in dts):
        cond = cond | F.col(SHARD).isNull()
    return cond


class ReplicaStore:
    """Replicas, side tables, change log and rejects under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths ---------------------------------------------------------------
    def table_path(self, db: str, tbl: str) -> str:
        return f"{self.root}/{folder_name(db)}/{folder_name(tbl)}"

    def side_path(self, db: str, tbl: str) -> str:
        return f"{self.root}/_side/{folder_name(db)}/{folder_name(tbl)}"

    def folds_path(self, db: str, tbl: str) -> str:
        return f"{self.root}/_folds/{folder_name(db)}/{folder_name(tbl)}"

    @property
    def changelog_path(self) -> str:
        return f"{self.root}/_changelog"

    @property
    def rejects_path(self) -> str:
        return f"{self.root}/_rejects"

    @property
    def metrics_path(self) -> str:
        return f"{self.root}/_metrics"

    def maintenance_path(self, db: str, tbl: str) -> str:
        """Rewrites of one table that carry no data change (one folder per table, so
        concurrent maintenance of different tables never shares an output folder)."""
        return f"{self.root}/_maintenance/{folder_name(db)}/{folder_name(tbl)}"

    def staging_path(self, db: str, tbl: str) -> str:
        return f"{self.root}/_staged/{folder_name(db)}/{folder_name(tbl)}"

    # -- reading -------------------------------------------------------------
    def stored_schema(self, columns: list[str], batch: bool = False) -> T.StructType:
        """Declared schema of stored rows: payload strings, metadata, partition columns."""
        fields = [T.StructField("_pk", T.StringType())]
        fields += [T.StructField(c, T.StringType()) for c in columns]
        fields += [T.StructField(c, _META_TYPES[c]) for c in META[1:]]
        fields += [T.StructField(SHARD, T.StringType()), T.StructField(RANGE, T.LongType())]
        if batch:
            fields += [T.StructField("run", T.StringType()), T.StructField("batch_id", T.LongType())]
        return T.StructType(fields)

    def _read_declared(self, path: str | list[str], columns: list[str], batch: bool = False) -> DataFrame | None:
        """Read stored rows with the declared schema; files lacking newer columns read null.

        Declaring the schema avoids merging the footers of every file of the table
        on each read, and keeps ``dt=07`` the text ``07``.
        """
        try:
            return self.spark.read.schema(self.stored_schema(columns, batch)).parquet(*([path] if isinstance(path, str) else path))
        except AnalysisException:
            return None

    def read_stored(self, db: str, tbl: str) -> DataFrame | None:
        """The replica's stored rows, tombstones included (None when not created yet)."""
        layout = self.read_layout(db, tbl)
        if layout is None:
            return None
        return self._read_declared(self.table_path(db, tbl), layout[1])

    def read_touched(self, db: str, tbl: str, keys: DataFrame, columns: list[str]) -> DataFrame:
        """Stored rows of the key ranges that ``keys`` (``pk, dt``) fall into, with ``columns`` as payload."""
        layout = self.read_layout(db, tbl)
        stored = None if layout is None else self._read_declared(self.table_path(db, tbl), layout[1])
        if stored is None:
            return self.spark.createDataFrame([], self.stored_schema(columns))
        places = keys.select(F.col("pk").alias("_pk"), F.col("dt").alias(SHARD), range_index(F.col("pk"), layout[0]).alias(RANGE))
        return align(stored.where(parts_filter(self.touched_parts(self._placed(db, tbl, places)))), columns)

    def _read_side_batches(self, db: str, tbl: str) -> DataFrame | None:
        layout = self.read_layout(db, tbl)
        if layout is None:
            return None
        return self._read_declared(self.side_path(db, tbl), layout[1], batch=True)

    def read_side(self, db: str, tbl: str) -> DataFrame | None:
        """Side-table rows not yet folded into the replica."""
        side = self._read_side_batches(db, tbl)
        if side is None:
            return None
        try:
            folded = self.spark.read.schema(_FOLDED_SCHEMA).parquet(self.folds_path(db, tbl))
            side = side.join(folded.distinct(), ["run", "batch_id"], "left_anti")
        except AnalysisException:
            pass  # nothing was folded yet
        return side.drop("run", "batch_id")

    def read_merged(self, db: str, tbl: str) -> DataFrame | None:
        """Replica rows merged with its side table at read time, tombstones included."""
        base = self.read_stored(db, tbl)
        side = self.read_side(db, tbl)
        if side is None:
            return base
        cols = payload_columns(side)
        side = align(side, cols)
        if base is None:
            return self._newest(side)
        base = align(base, cols)
        changed = side.select(F.col("_pk").alias("_c_pk"), F.col(SHARD).alias("_c_dt")).distinct()
        keys = small_side(changed)
        if keys is changed:
            return self._newest(base.unionByName(side))
        # Few rows have changes waiting: only these meet them, and the others stay where they are.
        same = (F.col("_pk") == F.col("_c_pk")) & F.col(SHARD).eqNullSafe(F.col("_c_dt"))
        waiting = base.join(keys, same, "left_semi").unionByName(side)
        return base.join(keys, same, "left_anti").unionByName(self._newest(waiting))

    def read_tombstones(self, db: str, tbl: str) -> DataFrame | None:
        """Deleted rows that the replica remembers: ``db, tbl, dt, pk, deleted_ts``."""
        merged = self.read_merged(db, tbl)
        if merged is None:
            return None
        return merged.where(F.col("_deleted")).select(
            F.lit(db).alias("db"),
            F.lit(tbl).alias("tbl"),
            F.col(SHARD).alias("dt"),
            F.col("_pk").alias("pk"),
            F.col("_ts").alias("deleted_ts"),
        )

    def read_live(self, db: str, tbl: str) -> DataFrame | None:
        """Consumers' view: ``db, tbl, dt, pk, ts, row`` of live rows, tombstones hidden."""
        merged = self.read_merged(db, tbl)
        if merged is None:
            return None
        cols = payload_columns(merged)
        return merged.where(~F.col("_deleted")).select(
            F.lit(db).alias("db"),
            F.lit(tbl).alias("tbl"),
            F.col(SHARD).alias("dt"),
            F.col("_pk").alias("pk"),
            F.col("_ts").alias("ts"),
            row_map(cols).alias("row"),
        )

    # -- writing -------------------------------------------------------------
    def _overwrite_partitions(self, rows: DataFrame, path: str, rebalance: bool = True) -> None:
        """Replace exactly the ``(dt, _range)`` partitions present in ``rows``, in one write.

        With ``rebalance``, rows are first rebalanced on the partition columns: AQE
        packs small partitions into one task and splits large ones, so each
        partition gets few, reasonably sized files.
        """
        if rebalance:
            rows = rows.hint("rebalance", SHARD, RANGE)
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(SHARD, RANGE)
            .parquet(path)
        )

    def _replace_partitions(
        self,
        db: str,
        tbl: str,
        rows: DataFrame,
        files_by: str | None = None,
        replaced: list[tuple[str | None, int | None]] | None = None,
        bounds: DataFrame | None = None,
    ) -> None:
        """Replace partitions of an existing replica so that a crash loses nothing.

        Swapping removes old files before new ones arrive, and ``rows`` may read the old
        ones.  So the new content is first written aside in full.  ``files_by`` names a column
        whose values get a file each.  ``replaced`` lists partitions that ``rows`` stand for:
        those that get none of them are emptied.  ``bounds`` become the table's boundaries.
        After the swap the content written aside is removed.
        """
        token = uuid.uuid4().hex + (_WHOLE if replaced else "")
        rows.write.parquet(f"{self.staging_path(db, tbl)}/{token}")
        staged = self.spark.read.schema(rows.schema).parquet(f"{self.staging_path(db, tbl)}/{token}")
        if bounds is not None:
            version = len(complete_folders(self.spark, self.ranges_path(db, tbl)))
            bounds.write.mode("overwrite").parquet(f"{self.ranges_path(db, tbl)}/{version:09d}")
        left = set(replaced or []) - set(self.touched_parts(staged) if replaced else [])
        if files_by:
            staged = staged.repartition(SHARD, RANGE, files_by).drop(files_by)
        self._overwrite_partitions(staged, self.table_path(db, tbl), rebalance=not files_by)
        self._empty_partitions(db, tbl, left)
        remove_written(self.spark, f"{self.staging_path(db, tbl)}/{token}")

    def _empty_partitions(self, db: str, tbl: str, parts: Iterable[tuple[str | None, int | None]]) -> None:
        """Leave partitions without rows.

        Overwriting many partitions in one write only reaches those that get rows, so each of
        these is overwritten on its own, with a file that holds none.
        """
        layout = self.read_layout(db, tbl)
        fields = [f for f in self.stored_schema(layout[1]).fields if f.name not in (SHARD, RANGE)]
        nothing = self.spark.createDataFrame([], T.StructType(fields)).coalesce(1)

        def empty(part: tuple[str | None, int | None]) -> None:
            folder = "/".join(partition_folder(self.spark, c, v) for c, v in zip((SHARD, RANGE), part, strict=True))
            nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
                f"{self.table_path(db, tbl)}/{folder}"
            )

        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(empty, parts))

    def _mark_swapped(self, db: str, tbl: str, tokens: list[str]) -> None:
        done = self.spark.range(1).select(F.lit(True).alias("swapped"))
        for token in tokens:
            done.write.mode("overwrite").parquet(f"{self.staging_path(db, tbl)}/{token}-swapped")

    def restore(self, db: str, tbl: str) -> None:
        """Put back partitions whose swap a crash interrupted.

        Every row has a version, so merging the content written aside with what is stored
        is right whatever happened in between.
        """
        folders = set(complete_folders(self.spark, self.staging_path(db, tbl)))
        tokens = sorted(t for t in folders if not t.endswith("-swapped") and f"{t}-swapped" not in folders)
        layout = self.read_layout(db, tbl)
        if not tokens or layout is None:
            return
        staged = self._read_declared([f"{self.staging_path(db, tbl)}/{t}" for t in tokens], layout[1])
        both, parts = align(staged, layout[1]), self.touched_parts(staged)
        stored, whole = self.read_stored(db, tbl), any(t.endswith(_WHOLE) for t in tokens)
        if whole:
            # Ranges were being cut anew: rows may still lie in partitions that no longer count.
            dts = sorted({dt for dt, _ in parts}, key=str)
            parts = self.touched_parts(stored.where(shard_filter(dts))) if stored is not None else []
        if stored is not None:
            both = both.unionByName(align(stored.where(parts_filter(parts)), layout[1]))
        rows = self._placed(db, tbl, self._newest(both))
        self._replace_partitions(db, tbl, rows, replaced=parts if whole else None)
        self._mark_swapped(db, tbl, tokens)

    @staticmethod
    def _newest(rows: DataFrame) -> DataFrame:
        """The newest stored version of each row."""
        renamed = rows.withColumnsRenamed({"_ts": "ts", "_partition": "partition", "_offset": "offset", "_pos": "pos"})
        latest = latest_per_key(renamed, identity=["_pk", SHARD])
        return latest.withColumnsRenamed({"ts": "_ts", "partition": "_partition", "offset": "_offset", "pos": "_pos"})

    def layout_path(self, db: str, tbl: str) -> str:
        return f"{self.table_path(db, tbl)}/_layout"

    def read_layout(self, db: str, tbl: str) -> tuple[int | None, list[str]] | None:
        """The table's key-range width and column list, or None for a new table."""
        try:
            records = self.spark.read.schema(_LAYOUT_SCHEMA).parquet(self.layout_path(db, tbl))
            row = records.orderBy(F.size("columns").desc()).first()
        except AnalysisException:
            return None
        return None if row is None else (row["range_width"], list(row["columns"] or []))

    def layout(
        self,
        db: str,
        tbl: str,
        proposed_width: int | None = None,
        columns: list[str] | None = None,
        key_col: str | None = None,
    ) -> tuple[int | None, list[str]]:
        """The table's layout, created or widened as needed.

        A new table takes ``proposed_width``; the width never changes afterwards.
        Columns only ever grow: new ones are recorded before any data carrying them
        is written, so readers always declare a superset of the stored columns.  Each
        record is a new file; the longest column list is the current one.
        """
        current = self.read_layout(db, tbl)
        width = (int(proposed_width) if proposed_width else None) if current is None else current[0]
        known = [] if current is None else current[1]
        wanted = order_columns(known + list(columns or []), key_col if current is None else (known[0] if known else key_col))
        if current is None or set(wanted) != set(known):
            merged = known + [c for c in wanted if c not in known]
            self.spark.createDataFrame([(width, merged)], _LAYOUT_SCHEMA).coalesce(1).write.mode("append").parquet(
                self.layout_path(db, tbl)
            )
            known = merged
        return width, known

    def ranges_path(self, db: str, tbl: str) -> str:
        return f"{self.table_path(db, tbl)}/_ranges"

    def read_bounds(self, db: str, tbl: str) -> DataFrame | None:
        """The current boundary table, or None while key ranges have a fixed width."""
        versions = complete_folders(self.spark, self.ranges_path(db, tbl))
        return self.spark.read.schema(BOUNDS_SCHEMA).parquet(f"{self.ranges_path(db, tbl)}/{versions[-1]}") if versions else None

    def _placed(self, db: str, tbl: str, rows: DataFrame) -> DataFrame:
        """Stored rows with the range that the boundary table, if there is one, has for them."""
        bounds = self.read_bounds(db, tbl)
        return rows if bounds is None else with_range(rows, bounds)

    @staticmethod
    def touched_parts(rows: DataFrame) -> list[tuple[str | None, int | None]]:
        """``(dt, _range)`` partitions a set of stored rows falls into (names only)."""
        return [(r[SHARD], r[RANGE]) for r in rows.select(SHARD, RANGE).distinct().collect()]

    def apply(
        self,
        db: str,
        tbl: str,
        changes: DataFrame,
        columns: list[str],
        touched: list[str | None],
        strategy: str,
        batch_id: int,
        key_col: str | None = None,
        range_width: int | None = None,
        run: str = "run",
    ) -> None:
        """Apply one batch of newest-per-key changes to one replica.

        ``changes`` holds one change per identity (deletes included), ``columns`` the
        source columns declared in the batch and ``touched`` its ``dt`` values.
        ``range_width`` is the key-range width to use if the table is new; ``run`` names the
        stream or replay, whose batch numbers start anew.
        """
        if strategy not in STRATEGIES:
            raise ValueError(f"{db}.{tbl}: unknown update strategy {strategy!r}")
        path = self.table_path(db, tbl)
        existed = self.read_layout(db, tbl) is not None
        width, cols = self.layout(
            db, tbl, range_width, sorted(map(stored_column, columns)), stored_column(key_col) if key_col else None
        )
        if strategy == "merge_on_read":
            side = to_stored(changes, cols, width, columns)
            side.write.mode("overwrite").parquet(f"{self.side_path(db, tbl)}/run={run}/batch_id={int(batch_id)}")
            return
        self.restore(db, tbl)
        incoming = self._placed(db, tbl, align(to_stored(changes, cols, width, columns), cols))
        stored = self.read_stored(db, tbl) if existed else None
        if stored is None:
            self._overwrite_partitions(incoming, path)
            return
        parts = self.touched_parts(incoming)
        base = align(stored.where(shard_filter(touched)).where(parts_filter(parts)), cols)
        if strategy == "delete_insert":
            rows = self._delete_insert(base, incoming)
        else:
            rows = self._merge(base, incoming, cols)
        self._replace_partitions(db, tbl, rows)
        self._cut_large_ranges(db, tbl, parts)

    def _delete_insert(self, base: DataFrame, incoming: DataFrame) -> DataFrame:
        """Add the changes and drop every row that a newer one replaces, in one pass.

        Of equal versions the stored one stays.
        """
        both = base.withColumn("_stored", F.lit(True)).unionByName(incoming.withColumn("_stored", F.lit(False)))
        newest_first = [F.desc(c) for c in ["_ts", "_partition", "_offset", "_pos", "_stored"]]
        place = F.row_number().over(Window.partitionBy("_pk", SHARD).orderBy(*newest_first))
        return both.withColumn("_place", place).where(F.col("_place") == 1).drop("_place", "_stored")

    def _merge(self, base: DataFrame, incoming: DataFrame, cols: list[str]) -> DataFrame:
        """Upsert: per identity keep the whole newer row of stored and incoming."""
        s = base.alias("s")
        i = incoming.alias("i")
        joined = s.join(i, (F.col("s._pk") == F.col("i._pk")) & F.col(f"s.{SHARD}").eqNullSafe(F.col(f"i.{SHARD}")), "full_outer")
        sv = F.struct(*[F.col(f"s.{c}") for c in ["_ts", "_partition", "_offset", "_pos"]])
        iv = F.struct(*[F.col(f"i.{c}") for c in ["_ts", "_partition", "_offset", "_pos"]])
        take_new = F.col("i._pk").isNotNull() & (F.col("s._pk").isNull() | (iv > sv))
        out = [F.when(take_new, F.col(f"i.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in ["_pk", *cols, *META[1:], SHARD, RANGE]]
        return joined.select(*out)

    def fold_pending(self, db: str, tbl: str) -> None:
        """Fold every side-table batch written so far into the replica.

        Only the partitions that the side table touches are read and rewritten.  Each
        folded batch is recorded by run and number.
        """
        self.restore(db, tbl)
        side, batches = self.read_side(db, tbl), self._read_side_batches(db, tbl)
        if side is None:
            return
        side = self._placed(db, tbl, side)
        touched = self.touched_parts(side)
        if not touched:
            return
        cols = payload_columns(side)
        both, stored = align(side, cols), self.read_stored(db, tbl)
        if stored is not None:
            both = both.unionByName(align(stored.where(parts_filter(touched)), cols))
        folded = batches.select("run", "batch_id").distinct().collect()
        self._replace_partitions(db, tbl, self._newest(both))
        self.spark.createDataFrame(folded, _FOLDED_SCHEMA).coalesce(1).write.mode("append").parquet(self.folds_path(db, tbl))
        self._cut_large_ranges(db, tbl, touched)

    def delete_keys(self, db: str, tbl: str, keys: DataFrame) -> None:
        """Remove stored rows named by ``keys`` (``pk``, ``dt``, and a newer version
        ``ts, partition, offset, pos``), each within its own shard, leaving tombstones."""
        existed = self.read_layout(db, tbl) is not None
        width, cols = self.layout(db, tbl)
        self.restore(db, tbl)
        stored = self.read_stored(db, tbl) if existed else None
        tomb = keys.select(
            F.col("pk").alias("_pk"),
            F.col("ts").alias("_ts"),
            F.col("partition").alias("_partition"),
            F.col("offset").alias("_offset"),
            F.col("pos").alias("_pos"),
            F.lit(True).alias("_deleted"),
            F.col("dt").alias(SHARD),
            range_index(F.col("pk"), width).alias(RANGE),
        )
        incoming = self._placed(db, tbl, align(tomb, cols))
        if stored is None:
            self._overwrite_partitions(incoming, self.table_path(db, tbl))
            return
        base = align(stored.where(parts_filter(self.touched_parts(incoming))), cols)
        self._replace_partitions(db, tbl, self._delete_insert(base, incoming))

    def tables(self) -> list[tuple[str, str]]:
        """(db, tbl) of replicas under the root, from the batches' metrics."""
        try:
            log = self.spark.read.parquet(self.metrics_path)
        except AnalysisException:
            return []
        return sorted((r["db"], r["tbl"]) for r in log.select("db", "tbl").distinct().collect())

    # -- key ranges that follow the data ---------------------------------------
    def _range_sizes(self, db: str, tbl: str, parts: list[tuple[str | None, int | None]] | None = None) -> DataFrame:
        """Live rows of each stored ``(dt, _range)``, and how many of them have no integer key."""
        stored = self.read_stored(db, tbl)
        live = (stored if parts is None else stored.where(parts_filter(parts))).where(~F.col("_deleted"))
        return live.groupBy(SHARD, RANGE).agg(
            F.count(F.lit(1)).alias("n"), F.count(F.when(integer_key(F.col("_pk")).isNull(), 1)).alias("n_text")
        )

    def fit_ranges(self, db: str, tbl: str, target_rows: int = DEFAULT_TARGET_ROWS) -> None:
        """Cut the key ranges of a replica so that each holds up to ``target_rows`` live rows.

        Later batches keep to the ranges and cut only those that grow too large.  Calling this
        again cuts a ``dt`` anew only where deletes have left too many small ranges (more than
        twice as many as needed), or where its keys have become or ceased to be all integers.
        """
        self.fold_pending(db, tbl)
        if self.read_stored(db, tbl) is None:
            return
        bounds = self.read_bounds(db, tbl)
        known = self.spark.createDataFrame([], BOUNDS_SCHEMA) if bounds is None else bounds
        modes = known.select(F.col(SHARD).alias("_dt"), "as_numbers").distinct()
        per_dt = (
            self._range_sizes(db, tbl)
            .groupBy(SHARD)
            .agg(F.sum("n").alias("n"), F.max("n").alias("most"), F.count(F.lit(1)).alias("ranges"), F.sum("n_text").alias("n_text"))
        )
        enough = 2 * F.ceil(F.col("n") / F.lit(int(target_rows)))
        fits = (F.col("most") <= int(target_rows)) & (F.col("ranges") <= enough) & (F.col("as_numbers") == (F.col("n_text") == 0))
        judged = per_dt.join(modes, F.col(SHARD).eqNullSafe(F.col("_dt")), "left")
        unfit = [r[SHARD] for r in judged.where(~F.coalesce(fits, F.lit(False))).select(SHARD).collect()]
        if unfit:
            self._cut_ranges(db, tbl, self.touched_parts(self.read_stored(db, tbl).where(shard_filter(unfit))), target_rows, True)
        self._record_target(db, tbl, target_rows)

    def _record_target(self, db: str, tbl: str, target_rows: int) -> None:
        if self._target_rows(db, tbl) != int(target_rows):
            record = self.spark.createDataFrame([(int(target_rows), time.time_ns())], _TARGET_SCHEMA).coalesce(1)
            record.write.mode("append").parquet(f"{self.table_path(db, tbl)}/_target")

    def _target_rows(self, db: str, tbl: str) -> int | None:
        """Live rows that a key range may hold, or None while ranges have a fixed width."""
        try:
            row = self.spark.read.schema(_TARGET_SCHEMA).parquet(f"{self.table_path(db, tbl)}/_target").orderBy(F.desc("at")).first()
        except AnalysisException:
            return None
        return row and row["target_rows"]

    def _cut_large_ranges(self, db: str, tbl: str, parts: list[tuple[str | None, int | None]]) -> None:
        """Cut those of ``parts`` that have outgrown the table's target; others stay as they are."""
        target = self._target_rows(db, tbl)
        if target is None:
            return
        sizes = self._range_sizes(db, tbl, parts).where(F.col("n") > target)
        large = [(r[SHARD], r[RANGE]) for r in sizes.collect()]
        if not large:
            return
        bounds = self.read_bounds(db, tbl)
        cut_before = set()
        if bounds is not None:
            found = bounds.where(shard_filter([dt for dt, _ in large])).select(SHARD).distinct()
            cut_before = {r[SHARD] for r in found.collect()}
        for whole in (True, False):
            own = [part for part in large if (part[0] not in cut_before) == whole]
            if own:
                self._cut_ranges(db, tbl, own, target, whole)

    def _cut_ranges(
        self, db: str, tbl: str, parts: list[tuple[str | None, int | None]], target_rows: int, whole: bool
    ) -> None:
        """Cut partitions into even ranges: each on its own, or (``whole``) all of a ``dt`` together."""
        rows = self.read_stored(db, tbl).where(parts_filter(parts))
        bounds = self.read_bounds(db, tbl)
        known = self.spark.createDataFrame([], BOUNDS_SCHEMA) if bounds is None else bounds
        live = rows.where(~F.col("_deleted")).select(F.col(SHARD).alias("_dt"), F.col("_pk").alias("pk"), RANGE)
        if whole:
            modes = live.groupBy("_dt").agg(F.every(integer_key(F.col("pk")).isNotNull()).alias("as_numbers"))
        else:
            modes = known.groupBy(F.col(SHARD).alias("_dt")).agg(F.first("as_numbers").alias("as_numbers"))
        modes = modes.withColumnRenamed("_dt", "_m_dt")
        keys = live.join(small_side(modes), F.col("_dt").eqNullSafe(F.col("_m_dt")), "left").select(
            F.col("_dt").alias(SHARD),
            (F.lit(None).cast("bigint") if whole else F.col(RANGE)).alias("region"),
            F.coalesce("as_numbers", F.lit(False)).alias("as_numbers"),
            "pk",
        )
        cuts = cut_points(keys, target_rows)
        if whole:
            first = F.when(F.col("piece") > 0, F.col("first_pk"))
            new = cuts.select(SHARD, "as_numbers", first.alias("first_pk"), F.col("piece").alias("range"))
            kept = known.where(~F.coalesce(shard_filter(sorted({dt for dt, _ in parts}, key=str)), F.lit(False)))
        else:
            # The first piece keeps its range and lower end; further pieces get new numbers.
            last = known.groupBy(F.col(SHARD).alias("_l_dt")).agg(F.max("range").alias("_last"))
            further = cuts.where(F.col("piece") > 0).join(small_side(last), F.col(SHARD).eqNullSafe(F.col("_l_dt")))
            nth = F.row_number().over(Window.partitionBy(SHARD).orderBy("region", "piece"))
            new = further.select(SHARD, "as_numbers", "first_pk", (F.col("_last") + nth).alias("range"))
            kept = known
        path = new_run_dir(self.spark, "bounds")
        kept.unionByName(new).write.parquet(path)
        new_bounds = self.spark.read.schema(BOUNDS_SCHEMA).parquet(path)
        self._replace_partitions(db, tbl, with_range(rows, new_bounds), replaced=parts if whole else None, bounds=new_bounds)

    def key_ranges(self, db: str, tbl: str) -> DataFrame:
        """Live rows and ranges of each ``dt``: ``dt, n_rows, ranges`` with ``min_pk, max_pk, n_rows`` in key order."""
        bounds = self.read_bounds(db, tbl)
        modes = bounds.groupBy(F.col(SHARD).alias("_dt")).agg(F.first("as_numbers").alias("as_numbers"))
        live = self.read_stored(db, tbl).where(~F.col("_deleted")).select(SHARD, RANGE, "_pk")
        live = live.join(small_side(modes), F.col(SHARD).eqNullSafe(F.col("_dt")), "left")
        key = order_key(F.col("_pk"), F.col("as_numbers"))
        per_range = live.groupBy(SHARD, RANGE).agg(F.min(key).alias("low"), F.max(key).alias("high"), F.count(F.lit(1)).alias("n"))
        listed = F.transform(
            F.array_sort(F.collect_list(F.struct("low", "high", "n"))),
            lambda r: F.struct(r["low"]["text"].alias("min_pk"), r["high"]["text"].alias("max_pk"), r["n"].alias("n_rows")),
        )
        return per_range.groupBy(SHARD).agg(F.sum("n").alias("n_rows"), listed.alias("ranges"))

    # -- maintenance ---------------------------------------------------------
    def purge_tombstones(self, db: str, tbl: str, keep_from: int) -> None:
        """Remove tombstones of rows deleted before ``keep_from`` (ms); everything else stays.

        Only partitions that hold such tombstones are rewritten; those that held nothing else
        end up empty.  A change older than ``keep_from`` that first arrives afterwards is applied.
        """
        self.fold_pending(db, tbl)
        stored = self.read_stored(db, tbl)
        if stored is None:
            return
        old = F.col("_deleted") & (F.col("_ts") < F.lit(int(keep_from)))
        parts = self.touched_parts(stored.where(old))
        if parts:
            self._replace_partitions(db, tbl, stored.where(parts_filter(parts)).where(~old), replaced=parts)

    def compact(self, db: str, tbl: str, num_files: int = 16, dt: str | None = None, only_dt: bool = False) -> None:
        """Rewrite a replica (or one ``dt`` partition) into at most ``num_files`` files per ``dt``.

        The key ranges of a ``dt`` share the files: rows are spread over hash buckets of the
        key within each range, so the partition is written by several tasks.  A range
        needs a file of its own, so a ``dt`` with more ranges than ``num_files`` gets one file
        for each.  A ``dt`` that has no more files than that is left alone, so compacting again
        rewrites nothing.  Rows are unchanged, so the change log gets nothing; the rewrite is
        recorded with ``data_change = false``.
        """
        self.fold_pending(db, tbl)
        stored = self.read_stored(db, tbl)
        if stored is None:
            return
        rows = stored.where(shard_filter([dt])) if only_dt else stored
        files = rows.select(SHARD, RANGE, F.col("_metadata.file_path").alias("_file")).distinct()
        counts = files.groupBy(SHARD, RANGE).agg(F.count(F.lit(1)).alias("_files")).groupBy(SHARD)
        ranges = counts.agg(F.count(F.lit(1)).alias("_ranges"), F.sum("_files").alias("_files"))
        crowded = ranges.where(F.col("_files") > F.greatest("_ranges", F.lit(int(num_files))))
        dts = [r[SHARD] for r in crowded.select(SHARD).collect()]
        if not dts:
            return
        rows, ranges = rows.where(shard_filter(dts)), ranges.where(shard_filter(dts))
        share = F.greatest(F.lit(1), F.floor(F.lit(int(num_files)) / F.col("_ranges")))
        bucket = F.pmod(F.xxhash64("_pk"), share)
        cols = stored.columns
        shared = rows.alias("r").join(ranges.alias("n"), F.col(f"r.{SHARD}").eqNullSafe(F.col(f"n.{SHARD}")))
        shared = shared.select("r.*", bucket.alias("_bucket"))
        self._replace_partitions(db, tbl, shared.select(*cols, "_bucket"), files_by="_bucket")
        record = self.spark.createDataFrame(
            [(db, tbl, dt if only_dt else None, "compact", False, int(num_files))],
            "db string, tbl string, dt string, action string, data_change boolean, num_files int",
        )
        record.write.mode("append").parquet(self.maintenance_path(db, tbl))

    def file_counts(self, db: str, tbl: str) -> DataFrame:
        """Per ``dt``: live rows and data files of the stored replica."""
        stored = self.read_stored(db, tbl)
        if stored is None:
            return self.spark.createDataFrame([], "dt string, n_rows bigint, n_files int")
        stored = stored.select(SHARD, "_deleted", F.input_file_name().alias("_file"))
        return stored.groupBy(SHARD).agg(
            F.count(F.when(~F.col("_deleted"), 1)).alias("n_rows"),
            F.count_distinct("_file").cast("int").alias("n_files"),
        )
