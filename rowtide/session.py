"""Session helpers: where jobs may write, and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A dimension side is broadcast only when it provably has at most this many rows.
BROADCAST_ROW_LIMIT = 100_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir``).  Only a session running in
    local mode, where driver and executors share one machine, gets a fresh local
    folder when the setting is missing; on a cluster the setting is required,
    because executors run on other hosts.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path and _is_local(spark):
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs that write"
        )
    return path.rstrip("/")


def _is_local(spark: SparkSession) -> bool:
    """True for a classic session whose master runs everything on this machine."""
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder, unique to one run of one job."""
    return f"{shared_dir(spark)}/rowtide/{purpose}-{uuid.uuid4().hex[:12]}"


def _file(spark: SparkSession, path: str) -> tuple:
    """A path as the cluster's file system sees it, with that file system."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a write to ``folder`` ended well, which leaves a ``_SUCCESS`` file."""
    files, marker = _file(spark, f"{folder}/_SUCCESS")
    return files.exists(marker)


def complete_folders(spark: SparkSession, parent: str) -> list[str]:
    """Names of the folders under ``parent`` whose writes ended well."""
    files, found = _file(spark, parent)
    if not files.exists(found):
        return []
    names = sorted(entry.getPath().getName() for entry in files.listStatus(found) if entry.isDirectory())
    return [name for name in names if is_complete(spark, f"{parent}/{name}")]


def remove_written(spark: SparkSession, folder: str) -> None:
    """Remove a working folder; only for one that the caller has just written itself."""
    files, found = _file(spark, folder)
    files.delete(found, True)


def partition_folder(spark: SparkSession, column: str, value: object) -> str:
    """The folder name that Spark gives one value of a partition column."""
    names = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return names.getPartitionPathString(column, None if value is None else str(value))


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, bound: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``limit`` rows.

    ``bound`` optionally names a frame with at least as many rows as ``df`` (its
    input before filtering or de-duplication), so the check needs no shuffle.  The
    check reads at most ``limit + 1`` rows.  A larger side is returned unchanged,
    so the join falls back to a shuffle join planned by Catalyst and AQE.
    """
    n = (bound if bound is not None else df).limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over at least ``min_partitions`` tasks when it has fewer.

    A Parquet file is split by row groups, so a file written as one row group is
    read by one task however large the cluster.  Only then are rows redistributed
    (round robin); a scan that already has enough splits, as a large table has, is
    returned unchanged and costs no shuffle.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without access to the RDD layer keep the scan as it is.
        return df
    return df.repartition(target) if splits < target else df
