"""Loading the input tables of a folder: the topic, settings, snapshot and catalog.

Every job takes the folder as an argument; tables are ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators.changes import accepted_changes
from rowtide.session import spread
from rowtide.sources.topic import read_topic


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The change topic, read with its declared record schema."""
    return read_topic(spark, table_path(folder, "binlog_messages"))


def settings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "table_settings"))


def snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(folder, "order_snapshot")))


def source_columns(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "source_columns"))


def changes(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted changes of the folder's topic, keyed with the folder's settings."""
    return accepted_changes(messages(spark, folder), settings(spark, folder))
