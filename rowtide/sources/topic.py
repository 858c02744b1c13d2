"""Reading the change topic: declared record schema, start offsets, decoding.

The topic is read either from Kafka or from files holding the same seven columns
(Parquet here).  The record schema is always declared, never inferred, so a stream
can start on an empty folder and partition values are never re-typed.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.session import spread

# The seven columns a Kafka source produces, in Kafka's own order and types.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


def start_filter(start: Mapping[int, int] | None) -> Column:
    """Predicate keeping records at or after each partition's start offset.

    Partitions missing from ``start`` are read from their earliest record.  The
    predicate is a plain column expression, so Parquet row groups below the start
    are skipped through min/max statistics.
    """
    if not start:
        return F.lit(True)
    cond = None
    for part, first in sorted(start.items()):
        term = (F.col("partition") != F.lit(int(part))) | (F.col("offset") >= F.lit(int(first)))
        cond = term if cond is None else cond & term
    return cond


def read_topic(spark: SparkSession, path: str, start: Mapping[int, int] | None = None) -> DataFrame:
    """Bounded read of a topic stored as Parquet files with the record schema.

    The start filter is applied at the scan (row groups below it are skipped); a
    topic stored in too few row groups to occupy the cluster is spread out.
    """
    return spread(spark.read.schema(RECORD_SCHEMA).parquet(path).where(start_filter(start)))


def window_offsets(messages: DataFrame, start: datetime, end: datetime) -> dict[int, tuple[int, int | None]]:
    """The offsets each partition reached at two moments: ``{partition: (first, end)}``.

    A moment stands for the lowest offset that arrived at or after it, whatever timestamps follow.
    ``end`` is None where nothing arrived that late; partitions without a first offset are left out.
    Only two numbers for each partition reach Spark's driver.
    """
    arrived = F.unix_micros("timestamp")

    def reached(moment: datetime) -> Column:
        micros = (moment - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)
        return F.min(F.when(arrived >= F.lit(micros), F.col("offset")))

    found = messages.groupBy("partition").agg(reached(start).alias("first"), reached(end).alias("end")).collect()
    return {r["partition"]: (r["first"], r["end"]) for r in found if r["first"] is not None}


def read_topic_window(spark: SparkSession, path: str, start: datetime, end: datetime) -> DataFrame:
    """Bounded read of what arrived between two moments (aware datetimes), records unchanged.

    The moments become an offset range for each partition, so adjoining windows share no record
    and miss none, even where timestamps run backwards.  The ranges are filters on the scan.
    """
    spans = window_offsets(spark.read.schema(RECORD_SCHEMA).parquet(path), start, end)
    inside = F.lit(False)
    for part, (first, last) in sorted(spans.items()):
        span = (F.col("partition") == part) & (F.col("offset") >= first)
        inside = inside | (span if last is None else span & (F.col("offset") < last))
    return spread(spark.read.schema(RECORD_SCHEMA).parquet(path).where(inside))


def read_kafka_window(spark: SparkSession, servers: str, topic: str, start: datetime, end: datetime) -> DataFrame:
    """The same window read from Kafka, which looks the offsets up itself."""
    reader = spark.read.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    for name, moment in (("startingTimestamp", start), ("endingTimestamp", end)):
        reader = reader.option(name, str(int(moment.timestamp() * 1000)))
    return reader.option("startingOffsetsByTimestampStrategy", "latest").load().select(*RECORD_COLUMNS)


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file, so the file stream source can follow it.

    The file source lists folders; a bare file path is refused, a glob is listed.
    """
    return path[:-1] + "[" + path[-1] + "]"


def read_topic_stream(
    spark: SparkSession,
    path: str,
    start: Mapping[int, int] | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a topic folder (or file) with the record schema.

    A batch takes at most so many files or bytes; a single larger file is still one batch.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    return reader.parquet(path).where(start_filter(start))


def read_kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Streaming read from Kafka; needs the spark-sql-kafka package on the classpath.

    ``starting_offsets`` takes Kafka's JSON form (``{"topic":{"0":42}}``) or
    ``earliest``/``latest``.  Only the first run uses it: a restarted query resumes
    from its checkpoint.  If the topic no longer holds the next offsets, the query
    fails instead of skipping them; ``options`` can say otherwise.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*RECORD_COLUMNS)


def decoded_text(col: Column | str = "value") -> Column:
    """Record bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def decode_value(messages: DataFrame) -> DataFrame:
    """``partition``, ``offset`` and the decoded ``value`` of every record."""
    return messages.select("partition", "offset", decoded_text("value").alias("value"))


def dedupe_records(messages: DataFrame) -> DataFrame:
    """One record per topic position; copies from at-least-once delivery are equal."""
    return messages.dropDuplicates(["topic", "partition", "offset"])
