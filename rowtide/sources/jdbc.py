"""Reading a source table over JDBC in parallel key ranges, to seed a replica.

Spark splits ``[lower, upper]`` of the numeric key column into ``num_partitions``
ranges and reads them in parallel; rows outside the bounds are still read by the
first and last range.  The result is stored like every replica: all columns as
strings.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    key_col: str,
    lower: int,
    upper: int,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Schema and rows of one source table, read in ``num_partitions`` key ranges."""
    return spark.read.jdbc(
        url,
        table,
        column=key_col,
        lowerBound=int(lower),
        upperBound=int(upper),
        numPartitions=int(num_partitions),
        properties=dict(properties or {}),
    )


def stringified(df: DataFrame) -> DataFrame:
    """Every column as a nullable string, the replica storage form."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
