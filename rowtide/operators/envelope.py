"""Parsing change envelopes and turning them into one change per row image.

Each topic record carries one JSON envelope::

    {"type": "UPDATE", "database": "shop_01", "table": "orders_05", "ts": 1772..,
     "es": 1772.., "data": [{..row image..}], "old": [{..prior values..}],
     "mysqlType": {"col": "varchar(16)"}, "sqlType": {"col": 12}, "sql": "", ...}

The JSON is parsed once per record with ``from_json``; a corrupt-record field marks
records that are not clean objects, and only those few are re-checked.  A generator
(``inline``) keeps Catalyst from copying the parse into every pushed-down filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.sources.topic import decoded_text

DML_OPS = ["INSERT", "UPDATE", "DELETE"]

_ROW = T.MapType(T.StringType(), T.StringType())
_CORRUPT = "_corrupt_record"

# Envelope fields, typed as the producer writes them.  Row images are maps so any
# column set fits; JSON strings come out unquoted and other values as JSON text.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("database", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("es", T.LongType()),
        T.StructField("data", T.ArrayType(_ROW)),
        T.StructField("old", T.ArrayType(_ROW)),
        T.StructField("mysqlType", T.MapType(T.StringType(), T.StringType())),
        T.StructField("sqlType", T.MapType(T.StringType(), T.IntegerType())),
        T.StructField("sql", T.StringType()),
        T.StructField(_CORRUPT, T.StringType()),
    ]
)

# JSON allows only these four whitespace characters before the opening brace.
_OBJECT_START = r"^[\t\n\r ]*\{"


def _is_text(field: str) -> Column:
    """True when a parsed text field was a JSON string, not a number, flag or structure.

    The parser turns those into text.  Only texts that could come from one are looked up again.
    """
    doubtful = F.col(field).rlike(r"^(?:[-0-9\[{]|true\z|false\z)")
    found = F.try_variant_get(F.try_parse_json("value"), f"$.{field}", "variant")
    return F.when(doubtful, F.schema_of_variant(found) == "STRING").otherwise(F.col(field).isNotNull())


def parse_envelope(messages: DataFrame) -> DataFrame:
    """Parse every record's envelope.

    Output columns: ``partition``, ``offset``, ``timestamp``, ``value`` (text),
    ``is_object`` (valid UTF-8 JSON object), the envelope fields ``type``,
    ``database``, ``table``, ``ts``, ``es``, ``data``, ``old``, ``mysql_type``,
    ``sql_type``, ``sql``, and the derived ``op`` (upper-cased type), ``is_dml`` and
    ``well_formed`` (string type, database and table and an integer ts present).
    """
    raw = messages.select(
        "partition",
        "offset",
        "timestamp",
        decoded_text("value").alias("value"),
        F.is_valid_utf8(F.col("value").cast("string")).alias("_utf8"),
    )
    env = F.from_json("value", ENVELOPE_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT})
    parsed = raw.select("*", F.inline_outer(F.array(env)))
    is_object = (
        F.col("value").isNotNull()
        & F.col("_utf8")
        & F.when(F.col(_CORRUPT).isNull(), F.col("value").rlike(_OBJECT_START)).otherwise(
            F.json_object_keys("value").isNotNull()
        )
    )
    op = F.upper("type")
    well_formed = (
        is_object
        & _is_text("type")
        & _is_text("database")
        & _is_text("table")
        & F.col("ts").isNotNull()
    )
    # The derived flags come out of a generator too, so filters on them refer to
    # computed columns instead of repeating the checks.
    flags = F.struct(
        F.coalesce(is_object, F.lit(False)).alias("is_object"),
        op.alias("op"),
        F.coalesce(is_object & op.isin(DML_OPS), F.lit(False)).alias("is_dml"),
        F.coalesce(well_formed, F.lit(False)).alias("well_formed"),
    )
    return parsed.select(
        "partition",
        "offset",
        "timestamp",
        "value",
        "type",
        "database",
        "table",
        "ts",
        "es",
        "data",
        "old",
        F.col("mysqlType").alias("mysql_type"),
        F.col("sqlType").alias("sql_type"),
        "sql",
        F.inline(F.array(flags)),
    )


def dml_messages(parsed: DataFrame) -> DataFrame:
    """Records that are JSON objects with type INSERT, UPDATE or DELETE, any case."""
    return parsed.where(F.col("is_dml"))


def filter_dml(parsed: DataFrame) -> DataFrame:
    """One row per row-change record position: ``partition``, ``offset``, ``op``."""
    return dml_messages(parsed).select("partition", "offset", "op").dropDuplicates(["partition", "offset"])


def explode_rows(parsed: DataFrame) -> DataFrame:
    """One change per element of ``data`` of each row-change record.

    ``pos`` is the element's 0-based index; ``old_row`` is the element of ``old`` at
    the same index (prior values of an UPDATE), when present.  Records with null or
    empty ``data`` give no rows.
    """
    return dml_messages(parsed).select(
        "partition",
        "offset",
        "timestamp",
        "op",
        "database",
        "table",
        "ts",
        "es",
        "mysql_type",
        "sql_type",
        "old",
        "well_formed",
        F.posexplode("data").alias("pos", "row"),
    ).select(
        "*",
        F.try_element_at(F.col("old"), F.col("pos") + 1).alias("old_row"),
    ).drop("old")


def named_image(row: str = "row", mysql_type: str = "mysql_type"):
    """The row image restricted to fields its ``mysqlType`` declares, nulls omitted."""
    return F.map_filter(
        F.col(row),
        lambda k, v: v.isNotNull() & F.coalesce(F.array_contains(F.map_keys(F.col(mysql_type)), k), F.lit(False)),
    )


def non_dml_messages(parsed: DataFrame) -> DataFrame:
    """Schema and other non-row records (DDL, ``QUERY`` ...), one per position."""
    return (
        parsed.where(F.col("is_object") & F.col("type").isNotNull() & ~F.col("is_dml"))
        .select("partition", "offset", "op", "database", "table", "sql", "ts")
        .dropDuplicates(["partition", "offset"])
    )
