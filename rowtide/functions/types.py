"""Source column types: precision, scale and sign from MySQL type texts, and the
Spark type of the typed replica view.

All of it is column expressions, so type catalogs of any size are described in
parallel and the typed view is a plain projection with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PS = r"^(decimal|numeric)\s*\(\s*([0-9]+)\s*,\s*([0-9]+)\s*\)"
_BARE_DECIMAL = r"^(decimal|numeric)(\s|$)"
_NAME_N = r"^[a-z_ ]*[a-z]\s*\(\s*([0-9]+)\s*\)"
_UNSIGNED = r"(^|[^a-z0-9_])unsigned([^a-z0-9_]|$)"

# java.sql.Types codes used by the mapping below.
BIT, BOOLEAN, TINYINT, SMALLINT, INTEGER, BIGINT = -7, 16, -6, 5, 4, -5
FLOAT, REAL, DOUBLE, NUMERIC, DECIMAL = 6, 7, 8, 2, 3
DATE, TIMESTAMP = 91, 93
BINARY, VARBINARY, LONGVARBINARY, BLOB = -2, -3, -4, 2004


def _norm(text: Column) -> Column:
    return F.lower(F.trim(text))


def precision(text: Column) -> Column:
    t = _norm(text)
    return (
        F.when(t.rlike(_DECIMAL_PS), F.regexp_extract(t, _DECIMAL_PS, 2).try_cast("int"))
        .when(t.rlike(_BARE_DECIMAL), F.lit(38))
        .when(t.rlike(_NAME_N), F.regexp_extract(t, _NAME_N, 1).try_cast("int"))
        .otherwise(F.lit(0))
    )


def scale(text: Column) -> Column:
    t = _norm(text)
    return (
        F.when(t.rlike(_DECIMAL_PS), F.regexp_extract(t, _DECIMAL_PS, 3).try_cast("int"))
        .when(t.rlike(_BARE_DECIMAL), F.lit(18))
        .otherwise(F.lit(0))
    )


def signed(text: Column) -> Column:
    return ~_norm(text).rlike(_UNSIGNED)


def spark_type(text: Column, jdbc_type: Column) -> Column:
    """Lower-case Spark type name for a source column type text and JDBC code."""
    p, s, unsigned = precision(text), scale(text), ~signed(text)
    j = jdbc_type
    decimal = (
        F.when(p == 0, F.lit("decimal(38,18)"))
        .when(p > 38, F.lit("string"))
        .otherwise(F.format_string("decimal(%d,%d)", p, s))
    )
    return (
        F.when(_norm(text) == "json", F.lit("string"))
        .when(j == BIT, F.when(p <= 1, F.lit("boolean")).otherwise(F.lit("bigint")))
        .when(j == BOOLEAN, F.lit("boolean"))
        .when(j.isin(TINYINT, SMALLINT), F.lit("int"))
        .when(j == INTEGER, F.when(unsigned, F.lit("bigint")).otherwise(F.lit("int")))
        .when(j == BIGINT, F.when(unsigned, F.lit("decimal(20,0)")).otherwise(F.lit("bigint")))
        .when(j == FLOAT, F.lit("float"))
        .when(j.isin(REAL, DOUBLE), F.lit("double"))
        .when(j.isin(NUMERIC, DECIMAL), decimal)
        .when(j == DATE, F.lit("date"))
        .when(j == TIMESTAMP, F.lit("timestamp_ntz"))
        .when(j.isin(BINARY, VARBINARY, LONGVARBINARY, BLOB), F.lit("binary"))
        .otherwise(F.lit("string"))
    )


def typed(text: Column, type_name: str, charset: str = "ISO-8859-1") -> Column:
    """Stored text converted to ``type_name``; text that does not convert is null.

    Binary columns take the bytes of the text's characters in ``charset``.
    """
    if type_name == "string":
        return text
    if type_name == "binary":
        encoded = F.encode(text, charset)
        return F.when(text.rlike(r"^[\x00-\xFF]*\z"), encoded) if charset == "ISO-8859-1" else encoded
    return text.try_cast(type_name)


_SPACES = r"^\s*"
_WHOLE_NUMBER = _SPACES + r"[+-]?[0-9]+\s*\z"
_NUMBER = _SPACES + r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
_MOMENT = _SPACES + r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\s*\z"


def strictly_typed(text: Column, type_name: str) -> Column:
    """Stored text converted to ``type_name`` only if it is written as a value of that type.

    Spark's own casts also take texts such as ``yes``, ``1.5`` for an integer, ``Infinity`` or a
    year alone.  Here those are null, like numbers out of range and dates that do not exist.
    """
    if type_name in ("string", "binary"):
        return typed(text, type_name)
    if type_name == "boolean":
        return F.when(text.isin("1", "true"), True).when(text.isin("0", "false"), False)
    if type_name in ("int", "bigint"):
        return F.when(text.rlike(_WHOLE_NUMBER), F.trim(text).try_cast(type_name))
    if type_name in ("date", "timestamp_ntz"):
        moment = F.when(text.rlike(_MOMENT), F.trim(text).try_cast("timestamp_ntz"))
        return moment.cast("date") if type_name == "date" else moment
    return F.when(text.rlike(_NUMBER), F.trim(text).try_cast(type_name))
