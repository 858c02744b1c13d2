"""Routing physical database and table names to logical tables and shards.

Rules:

- a shadow table written by an online schema change ends in ``_new``; exactly one
  such suffix is removed, only at the very end and case-sensitively;
- a name that then ends in ``_<digits>`` is a shard: the digits (leading zeros kept)
  are the shard value ``dt`` and the part before the underscore is the logical name;
- a database may be sharded the same way; the replicator folds it when asked to.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored at the true end of the text (\z), not before a final line break.
_SHADOW_SUFFIX = r"_new\z"
_SHARD_SUFFIX = r"(?s)^(.*)_([0-9]+)\z"

SAFE_NAME = re.compile(r"^[A-Za-z0-9][A-Za-z0-9_$-]{0,127}$")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def base_table(table: Column | str) -> Column:
    """Table name with one trailing ``_new`` removed."""
    return F.regexp_replace(_c(table), _SHADOW_SUFFIX, "")


def shard_of(name: Column | str) -> Column:
    """Digits after the last underscore when the name ends in ``_<digits>``, else null."""
    c = _c(name)
    return F.when(c.rlike(_SHARD_SUFFIX), F.regexp_extract(c, _SHARD_SUFFIX, 2))


def unsharded(name: Column | str) -> Column:
    """The name without a trailing ``_<digits>`` shard suffix."""
    c = _c(name)
    return F.when(c.rlike(_SHARD_SUFFIX), F.regexp_extract(c, _SHARD_SUFFIX, 1)).otherwise(c)


def logical_table(table: Column | str) -> Column:
    """Logical table of a physical table name: shadow suffix, then shard suffix removed."""
    return unsharded(base_table(table))


def table_shard(table: Column | str) -> Column:
    """Shard value ``dt`` of a physical table name, or null when unsharded."""
    return shard_of(base_table(table))


def routed_database(database: Column | str) -> Column:
    """Logical database when sharded databases are folded (``shop_01`` -> ``shop``)."""
    return unsharded(database)


def database_and_table_shard(database: Column | str, table: Column | str) -> Column:
    """``dt`` joining database shard and table shard with ``_``, skipping a missing one."""
    parts = F.array_compact(F.array(shard_of(database), table_shard(table)))
    return F.when(F.size(parts) > 0, F.array_join(parts, "_"))


def is_safe_name(name: str | None) -> bool:
    """True when ``name`` can be used as one folder name without escaping."""
    return bool(name) and SAFE_NAME.match(name) is not None


def folder_name(name: str) -> str:
    """Any database or table name as the name of one folder.

    Safe names stay as they are.  In others, a leading underscore (which marks hidden
    folders) and every character but ASCII letters, digits and ``_ $ -`` become ``~`` and
    two hex digits per UTF-8 byte; a result too long for a folder is shortened to a digest.
    """
    if is_safe_name(name):
        return name
    kept = re.compile(r"[A-Za-z0-9_$-]")
    escaped = "".join(
        c if kept.match(c) and (i or c != "_") else "".join(f"~{b:02x}" for b in c.encode("utf-8", "surrogatepass"))
        for i, c in enumerate(name)
    )
    if 0 < len(escaped) <= 200:
        return escaped
    return "~" + hashlib.sha256(name.encode("utf-8", "surrogatepass")).hexdigest()
