"""Reference SQL (DuckDB dialect) shared by the jobs' own SQL statements of results.

Each job module keeps its statement beside its code; these fragments state once
how records become accepted changes.  Tables are visible as views named after
the input files (``binlog_messages``, ``table_settings`` ...).
"""

# Records decoded, checked as JSON objects and split into envelope fields.
ENVELOPES_CTE = r"""
_msg AS (
  SELECT "partition", "offset", "timestamp", topic, TRY(decode(value)) AS txt
  FROM binlog_messages
), _obj AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS j
  FROM _msg
), envelopes AS (
  SELECT "partition", "offset", "timestamp", txt,
         j->>'$.type' AS type, upper(j->>'$.type') AS op,
         j->>'$.database' AS database, j->>'$.table' AS "table",
         json_type(j, '$.database') = 'VARCHAR' AND json_type(j, '$.table') = 'VARCHAR' AS named,
         CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.ts' AS BIGINT) END AS ts,
         CASE WHEN json_type(j, '$.es') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.es' AS BIGINT) END AS es,
         TRY(json_transform(j->'$.data', '["MAP(VARCHAR, VARCHAR)"]')) AS data,
         TRY(json_transform(j->'$.old', '["MAP(VARCHAR, VARCHAR)"]')) AS old,
         TRY(json_transform(j->'$.mysqlType', '"MAP(VARCHAR, VARCHAR)"')) AS mysql_type,
         TRY(json_transform(j->'$.sqlType', '"MAP(VARCHAR, INTEGER)"')) AS sql_type,
         j->>'$.sql' AS sql
  FROM _obj WHERE j IS NOT NULL
), dml AS (
  SELECT * FROM envelopes WHERE op IN ('INSERT', 'UPDATE', 'DELETE')
)"""

# Row images of row-change records, routed to logical tables and keyed.
KEYED_ROWS_CTE = ENVELOPES_CTE + r""",
_rows AS (
  SELECT "partition", "offset", "timestamp", op, database, "table", ts, es, mysql_type, sql_type, old,
         (coalesce(named, false) AND ts IS NOT NULL) AS well_formed,
         generate_subscripts(data, 1) - 1 AS pos, unnest(data) AS row
  FROM dml
), _based AS (
  SELECT *, regexp_replace("table", '_new\z', '') AS _base FROM _rows
), _routed AS (
  SELECT *, database AS db,
         CASE WHEN regexp_matches(_base, '^(.*)_([0-9]+)\z') THEN regexp_extract(_base, '^(.*)_([0-9]+)\z', 1) ELSE _base END AS tbl,
         CASE WHEN regexp_matches(_base, '^(.*)_([0-9]+)\z') THEN regexp_extract(_base, '^(.*)_([0-9]+)\z', 2) END AS dt
  FROM _based
), keyed_rows AS (
  SELECT r.*, coalesce(s.key_col, 'id') AS key_col, r.row[coalesce(s.key_col, 'id')] AS pk
  FROM _routed r
  LEFT JOIN (SELECT DISTINCT db, tbl, key_col FROM table_settings WHERE key_col IS NOT NULL) s
    ON r.db = s.db AND r.tbl = s.tbl
)"""

# Accepted changes, one per topic position and row image.
ACCEPTED_CTE = KEYED_ROWS_CTE + r""",
accepted AS (
  SELECT DISTINCT ON ("partition", "offset", pos)
         *, map_from_entries(list_filter(map_entries(row),
              lambda e: e.value IS NOT NULL AND list_contains(map_keys(mysql_type), e.key))) AS image
  FROM keyed_rows WHERE well_formed AND pk IS NOT NULL
)"""

# Newest change per identity, and the live rows it leaves.
LATEST_CTE = ACCEPTED_CTE + r""",
latest AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY db, tbl, dt, pk
                             ORDER BY ts DESC, "partition" DESC, "offset" DESC, pos DESC) = 1
), live AS (
  SELECT db, tbl, dt, pk, ts, image AS row FROM latest WHERE op <> 'DELETE'
)"""

# The same with numbered databases folded into one: ``shop_01.orders_05`` is ``shop.orders``, ``01_05``.
_TABLE_SHARD = r"""CASE WHEN regexp_matches(_base, '^(.*)_([0-9]+)\z') THEN regexp_extract(_base, '^(.*)_([0-9]+)\z', 2) END"""
_DATABASE_SHARD = _TABLE_SHARD.replace("_base", "database")
FOLDED_LATEST_CTE = LATEST_CTE.replace(
    "database AS db,", r"regexp_replace(database, '_[0-9]+\z', '') AS db,"
).replace(f"{_TABLE_SHARD} AS dt", f"nullif(concat_ws('_', {_DATABASE_SHARD}, {_TABLE_SHARD}), '') AS dt")


def with_ctes(ctes: str, body: str) -> str:
    """A statement made of shared CTEs followed by a final SELECT."""
    return "WITH " + ctes.strip() + "\n" + body.strip()
