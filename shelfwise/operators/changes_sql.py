"""Reference SQL (DuckDB dialect) for classifying the change log."""

from __future__ import annotations

from shelfwise.operators.catalog_sql import license_ok

_OBJECT = "(rec IS NOT NULL AND json_type(rec) = 'OBJECT')"
_WIKI_OK = ("(json_type(rec, '$.wikipedia') = 'ARRAY' AND len(list_filter(json_extract(rec, '$.wikipedia[*]'), "
            "lambda x: json_type(x) <> 'OBJECT')) = 0)")

VALIDATE_CHANGES_SQL = f"""
WITH once AS (
  SELECT DISTINCT ON (seq) seq, lower(trim(op)) AS op, material_id,
         CASE WHEN json_valid(record) THEN record END AS rec
  FROM material_changes
),
parsed AS (
  SELECT seq, op, {_OBJECT} AS is_object,
         COALESCE(material_id, CASE WHEN {_OBJECT} THEN TRY_CAST(json_extract(rec, '$.material_id') AS BIGINT) END)
           AS material_id,
         CASE WHEN {_OBJECT} THEN json_extract_string(rec, '$.title') END AS title,
         CASE WHEN {_OBJECT} THEN json_extract_string(rec, '$.license') END AS license,
         CASE WHEN {_OBJECT} THEN {_WIKI_OK} ELSE false END AS wiki_ok
  FROM once
)
SELECT seq, op, material_id,
  CASE WHEN op NOT IN ('put', 'patch', 'delete') THEN 'bad_op'
       WHEN op IN ('put', 'patch') AND NOT COALESCE(is_object, false) THEN 'bad_json'
       WHEN material_id IS NULL THEN 'no_id'
       WHEN op = 'put' AND (title IS NULL OR NOT wiki_ok OR NOT {license_ok('license')}) THEN 'bad_record'
       ELSE 'ok' END AS status
FROM parsed
"""

QUERY_SQL = {"validate_changes": VALIDATE_CHANGES_SQL}
