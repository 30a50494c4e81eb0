"""Reference SQL (DuckDB dialect) for the keyed table operations as the jobs apply them."""

from __future__ import annotations

from shelfwise.operators.changes_sql import VALIDATE_CHANGES_SQL

SELECT_WHERE_SQL = """
SELECT * FROM oer_materials WHERE (language = 'sl' AND type = 'pdf') OR language = 'hr'
"""

COUNT_WHERE_SQL = """
SELECT count(*) AS count FROM oer_materials WHERE (language = 'sl' AND type = 'pdf') OR language = 'hr'
"""

UPDATE_WHERE_SQL = """
SELECT id, title, description, creation_date, retrieved_date, type, mimetype,
       CASE WHEN language = 'EN' THEN 'en' ELSE language END AS language, license
FROM oer_materials
"""

DELETE_WHERE_SQL = "SELECT * FROM oer_materials WHERE NOT COALESCE(license = '', false)"

SELECT_JSON_KEY_SQL = """
SELECT seq, op, material_id, record, changed_at FROM material_changes
WHERE json_valid(record) AND json_type(record) = 'OBJECT'
  AND json_type(record, '$.language') = 'VARCHAR' AND json_extract_string(record, '$.language') = 'en'
"""

RUN_SQL_SQL = "SELECT language, count(*) AS materials FROM oer_materials WHERE id >= 0 GROUP BY language"

_PUT_ROWS = "WITH classified AS (" + VALIDATE_CHANGES_SQL + """),
puts AS (
  SELECT c.seq, c.material_id AS id, m.record FROM classified c
  JOIN (SELECT DISTINCT ON (seq) seq, record FROM material_changes) m ON m.seq = c.seq
  WHERE c.status = 'ok' AND c.op = 'put'
),
rows AS (
  SELECT id, seq,
         json_extract_string(record, '$.title') AS title, json_extract_string(record, '$.description') AS description,
         TRY_CAST(json_extract_string(record, '$.creation_date') AS TIMESTAMPTZ) AS creation_date,
         TRY_CAST(json_extract_string(record, '$.retrieved_date') AS TIMESTAMPTZ) AS retrieved_date,
         json_extract_string(record, '$.type') AS type, json_extract_string(record, '$.mimetype') AS mimetype,
         json_extract_string(record, '$.language') AS language, json_extract_string(record, '$.license') AS license
  FROM puts
)
"""

INSERT_ROWS_SQL = _PUT_ROWS + """
, firsts AS (SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)
SELECT id, title, description, creation_date, retrieved_date, type, mimetype, language, license FROM oer_materials
UNION ALL
SELECT id, title, description, creation_date, retrieved_date, type, mimetype, language, license FROM firsts
WHERE id NOT IN (SELECT id FROM oer_materials)
"""

QUERY_SQL = {
    "select_where": SELECT_WHERE_SQL,
    "count_where": COUNT_WHERE_SQL,
    "update_where": UPDATE_WHERE_SQL,
    "delete_where": DELETE_WHERE_SQL,
    "select_json_key": SELECT_JSON_KEY_SQL,
    "run_sql": RUN_SQL_SQL,
    "insert_rows": INSERT_ROWS_SQL,
}
