"""Reference SQL (DuckDB dialect) for the catalog health reports."""

from __future__ import annotations

from shelfwise.operators.catalog_sql import CATALOG_CTES, REJECT_MATERIALS_SQL
from shelfwise.plans.search_sql import REQUEST_CTES

PROVIDER_COVERAGE_SQL = REQUEST_CTES + """
, per_material AS (
  SELECT k.material_id, k.provider_id, k.provider_name, k.license_url,
         EXISTS (SELECT 1 FROM catalog_contents c WHERE c.material_id = k.material_id) AS has_contents,
         EXISTS (SELECT 1 FROM catalog_concepts c WHERE c.material_id = k.material_id) AS has_concepts
  FROM catalog k
)
SELECT provider_id, provider_name, count(*) AS materials,
       CAST(sum(CASE WHEN has_contents THEN 1 ELSE 0 END) AS BIGINT) AS with_contents,
       CAST(sum(CASE WHEN has_concepts THEN 1 ELSE 0 END) AS BIGINT) AS with_concepts,
       CAST(sum(CASE WHEN license_url IS NOT NULL AND license_url <> '' THEN 1 ELSE 0 END) AS BIGINT) AS licensed
FROM per_material GROUP BY provider_id, provider_name
"""

UNMATCHED_SEARCH_REQUESTS_SQL = REQUEST_CTES + """
, matched AS (
  SELECT DISTINCT q.request_id FROM qterms q JOIN term_stats t ON t.term = q.term
),
counts AS (SELECT request_id, count(*) AS n FROM hits GROUP BY request_id)
SELECT r.request_id, r.qtext, COALESCE(c.n, 0) AS total_hits
FROM reqs r LEFT JOIN counts c ON c.request_id = r.request_id
WHERE r.status = 'ok' AND r.request_id NOT IN (SELECT request_id FROM matched)
"""

ACCOUNT_FOR_MATERIALS_SQL = CATALOG_CTES + f"""
, reasons AS (
  SELECT id, 'unlinked' AS reason FROM oer_materials
  WHERE id NOT IN (SELECT material_id FROM edges WHERE material_id IS NOT NULL)
  UNION
  SELECT id, 'no_concept_row' FROM oer_materials
  WHERE id NOT IN (SELECT material_id FROM concept_rows WHERE material_id IS NOT NULL)
  UNION
  SELECT material_id, reason FROM ({REJECT_MATERIALS_SQL})
)
SELECT o.id, o.id IN (SELECT material_id FROM catalog) AS in_catalog,
       CASE WHEN o.id IN (SELECT material_id FROM catalog) THEN []
            ELSE (SELECT list(r.reason ORDER BY r.reason) FROM reasons r WHERE r.id = o.id) END AS reasons
FROM (SELECT DISTINCT id FROM oer_materials WHERE id IS NOT NULL) o
"""

RELATED_CONCEPTS_SQL = CATALOG_CTES + """
, listed AS (
  SELECT DISTINCT material_id, json_extract_string(source_json, '$.value[' || pos || '].secUri') AS concept
  FROM concept_positions
),
sizes AS (SELECT concept, count(*) AS n FROM listed WHERE concept IS NOT NULL GROUP BY concept),
pairs AS (
  SELECT a.concept, b.concept AS related, count(*) AS shared
  FROM listed a JOIN listed b ON a.material_id = b.material_id AND a.concept <> b.concept GROUP BY ALL
),
ties AS (
  SELECT p.*, p.shared / (x.n + y.n - p.shared) AS overlap
  FROM pairs p JOIN sizes x ON x.concept = p.concept JOIN sizes y ON y.concept = p.related
)
SELECT concept, related, CAST(row_number() OVER (PARTITION BY concept ORDER BY overlap DESC, shared DESC, related)
                              AS INTEGER) AS rank, shared, overlap
FROM ties QUALIFY rank <= 10
"""

QUERY_SQL = {"provider_coverage": PROVIDER_COVERAGE_SQL, "unmatched_search_requests": UNMATCHED_SEARCH_REQUESTS_SQL,
             "account_for_materials": ACCOUNT_FOR_MATERIALS_SQL, "related_concepts": RELATED_CONCEPTS_SQL}
