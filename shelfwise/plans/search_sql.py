"""Reference SQL (DuckDB dialect) for search scoring, paging, totals and facets.

Brute force on purpose: every logged request is paired with every catalog
material and scored in full, so the statements state the results without
any of the candidate pruning the DataFrame plans use.  Single-search
statements answer the earliest valid logged request, as the jobs do.
"""

from __future__ import annotations

from shelfwise.operators.catalog_sql import (CATALOG_COLUMNS, CATALOG_CTES, EDGE, NESTED_CTES, TOKEN,
                                             result_columns)


def js_trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{EDGE}+|{EDGE}+$', '', 'g')"


GROUPS = "('video', 'audio', 'image', 'text', 'all')"

REQUEST_CTES = CATALOG_CTES + f"""
, reqs AS (
  SELECT request_id, asked_at, {js_trim('text')} AS qtext, {js_trim('url')} AS qurl, text, url,
    CASE WHEN lower({js_trim('types')}) IN {GROUPS} THEN lower({js_trim('types')}) END AS type_group,
    CASE WHEN lower({js_trim('types')}) NOT IN {GROUPS}
          AND len(list_filter(list_transform(string_split(types, ','), lambda t: lower({js_trim('t')})), lambda t: t <> '')) > 0
         THEN list_filter(list_transform(string_split(types, ','), lambda t: lower({js_trim('t')})), lambda t: t <> '') END AS suffixes,
    CASE WHEN len(licenses) > 0 THEN list_transform(licenses, lambda x: lower(x)) END AS lic,
    CASE WHEN len(languages) > 0 THEN list_transform(languages, lambda x: lower(x)) END AS langs,
    CASE WHEN len(content_languages) > 0 THEN list_transform(content_languages, lambda x: lower(x)) END AS clangs,
    CASE WHEN lower(content_extension) IN ('plain', 'webvtt', 'dfxp') THEN lower(content_extension) END AS ext,
    CASE WHEN len(provider_ids) > 0 THEN provider_ids END AS pids,
    CASE WHEN lower(sort_by) IN ('creation_date', 'retrieved_date') THEN lower(sort_by) END AS sort_col,
    CASE WHEN "limit" BETWEEN 1 AND 99 THEN "limit" ELSE 20 END AS limit_used,
    CASE WHEN page IS NULL OR page = 0 THEN 1 WHEN page > 0 THEN page END AS page_used,
    CASE WHEN {js_trim('text')} IS NULL OR {js_trim('text')} = '' THEN 'empty_text'
         WHEN page < 0 THEN 'bad_page' ELSE 'ok' END AS status,
    wikipedia, wikipedia_limit
  FROM search_requests
),
first_search AS (SELECT * FROM reqs WHERE status = 'ok' ORDER BY request_id LIMIT 1),
qterms AS (
  SELECT request_id, term, count(*) AS qtf
  FROM (SELECT request_id, unnest(regexp_extract_all(lower(qtext), '{TOKEN}')) AS term FROM reqs WHERE status = 'ok')
  GROUP BY request_id, term
),
unit_scores AS (
  SELECT q.request_id, p.field, p.material_id, p.pos,
         sum(q.qtf * ln(1 + (f.n - t.df + 0.5) / (t.df + 0.5)) * 2.2 * p.tf
             / (p.tf + 1.2 * (0.25 + 0.75 * p.dl / f.avgdl))) AS s
  FROM qterms q
  JOIN postings p ON p.term = q.term
  JOIN term_stats t ON t.field = p.field AND t.term = p.term
  JOIN field_stats f ON f.field = p.field
  GROUP BY q.request_id, p.field, p.material_id, p.pos
),
field_scores AS (
  SELECT request_id, material_id,
         sum(s) FILTER (WHERE field = 'title') AS title,
         avg(s) FILTER (WHERE field = 'contents') AS contents,
         avg(s) FILTER (WHERE field = 'concepts') AS concepts
  FROM unit_scores GROUP BY request_id, material_id
),
ext_stats AS (
  SELECT e.ext,
         ln(1 + ((SELECT count(*) FROM catalog_contents WHERE extension IS NOT NULL)
                 - (SELECT count(*) FROM catalog_contents c WHERE c.extension = e.ext) + 0.5)
              / ((SELECT count(*) FROM catalog_contents c WHERE c.extension = e.ext) + 0.5)) AS gate_idf
  FROM (VALUES ('plain'), ('webvtt'), ('dfxp')) e(ext)
),
gated AS (
  SELECT DISTINCT r.request_id, c.material_id
  FROM reqs r JOIN catalog_contents c ON c.extension = r.ext
  WHERE r.clangs IS NULL OR list_contains(r.clangs, c.language)
),
scored AS (
  SELECT r.request_id, k.material_id,
         COALESCE(fs.title, 0) AS title, COALESCE(fs.contents, 0) AS contents, COALESCE(fs.concepts, 0) AS concepts,
         CASE WHEN k.creation_date >= date_trunc('day', r.asked_at) - INTERVAL 5 YEAR
               AND k.creation_date < date_trunc('day', r.asked_at) + INTERVAL 1 DAY THEN 10.0 ELSE 0.0 END AS recency,
         CASE WHEN g.material_id IS NOT NULL THEN e.gate_idf + CASE WHEN r.clangs IS NOT NULL THEN 1.0 ELSE 0.0 END
              ELSE 0.0 END AS gate
  FROM reqs r CROSS JOIN catalog k
  LEFT JOIN field_scores fs ON fs.request_id = r.request_id AND fs.material_id = k.material_id
  LEFT JOIN ext_stats e ON e.ext = r.ext
  LEFT JOIN gated g ON g.request_id = r.request_id AND g.material_id = k.material_id
  WHERE r.status = 'ok'
),
weighted AS (
  SELECT *, round(title + contents + concepts + recency + gate, 6) AS weight FROM scored
),
hits AS (
  SELECT w.request_id, w.material_id, w.weight, k.creation_date, k.retrieved_date, k.language, k.type,
         k.license_short, k.provider_name, r.sort_col, r.limit_used, r.page_used
  FROM weighted w JOIN reqs r ON r.request_id = w.request_id JOIN catalog k ON k.material_id = w.material_id
  WHERE w.weight >= 5
    AND (r.type_group IS NULL OR r.type_group = 'all' OR k.type = r.type_group)
    AND (r.suffixes IS NULL OR COALESCE(list_bool_or(list_transform(r.suffixes,
           lambda s: ends_with(k.material_url, s) AND length(k.material_url) > length(s))), false))
    AND (r.lic IS NULL
         OR (list_contains(r.lic, 'cc') AND k.license_url IS NOT NULL)
         OR (NOT list_contains(r.lic, 'cc') AND COALESCE(list_contains(r.lic, k.license_short), false)))
    AND (r.pids IS NULL OR COALESCE(list_contains(r.pids, k.provider_id), false))
    AND (r.langs IS NULL OR COALESCE(list_contains(r.langs, k.language), false))
    AND (r.ext IS NULL OR EXISTS (SELECT 1 FROM catalog_contents c WHERE c.material_id = k.material_id
                                  AND c.extension = r.ext AND (r.clangs IS NULL OR list_contains(r.clangs, c.language))))
    AND (COALESCE(r.sort_col, '') <> 'creation_date' OR k.creation_date IS NOT NULL)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY
           CASE WHEN sort_col = 'creation_date' THEN creation_date
                WHEN sort_col = 'retrieved_date' THEN retrieved_date END DESC NULLS LAST,
           weight DESC, material_id ASC) AS rank
  FROM hits
)
"""

SEARCH_BATCH_SQL = REQUEST_CTES + """
SELECT request_id, CAST(rank AS INTEGER) AS rank, material_id, weight FROM ranked
WHERE rank BETWEEN (page_used - 1) * limit_used + 1 AND page_used * limit_used
"""

SEARCH_BATCH_TOTALS_SQL = REQUEST_CTES + """
, counts AS (SELECT request_id, count(*) AS n FROM hits GROUP BY request_id)
SELECT r.request_id, r.status,
       CASE WHEN r.status = 'ok' THEN COALESCE(c.n, 0) END AS total_hits,
       CASE WHEN r.status = 'ok' THEN CAST(ceil(COALESCE(c.n, 0) / r.limit_used) AS BIGINT) END AS total_pages,
       CASE WHEN r.status = 'ok' AND r.page_used > 1 THEN r.page_used - 1 END AS prev_page,
       CASE WHEN r.status = 'ok' AND ceil(COALESCE(c.n, 0) / r.limit_used) > r.page_used THEN r.page_used + 1 END AS next_page
FROM reqs r LEFT JOIN counts c ON c.request_id = r.request_id
"""

FACETS_CTE = """
, facet_raw AS (
  SELECT request_id, 'languages' AS facet, language AS raw FROM hits
  UNION ALL SELECT request_id, 'types', type FROM hits
  UNION ALL SELECT request_id, 'licenses', license_short FROM hits
  UNION ALL SELECT request_id, 'providers', provider_name FROM hits
),
facet_counts AS (
  SELECT request_id, facet, raw, count(*) AS doc_count,
         row_number() OVER (PARTITION BY request_id, facet ORDER BY count(*) DESC, raw ASC) AS rn
  FROM facet_raw WHERE raw IS NOT NULL GROUP BY request_id, facet, raw
)
"""

SEARCH_BATCH_FACETS_SQL = REQUEST_CTES + FACETS_CTE + """
SELECT request_id, facet, CASE WHEN facet = 'providers' THEN lower(raw) ELSE raw END AS key, doc_count
FROM facet_counts WHERE rn <= 10
"""

PAGINATE_SQL = """
SELECT request_id,
       CAST(CASE WHEN "limit" BETWEEN 1 AND 99 THEN "limit" ELSE 20 END AS INTEGER) AS limit_used,
       CAST(CASE WHEN page IS NULL OR page = 0 THEN 1 WHEN page > 0 THEN page END AS INTEGER) AS page_used,
       CASE WHEN page IS NULL OR page >= 0 THEN
         (CAST(CASE WHEN page IS NULL OR page = 0 THEN 1 ELSE page END AS BIGINT) - 1)
         * CASE WHEN "limit" BETWEEN 1 AND 99 THEN "limit" ELSE 20 END + 1 END AS first_rank,
       CASE WHEN page IS NULL OR page >= 0 THEN
         CAST(CASE WHEN page IS NULL OR page = 0 THEN 1 ELSE page END AS BIGINT)
         * CASE WHEN "limit" BETWEEN 1 AND 99 THEN "limit" ELSE 20 END END AS last_rank,
       CASE WHEN page < 0 THEN 'bad_page' ELSE 'ok' END AS status
FROM search_requests
"""

EXPLAIN_SEARCH_SCORES_SQL = REQUEST_CTES + """
SELECT material_id, title, contents, concepts, recency, gate, weight
FROM weighted WHERE request_id = (SELECT request_id FROM first_search)
"""

FILTER_SCORE_SQL = REQUEST_CTES + """
SELECT material_id, weight FROM weighted
WHERE request_id = (SELECT request_id FROM first_search) AND weight >= 5
"""


def _field_sql(field: str) -> str:
    return REQUEST_CTES + f"""
SELECT material_id, {field} AS score FROM field_scores
WHERE request_id = (SELECT request_id FROM first_search) AND {field} IS NOT NULL
"""


SCORE_TITLE_SQL = _field_sql("title")
SCORE_CONTENTS_SQL = _field_sql("contents")
SCORE_CONCEPTS_SQL = _field_sql("concepts")

SCORE_RECENCY_SQL = REQUEST_CTES + """
SELECT k.material_id,
       CASE WHEN k.creation_date >= date_trunc('day', f.asked_at) - INTERVAL 5 YEAR
             AND k.creation_date < date_trunc('day', f.asked_at) + INTERVAL 1 DAY THEN 10.0 ELSE 0.0 END AS recency
FROM catalog k, first_search f
"""

SEARCH_TOTALS_SQL = REQUEST_CTES + """
, n AS (SELECT count(*) AS n FROM hits WHERE request_id = (SELECT request_id FROM first_search))
SELECT n.n AS total_hits, CAST(ceil(n.n / f.limit_used) AS BIGINT) AS total_pages,
       CASE WHEN f.page_used > 1 THEN f.page_used - 1 END AS prev_page,
       CASE WHEN ceil(n.n / f.limit_used) > f.page_used THEN f.page_used + 1 END AS next_page
FROM n, first_search f
"""

SEARCH_FACETS_SQL = REQUEST_CTES + FACETS_CTE + """
SELECT facet, CASE WHEN facet = 'providers' THEN lower(raw) ELSE raw END AS key, doc_count
FROM facet_counts WHERE rn <= 10 AND request_id = (SELECT request_id FROM first_search)
"""

ORDER_BY_SCORE_SQL = REQUEST_CTES + """
SELECT material_id, weight, CAST(row_number() OVER (ORDER BY weight DESC, material_id) AS INTEGER) AS rank
FROM hits WHERE request_id = (SELECT request_id FROM first_search)
"""

QUERY_SQL = {
    "search_batch": SEARCH_BATCH_SQL,
    "search_batch_totals": SEARCH_BATCH_TOTALS_SQL,
    "search_batch_facets": SEARCH_BATCH_FACETS_SQL,
    "paginate": PAGINATE_SQL,
    "explain_search_scores": EXPLAIN_SEARCH_SCORES_SQL,
    "filter_score": FILTER_SCORE_SQL,
    "score_title": SCORE_TITLE_SQL,
    "score_contents": SCORE_CONTENTS_SQL,
    "score_concepts": SCORE_CONCEPTS_SQL,
    "score_recency": SCORE_RECENCY_SQL,
    "search_totals": SEARCH_TOTALS_SQL,
    "search_facets": SEARCH_FACETS_SQL,
}


def _first_with(cond: str) -> str:
    return f"(SELECT * FROM reqs WHERE status = 'ok' AND {cond} ORDER BY request_id LIMIT 1)"


FILTER_TYPE_SQL = REQUEST_CTES + f"""
, pick AS (SELECT COALESCE((SELECT type_group FROM {_first_with('type_group IS NOT NULL')}), 'all') AS g)
SELECT k.material_id FROM catalog k, pick WHERE pick.g = 'all' OR k.type = pick.g
"""

FILTER_SUFFIX_SQL = REQUEST_CTES + f"""
, pick AS (SELECT suffixes FROM {_first_with('suffixes IS NOT NULL')})
SELECT k.material_id FROM catalog k
WHERE NOT EXISTS (SELECT 1 FROM pick)
   OR COALESCE(list_bool_or(list_transform((SELECT suffixes FROM pick),
        lambda s: ends_with(k.material_url, s) AND length(k.material_url) > length(s))), false)
"""

FILTER_LICENSES_SQL = REQUEST_CTES + f"""
, pick AS (SELECT lic FROM {_first_with('lic IS NOT NULL')})
SELECT k.material_id FROM catalog k
WHERE NOT EXISTS (SELECT 1 FROM pick)
   OR (list_contains((SELECT lic FROM pick), 'cc') AND k.license_url IS NOT NULL)
   OR (NOT list_contains((SELECT lic FROM pick), 'cc')
       AND COALESCE(list_contains((SELECT lic FROM pick), k.license_short), false))
"""

FILTER_PROVIDERS_SQL = REQUEST_CTES + f"""
, pick AS (SELECT pids FROM {_first_with('pids IS NOT NULL')})
SELECT k.material_id FROM catalog k
WHERE NOT EXISTS (SELECT 1 FROM pick) OR COALESCE(list_contains((SELECT pids FROM pick), k.provider_id), false)
"""

FILTER_LANGUAGES_SQL = REQUEST_CTES + f"""
, pick AS (SELECT langs FROM {_first_with('langs IS NOT NULL')})
SELECT k.material_id FROM catalog k
WHERE NOT EXISTS (SELECT 1 FROM pick) OR COALESCE(list_contains((SELECT langs FROM pick), k.language), false)
"""

FILTER_CONTENTS_SQL = REQUEST_CTES + f"""
, pick AS (SELECT ext, clangs FROM {_first_with('ext IS NOT NULL')})
SELECT k.material_id FROM catalog k
WHERE NOT EXISTS (SELECT 1 FROM pick)
   OR EXISTS (SELECT 1 FROM catalog_contents c, pick p WHERE c.material_id = k.material_id AND c.extension = p.ext
              AND (p.clangs IS NULL OR list_contains(p.clangs, c.language)))
"""

SCORE_CONTENT_GATE_SQL = REQUEST_CTES + f"""
, pick AS (SELECT * FROM {_first_with('ext IS NOT NULL')})
SELECT DISTINCT c.material_id, e.gate_idf + CASE WHEN p.clangs IS NOT NULL THEN 1.0 ELSE 0.0 END AS gate
FROM pick p JOIN ext_stats e ON e.ext = p.ext JOIN catalog_contents c ON c.extension = p.ext
WHERE p.clangs IS NULL OR list_contains(p.clangs, c.language)
"""

ORDER_BY_DATE_SQL = REQUEST_CTES + f"""
, pick AS (SELECT COALESCE((SELECT request_id FROM {_first_with('sort_col IS NOT NULL')}),
                           (SELECT request_id FROM first_search)) AS request_id)
SELECT h.material_id, h.weight, CAST(row_number() OVER (
         ORDER BY CASE WHEN COALESCE(h.sort_col, 'retrieved_date') = 'creation_date' THEN h.creation_date
                       ELSE h.retrieved_date END DESC NULLS LAST, h.weight DESC, h.material_id) AS INTEGER) AS rank
FROM hits h WHERE h.request_id = (SELECT request_id FROM pick)
"""

QUERY_SQL.update({
    "filter_type": FILTER_TYPE_SQL,
    "filter_suffix": FILTER_SUFFIX_SQL,
    "filter_licenses": FILTER_LICENSES_SQL,
    "filter_providers": FILTER_PROVIDERS_SQL,
    "filter_languages": FILTER_LANGUAGES_SQL,
    "filter_contents": FILTER_CONTENTS_SQL,
    "score_content_gate": SCORE_CONTENT_GATE_SQL,
    "order_by_score": ORDER_BY_SCORE_SQL,
    "order_by_date": ORDER_BY_DATE_SQL,
})


_CONTENTS = "CASE WHEN f.ext IS NULL THEN NULL ELSE list_filter(m.contents, lambda c: c.extension = f.ext) END"
_WIKIPEDIA = ("CASE WHEN COALESCE(f.wikipedia, false) THEN CASE WHEN f.wikipedia_limit > 0 "
              "THEN m.wikipedia[1:f.wikipedia_limit] ELSE m.wikipedia END END")

SEARCH_MATERIALS_SQL = REQUEST_CTES + NESTED_CTES + f"""
SELECT {result_columns('CAST(r.rank AS INTEGER)', 'r.weight', _CONTENTS, _WIKIPEDIA)}
FROM ranked r JOIN first_search f ON f.request_id = r.request_id JOIN catalog_full m ON m.material_id = r.material_id
WHERE r.rank BETWEEN (f.page_used - 1) * f.limit_used + 1 AND f.page_used * f.limit_used
"""

WITH_CONTENTS_SQL = REQUEST_CTES + NESTED_CTES + f"""
, f AS (SELECT * FROM {_first_with('ext IS NOT NULL')})
SELECT m.material_id, CASE WHEN f.ext IS NULL THEN NULL
       ELSE list_filter(m.contents, lambda c: c.extension = f.ext) END AS contents
FROM catalog_full m LEFT JOIN f ON true
"""

WITH_CONCEPTS_SQL = REQUEST_CTES + NESTED_CTES + f"""
, f AS (SELECT * FROM {_first_with('wikipedia_limit IS NOT NULL')})
SELECT m.material_id, CASE WHEN (SELECT wikipedia_limit FROM f) > 0
       THEN m.wikipedia[1:(SELECT wikipedia_limit FROM f)] ELSE m.wikipedia END AS wikipedia
FROM catalog_full m
"""

GET_MATERIALS_SQL = REQUEST_CTES + NESTED_CTES + f"""
, f AS (SELECT * FROM {_first_with('wikipedia IS NOT NULL')}),
ids AS (SELECT DISTINCT material_id FROM material_changes WHERE material_id IS NOT NULL)
SELECT {result_columns('CAST(NULL AS INTEGER)', '1.0', _CONTENTS, _WIKIPEDIA)}
FROM catalog_full m LEFT JOIN f ON true WHERE m.material_id IN (SELECT material_id FROM ids)
"""

DELETE_MATERIALS_SQL = CATALOG_CTES + NESTED_CTES + f"""
SELECT {CATALOG_COLUMNS} FROM catalog_full
WHERE material_id NOT IN (SELECT material_id FROM material_changes
                          WHERE lower(trim(op)) = 'delete' AND material_id IS NOT NULL)
"""

QUERY_SQL.update({
    "search_materials": SEARCH_MATERIALS_SQL,
    "with_contents": WITH_CONTENTS_SQL,
    "with_concepts": WITH_CONCEPTS_SQL,
    "get_materials": GET_MATERIALS_SQL,
    "delete_materials": DELETE_MATERIALS_SQL,
})
