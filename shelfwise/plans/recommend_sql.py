"""Reference SQL (DuckDB dialect) for recommendation.

Brute force: every bundle request is paired with every catalog material.
``bundle_ctes(source)`` takes a statement producing bundle requests
``(bkey, qurl, type_group, suffixes, lic, langs, clangs, ext, pids,
limit_used, page_used)`` and defines seeds, profiles, profile scores, hits,
the collapse by page and the ranking.
"""

from __future__ import annotations

from shelfwise.operators.catalog_sql import TOKEN
from shelfwise.plans.search_sql import REQUEST_CTES


def bundle_ctes(source: str) -> str:
    return REQUEST_CTES + f"""
, breqs AS ({source}),
seeds AS (
  SELECT bkey, material_id, material_url FROM (
    SELECT b.bkey, k.material_id, k.material_url,
           row_number() OVER (PARTITION BY b.bkey ORDER BY k.material_id) AS rn
    FROM breqs b JOIN catalog k ON k.website_url = b.qurl) WHERE rn <= 100
),
n_seeds AS (SELECT bkey, count(*) AS n FROM seeds GROUP BY bkey),
seed_concepts AS (
  SELECT s.bkey, s.material_id, c.pos, c.sec_name
  FROM seeds s JOIN catalog_concepts c ON c.material_id = s.material_id
  WHERE c.pos < 30 AND c.sec_name IS NOT NULL
),
profile_counts AS (
  SELECT bkey, sec_name, count(*) AS cnt, min(material_id * 1000 + pos) AS first_key
  FROM seed_concepts GROUP BY bkey, sec_name
),
profile AS (
  SELECT p.bkey, p.sec_name, p.cnt, p.cnt / n.n AS boost,
         row_number() OVER (PARTITION BY p.bkey ORDER BY p.cnt DESC, p.first_key) AS rank
  FROM profile_counts p JOIN n_seeds n ON n.bkey = p.bkey
  QUALIFY rank <= 30
),
name_terms AS (
  SELECT sec_name, term, count(*) AS qtf FROM (
    SELECT sec_name, unnest(regexp_extract_all(lower(sec_name), '{TOKEN}')) AS term
    FROM (SELECT DISTINCT sec_name FROM profile)) GROUP BY sec_name, term
),
name_units AS (
  SELECT q.sec_name, p.material_id, p.pos,
         sum(q.qtf * ln(1 + (f.n - t.df + 0.5) / (t.df + 0.5)) * 2.2 * p.tf
             / (p.tf + 1.2 * (0.25 + 0.75 * p.dl / f.avgdl))) AS s
  FROM name_terms q
  JOIN postings p ON p.term = q.term AND p.field = 'concepts'
  JOIN term_stats t ON t.field = p.field AND t.term = p.term
  JOIN field_stats f ON f.field = p.field
  GROUP BY q.sec_name, p.material_id, p.pos
),
name_scores AS (SELECT sec_name, material_id, avg(s) AS s FROM name_units GROUP BY sec_name, material_id),
prof_scores AS (
  SELECT pr.bkey, ns.material_id, sum(pr.boost * ns.s) AS score
  FROM profile pr JOIN name_scores ns ON ns.sec_name = pr.sec_name GROUP BY pr.bkey, ns.material_id
),
rgated AS (
  SELECT DISTINCT b.bkey, c.material_id FROM breqs b JOIN catalog_contents c ON c.extension = b.ext
  WHERE b.clangs IS NULL OR list_contains(b.clangs, c.language)
),
rscored AS (
  SELECT b.bkey, k.material_id,
         round(COALESCE(ps.score, 0)
               + CASE WHEN g.material_id IS NOT NULL
                      THEN e.gate_idf + CASE WHEN b.clangs IS NOT NULL THEN 1.0 ELSE 0.0 END ELSE 0.0 END, 6) AS weight
  FROM breqs b CROSS JOIN catalog k
  LEFT JOIN prof_scores ps ON ps.bkey = b.bkey AND ps.material_id = k.material_id
  LEFT JOIN rgated g ON g.bkey = b.bkey AND g.material_id = k.material_id
  LEFT JOIN ext_stats e ON e.ext = b.ext
),
rhits AS (
  SELECT r.bkey, r.material_id, r.weight, k.website_url, b.limit_used, b.page_used
  FROM rscored r JOIN breqs b ON b.bkey = r.bkey JOIN catalog k ON k.material_id = r.material_id
  WHERE r.weight >= 5
    AND NOT EXISTS (SELECT 1 FROM seeds s WHERE s.bkey = r.bkey AND s.material_url = k.material_url)
    AND (b.type_group IS NULL OR b.type_group = 'all' OR k.type = b.type_group)
    AND (b.suffixes IS NULL OR COALESCE(list_bool_or(list_transform(b.suffixes,
           lambda s: ends_with(k.material_url, s) AND length(k.material_url) > length(s))), false))
    AND (b.lic IS NULL
         OR (list_contains(b.lic, 'cc') AND k.license_url IS NOT NULL)
         OR (NOT list_contains(b.lic, 'cc') AND COALESCE(list_contains(b.lic, k.license_short), false)))
    AND (b.pids IS NULL OR COALESCE(list_contains(b.pids, k.provider_id), false))
    AND (b.langs IS NULL OR COALESCE(list_contains(b.langs, k.language), false))
    AND (b.ext IS NULL OR EXISTS (SELECT 1 FROM catalog_contents c WHERE c.material_id = k.material_id
                                  AND c.extension = b.ext AND (b.clangs IS NULL OR list_contains(b.clangs, c.language))))
),
rcollapsed AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bkey, website_url ORDER BY weight DESC, material_id) AS rn
                 FROM rhits) WHERE rn = 1
),
rranked AS (
  SELECT *, row_number() OVER (PARTITION BY bkey ORDER BY weight DESC, material_id) AS rank FROM rcollapsed
)
"""


ALL_PAGES = """
SELECT DISTINCT website_url AS bkey, website_url AS qurl, NULL::VARCHAR AS type_group, NULL::VARCHAR[] AS suffixes,
       NULL::VARCHAR[] AS lic, NULL::VARCHAR[] AS langs, NULL::VARCHAR[] AS clangs, NULL::VARCHAR AS ext,
       NULL::BIGINT[] AS pids, 20 AS limit_used, 1 AS page_used
FROM catalog WHERE website_url IS NOT NULL
"""

LOGGED_BUNDLES = """
SELECT request_id AS bkey, qurl, type_group, suffixes, lic, langs, clangs, ext, pids, limit_used, page_used
FROM reqs WHERE url IS NOT NULL AND page_used IS NOT NULL
"""

RECOMMEND_ALL_BUNDLES_SQL = bundle_ctes(ALL_PAGES) + """
SELECT bkey AS website_url, CAST(rank AS INTEGER) AS rank, material_id, weight FROM rranked WHERE rank <= 20
"""

BUNDLE_CONCEPT_PROFILES_SQL = bundle_ctes(ALL_PAGES) + """
SELECT bkey AS website_url, sec_name, cnt AS count, boost, CAST(rank AS INTEGER) AS rank FROM profile
"""

FALLBACK_CTES = bundle_ctes(LOGGED_BUNDLES) + """
, seeded AS (SELECT DISTINCT bkey FROM seeds),
by_search AS (
  SELECT r.request_id FROM reqs r
  WHERE r.url IS NOT NULL AND r.page_used IS NOT NULL AND r.status = 'ok'
    AND r.request_id NOT IN (SELECT bkey FROM seeded)
),
fallback_rows AS (
  SELECT bkey AS request_id, CAST(rank AS INTEGER) AS rank, material_id, weight, 'recommend' AS source
  FROM rranked
  WHERE bkey NOT IN (SELECT request_id FROM by_search)
    AND rank BETWEEN (page_used - 1) * limit_used + 1 AND page_used * limit_used
  UNION ALL
  SELECT request_id, CAST(rank AS INTEGER), material_id, weight, 'search'
  FROM ranked
  WHERE request_id IN (SELECT request_id FROM by_search)
    AND rank BETWEEN (page_used - 1) * limit_used + 1 AND page_used * limit_used
)
"""

RECOMMEND_BATCH_SQL = FALLBACK_CTES + "SELECT request_id, rank, material_id, weight, source FROM fallback_rows"

RECOMMEND_WITH_FALLBACK_SQL = FALLBACK_CTES + """
SELECT r.rank, r.weight, r.material_id, k.title, k.material_url AS url, k.website_url AS website, k.language,
       k.type, k.provider_id, r.source
FROM fallback_rows r JOIN catalog k ON k.material_id = r.material_id
WHERE r.request_id = (SELECT min(bkey) FROM breqs)
"""

QUERY_SQL = {
    "recommend_all_bundles": RECOMMEND_ALL_BUNDLES_SQL,
    "bundle_concept_profiles": BUNDLE_CONCEPT_PROFILES_SQL,
    "recommend_batch": RECOMMEND_BATCH_SQL,
    "recommend_with_fallback": RECOMMEND_WITH_FALLBACK_SQL,
}

# Single-page statements answer the earliest logged request whose page has seeds.
FIRST_SEEDED = "(SELECT min(bkey) FROM seeds)"

BUNDLE_SEEDS_SQL = bundle_ctes(LOGGED_BUNDLES) + f"SELECT material_id FROM seeds WHERE bkey = {FIRST_SEEDED}"

CONCEPT_PROFILE_SQL = bundle_ctes(LOGGED_BUNDLES) + f"""
SELECT sec_name, cnt AS count, boost, CAST(rank AS INTEGER) AS rank FROM profile WHERE bkey = {FIRST_SEEDED}
"""

SCORE_PROFILE_SQL = bundle_ctes(LOGGED_BUNDLES) + f"""
SELECT material_id, score FROM prof_scores WHERE bkey = {FIRST_SEEDED} AND score > 0
"""

EXCLUDE_SEEDS_SQL = bundle_ctes(LOGGED_BUNDLES) + f"""
SELECT material_id FROM catalog k
WHERE k.material_url IS NULL
   OR k.material_url NOT IN (SELECT material_url FROM seeds WHERE bkey = {FIRST_SEEDED} AND material_url IS NOT NULL)
"""

COLLAPSE_BY_PAGE_SQL = bundle_ctes(LOGGED_BUNDLES) + f"""
SELECT website_url, material_id, weight FROM rcollapsed WHERE bkey = {FIRST_SEEDED}
"""

RECOMMEND_TOTALS_SQL = bundle_ctes(LOGGED_BUNDLES) + f"""
, f AS (SELECT * FROM breqs WHERE bkey = {FIRST_SEEDED}),
n AS (SELECT (SELECT count(*) FROM rhits WHERE bkey = {FIRST_SEEDED}) AS hits,
             (SELECT count(*) FROM rcollapsed WHERE bkey = {FIRST_SEEDED}) AS bundles)
SELECT n.hits AS total_hits, n.bundles AS total_bundles, CAST(ceil(n.hits / f.limit_used) AS BIGINT) AS total_pages,
       CASE WHEN f.page_used > 1 THEN f.page_used - 1 END AS prev_page,
       CASE WHEN ceil(n.hits / f.limit_used) > f.page_used THEN f.page_used + 1 END AS next_page
FROM n, f
"""

QUERY_SQL.update({
    "bundle_seeds": BUNDLE_SEEDS_SQL,
    "concept_profile": CONCEPT_PROFILE_SQL,
    "score_profile": SCORE_PROFILE_SQL,
    "exclude_seeds": EXCLUDE_SEEDS_SQL,
    "collapse_by_page": COLLAPSE_BY_PAGE_SQL,
    "recommend_totals": RECOMMEND_TOTALS_SQL,
})

RECOMMEND_FACETS_SQL = bundle_ctes(LOGGED_BUNDLES) + f"""
, found AS (SELECT k.* FROM rhits h JOIN catalog k ON k.material_id = h.material_id WHERE h.bkey = {FIRST_SEEDED}),
buckets AS (
  SELECT facet, raw, count(*) AS doc_count FROM (
    SELECT 'languages' AS facet, language AS raw FROM found UNION ALL SELECT 'types', type FROM found
    UNION ALL SELECT 'licenses', license_short FROM found UNION ALL SELECT 'providers', provider_name FROM found)
  WHERE raw IS NOT NULL GROUP BY facet, raw
)
SELECT facet, CASE WHEN facet = 'providers' THEN lower(raw) ELSE raw END AS key, doc_count
FROM buckets QUALIFY row_number() OVER (PARTITION BY facet ORDER BY doc_count DESC, raw) <= 10
"""

QUERY_SQL["recommend_facets"] = RECOMMEND_FACETS_SQL

RECOMMEND_BUNDLES_SQL = bundle_ctes(LOGGED_BUNDLES) + f"""
SELECT CAST(r.rank AS INTEGER) AS rank, r.weight, r.material_id, k.title, k.material_url AS url,
       k.website_url AS website, k.language, k.type, k.provider_id
FROM rranked r JOIN catalog k ON k.material_id = r.material_id
WHERE r.bkey = {FIRST_SEEDED} AND r.rank BETWEEN (r.page_used - 1) * r.limit_used + 1 AND r.page_used * r.limit_used
"""

QUERY_SQL["recommend_bundles"] = RECOMMEND_BUNDLES_SQL
