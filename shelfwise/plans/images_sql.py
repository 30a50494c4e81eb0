"""Reference SQL (DuckDB dialect) for the image catalog queries."""

from __future__ import annotations

from shelfwise.functions.columns import LICENSE_DISCLAIMER
from shelfwise.plans.images import METADATA_PREFIX
from shelfwise.plans.search_sql import REQUEST_CTES, TOKEN


def _result(rank: str, weight: str) -> str:
    return f"""{rank} AS rank, {weight} AS weight, i.id AS image_id, i.title, i.source, i.creator, i.creator_url,
       struct_pack(short_name := i.license, typed_name := string_split(i.license, '-'),
                   disclaimer := '{LICENSE_DISCLAIMER}', url := i.license_url) AS license,
       i.url AS material_url, i.foreign_landing_url AS website, i.height, i.width,
       '{METADATA_PREFIX}' || i.id AS metadata_url"""


FORMAT_IMAGES_SQL = f"SELECT {_result('CAST(NULL AS INTEGER)', 'CAST(NULL AS DOUBLE)')} FROM images i"

IMAGE_HITS_CTES = REQUEST_CTES + f"""
, img_units AS (
  SELECT id, regexp_extract_all(lower(title), '{TOKEN}') AS toks FROM images
  WHERE len(regexp_extract_all(lower(title), '{TOKEN}')) > 0
),
img_stats AS (SELECT count(*) AS n, avg(len(toks)) AS avgdl FROM img_units),
img_tf AS (SELECT id, term, count(*) AS tf, any_value(dl) AS dl
       FROM (SELECT id, len(toks) AS dl, unnest(toks) AS term FROM img_units) GROUP BY id, term),
img_dfs AS (SELECT term, count(*) AS df FROM img_tf GROUP BY term),
img_q AS (SELECT term, count(*) AS qtf FROM (SELECT unnest(regexp_extract_all(lower(qtext), '{TOKEN}')) AS term
                                         FROM first_search) GROUP BY term),
img_scores AS (
  SELECT tf.id, sum(q.qtf * ln(1 + (s.n - d.df + 0.5) / (d.df + 0.5)) * 2.2 * tf.tf
                    / (tf.tf + 1.2 * (0.25 + 0.75 * tf.dl / s.avgdl))) AS score
  FROM img_q q JOIN img_tf tf ON tf.term = q.term JOIN img_dfs d ON d.term = q.term, img_stats s GROUP BY tf.id
),
img_lics AS (SELECT list_filter(COALESCE(lic, []), lambda x: x <> 'cc') AS l FROM first_search),
img_hits AS (
  SELECT i.*, sc.score AS exact_score, round(sc.score, 6) AS weight FROM images i JOIN img_scores sc ON sc.id = i.id, img_lics lics
  WHERE sc.score > 0 AND i.source = lower(i.source)
    AND (len(lics.l) = 0 OR list_contains(lics.l, lower(i.license)))
),
img_ranked AS (SELECT *, row_number() OVER (ORDER BY exact_score DESC, id) AS rk FROM img_hits)
"""

SEARCH_IMAGES_SQL = IMAGE_HITS_CTES + f"""
SELECT {_result('CAST(i.rk AS INTEGER)', 'i.weight')}
FROM img_ranked i, first_search f
WHERE i.rk BETWEEN (f.page_used - 1) * f.limit_used + 1 AND f.page_used * f.limit_used
"""

SEARCH_IMAGES_TOTALS_SQL = IMAGE_HITS_CTES + """
, n AS (SELECT count(*) AS hits FROM img_hits)
SELECT n.hits AS total_hits, CAST(ceil(n.hits / f.limit_used) AS BIGINT) AS total_pages,
       CASE WHEN f.page_used > 1 THEN f.page_used - 1 END AS prev_page,
       CASE WHEN ceil(n.hits / f.limit_used) > f.page_used THEN f.page_used + 1 END AS next_page
FROM n, first_search f
"""

QUERY_SQL = {"format_images": FORMAT_IMAGES_SQL, "search_images": SEARCH_IMAGES_SQL,
             "search_images_totals": SEARCH_IMAGES_TOTALS_SQL}
