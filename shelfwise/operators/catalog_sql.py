"""Reference SQL (DuckDB dialect) for the catalog build and its parts.

Each constant states, in plain SQL over the source tables, what the matching
DataFrame operator returns; the tests run both and compare.  The shared
``CATALOG_CTES`` derive the catalog flatly: one row per material
(``catalog``), its contents (``catalog_contents``) and its concepts
(``catalog_concepts``), plus the term units (``units``) and ``postings``.
"""

from __future__ import annotations

from shelfwise.functions.lookups import LANGUAGE_NAMES, MIME_GROUPS


def _mime_values() -> str:
    seen: dict[str, str] = {}
    for group, types in MIME_GROUPS.items():
        for mime in types:
            seen.setdefault(mime, group)
    return ", ".join(f"('{m}', '{g}')" for m, g in seen.items())


def _language_values() -> str:
    return ", ".join("('{}', '{}')".format(k, v.replace("'", "''")) for k, v in LANGUAGE_NAMES.items())


# JavaScript-trim white space, as an RE2 character class.
EDGE = r"[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
TOKEN = r"[\p{L}\p{N}]+"
LICENSE_RE = r"/licen[cs]es/([A-Za-z0-9_-]+)/"
DISCLAIMER = "Use of this material is the sole responsibility of the user."


def clean(expr: str) -> str:
    inner = f"regexp_replace(regexp_replace({expr}, '\\r*\\n+', ' ', 'g'), '\\t+', ' ', 'g')"
    return f"regexp_replace({inner}, '^{EDGE}+|{EDGE}+$', '', 'g')"


def license_ok(expr: str) -> str:
    return f"({expr} IS NULL OR {expr} = '' OR regexp_matches({expr}, '{LICENSE_RE}'))"


CONCEPT_OK = ("json_type(value, '$.value') = 'ARRAY' AND "
              "len(list_filter(json_extract(value, '$.value[*]'), lambda x: json_type(x) <> 'OBJECT')) = 0")

CATALOG_CTES = f"""
WITH mime(mimetype, grp) AS (VALUES {_mime_values()}),
edges AS (
  SELECT l.container_id, l.contains_id,
         COALESCE(m.material_id, c.material_id) AS material_id,
         COALESCE(m.provider_id, c.provider_id) AS provider_id,
         m.url AS material_url, c.url AS website_url
  FROM url_links l
  LEFT JOIN urls m ON l.contains_id = m.id
  LEFT JOIN urls c ON l.container_id = c.id
),
chosen AS (
  SELECT material_id, website_url, material_url, provider_id FROM (
    SELECT *, row_number() OVER (PARTITION BY material_id ORDER BY website_url ASC NULLS LAST,
                                 material_url ASC NULLS LAST, provider_id ASC NULLS LAST) AS rn
    FROM edges WHERE material_id IS NOT NULL AND material_id <> 0) WHERE rn = 1
),
concept_rows AS (
  SELECT record_id AS material_id, value AS source_json, ({CONCEPT_OK}) AS ok
  FROM features_public WHERE table_name = 'oer_materials' AND name = 'wikipedia_concepts'
),
best_concepts AS (
  SELECT material_id, min(source_json) AS source_json FROM concept_rows WHERE ok GROUP BY material_id
),
meta AS (
  SELECT * FROM oer_materials WHERE title IS NOT NULL AND {license_ok('license')}
),
catalog AS (
  SELECT c.material_id, {clean('o.title')} AS title, {clean('o.description')} AS description,
         o.creation_date, o.retrieved_date, mime.grp AS type, o.type AS extension, o.mimetype,
         c.material_url, c.website_url, c.provider_id, p.name AS provider_name, p.domain AS provider_url,
         o.language,
         CASE WHEN o.license IS NULL OR o.license = '' THEN 'unlicensed'
              ELSE regexp_extract(o.license, '{LICENSE_RE}', 1) END AS license_short,
         o.license AS license_url, b.source_json
  FROM chosen c
  JOIN meta o ON o.id = c.material_id
  JOIN best_concepts b ON b.material_id = c.material_id
  LEFT JOIN providers p ON p.id = c.provider_id
  LEFT JOIN mime ON mime.mimetype = o.mimetype
),
catalog_contents AS (
  SELECT mc.material_id, mc.id AS content_id, mc.type, mc.extension, mc.language,
         json_extract_string(mc.value, '$.value') AS value,
         CAST(row_number() OVER (PARTITION BY mc.material_id ORDER BY mc.id) - 1 AS INTEGER) AS pos
  FROM material_contents mc JOIN catalog k ON k.material_id = mc.material_id
),
concept_positions AS (
  SELECT material_id, source_json, unnest(range(CAST(json_array_length(source_json, '$.value') AS BIGINT))) AS pos FROM catalog
),
catalog_concepts AS (
  SELECT material_id, CAST(pos AS INTEGER) AS pos,
         json_extract_string(source_json, '$.value[' || pos || '].secName') AS sec_name
  FROM concept_positions
),
units AS (
  SELECT 'title' AS field, material_id, 0 AS pos, regexp_extract_all(lower(title), '{TOKEN}') AS toks FROM catalog
  UNION ALL
  SELECT 'contents', material_id, pos, regexp_extract_all(lower(value), '{TOKEN}') FROM catalog_contents
  UNION ALL
  SELECT 'concepts', material_id, pos, regexp_extract_all(lower(sec_name), '{TOKEN}') FROM catalog_concepts
),
sized_units AS (
  SELECT field, material_id, pos, toks, CAST(len(toks) AS BIGINT) AS dl FROM units WHERE len(toks) > 0
),
postings AS (
  SELECT field, term, material_id, pos, CAST(count(*) AS BIGINT) AS tf, any_value(dl) AS dl
  FROM (SELECT field, material_id, pos, dl, unnest(toks) AS term FROM sized_units)
  GROUP BY field, term, material_id, pos
),
term_stats AS (SELECT field, term, CAST(count(*) AS BIGINT) AS df FROM postings GROUP BY field, term),
field_stats AS (SELECT field, CAST(count(*) AS BIGINT) AS n, avg(dl) AS avgdl FROM sized_units GROUP BY field)
"""

RESOLVE_URLS_SQL = CATALOG_CTES + "SELECT * FROM edges"

ATTACH_METADATA_SQL = CATALOG_CTES + """
SELECT e.*, o.title, o.description, o.creation_date, o.retrieved_date, o.type, o.mimetype, o.language, o.license
FROM edges e LEFT JOIN oer_materials o ON o.id = e.material_id
"""

ATTACH_PROVIDERS_SQL = CATALOG_CTES + """
SELECT e.*, p.name AS provider_name, p.domain AS provider_url
FROM edges e LEFT JOIN providers p ON p.id = e.provider_id
"""

ONE_RECORD_PER_MATERIAL_SQL = CATALOG_CTES + "SELECT material_id, website_url, material_url, provider_id FROM chosen"

CLEAN_TEXT_SQL = f"SELECT id, {clean('title')} AS title, {clean('description')} AS description FROM oer_materials"

CLASSIFY_TYPE_SQL = CATALOG_CTES + """
SELECT o.id, mime.grp AS type, o.type AS extension, o.mimetype
FROM oer_materials o LEFT JOIN mime ON mime.mimetype = o.mimetype
"""

NORMALIZE_LICENSE_SQL = f"""
SELECT id, struct_pack(
  short_name := CASE WHEN license IS NULL OR license = '' THEN 'unlicensed'
                     ELSE regexp_extract(license, '{LICENSE_RE}', 1) END,
  typed_name := CASE WHEN license IS NULL OR license = '' THEN NULL
                     ELSE string_split(regexp_extract(license, '{LICENSE_RE}', 1), '-') END,
  disclaimer := '{DISCLAIMER}',
  url := license) AS license
FROM oer_materials WHERE {license_ok('license')}
"""

CONTENT_TEXTS_SQL = """
SELECT id, material_id, extension, json_extract_string(value, '$.value') AS value_text FROM material_contents
"""

LOAD_SOURCES_SQL = """
SELECT 'url_links' AS table_name, count(*) AS rows FROM url_links
UNION ALL SELECT 'urls', count(*) FROM urls
UNION ALL SELECT 'oer_materials', count(*) FROM oer_materials
UNION ALL SELECT 'providers', count(*) FROM providers
UNION ALL SELECT 'material_contents', count(*) FROM material_contents
UNION ALL SELECT 'features_public', count(*) FROM features_public
"""

REJECT_MATERIALS_SQL = CATALOG_CTES + f"""
, candidates AS (
  SELECT e.material_id, r.ok, o.id AS oid, o.title, o.license
  FROM edges e JOIN concept_rows r ON r.material_id = e.material_id
  LEFT JOIN oer_materials o ON o.id = e.material_id
)
SELECT DISTINCT material_id,
  CASE WHEN material_id = 0 THEN 'no_id'
       WHEN title IS NULL THEN 'no_title'
       WHEN NOT ok THEN 'no_concepts'
       ELSE 'bad_license' END AS reason
FROM candidates
WHERE material_id = 0 OR title IS NULL OR NOT ok OR NOT {license_ok('license')}
"""

CATALOG_FLAT_SQL = CATALOG_CTES + """
SELECT material_id, title, description, creation_date, retrieved_date, type, extension, mimetype,
       material_url, website_url, provider_id, provider_name, provider_url, language, license_short, license_url
FROM catalog
"""

TERM_FREQUENCIES_SQL = CATALOG_CTES + "SELECT field, term, material_id, pos, tf, dl FROM postings"

TERM_STATS_SQL = CATALOG_CTES + "SELECT field, term, df FROM term_stats"

FIELD_STATS_SQL = CATALOG_CTES + "SELECT field, n, avgdl FROM field_stats"

WITH_CONTENT_IDS_SQL = CATALOG_CTES + """
SELECT k.material_id, COALESCE(list(c.content_id ORDER BY c.content_id) FILTER (WHERE c.content_id IS NOT NULL),
                               []::BIGINT[]) AS content_ids
FROM catalog k LEFT JOIN catalog_contents c ON c.material_id = k.material_id
GROUP BY k.material_id
"""

WITH_LANGUAGE_NAME_SQL = CATALOG_CTES + f"""
, names(code, name) AS (VALUES {_language_values()})
SELECT k.material_id, k.language, COALESCE(n.name, '') AS language_full
FROM catalog k LEFT JOIN names n ON n.code = k.language
"""

FILTER_DATED_SQL = CATALOG_CTES + "SELECT material_id FROM catalog WHERE creation_date IS NOT NULL"

CATALOG_FACETS_SQL = CATALOG_CTES + """
, raw AS (
  SELECT 'languages' AS facet, language AS raw FROM catalog
  UNION ALL SELECT 'types', type FROM catalog
  UNION ALL SELECT 'licenses', license_short FROM catalog
  UNION ALL SELECT 'providers', provider_name FROM catalog
)
SELECT facet, CASE WHEN facet = 'providers' THEN lower(raw) ELSE raw END AS key, count(*) AS doc_count
FROM raw WHERE raw IS NOT NULL GROUP BY facet, raw
"""

QUERY_SQL = {
    "resolve_urls": RESOLVE_URLS_SQL,
    "attach_metadata": ATTACH_METADATA_SQL,
    "attach_providers": ATTACH_PROVIDERS_SQL,
    "one_record_per_material": ONE_RECORD_PER_MATERIAL_SQL,
    "clean_text": CLEAN_TEXT_SQL,
    "classify_type": CLASSIFY_TYPE_SQL,
    "normalize_license": NORMALIZE_LICENSE_SQL,
    "content_texts": CONTENT_TEXTS_SQL,
    "load_sources": LOAD_SOURCES_SQL,
    "reject_materials": REJECT_MATERIALS_SQL,
    "term_frequencies": TERM_FREQUENCIES_SQL,
    "term_stats": TERM_STATS_SQL,
    "field_stats": FIELD_STATS_SQL,
    "with_content_ids": WITH_CONTENT_IDS_SQL,
    "with_language_name": WITH_LANGUAGE_NAME_SQL,
    "filter_dated": FILTER_DATED_SQL,
    "catalog_facets": CATALOG_FACETS_SQL,
}


def _concept_field(path: str, cast: str | None = None) -> str:
    expr = f"json_extract_string(source_json, '$.value[' || pos || '].{path}')"
    if cast == "json":
        return f"CAST(json_extract(source_json, '$.value[' || pos || '].{path}') AS VARCHAR)"
    return f"CAST({expr} AS {cast})" if cast else expr


CONCEPT_COLUMNS = f"""
  {_concept_field('lang')} AS lang, {_concept_field('uri')} AS uri, {_concept_field('name')} AS name,
  {_concept_field('secUri')} AS sec_uri, {_concept_field('secName')} AS sec_name,
  {_concept_field('dbPediaIri')} AS db_pedia_iri, {_concept_field('cosine', 'FLOAT')} AS cosine,
  {_concept_field('pageRank', 'FLOAT')} AS pagerank, {_concept_field('supportLen', 'BIGINT')} AS support,
  {_concept_field('wikiDataClasses', 'json')} AS wiki_data_classes
"""

NORMALIZE_CONCEPTS_SQL = f"""
WITH rows AS (
  SELECT record_id AS material_id, value AS source_json FROM features_public
  WHERE table_name = 'oer_materials' AND name = 'wikipedia_concepts' AND ({CONCEPT_OK})
),
positions AS (
  SELECT material_id, source_json, unnest(range(CAST(json_array_length(source_json, '$.value') AS BIGINT))) AS pos
  FROM rows
)
SELECT material_id, CAST(pos AS INTEGER) AS pos, {CONCEPT_COLUMNS} FROM positions
"""

# Appended after CATALOG_CTES (or a longer prefix): the catalog in its nested record form.
NESTED_CTES = f"""
, concept_lists AS (
  SELECT material_id, list(struct_pack(lang := lang, uri := uri, name := name, sec_uri := sec_uri,
                                       sec_name := sec_name, db_pedia_iri := db_pedia_iri, cosine := cosine,
                                       pagerank := pagerank, support := support,
                                       wiki_data_classes := wiki_data_classes) ORDER BY pos) AS wikipedia
  FROM (SELECT material_id, pos, {CONCEPT_COLUMNS} FROM concept_positions) GROUP BY material_id
),
content_lists AS (
  SELECT material_id, list(struct_pack(content_id := content_id, type := type, extension := extension,
                                       language := language, value := value) ORDER BY content_id) AS contents
  FROM catalog_contents GROUP BY material_id
),
catalog_full AS (
  SELECT k.material_id, k.title, k.description, k.creation_date, k.retrieved_date, k.type, k.extension, k.mimetype,
         k.material_url, k.website_url, k.provider_id, k.provider_name, k.provider_url, k.language,
         struct_pack(short_name := k.license_short,
                     typed_name := CASE WHEN k.license_url IS NULL OR k.license_url = '' THEN NULL
                                        ELSE string_split(k.license_short, '-') END,
                     disclaimer := '{DISCLAIMER}', url := k.license_url) AS license,
         COALESCE(c.contents, []) AS contents, COALESCE(w.wikipedia, []) AS wikipedia
  FROM catalog k
  LEFT JOIN content_lists c ON c.material_id = k.material_id
  LEFT JOIN concept_lists w ON w.material_id = k.material_id
),
names(code, name) AS (VALUES {_language_values()})
"""

CATALOG_COLUMNS = ("material_id, title, description, creation_date, retrieved_date, type, extension, mimetype, "
                   "material_url, website_url, provider_id, provider_name, provider_url, language, license, "
                   "contents, wikipedia")


def result_columns(rank: str, weight: str, contents: str, wikipedia: str, alias: str = "m") -> str:
    """The result form of a catalog_full row ``alias``."""
    return f"""{rank} AS rank, {weight} AS weight, {alias}.material_id, {alias}.title, {alias}.description,
       {alias}.creation_date, {alias}.retrieved_date, {alias}.type, {alias}.mimetype, {alias}.material_url AS url,
       {alias}.website_url AS website, {alias}.language,
       COALESCE((SELECT n.name FROM names n WHERE n.code = {alias}.language), '') AS language_full, {alias}.license,
       struct_pack(id := {alias}.provider_id, name := lower({alias}.provider_name), domain := {alias}.provider_url)
         AS provider,
       list_transform({alias}.contents, lambda c: c.content_id) AS content_ids,
       {contents} AS contents, {wikipedia} AS wikipedia"""


BUILD_CATALOG_SQL = CATALOG_CTES + NESTED_CTES + f"SELECT {CATALOG_COLUMNS} FROM catalog_full"

NEST_CONTENTS_SQL = CATALOG_CTES + """
, texts AS (
  SELECT mc.material_id, list(struct_pack(content_id := mc.id, type := mc.type, extension := mc.extension,
                              language := mc.language, value := json_extract_string(mc.value, '$.value'))
                              ORDER BY mc.id) AS contents
  FROM material_contents mc GROUP BY mc.material_id
)
SELECT o.id AS material_id, COALESCE(t.contents, []) AS contents
FROM oer_materials o LEFT JOIN texts t ON t.material_id = o.id
"""

FORMAT_MATERIALS_SQL = CATALOG_CTES + NESTED_CTES + f"""
SELECT {result_columns('CAST(NULL AS INTEGER)', '1.0', 'NULL', 'NULL')} FROM catalog_full m
"""

QUERY_SQL.update({
    "nest_contents": NEST_CONTENTS_SQL,
    "format_materials": FORMAT_MATERIALS_SQL,
    "normalize_concepts": NORMALIZE_CONCEPTS_SQL,
    "build_catalog": BUILD_CATALOG_SQL,
    "write_catalog": BUILD_CATALOG_SQL,
})
