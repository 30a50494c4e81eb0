"""Declared schemas of the source tables, the catalog record and its inputs."""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------- sources

URL_LINKS = T.StructType([
    T.StructField("container_id", T.LongType()),
    T.StructField("contains_id", T.LongType()),
])

URLS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("material_id", T.LongType()),
    T.StructField("provider_id", T.LongType()),
])

OER_MATERIALS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("creation_date", T.TimestampType()),
    T.StructField("retrieved_date", T.TimestampType()),
    T.StructField("type", T.StringType()),
    T.StructField("mimetype", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("license", T.StringType()),
])

PROVIDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("domain", T.StringType()),
])

MATERIAL_CONTENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("material_id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("extension", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("value", T.StringType()),
])

FEATURES_PUBLIC = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
])

MATERIAL_CHANGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("material_id", T.LongType()),
    T.StructField("record", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
])

IMAGES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("creator", T.StringType()),
    T.StructField("creator_url", T.StringType()),
    T.StructField("license", T.StringType()),
    T.StructField("license_url", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("foreign_landing_url", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("types", T.StringType()),
    T.StructField("licenses", T.ArrayType(T.StringType())),
    T.StructField("languages", T.ArrayType(T.StringType())),
    T.StructField("content_languages", T.ArrayType(T.StringType())),
    T.StructField("content_extension", T.StringType()),
    T.StructField("provider_ids", T.ArrayType(T.LongType())),
    T.StructField("wikipedia", T.BooleanType()),
    T.StructField("wikipedia_limit", T.IntegerType()),
    T.StructField("sort_by", T.StringType()),
    T.StructField("limit", T.IntegerType()),
    T.StructField("page", T.IntegerType()),
])

SOURCE_TABLES = {
    "url_links": URL_LINKS,
    "urls": URLS,
    "oer_materials": OER_MATERIALS,
    "providers": PROVIDERS,
    "material_contents": MATERIAL_CONTENTS,
    "features_public": FEATURES_PUBLIC,
}

OTHER_TABLES = {
    "material_changes": MATERIAL_CHANGES,
    "images": IMAGES,
    "search_requests": SEARCH_REQUESTS,
}

# ---------------------------------------------------------------- nested parts

# A concept annotation as the feature store and change records spell it.
RAW_CONCEPT = T.StructType([
    T.StructField("lang", T.StringType()),
    T.StructField("uri", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("secUri", T.StringType()),
    T.StructField("secName", T.StringType()),
    T.StructField("dbPediaIri", T.StringType()),
    T.StructField("cosine", T.FloatType()),
    T.StructField("pageRank", T.FloatType()),
    T.StructField("supportLen", T.LongType()),
    T.StructField("wikiDataClasses", T.StringType()),
])

# The same annotation in catalog form: same order, snake-case names.
CONCEPT = T.StructType([
    T.StructField("lang", T.StringType()),
    T.StructField("uri", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sec_uri", T.StringType()),
    T.StructField("sec_name", T.StringType()),
    T.StructField("db_pedia_iri", T.StringType()),
    T.StructField("cosine", T.FloatType()),
    T.StructField("pagerank", T.FloatType()),
    T.StructField("support", T.LongType()),
    T.StructField("wiki_data_classes", T.StringType()),
])

CONTENT = T.StructType([
    T.StructField("content_id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("extension", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("value", T.StringType()),
])

LICENSE = T.StructType([
    T.StructField("short_name", T.StringType()),
    T.StructField("typed_name", T.ArrayType(T.StringType())),
    T.StructField("disclaimer", T.StringType()),
    T.StructField("url", T.StringType()),
])

PROVIDER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("domain", T.StringType()),
])

# ---------------------------------------------------------------- catalog record

MATERIAL = T.StructType([
    T.StructField("material_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("creation_date", T.TimestampType()),
    T.StructField("retrieved_date", T.TimestampType()),
    T.StructField("type", T.StringType()),
    T.StructField("extension", T.StringType()),
    T.StructField("mimetype", T.StringType()),
    T.StructField("material_url", T.StringType()),
    T.StructField("website_url", T.StringType()),
    T.StructField("provider_id", T.LongType()),
    T.StructField("provider_name", T.StringType()),
    T.StructField("provider_url", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("license", LICENSE),
    T.StructField("contents", T.ArrayType(CONTENT)),
    T.StructField("wikipedia", T.ArrayType(CONCEPT)),
])

MATERIAL_COLUMNS = [f.name for f in MATERIAL.fields]

# A raw material record as posted to the catalog (puts of the change log).
RAW_RECORD = T.StructType([
    T.StructField("material_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("creation_date", T.StringType()),
    T.StructField("retrieved_date", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("mimetype", T.StringType()),
    T.StructField("material_url", T.StringType()),
    T.StructField("website_url", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("license", T.StringType()),
    T.StructField("provider_name", T.StringType()),
    T.StructField("provider_id", T.LongType()),
    T.StructField("provider_url", T.StringType()),
    T.StructField("contents", T.ArrayType(CONTENT)),
    T.StructField("wikipedia", T.ArrayType(RAW_CONCEPT)),
])

# Result form of a catalog material.
RESULT = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("material_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("creation_date", T.TimestampType()),
    T.StructField("retrieved_date", T.TimestampType()),
    T.StructField("type", T.StringType()),
    T.StructField("mimetype", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("website", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("language_full", T.StringType()),
    T.StructField("license", LICENSE),
    T.StructField("provider", PROVIDER),
    T.StructField("content_ids", T.ArrayType(T.LongType())),
    T.StructField("contents", T.ArrayType(CONTENT)),
    T.StructField("wikipedia", T.ArrayType(CONCEPT)),
])

RESULT_COLUMNS = [f.name for f in RESULT.fields]

IMAGE_RESULT = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("image_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("creator", T.StringType()),
    T.StructField("creator_url", T.StringType()),
    T.StructField("license", LICENSE),
    T.StructField("material_url", T.StringType()),
    T.StructField("website", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("metadata_url", T.StringType()),
])
