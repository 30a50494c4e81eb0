"""Catalog build jobs: build, store and index the catalog once, query it many times.

``stored_index(spark, location)`` builds the catalog from the source tables
under ``location``, writes it with its rejects and term tables to the shared
work folder, and reads them back.  Later calls in the same application reuse
the stored tables, so every query reads a short, checkpointed plan instead of
re-running the build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import catalog as K
from shelfwise.operators import index as I
from shelfwise.operators import results as R
from shelfwise.session import configure, new_work_path
from shelfwise.sources import store
from shelfwise.sources.tables import read_sources, source_row_counts

_STORED: dict[tuple[str, str], str] = {}
_OPENED: dict[str, I.CatalogIndex] = {}

TEXT_PER_PART = 8_000_000       # bytes of text whose postings one task sorts
POSTINGS_COLUMNS = ["field", "term", "material_id", "pos", "tf", "dl"]


def store_index(materials: DataFrame, target: str) -> None:
    """Write the term tables of ``materials`` under ``target``.

    Postings are range-partitioned on (field, term, material_id) and sorted,
    so a query's ``term IN (...)`` filter skips most files and row groups,
    and a very common term is spread over several files instead of one task.
    They are exchanged once, in parts that stay small as the catalog grows, and the
    statistics are derived from the written postings.
    """
    spark = materials.sparkSession
    sizes = F.aggregate("contents.value", F.lit(0).cast("long"), lambda n, text: n + F.coalesce(F.octet_length(text), F.lit(0)))
    text = materials.agg(F.sum(sizes)).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism, text // TEXT_PER_PART)
    postings = I.unit_terms(materials).repartitionByRange(parts, "field", "term", "material_id")
    if materials.groupBy("material_id").count().where("count > 1").head(1):
        postings = I.merged_units(postings)
    store.write_table(postings, f"{target}/postings", sort_by=["field", "term", "material_id", "pos"])
    written = store.read_table(spark, f"{target}/postings").select(*POSTINGS_COLUMNS)
    store.write_table(I.term_stats(written), f"{target}/term_stats", sort_by=["field", "term"])
    store.write_table(I.field_stats(written).coalesce(1), f"{target}/field_stats")
    store.write_table(I.extension_stats(materials).coalesce(1), f"{target}/extensions")
    store.write_table(I.material_facts(materials), f"{target}/facts", sort_by=["material_id"])


def store_postings(postings: DataFrame, target: str) -> None:
    """Write postings under ``target`` in the layout that :func:`store_index` describes."""
    store.write_table(postings.repartitionByRange("field", "term", "material_id"), f"{target}/postings",
                      sort_by=["field", "term", "material_id", "pos"])


def store_maintained(index: I.CatalogIndex, target: str) -> None:
    """Write an indexed catalog whose tables are all at hand under ``target``."""
    store.write_catalog(index.materials, f"{target}/materials")
    store_postings(index.postings, target)
    store.write_table(index.term_stats, f"{target}/term_stats", sort_by=["field", "term"])
    store.write_table(index.field_stats.coalesce(1), f"{target}/field_stats")
    store.write_table(index.extensions.coalesce(1), f"{target}/extensions")
    store.write_table(index.facts, f"{target}/facts", sort_by=["material_id"])


def read_index(spark: SparkSession, target: str) -> I.CatalogIndex:
    """The stored catalog and term tables under ``target``."""
    return I.CatalogIndex(
        materials=store.read_catalog(spark, f"{target}/materials"),
        facts=store.read_table(spark, f"{target}/facts"),
        postings=store.read_table(spark, f"{target}/postings").select(*POSTINGS_COLUMNS),
        term_stats=store.read_table(spark, f"{target}/term_stats"),
        field_stats=store.read_table(spark, f"{target}/field_stats"),
        extensions=store.read_table(spark, f"{target}/extensions"),
    )


def build_and_store(spark: SparkSession, location: str, target: str | None = None) -> str:
    """Build the catalog from the sources at ``location`` and store it with its index."""
    configure(spark)
    sources = read_sources(spark, location)
    target = target or new_work_path(spark, "catalog")
    store.write_catalog(K.build_catalog(sources), f"{target}/materials")
    store.write_table(K.reject_materials(sources), f"{target}/rejects", sort_by=["material_id", "reason"])
    store_index(store.read_catalog(spark, f"{target}/materials"), target)
    return target


def stored_target(spark: SparkSession, location: str) -> str:
    key = (spark.sparkContext.applicationId, location)
    target = _STORED.get(key)
    if target is None or store.current_version(spark, f"{target}/materials") is None:
        target = build_and_store(spark, location)
        _STORED[key] = target
    return target


def stored_index(spark: SparkSession, location: str) -> I.CatalogIndex:
    """The catalog and term tables built from ``location``, built once per application.

    The DataFrames over the stored tables are opened once and reused, so a
    query does not list files or read footers again.
    """
    target = stored_target(spark, location)
    if target not in _OPENED:
        _OPENED[target] = read_index(spark, target)
    return _OPENED[target]


# ------------------------------------------------------------------ jobs

def load_sources_job(spark: SparkSession, location: str) -> DataFrame:
    """Row counts of the six source tables, read under their declared schemas."""
    return source_row_counts(read_sources(configure(spark), location))


def build_catalog_job(spark: SparkSession, location: str) -> DataFrame:
    """The stored catalog, one record per material."""
    return stored_index(spark, location).materials


def reject_materials_job(spark: SparkSession, location: str) -> DataFrame:
    """Rejected source records with reasons, as stored beside the catalog."""
    return store.read_table(spark, f"{stored_target(spark, location)}/rejects").select("material_id", "reason")


def write_catalog_job(spark: SparkSession, location: str) -> DataFrame:
    """Write a freshly built catalog over a stored one and read it back."""
    target = f"{stored_target(spark, location)}/published"
    store.write_catalog(K.build_catalog(read_sources(spark, location)), target)
    return store.read_catalog(spark, target)


def resolve_urls_job(spark: SparkSession, location: str) -> DataFrame:
    s = read_sources(configure(spark), location)
    return K.resolve_urls(s.url_links, s.urls)


def attach_metadata_job(spark: SparkSession, location: str) -> DataFrame:
    s = read_sources(configure(spark), location)
    return K.attach_metadata(K.resolve_urls(s.url_links, s.urls), s.oer_materials)


def attach_providers_job(spark: SparkSession, location: str) -> DataFrame:
    s = read_sources(configure(spark), location)
    return K.attach_providers(K.resolve_urls(s.url_links, s.urls), s.providers)


def nest_contents_job(spark: SparkSession, location: str) -> DataFrame:
    s = read_sources(configure(spark), location)
    return K.nest_contents(s.oer_materials, s.material_contents)


def attach_concepts_job(spark: SparkSession, location: str) -> DataFrame:
    s = read_sources(configure(spark), location)
    return K.attach_concepts(s.features_public).select("material_id", "concepts")


def one_record_per_material_job(spark: SparkSession, location: str) -> DataFrame:
    s = read_sources(configure(spark), location)
    return K.one_record_per_material(K.resolve_urls(s.url_links, s.urls))


def clean_text_job(spark: SparkSession, location: str) -> DataFrame:
    return K.clean_materials(read_sources(configure(spark), location).oer_materials)


def classify_type_job(spark: SparkSession, location: str) -> DataFrame:
    return K.classify_type(read_sources(configure(spark), location).oer_materials)


def normalize_license_job(spark: SparkSession, location: str) -> DataFrame:
    return K.normalize_license(read_sources(configure(spark), location).oer_materials)


def normalize_concepts_job(spark: SparkSession, location: str) -> DataFrame:
    s = read_sources(configure(spark), location)
    return K.normalize_concepts(K.attach_concepts(s.features_public))


def content_texts_job(spark: SparkSession, location: str) -> DataFrame:
    return K.content_texts(read_sources(configure(spark), location).material_contents).select(
        "id", "material_id", "extension", "value_text")


def term_frequencies_job(spark: SparkSession, location: str) -> DataFrame:
    return stored_index(spark, location).postings


def term_stats_job(spark: SparkSession, location: str) -> DataFrame:
    return stored_index(spark, location).term_stats.select("field", "term", "df")


def field_stats_job(spark: SparkSession, location: str) -> DataFrame:
    return stored_index(spark, location).field_stats.select("field", "n", "avgdl")


def catalog_facets_job(spark: SparkSession, location: str) -> DataFrame:
    """Every facet bucket over the whole catalog."""
    return R.facets(stored_index(spark, location).facts, size=None)


def with_content_ids_job(spark: SparkSession, location: str) -> DataFrame:
    return R.with_content_ids(stored_index(spark, location).materials)


def with_language_name_job(spark: SparkSession, location: str) -> DataFrame:
    return R.with_language_name(stored_index(spark, location).materials)


def format_materials_job(spark: SparkSession, location: str) -> DataFrame:
    return R.format_materials(stored_index(spark, location).materials)


def filter_dated_job(spark: SparkSession, location: str) -> DataFrame:
    return stored_index(spark, location).facts.where(F.col("creation_date").isNotNull()).select("material_id")

# Example statement: materials per language among ids from a bound minimum.
MATERIALS_PER_LANGUAGE = """
SELECT language, COUNT(*) AS materials
FROM oer_materials
WHERE id >= :min_id
GROUP BY language
"""


def run_sql_job(spark: SparkSession, location: str) -> DataFrame:
    """Run a parameterized statement over the source tables registered as views."""
    from shelfwise.sources.tables import run_sql

    sources = read_sources(configure(spark), location)
    return run_sql(spark, sources.as_dict(), MATERIALS_PER_LANGUAGE, {"min_id": 0})
