"""Catalog health reports: what can be found, and which requests find nothing by text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import catalog as K
from shelfwise.operators import filters as FL
from shelfwise.operators import scoring as S
from shelfwise.operators.changes import compare_catalogs
from shelfwise.operators.concepts import concept_names, find_concepts, related_concepts
from shelfwise.operators.courses import materials_under_pages
from shelfwise.operators.index import CatalogIndex
from shelfwise.operators.joins import broadcast_if_small
from shelfwise.plans import search_batch as SB
from shelfwise.plans.catalog import stored_index, stored_target
from shelfwise.plans.change_jobs import apply_changes_job
from shelfwise.plans.request_jobs import logged_requests
from shelfwise.session import configure
from shelfwise.sources import store
from shelfwise.sources.store import written
from shelfwise.sources.tables import Sources, read_sources

IDS_TO_BROADCAST = 2_000_000


def provider_coverage(index: CatalogIndex) -> DataFrame:
    """Per provider: materials, and how many have a text version, concepts and a license URL.

    Materials without text or concepts can be found only by title; a provider
    with many of them is poorly served by search and recommendation.  Lists are
    counted by one short field, so no content text is read.
    """
    m = index.materials

    def has(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return m.groupBy("provider_id", "provider_name").agg(
        F.count(F.lit(1)).alias("materials"),
        has(F.size("contents.extension") > 0).alias("with_contents"),
        has(F.size("wikipedia.sec_name") > 0).alias("with_concepts"),
        has(F.col("license.url").isNotNull() & (F.col("license.url") != "")).alias("licensed"))


def unmatched_requests(index: CatalogIndex, requests: DataFrame) -> DataFrame:
    """Valid logged searches whose text matches no title, text version or concept name.

    Their hits come only from the recency bonus and the content gate; the
    list shows the words the catalog lacks.  Carries each request's total hits.
    """
    reqs = FL.normalized_request_columns(requests).where(F.col("status") == "ok")
    terms = S.query_terms(reqs, SB.KEY, "qtext")
    known = index.term_stats.where(F.col("field").isin(*S.SEARCH_FIELDS)).select("term").distinct()
    matched = terms.join(known, "term", "left_semi").select(SB.KEY).distinct()
    unmatched = reqs.join(matched, SB.KEY, "left_anti").select(SB.KEY, "qtext")
    totals = SB.search_batch_totals(index, requests).select(SB.KEY, "total_hits")
    return unmatched.join(totals, SB.KEY, "left")


def account_for_materials(sources: Sources, catalog: DataFrame, rejects: DataFrame) -> DataFrame:
    """(id, in_catalog, reasons): for every source material, whether it is in the catalog and, if not, why.

    Reasons: those of ``rejects``, 'unlinked' (no link leads to it) and 'no_concept_row'.
    Rows without id are left out.
    """
    def ids(df: DataFrame, mark: str) -> DataFrame:
        return df.select(F.col("material_id").alias("id"), F.lit(True).alias(mark)).distinct()

    refused = rejects.groupBy(F.col("material_id").alias("id")).agg(F.collect_set("reason").alias("refused"))
    found = (sources.oer_materials.where("id is not null").select("id").distinct()
             .join(ids(catalog, "kept"), "id", "left")
             .join(ids(K.resolve_urls(sources.url_links, sources.urls), "linked"), "id", "left")
             .join(ids(K.attach_concepts(sources.features_public), "described"), "id", "left")
             .join(refused, "id", "left"))
    missing = F.array_compact(F.array(F.when(F.col("linked").isNull(), "unlinked"),
                                      F.when(F.col("described").isNull(), "no_concept_row")))
    none = F.array().cast("array<string>")
    reasons = F.when(F.col("kept"), none).otherwise(F.array_sort(F.concat(missing, F.coalesce("refused", none))))
    return found.select("id", F.col("kept").isNotNull().alias("in_catalog"), reasons.alias("reasons"))


def annotate_lost_materials(sources: Sources, catalog: DataFrame, accounts: DataFrame) -> DataFrame:
    """(material_id, sec_uri, mentions): known concepts in the texts of materials lost for want of annotations.

    ``accounts`` is as :func:`account_for_materials` gives it.  A material's texts are its
    title and its content texts, each in its own language.
    """
    unannotated = F.arrays_overlap("reasons", F.array(F.lit("no_concept_row"), F.lit("no_concepts")))
    # The lost ids go to the texts, so that only texts of lost materials are ever exchanged.
    lost = written(accounts.where(unannotated).select(F.col("id").alias("material_id")), "lost-materials")
    lost = broadcast_if_small(lost, IDS_TO_BROADCAST)
    titles = sources.oer_materials.select(F.col("id").alias("material_id"), "language", F.col("title").alias("text"))
    contents = K.content_texts(sources.material_contents.join(lost, "material_id", "left_semi"))
    texts = titles.join(lost, "material_id", "left_semi").unionByName(
        contents.select("material_id", "language", F.col("value_text").alias("text")))
    return find_concepts(texts, concept_names(catalog))


def annotate_lost_materials_job(spark: SparkSession, location: str) -> DataFrame:
    return annotate_lost_materials(read_sources(spark, location), stored_index(spark, location).materials,
                                   account_for_materials_job(spark, location))


def materials_under_pages_job(spark: SparkSession, location: str) -> DataFrame:
    """Every page's whole course: the materials on it and on all pages nested below it."""
    sources = read_sources(configure(spark), location)
    return materials_under_pages(sources.url_links, sources.urls)


def account_for_materials_job(spark: SparkSession, location: str) -> DataFrame:
    target = stored_target(spark, location)
    return account_for_materials(read_sources(spark, location), stored_index(spark, location).facts,
                                 store.read_table(spark, f"{target}/rejects"))


def compare_catalogs_job(spark: SparkSession, location: str) -> DataFrame:
    """What the change log did to the catalog."""
    return compare_catalogs(stored_index(spark, location).materials, apply_changes_job(spark, location))


def related_concepts_job(spark: SparkSession, location: str) -> DataFrame:
    return related_concepts(stored_index(spark, location).materials)


def provider_coverage_job(spark: SparkSession, location: str) -> DataFrame:
    return provider_coverage(stored_index(spark, location))


def unmatched_search_requests_job(spark: SparkSession, location: str) -> DataFrame:
    return unmatched_requests(stored_index(spark, location), logged_requests(spark, location))
