"""Jobs that answer logged search and recommendation requests.

A job takes the folder of the source tables.  The catalog and its term tables
are built once per application (see ``plans.catalog``).  Jobs for a single
request answer the earliest logged request that fits them (by request id),
with that request's own options and time; batch jobs answer the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import columns as C
from shelfwise.operators import filters as FL
from shelfwise.operators import results as R
from shelfwise.operators import scoring as S
from shelfwise.plans import recommend as RC
from shelfwise.plans import search as SE
from shelfwise.plans import search_batch as SB
from shelfwise.plans.catalog import stored_index
from shelfwise.session import configure
from shelfwise.sources.tables import read_table

OPTION_NAMES = ("types", "licenses", "languages", "content_languages", "content_extension", "provider_ids",
                "wikipedia", "wikipedia_limit", "sort_by", "limit", "page")


def logged_requests(spark: SparkSession, location: str) -> DataFrame:
    return read_table(configure(spark), location, "search_requests")


def first_request(spark: SparkSession, location: str, condition=None) -> Row | None:
    """The earliest logged request (by id) that is valid and meets ``condition``."""
    reqs = FL.normalized_request_columns(logged_requests(spark, location)).where(F.col("status") == "ok")
    if condition is not None:
        reqs = reqs.where(condition)
    return reqs.orderBy("request_id").first()


def options_of(row: Row | None) -> dict:
    return {name: row[name] for name in OPTION_NAMES} if row is not None else {}


def search_options(row: Row | None) -> FL.SearchOptions:
    return FL.SearchOptions(**options_of(row))


def _search_request(spark, location):
    row = first_request(spark, location)
    if row is None:
        raise FL.InvalidRequest("no valid search request in the log")
    return row


# ------------------------------------------------------------------ single search

def search_materials_job(spark: SparkSession, location: str) -> DataFrame:
    row = _search_request(spark, location)
    return SE.search(stored_index(spark, location), row["text"], row["asked_at"], search_options(row)).page


def search_totals_job(spark: SparkSession, location: str) -> DataFrame:
    row = _search_request(spark, location)
    return SE.search(stored_index(spark, location), row["text"], row["asked_at"], search_options(row)).totals


def search_facets_job(spark: SparkSession, location: str) -> DataFrame:
    row = _search_request(spark, location)
    return SE.search(stored_index(spark, location), row["text"], row["asked_at"], search_options(row)).facets


def explain_search_scores_job(spark: SparkSession, location: str) -> DataFrame:
    row = _search_request(spark, location)
    opts = search_options(row)
    return SE.explain_search_scores(stored_index(spark, location), row["text"].strip(), row["asked_at"],
                                    opts.content_extension, opts.content_languages)


def filter_score_job(spark: SparkSession, location: str) -> DataFrame:
    row = _search_request(spark, location)
    opts = search_options(row)
    parts = SE.explain_search_scores(stored_index(spark, location), row["text"].strip(), row["asked_at"],
                                     opts.content_extension, opts.content_languages)
    return FL.filter_score(parts).select("material_id", "weight")


def order_by_score_job(spark: SparkSession, location: str) -> DataFrame:
    row = _search_request(spark, location)
    opts = search_options(row)
    opts.sort_by = None
    return SE.ranked_hits(stored_index(spark, location), row["text"], row["asked_at"], opts)


def order_by_date_job(spark: SparkSession, location: str) -> DataFrame:
    row = first_request(spark, location, F.col("sort_col").isNotNull()) or _search_request(spark, location)
    opts = search_options(row)
    opts.sort_by = opts.sort_by or "retrieved_date"
    return SE.ranked_hits(stored_index(spark, location), row["text"], row["asked_at"], opts)


def _scores(spark, location, field):
    row = _search_request(spark, location)
    index = stored_index(spark, location)
    text = row["text"].strip()
    terms = S.query_tokens(spark, text)
    scores = S.material_scores(index, S.single_query_terms(spark, text, terms), literal_terms=terms)
    return scores.where(F.col(field).isNotNull()).select("material_id", F.col(field).alias("score"))


def score_title_job(spark: SparkSession, location: str) -> DataFrame:
    return _scores(spark, location, "title")


def score_contents_job(spark: SparkSession, location: str) -> DataFrame:
    return _scores(spark, location, "contents")


def score_concepts_job(spark: SparkSession, location: str) -> DataFrame:
    return _scores(spark, location, "concepts")


def score_recency_job(spark: SparkSession, location: str) -> DataFrame:
    row = _search_request(spark, location)
    facts = stored_index(spark, location).facts
    return facts.select("material_id", S.recency_score(F.col("creation_date"), F.lit(row["asked_at"])).alias("recency"))


def score_content_gate_job(spark: SparkSession, location: str) -> DataFrame:
    row = (first_request(spark, location, F.col("ext").isNotNull()) or _search_request(spark, location))
    opts = search_options(row)
    parts = SE.explain_search_scores(stored_index(spark, location), "", row["asked_at"],
                                     opts.content_extension, opts.content_languages)
    if opts.content_extension is None:
        return parts.where(F.lit(False)).select("material_id", "gate")
    cond = FL.content_condition(opts.content_extension, opts.content_languages)
    facts = stored_index(spark, location).facts.where(cond).select("material_id")
    return parts.join(facts, "material_id", "left_semi").select("material_id", "gate")


# ------------------------------------------------------------------ filters and result form

def _facts(spark, location):
    return stored_index(spark, location).facts


def filter_type_job(spark: SparkSession, location: str) -> DataFrame:
    row = first_request(spark, location, F.col("type_group").isNotNull())
    group = search_options(row).type_group if row is not None else "all"
    return FL.filter_type(_facts(spark, location), group).select("material_id")


def filter_suffix_job(spark: SparkSession, location: str) -> DataFrame:
    row = first_request(spark, location, F.col("suffixes").isNotNull())
    return FL.filter_suffix(_facts(spark, location), row["types"] if row else None).select("material_id")


def filter_licenses_job(spark: SparkSession, location: str) -> DataFrame:
    row = first_request(spark, location, F.col("lic").isNotNull())
    return FL.filter_licenses(_facts(spark, location), row["licenses"] if row else None).select("material_id")


def filter_providers_job(spark: SparkSession, location: str) -> DataFrame:
    row = first_request(spark, location, F.col("pids").isNotNull())
    return FL.filter_providers(_facts(spark, location), row["provider_ids"] if row else None).select("material_id")


def filter_languages_job(spark: SparkSession, location: str) -> DataFrame:
    row = first_request(spark, location, F.col("langs").isNotNull())
    return FL.filter_languages(_facts(spark, location), row["languages"] if row else None).select("material_id")


def filter_contents_job(spark: SparkSession, location: str) -> DataFrame:
    row = first_request(spark, location, F.col("ext").isNotNull())
    opts = search_options(row)
    return FL.filter_contents(_facts(spark, location), opts.content_extension,
                              opts.content_languages).select("material_id")


def with_contents_job(spark: SparkSession, location: str) -> DataFrame:
    row = first_request(spark, location, F.col("ext").isNotNull())
    return R.with_contents(stored_index(spark, location).materials, search_options(row).content_extension)


def with_concepts_job(spark: SparkSession, location: str) -> DataFrame:
    row = first_request(spark, location, F.col("wikipedia_limit").isNotNull())
    return R.with_concepts(stored_index(spark, location).materials, row["wikipedia_limit"] if row else None)


def get_materials(index, ids: DataFrame, wikipedia: bool = False, wikipedia_limit: int | None = None,
                  content_extension: str | None = None) -> DataFrame:
    """Catalog materials named by a table of ids (column ``material_id``), in result form."""
    ext = content_extension.lower() if content_extension else None
    ext = ext if ext in S.CONTENT_EXTENSIONS else None
    wanted = index.materials.join(ids.select("material_id").distinct(), "material_id", "left_semi")
    return R.format_materials(wanted, extension=ext, wikipedia=wikipedia, wikipedia_limit=wikipedia_limit)


def get_materials_job(spark: SparkSession, location: str) -> DataFrame:
    """Fetch every catalog material that the change log names, in result form."""
    changes = read_table(spark, location, "material_changes")
    row = first_request(spark, location, F.col("wikipedia").isNotNull())
    opts = search_options(row)
    return get_materials(stored_index(spark, location), changes.where(F.col("material_id").isNotNull()),
                         bool(row["wikipedia"]) if row else False, opts.wikipedia_limit, opts.content_extension)


def paginate_job(spark: SparkSession, location: str) -> DataFrame:
    return R.paginate(logged_requests(spark, location))


# ------------------------------------------------------------------ batch search

def search_batch_job(spark: SparkSession, location: str) -> DataFrame:
    return SB.search_batch(stored_index(spark, location), logged_requests(spark, location))


def search_batch_totals_job(spark: SparkSession, location: str) -> DataFrame:
    return SB.search_batch_totals(stored_index(spark, location), logged_requests(spark, location))


def search_batch_facets_job(spark: SparkSession, location: str) -> DataFrame:
    return SB.search_batch_facets(stored_index(spark, location), logged_requests(spark, location))


# ------------------------------------------------------------------ recommendation

def _recommend_request(spark, location, seeded: bool = True):
    """Earliest logged request with a URL and a valid page; with ``seeded``, one whose page has seeds."""
    reqs = FL.normalized_request_columns(logged_requests(spark, location))
    reqs = reqs.where(F.col("url").isNotNull() & F.col("page_used").isNotNull())
    if seeded:
        pages = stored_index(spark, location).facts.select(F.col("website_url").alias("_page")).distinct()
        reqs = reqs.join(pages, C.js_trim(F.col("url")) == F.col("_page"), "left_semi")
    return reqs.orderBy("request_id").first()


def _one(spark, location, seeded: bool = True):
    row = _recommend_request(spark, location, seeded) or _recommend_request(spark, location, False)
    if row is None:
        raise FL.InvalidRequest("no logged request with a URL")
    reqs = logged_requests(spark, location).where(F.col("request_id") == row["request_id"])
    return stored_index(spark, location), reqs, row


def bundle_seeds_job(spark: SparkSession, location: str) -> DataFrame:
    index, reqs, _ = _one(spark, location)
    return RC.page_seeds(index, reqs).select("material_id")


def concept_profile_job(spark: SparkSession, location: str) -> DataFrame:
    index, reqs, _ = _one(spark, location)
    return RC.page_profile(index, RC.page_seeds(index, reqs)).select("sec_name", "count", "boost", "rank")


def score_profile_job(spark: SparkSession, location: str) -> DataFrame:
    index, reqs, _ = _one(spark, location)
    profile = RC.page_profile(index, RC.page_seeds(index, reqs))
    return RC.page_scores(index, profile).select("material_id", "score")


def exclude_seeds_job(spark: SparkSession, location: str) -> DataFrame:
    index, reqs, _ = _one(spark, location)
    seeds = RC.page_seeds(index, reqs).where(F.col("material_url").isNotNull())
    return index.facts.join(seeds.select("material_url"), "material_url", "left_anti").select("material_id")


def _recommend_parts(spark, location):
    index, reqs, _ = _one(spark, location)
    norm = FL.normalized_request_columns(reqs)
    return index, norm, RC.page_hits(index, norm)


def collapse_by_page_job(spark: SparkSession, location: str) -> DataFrame:
    _, _, hits = _recommend_parts(spark, location)
    return R.collapse(hits, "website_url", ["request_id"]).select("website_url", "material_id", "weight")


def recommend_bundles_job(spark: SparkSession, location: str) -> DataFrame:
    index, reqs, hits = _recommend_parts(spark, location)
    rows = RC.paged(RC.ranked_bundles(hits, ["request_id"]), SB.deepest_rank(reqs)).select("rank", "material_id", "weight")
    return RC.result_rows(index, rows)


def recommend_totals_job(spark: SparkSession, location: str) -> DataFrame:
    _, norm, hits = _recommend_parts(spark, location)
    return RC.totals(hits, norm, ["request_id"]).drop("request_id")


def recommend_facets_job(spark: SparkSession, location: str) -> DataFrame:
    """The ten largest facet buckets of one recommendation's hits."""
    _, _, hits = _recommend_parts(spark, location)
    return R.facets(hits)


def recommend_batch_totals_job(spark: SparkSession, location: str) -> DataFrame:
    return RC.fallback_totals(stored_index(spark, location), logged_requests(spark, location))


def recommend_batch_facets_job(spark: SparkSession, location: str) -> DataFrame:
    return RC.fallback_facets(stored_index(spark, location), logged_requests(spark, location))


def recommend_with_fallback_job(spark: SparkSession, location: str) -> DataFrame:
    index, reqs, _ = _one(spark, location, seeded=False)
    return RC.result_rows(index, RC.page_answer(index, FL.normalized_request_columns(reqs)).drop("request_id"))


def recommend_batch_job(spark: SparkSession, location: str) -> DataFrame:
    return RC.recommend_with_fallback(stored_index(spark, location), logged_requests(spark, location))


def recommend_results_job(spark: SparkSession, location: str) -> DataFrame:
    """Every logged recommendation request answered in full result form."""
    return RC.recommend_results(stored_index(spark, location), logged_requests(spark, location))


def recommend_all_bundles_job(spark: SparkSession, location: str) -> DataFrame:
    return RC.recommend_all_bundles(stored_index(spark, location))


def recommend_all_bundles_approx_job(spark: SparkSession, location: str) -> DataFrame:
    return RC.recommend_all_bundles_approx(stored_index(spark, location))


def bundle_concept_profiles_job(spark: SparkSession, location: str) -> DataFrame:
    return RC.bundle_concept_profiles(stored_index(spark, location))
