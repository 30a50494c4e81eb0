"""Catalog search: BM25 over titles, contents and concept names, plus recency.

One search is planned as: query terms (a handful of literals) filter the
postings scan; three small score tables are left-joined to the request's
filtered material facts; recency and the content gate are plain column
expressions; the hit set (weight >= 5) feeds the page, totals and facets.
Only the page's rows are joined back to the full catalog (late
materialization), so content texts are read for at most one page.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import filters as FL
from shelfwise.operators import results as R
from shelfwise.operators import scoring as S
from shelfwise.operators.index import CatalogIndex

PARTS = ("title", "contents", "concepts", "recency", "gate")


def _as_of(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        return F.to_timestamp(F.lit(as_of))
    return F.lit(as_of).cast("timestamp")


def gate_value(index: CatalogIndex, extension: str | None) -> float | None:
    """Content-gate idf of one valid extension (a single number from a tiny table)."""
    if extension is None:
        return None
    row = S.gate_weights(index).where(F.col("extension") == extension).first()
    return float(row["gate_idf"]) if row else None


def score_parts(index: CatalogIndex, text: str | None, as_of, content_extension: str | None = None,
                content_languages: list[str] | None = None, facts: DataFrame | None = None,
                spark: SparkSession | None = None) -> DataFrame:
    """Every material of ``facts`` (default: the whole catalog) with its five score parts and weight."""
    spark = spark or index.facts.sparkSession
    opts = FL.SearchOptions(content_extension=content_extension, content_languages=content_languages)
    terms = S.query_tokens(spark, text)
    qterms = S.single_query_terms(spark, text, terms)
    base = facts if facts is not None else index.facts
    out = base.join(S.material_scores(index, qterms, literal_terms=terms), "material_id", "left")
    recency = S.recency_score(F.col("creation_date"), _as_of(as_of))
    gate_idf = gate_value(index, opts.content_extension)
    if gate_idf is None:
        gate = F.lit(0.0)
    else:
        langs = (F.array(*[F.lit(x) for x in opts.content_languages]) if opts.content_languages
                 else F.lit(None).cast("array<string>"))
        qualifies = S.has_content(F.col("content_keys"), F.lit(opts.content_extension), langs)
        gate = S.gate_score(F.lit(gate_idf), qualifies, langs)
    out = out.select(
        *base.columns,
        F.coalesce("title", F.lit(0.0)).alias("title_score"),
        F.coalesce("contents", F.lit(0.0)).alias("contents_score"),
        F.coalesce("concepts", F.lit(0.0)).alias("concepts_score"),
        recency.alias("recency_score"), gate.alias("gate_score"))
    total = sum((F.col(f"{p}_score") for p in PARTS), F.lit(0.0))
    return out.withColumn("weight", S.round_weight(total))


def explain_search_scores(index: CatalogIndex, text: str, as_of, content_extension: str | None = None,
                          content_languages: list[str] | None = None) -> DataFrame:
    """Every catalog material's score split into its parts, with no filter or threshold."""
    parts = score_parts(index, text, as_of, content_extension, content_languages)
    return parts.select("material_id", *[F.col(f"{p}_score").alias(p) for p in PARTS], "weight")


@dataclass
class SearchResult:
    """A search answer: the page in result form, the whole hit set, totals and facets."""

    page: DataFrame
    hits: DataFrame
    totals: DataFrame
    facets: DataFrame


def search_hits(index: CatalogIndex, text: str, as_of, opts: FL.SearchOptions,
                min_score: float = FL.MIN_SCORE) -> DataFrame:
    """All hits of one search: filtered materials with weight >= ``min_score``."""
    if text is None or not text.strip():
        raise FL.InvalidRequest("search text is blank")
    facts = index.facts.where(FL.request_condition(opts))
    parts = score_parts(index, text.strip(), as_of, opts.content_extension, opts.content_languages, facts)
    return FL.filter_score(parts, min_score).select(
        "material_id", "weight", "creation_date", "retrieved_date", "language", "type",
        F.col("license.short_name").alias("license_short"), "provider_name", "website_url",
        "material_url")


def search(index: CatalogIndex, text: str, as_of, opts: FL.SearchOptions | None = None,
           min_score: float = FL.MIN_SCORE) -> SearchResult:
    """Answer one search request: ranked page, totals and top-10 facets."""
    opts = opts or FL.SearchOptions()
    hits = search_hits(index, text, as_of, opts, min_score)
    order = R.order_columns(opts.sort_by)
    page_ids = R.page_of(hits.select("material_id", "weight", "creation_date", "retrieved_date"),
                         order, opts.offset, opts.limit).select("material_id", "weight", "rank")
    page = R.format_materials(
        fetch_page(index, page_ids), weight=F.col("weight"), rank=F.col("rank"),
        extension=opts.content_extension, wikipedia=bool(opts.wikipedia),
        wikipedia_limit=opts.wikipedia_limit)
    return SearchResult(page=page, hits=hits, totals=R.totals(hits, opts.limit, opts.page),
                        facets=R.facets(hits))


def fetch_page(index: CatalogIndex, page_ids: DataFrame) -> DataFrame:
    """Catalog records of one page of hits (at most 99 rows), joined to their rank and weight.

    The page's ids are read to the driver and pushed into the catalog scan as
    an ``IN`` list, so only the files and row groups holding them are read.
    """
    rows = page_ids.collect()
    spark = index.materials.sparkSession
    ranks = spark.createDataFrame([(r["material_id"], r["weight"], r["rank"]) for r in rows],
                                  "material_id long, weight double, rank int")
    wanted = index.materials.where(F.col("material_id").isin([r["material_id"] for r in rows]))
    return wanted.join(F.broadcast(ranks), "material_id")


def ranked_hits(index: CatalogIndex, text: str, as_of, opts: FL.SearchOptions) -> DataFrame:
    """Every hit of one search (all pages) with its overall rank."""
    hits = search_hits(index, text, as_of, opts).select("material_id", "weight", "creation_date",
                                                        "retrieved_date")
    return R.global_rank(hits, R.order_columns(opts.sort_by)).select("material_id", "weight", "rank")
