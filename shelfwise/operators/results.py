"""Shaping hits into results: ordering, paging, totals, facets and the result form."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions import columns as C
from shelfwise.operators import scoring as S

FACET_SIZE = 10
FACETS = (("languages", "language"), ("types", "type"), ("licenses", "license_short"),
          ("providers", "provider_name"))
FACET_COLUMNS = [column for _, column in FACETS]


# ------------------------------------------------------------------ ordering

def order_columns(sort_by: str | None) -> list[Column]:
    """Score order, or a date newest first (missing dates last), then score, then id."""
    keys = []
    if sort_by in ("creation_date", "retrieved_date"):
        keys.append(F.col(sort_by).desc_nulls_last())
    keys += [F.col("weight").desc(), F.col("material_id").asc()]
    return keys


def global_rank(df: DataFrame, order: list[Column], rank: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... in a total order, without moving all rows to one task.

    Rows are range-partitioned and sorted, each row gets its position inside its
    partition, and each partition's start comes from the (small) table of
    partition sizes.  The sorted rows are checkpointed first so that both
    passes see the same partitions.
    """
    sorted_df = (df.orderBy(*order)
                 .withColumn("_part", F.spark_partition_id())
                 .withColumn("_row", F.monotonically_increasing_id()))
    sorted_df = sorted_df.checkpoint(eager=True)
    sizes = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    starts = sizes.select("_part", "_first",
                          (F.sum("_n").over(Window.orderBy("_part")
                                            .rowsBetween(Window.unboundedPreceding, -1))).alias("_before"))
    starts = starts.select("_part", "_first", F.coalesce("_before", F.lit(0)).alias("_before"))
    return (sorted_df.join(F.broadcast(starts), "_part")
            .withColumn(rank, (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("int"))
            .drop("_part", "_row", "_first", "_before"))


def page_of(hits: DataFrame, order: list[Column], offset: int, limit: int) -> DataFrame:
    """The rows of one page of an ordered hit set, with their overall rank.

    A page beyond the largest row number that Spark can skip to is empty.
    """
    if offset + limit >= 2**31:
        return hits.limit(0).withColumn("rank", F.lit(0))
    page = hits.orderBy(*order).offset(offset).limit(limit) if offset else hits.orderBy(*order).limit(limit)
    return page.withColumn("rank", (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("int"))


# ------------------------------------------------------------------ paging

def page_numbers(limit: Column, page: Column) -> tuple[Column, Column]:
    """Normalized (limit, page): limit outside 1..99 is 20; null or 0 page is 1."""
    lim = F.when(limit.between(1, 99), limit).otherwise(F.lit(20))
    pg = F.when(page.isNull() | (page == 0), F.lit(1)).when(page > 0, page)
    return lim, pg


def paginate(requests: DataFrame) -> DataFrame:
    """Rank range of every request's page; a negative page is ``bad_page``."""
    lim, pg = page_numbers(F.col("limit"), F.col("page"))
    ok = pg.isNotNull()
    return requests.select(
        "request_id", lim.cast("int").alias("limit_used"), pg.cast("int").alias("page_used"),
        F.when(ok, (pg - 1).cast("long") * lim + 1).alias("first_rank"),
        F.when(ok, pg.cast("long") * lim).alias("last_rank"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("bad_page")).alias("status"))


def totals_columns(total_hits: Column, limit: Column, page: Column, valid: Column | None = None) -> list[Column]:
    """total_hits, total_pages, prev_page, next_page (all null where ``valid`` is false)."""
    ok = valid if valid is not None else F.lit(True)
    pages = F.ceil(total_hits / limit).cast("long")
    return [F.when(ok, total_hits.cast("long")).alias("total_hits"),
            F.when(ok, pages).alias("total_pages"),
            F.when(ok & (page > 1), page - 1).cast("int").alias("prev_page"),
            F.when(ok & (pages > page), page + 1).cast("int").alias("next_page")]


def totals(hits: DataFrame, limit: int, page: int) -> DataFrame:
    """One row of exact totals for a hit set and a normalized page."""
    return hits.agg(F.count(F.lit(1)).alias("n")).select(
        *totals_columns(F.col("n"), F.lit(limit), F.lit(page)))


def total_pages(total_hits: int, limit: int) -> int:
    return math.ceil(total_hits / limit)


# ------------------------------------------------------------------ facets

def facet_rows(hits: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """(keys..., facet, raw) for the four facet columns of each hit, nulls skipped.

    ``hits`` needs language, type, license (or license_short) and provider_name.
    """
    keys = keys or []
    short = F.col("license_short") if "license_short" in hits.columns else F.col("license.short_name")
    src = {"language": F.col("language"), "type": F.col("type"), "license_short": short,
           "provider_name": F.col("provider_name")}
    pairs = F.array(*[F.struct(F.lit(name).alias("facet"), src[col].alias("raw")) for name, col in FACETS])
    return (hits.select(*keys, F.explode(pairs).alias("f"))
            .select(*keys, "f.facet", "f.raw").where(F.col("raw").isNotNull()))


def facets(hits: DataFrame, keys: list[str] | None = None, size: int | None = FACET_SIZE) -> DataFrame:
    """Bucket counts per facet: top ``size`` by count, ties by raw value.

    Provider keys are lower-cased after counting, so providers differing only
    by case stay separate buckets with the same key.
    """
    keys = keys or []
    counts = facet_rows(hits, keys).groupBy(*keys, "facet", "raw").agg(F.count(F.lit(1)).alias("doc_count"))
    return top_facets(counts, keys, size)


def top_facets(counts: DataFrame, keys: list[str] | None = None, size: int | None = FACET_SIZE) -> DataFrame:
    """From (keys..., facet, raw, doc_count): the top ``size`` buckets per facet, provider keys lower-cased."""
    keys = keys or []
    if size is not None:
        w = Window.partitionBy(*keys, "facet").orderBy(F.col("doc_count").desc(), F.col("raw").asc())
        counts = counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= size)
    key = F.when(F.col("facet") == "providers", F.lower("raw")).otherwise(F.col("raw"))
    return counts.select(*keys, "facet", key.alias("key"), F.col("doc_count").cast("long").alias("doc_count"))


def numbered(facts: DataFrame, columns: list[str], name: str) -> DataFrame:
    """(columns..., name): a number for each combination, which is its smallest material id."""
    return facts.groupBy(*columns).agg(F.min("material_id").alias(name))


def with_number(facts: DataFrame, numbers: DataFrame, columns: list[str]) -> DataFrame:
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    return facts.join(numbers.withColumnsRenamed({c: f"_{c}" for c in columns}), same)


# ------------------------------------------------------------------ result form

def content_ids(contents: Column) -> Column:
    """Content ids in array order; [] when there are none."""
    return F.coalesce(contents["content_id"], F.array().cast("array<bigint>"))


def contents_with_extension(contents: Column, extension: str | Column | None) -> Column:
    """Contents of one valid extension (every language); null without one."""
    if extension is None:
        return F.lit(None).cast("array<" + schemas.CONTENT.simpleString() + ">")
    ext = F.lit(extension) if isinstance(extension, str) else extension
    return F.when(ext.isNotNull(), F.filter(contents, lambda c: c["extension"] == ext))


def first_concepts(wikipedia: Column, limit: int | Column | None) -> Column:
    """The first ``limit`` concepts; all when the limit is null or <= 0."""
    lim = F.lit(limit) if (limit is None or isinstance(limit, int)) else limit
    return F.when(lim.isNotNull() & (lim > 0), F.slice(wikipedia, F.lit(1), lim)).otherwise(wikipedia)


def format_materials(df: DataFrame, weight: Column | None = None, rank: Column | None = None,
                     extension: str | Column | None = None,
                     wikipedia: bool | Column | None = False,
                     wikipedia_limit: int | Column | None = None,
                     keys: list[str] | None = None) -> DataFrame:
    """Catalog rows in result form; content texts only for a requested extension."""
    keys = keys or []
    wiki_on = F.lit(bool(wikipedia)) if (wikipedia is None or isinstance(wikipedia, bool)) else wikipedia
    concept_type = "array<" + schemas.CONCEPT.simpleString() + ">"
    return df.select(
        *keys,
        (rank if rank is not None else F.lit(None)).cast("int").alias("rank"),
        (weight if weight is not None else F.lit(1.0)).cast("double").alias("weight"),
        "material_id", "title", "description", "creation_date", "retrieved_date", "type", "mimetype",
        F.col("material_url").alias("url"), F.col("website_url").alias("website"),
        "language", C.language_name("language").alias("language_full"), "license",
        F.struct(F.col("provider_id").alias("id"), F.lower("provider_name").alias("name"),
                 F.col("provider_url").alias("domain")).alias("provider"),
        content_ids(F.col("contents")).alias("content_ids"),
        contents_with_extension(F.col("contents"), extension).alias("contents"),
        F.when(F.coalesce(wiki_on, F.lit(False)), first_concepts(F.col("wikipedia"), wikipedia_limit))
        .otherwise(F.lit(None).cast(concept_type)).alias("wikipedia"),
    )


def with_language_name(materials: DataFrame) -> DataFrame:
    return materials.select("material_id", "language", C.language_name("language").alias("language_full"))


def with_content_ids(materials: DataFrame) -> DataFrame:
    return materials.select("material_id", content_ids(F.col("contents")).alias("content_ids"))


def with_contents(materials: DataFrame, extension: str | None) -> DataFrame:
    ext = extension.lower() if extension else None
    ext = ext if ext in S.CONTENT_EXTENSIONS else None
    return materials.select("material_id", contents_with_extension(F.col("contents"), ext).alias("contents"))


def with_concepts(materials: DataFrame, limit: int | None) -> DataFrame:
    return materials.select("material_id", first_concepts(F.col("wikipedia"), limit).alias("wikipedia"))


def collapse(hits: DataFrame, key: str = "website_url", keys: list[str] | None = None) -> DataFrame:
    """Best hit per ``key`` (null keys form one group): highest weight, then smallest id.

    A max aggregate over (weight, -id) combines map-side, so a page with many
    hits never gathers them in one task.
    """
    keys = keys or []
    best = F.max(F.struct(F.col("weight"), (-F.col("material_id")).alias("neg_id")))
    return (hits.groupBy(*keys, key).agg(best.alias("_b"))
            .select(*keys, key, (-F.col("_b.neg_id")).alias("material_id"), F.col("_b.weight").alias("weight")))
