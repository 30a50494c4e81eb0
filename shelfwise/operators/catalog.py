"""Building the nested catalog from the relational source tables.

The build resolves the containment graph (page contains file), attaches the
material's metadata, provider, texts and concept annotations, cleans and
normalizes the record, and keeps one record per material.  Rows that cannot
become a catalog record are reported with a reason instead of failing.

Scale notes: every join is an equi-join on an id.  Aggregations (one page per
material, one concept row per material, the content arrays) run before the
wide joins, so the record-sized data (content texts) is shuffled once and
never multiplied by the fan-out of pages and repeated edges.  The only
unbounded hot key is the catalog index page as a container; adaptive skew
join splits it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions import columns as C
from shelfwise.operators.joins import broadcast_if_small
from shelfwise.sources.tables import Sources

CONCEPT_TABLE = "oer_materials"
CONCEPT_FEATURE = "wikipedia_concepts"


# ------------------------------------------------------------------ graph

def resolve_urls(url_links: DataFrame, urls: DataFrame) -> DataFrame:
    """One row per containment edge with material/page URL, material and provider id.

    The contained URL's material and provider win; the page's fill in when
    missing.  Nothing is filtered: edges with unknown URLs or no material stay.
    """
    contained = urls.select(
        F.col("id").alias("_m_id"), F.col("url").alias("material_url"),
        F.col("material_id").alias("_m_material"), F.col("provider_id").alias("_m_provider"))
    container = urls.select(
        F.col("id").alias("_c_id"), F.col("url").alias("website_url"),
        F.col("material_id").alias("_c_material"), F.col("provider_id").alias("_c_provider"))
    edges = (url_links
             .join(contained, F.col("contains_id") == F.col("_m_id"), "left")
             .join(container, F.col("container_id") == F.col("_c_id"), "left"))
    return edges.select(
        "container_id", "contains_id",
        F.coalesce("_m_material", "_c_material").alias("material_id"),
        F.coalesce("_m_provider", "_c_provider").alias("provider_id"),
        "material_url", "website_url")


METADATA_COLUMNS = ["title", "description", "creation_date", "retrieved_date", "type", "mimetype",
                    "language", "license"]


def attach_metadata(edges: DataFrame, oer_materials: DataFrame) -> DataFrame:
    """Add each edge's material metadata; all null when the material is unknown."""
    meta = oer_materials.select(F.col("id").alias("_id"), *METADATA_COLUMNS)
    return (edges.join(meta, F.col("material_id") == F.col("_id"), "left")
            .select(*edges.columns, *METADATA_COLUMNS))


def attach_providers(edges: DataFrame, providers: DataFrame) -> DataFrame:
    """Add provider name and domain; null when the provider is missing or unknown."""
    prov = providers.select(F.col("id").alias("_pid"), F.col("name").alias("provider_name"),
                            F.col("domain").alias("provider_url"))
    return (edges.join(broadcast_if_small(prov), F.col("provider_id") == F.col("_pid"), "left")
            .select(*edges.columns, "provider_name", "provider_url"))


def one_record_per_material(edges: DataFrame) -> DataFrame:
    """One page, material URL and provider per material id (null and 0 ids dropped).

    Takes the smallest website_url, then material_url, then provider_id, each
    with nulls last.  A min aggregate combines map-side, so a material linked
    from many pages never gathers its edges in one task.
    """
    key = F.struct(
        F.col("website_url").isNull().alias("w_null"), F.col("website_url"),
        F.col("material_url").isNull().alias("m_null"), F.col("material_url"),
        F.col("provider_id").isNull().alias("p_null"), F.col("provider_id"))
    return (edges.where(F.col("material_id").isNotNull() & (F.col("material_id") != 0))
            .groupBy("material_id").agg(F.min(key).alias("_k"))
            .select("material_id", "_k.website_url", "_k.material_url", "_k.provider_id"))


# ------------------------------------------------------------------ texts

def content_texts(material_contents: DataFrame) -> DataFrame:
    """Each content row with its text unwrapped from the JSON ``{"value": ...}``."""
    return material_contents.select(
        "id", "material_id", "type", "extension", "language",
        F.get_json_object("value", "$.value").alias("value_text"))


def nest_contents(oer_materials: DataFrame, material_contents: DataFrame) -> DataFrame:
    """Per material, its contents as an array ordered by content id ([] if none).

    Contents are aggregated before any join; contents of unknown materials
    are dropped by the join to oer_materials.
    """
    nested = (content_texts(material_contents)
              .groupBy("material_id")
              .agg(F.array_sort(F.collect_list(F.struct(
                  F.col("id").alias("content_id"), "type", "extension", "language",
                  F.col("value_text").alias("value")))).alias("contents")))
    return (oer_materials.select(F.col("id").alias("material_id"))
            .join(nested, "material_id", "left")
            .select("material_id", F.coalesce("contents", F.array().cast(
                "array<" + schemas.CONTENT.simpleString() + ">")).alias("contents")))


# ------------------------------------------------------------------ concepts

def attach_concepts(features_public: DataFrame) -> DataFrame:
    """Concept lists from the feature store, one row per concept feature row.

    ``concepts`` is the array under the JSON key ``value`` in raw field names
    (null when that value is null or not an array); ``source_json`` keeps the
    stored text for deterministic tie-breaking.
    """
    parsed = F.from_json("value", "struct<value: " + C.raw_concept_array_type() + ">")
    return (features_public
            .where((F.col("table_name") == CONCEPT_TABLE) & (F.col("name") == CONCEPT_FEATURE))
            .select(F.col("record_id").alias("material_id"),
                    parsed["value"].alias("concepts"),
                    F.col("value").alias("source_json")))


def normalize_concepts(concept_rows: DataFrame) -> DataFrame:
    """One row per concept element with its 0-based position, in catalog field names."""
    exploded = concept_rows.select(
        "material_id", F.posexplode(C.rename_concepts("concepts")).alias("pos", "c"))
    return exploded.select("material_id", F.col("pos").cast("int").alias("pos"),
                           *[F.col(f"c.{f.name}").alias(f.name) for f in schemas.CONCEPT.fields])


# ------------------------------------------------------------------ normalization

def clean_materials(oer_materials: DataFrame) -> DataFrame:
    """Titles and descriptions with line breaks, tabs and edge blanks normalized."""
    return oer_materials.select("id", C.clean_text("title").alias("title"),
                                C.clean_text("description").alias("description"))


def classify_type(oer_materials: DataFrame) -> DataFrame:
    """Media group from the MIME type; the source suffix is kept as extension."""
    return oer_materials.select("id", C.media_group("mimetype").alias("type"),
                                F.col("type").alias("extension"), "mimetype")


def normalize_license(oer_materials: DataFrame, unlicensed_label: str = C.UNLICENSED) -> DataFrame:
    """License records for materials whose license is null, empty or well formed."""
    return (oer_materials.where(C.license_is_valid("license"))
            .select("id", C.license_record("license", unlicensed_label).alias("license")))


# ------------------------------------------------------------------ build

def _material_reasons(edges: DataFrame, concept_rows: DataFrame, oer_materials: DataFrame) -> DataFrame:
    """Per material that is linked and has concept rows: its reject reasons."""
    linked = edges.where(F.col("material_id").isNotNull()).select("material_id").distinct()
    concept_state = (concept_rows.groupBy("material_id").agg(
        F.max(F.col("concepts").isNull()).alias("has_invalid"),
        F.max(F.col("concepts").isNotNull()).alias("has_valid")))
    meta = oer_materials.select(F.col("id").alias("material_id"), "title", "license")
    cand = linked.join(concept_state, "material_id").join(meta, "material_id", "left")
    reasons = (F.when(F.col("material_id") == 0, F.array(F.lit("no_id")))
               .when(F.col("title").isNull(), F.array(F.lit("no_title")))
               .otherwise(F.array_compact(F.array(
                   F.when(F.col("has_invalid"), F.lit("no_concepts")),
                   F.when(F.col("has_valid") & ~C.license_is_valid("license"), F.lit("bad_license"))))))
    return cand.select("material_id", F.explode(reasons).alias("reason"))


def reject_materials(sources: Sources) -> DataFrame:
    """Source records the build refuses, one row per (material_id, reason).

    Reasons, first that applies per candidate: ``no_id`` (id 0), ``no_title``,
    ``no_concepts`` (that concept row's list is null or not an array) and
    ``bad_license``.  Candidates are edges that found a concept row.
    """
    edges = resolve_urls(sources.url_links, sources.urls)
    concepts = attach_concepts(sources.features_public)
    return _material_reasons(edges, concepts, sources.oer_materials)


def build_catalog(sources: Sources, unlicensed_label: str = C.UNLICENSED) -> DataFrame:
    """The nested catalog: one cleaned record per material.

    A material needs a resolved link, a title, a well formed (or missing)
    license and at least one valid concept row; see :func:`reject_materials`.
    """
    edges = resolve_urls(sources.url_links, sources.urls)
    chosen = one_record_per_material(edges)

    concept_rows = attach_concepts(sources.features_public)
    best_concepts = (concept_rows.where(F.col("concepts").isNotNull())
                     .groupBy("material_id")
                     .agg(F.min_by("concepts", "source_json").alias("concepts")))

    meta = (sources.oer_materials
            .where(F.col("title").isNotNull() & C.license_is_valid("license"))
            .select(F.col("id").alias("material_id"), *METADATA_COLUMNS))

    providers = sources.providers.select(
        F.col("id").alias("_pid"), F.col("name").alias("provider_name"),
        F.col("domain").alias("provider_url"))

    contents = (content_texts(sources.material_contents)
                .groupBy("material_id")
                .agg(F.array_sort(F.collect_list(F.struct(
                    F.col("id").alias("content_id"), "type", "extension", "language",
                    F.col("value_text").alias("value")))).alias("contents")))

    joined = (chosen.join(meta, "material_id")
              .join(best_concepts, "material_id")
              .join(contents, "material_id", "left")
              .join(broadcast_if_small(providers), F.col("provider_id") == F.col("_pid"), "left"))

    return joined.select(
        "material_id",
        C.clean_text("title").alias("title"),
        C.clean_text("description").alias("description"),
        "creation_date", "retrieved_date",
        C.media_group("mimetype").alias("type"),
        F.col("type").alias("extension"),
        "mimetype", "material_url", "website_url", "provider_id", "provider_name", "provider_url",
        "language",
        C.license_record("license", unlicensed_label).alias("license"),
        F.coalesce("contents", F.array().cast("array<" + schemas.CONTENT.simpleString() + ">"))
        .alias("contents"),
        C.rename_concepts("concepts").alias("wikipedia"),
    )


def material_from_record(record: Column, unlicensed_label: str = C.UNLICENSED) -> Column:
    """A parsed raw record (``RAW_RECORD`` struct) as a catalog row struct.

    Title and description are cleaned, the media group comes from the MIME
    type, the license URL becomes a license record and concept names are
    renamed; other fields are taken as given.
    """
    return F.struct(
        record["material_id"].alias("material_id"),
        C.clean_text(record["title"]).alias("title"),
        C.clean_text(record["description"]).alias("description"),
        C.iso_timestamp(record["creation_date"]).alias("creation_date"),
        C.iso_timestamp(record["retrieved_date"]).alias("retrieved_date"),
        C.media_group(record["mimetype"]).alias("type"),
        record["type"].alias("extension"),
        record["mimetype"].alias("mimetype"),
        record["material_url"].alias("material_url"),
        record["website_url"].alias("website_url"),
        record["provider_id"].alias("provider_id"),
        record["provider_name"].alias("provider_name"),
        record["provider_url"].alias("provider_url"),
        record["language"].alias("language"),
        C.license_record(record["license"], unlicensed_label).alias("license"),
        record["contents"].alias("contents"),
        C.rename_concepts(record["wikipedia"]).alias("wikipedia"),
    )
