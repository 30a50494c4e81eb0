"""Term tables for BM25 relevance.

A *unit* is one title, one content text or one concept name.  The postings
table keeps, per unit and term, the term count (tf) and the unit's token count
(dl); corpus statistics are derived from it.  Only counts are stored, never
finished weights, so any change to the catalog is absorbed by re-counting the
changed units.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import columns as C

FIELDS = ("title", "contents", "concepts")


def searchable_units(materials: DataFrame) -> DataFrame:
    """(field, material_id, pos, tokens, dl) for every unit with at least one token."""
    titles = materials.select(F.lit("title").alias("field"), "material_id",
                              F.lit(0).alias("pos"), F.col("title").alias("text"))
    contents = materials.select(F.lit("contents").alias("field"), "material_id",
                                F.posexplode("contents").alias("pos", "c")
                                ).select("field", "material_id", "pos", F.col("c.value").alias("text"))
    concepts = materials.select(F.lit("concepts").alias("field"), "material_id",
                                F.posexplode("wikipedia").alias("pos", "c")
                                ).select("field", "material_id", "pos", F.col("c.sec_name").alias("text"))
    units = titles.unionByName(contents).unionByName(concepts)
    return (units.select("field", "material_id", F.col("pos").cast("int").alias("pos"),
                         C.tokens("text").alias("tokens"))
            .withColumn("dl", F.size("tokens").cast("long"))
            .where(F.col("dl") > 0))


def unit_terms(materials: DataFrame) -> DataFrame:
    """(field, term, material_id, pos, tf, dl): the terms of each unit, counted where its text is read.

    A term's places are next to each other among the unit's sorted tokens.
    """
    first = F.filter(F.sequence(F.lit(1), F.size("tokens")), lambda i: (i == 1) | (
        F.get("tokens", i - 1) != F.get("tokens", F.greatest(i - 2, F.lit(0)))))
    units = searchable_units(materials).withColumn("tokens", F.sort_array("tokens")).withColumn("first", first)
    counted = F.transform("first", lambda i, n: F.struct(
        F.get("tokens", i - 1).alias("term"), (F.coalesce(F.get("first", n + 1), F.size("tokens") + 1) - i).cast("long").alias("tf")))
    return (units.select("field", "material_id", "pos", "dl", F.inline(counted))
            .select("field", "term", "material_id", "pos", "tf", "dl"))


def merged_units(terms: DataFrame) -> DataFrame:
    """Postings from :func:`unit_terms`; equal units of a material that is listed twice become one."""
    return (terms.groupBy("field", "term", "material_id", "pos", "dl").agg(F.sum("tf").alias("tf"))
            .select("field", "term", "material_id", "pos", "tf", "dl"))


def term_frequencies(materials: DataFrame) -> DataFrame:
    """Postings: one row per (field, term, material_id, pos) with tf and dl."""
    return merged_units(unit_terms(materials))


def term_stats(postings: DataFrame) -> DataFrame:
    """Document frequency per (field, term): units containing the term."""
    return postings.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))


def field_stats(postings: DataFrame) -> DataFrame:
    """Units with a token and their mean length, per field, in one pass over the postings.

    Within a unit the term counts add up to its length, so ``sum(tf / dl)`` is
    1 per unit and counts the units, and ``sum(tf)`` adds up their lengths.
    No de-duplication or shuffle of the postings is needed.
    """
    sums = postings.groupBy("field").agg(F.sum(F.col("tf") / F.col("dl")).alias("_units"),
                                         F.sum("tf").alias("_tokens"))
    n = F.round("_units").cast("long")
    return sums.select("field", n.alias("n"), (F.col("_tokens") / n).cast("double").alias("avgdl"))


def extension_stats(materials: DataFrame) -> DataFrame:
    """Number of catalog contents per exact extension (non-null extensions only)."""
    return (materials.select(F.explode("contents.extension").alias("extension"))
            .where(F.col("extension").isNotNull())
            .groupBy("extension").agg(F.count(F.lit(1)).alias("df")))


def stats_change(old: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What replacing the postings ``old`` by ``new`` adds to the statistics.

    Returns signed counts: (field, term, df), and (field, n, tokens) for units and their tokens.
    """
    signed = new.withColumn("sign", F.lit(1)).unionByName(old.withColumn("sign", F.lit(-1)))
    terms = signed.groupBy("field", "term").agg(F.sum("sign").alias("df")).where("df != 0")
    fields = signed.groupBy("field").agg(F.round(F.sum(F.col("sign") * F.col("tf") / F.col("dl"))).cast("long").alias("n"),
                                         F.sum(F.col("sign") * F.col("tf")).alias("tokens"))
    return terms, fields


def extensions_change(old: DataFrame, new: DataFrame) -> DataFrame:
    """What replacing the materials ``old`` by ``new`` adds to the contents per extension, as signed counts."""
    removed = extension_stats(old).withColumn("df", -F.col("df"))
    return extension_stats(new).unionByName(removed).groupBy("extension").agg(F.sum("df").alias("df"))


def with_changes(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """Counts (keys, df) after signed changes of the same columns; keys that drop to zero disappear."""
    keys = [c for c in counts.columns if c != "df"]
    return counts.unionByName(changes).groupBy(*keys).agg(F.sum("df").alias("df")).where("df > 0")


def fields_with_changes(field_stats: DataFrame, changes: DataFrame) -> DataFrame:
    """Field statistics after the signed changes of :func:`stats_change`."""
    sums = field_stats.select("field", "n", F.round(F.col("n") * F.col("avgdl")).cast("long").alias("tokens"))
    return (sums.unionByName(changes).groupBy("field").agg(F.sum("n").alias("n"), F.sum("tokens").alias("tokens"))
            .where("n > 0").select("field", "n", (F.col("tokens") / F.col("n")).cast("double").alias("avgdl")))


# Narrow per-material columns used by filters, ordering and facets.
FACT_COLUMNS = ["material_id", "creation_date", "retrieved_date", "type", "material_url", "website_url",
                "provider_id", "provider_name", "language", "license"]


def material_facts(materials: DataFrame) -> DataFrame:
    """Filter, sort and facet columns plus content (extension, language) pairs.

    Kept apart from the catalog so that search never reads content texts.
    """
    return materials.select(
        *FACT_COLUMNS,
        F.transform("contents", lambda c: F.struct(c["extension"].alias("extension"),
                                                   c["language"].alias("language"))).alias("content_keys"))


@dataclass
class CatalogIndex:
    """The catalog and its term tables.

    ``materials`` is the catalog, ``facts`` its narrow filter columns,
    ``postings``/``term_stats``/``field_stats`` the BM25 tables and
    ``extensions`` the content extension counts used by the content gate.
    """

    materials: DataFrame
    facts: DataFrame
    postings: DataFrame
    term_stats: DataFrame
    field_stats: DataFrame
    extensions: DataFrame


def index_catalog(materials: DataFrame) -> CatalogIndex:
    """Derive all term tables from a catalog (lazily; see ``plans.catalog`` to store them)."""
    postings = term_frequencies(materials)
    return CatalogIndex(
        materials=materials,
        facts=material_facts(materials),
        postings=postings,
        term_stats=term_stats(postings),
        field_stats=field_stats(postings),
        extensions=extension_stats(materials),
    )
