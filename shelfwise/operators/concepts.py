"""Concepts that belong together because the same materials list them, and known concepts found in texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import columns as C
from shelfwise.operators.joins import broadcast_if_small

RELATED = 10


def related_concepts(materials: DataFrame, size: int = RELATED) -> DataFrame:
    """(concept, related, rank, shared, overlap): each concept's ``size`` most closely tied concepts.

    A concept is a ``sec_uri``; a material lists it once however often it repeats.
    ``overlap`` is the share of materials with both among those with either; ties go to
    the greater ``shared``, then to the smaller text.  Materials with the same concepts
    are counted together first, and each pair is counted in one direction only.
    """
    concepts = F.array_sort(F.array_distinct(F.filter("wikipedia.sec_uri", lambda uri: uri.isNotNull())))
    lists = (materials.select(concepts.alias("concepts")).where(F.size("concepts") > 0)
             .groupBy("concepts").agg(F.count("*").alias("materials")))
    listed = (lists.select(F.explode("concepts").alias("concept"), "materials")
              .groupBy("concept").agg(F.sum("materials").alias("listed")))
    pairs = (lists.select(F.posexplode("concepts").alias("at", "a"), "concepts", "materials")
             .select("a", F.explode(F.expr("slice(concepts, at + 2, size(concepts))")).alias("b"), "materials")
             .groupBy("a", "b").agg(F.sum("materials").alias("shared"))
             .join(listed.select(F.col("concept").alias("a"), F.col("listed").alias("in_a")), "a")
             .join(listed.select(F.col("concept").alias("b"), F.col("listed").alias("in_b")), "b")
             .withColumn("overlap", F.col("shared") / (F.col("in_a") + F.col("in_b") - F.col("shared"))))
    both = F.explode(F.array(F.struct(F.col("a").alias("concept"), F.col("b").alias("related")),
                             F.struct(F.col("b").alias("concept"), F.col("a").alias("related"))))
    closest = Window.partitionBy("concept").orderBy(F.desc("overlap"), F.desc("shared"), "related")
    return (pairs.select(both.alias("pair"), "shared", "overlap").select("pair.*", "shared", "overlap")
            .withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= size)
            .select("concept", "related", "rank", "shared", "overlap"))


def concept_names(materials: DataFrame) -> DataFrame:
    """(lang, name, words, sec_uri): every concept name of the catalog as lower-case words joined by blanks."""
    named = (materials.select(F.explode(F.transform("wikipedia", lambda c: F.struct(
        c["lang"].alias("lang"), c["name"].alias("name"), c["sec_uri"].alias("sec_uri")))).alias("c"))
        .where("c.lang is not null and c.name is not null and c.sec_uri is not null").select("c.*").distinct())
    return (named.select(F.lower("lang").alias("lang"), C.tokens("name").alias("tokens"), "sec_uri")
            .select("lang", F.concat_ws(" ", "tokens").alias("name"), F.size("tokens").alias("words"), "sec_uri")
            .where("words > 0").distinct())


def find_concepts(texts: DataFrame, names: DataFrame) -> DataFrame:
    """(material_id, sec_uri, mentions): the places in each material's texts at which a concept's name begins.

    ``texts`` has (material_id, language, text), ``names`` is as :func:`concept_names` gives
    it.  A name occurs where its words follow one another in a text of its language, whatever
    the case and punctuation.  Names may overlap; several names of one concept that begin at
    the same place count once.  Every run of words as long as some name of the language
    becomes one row, so long texts are spread by their runs and compared by an equi-join.
    """
    lengths = names.groupBy(F.col("lang").alias("language")).agg(F.collect_set("words").alias("lengths"))
    worded = (texts.select("material_id", F.lower("language").alias("language"), C.tokens("text").alias("tokens"))
              .where("language is not null and size(tokens) > 0")
              .withColumn("text_id", F.monotonically_increasing_id()).join(broadcast_if_small(lengths), "language"))
    places = worded.select("*", F.explode(F.sequence(F.lit(1), F.size("tokens"))).alias("at"))
    runs = (places.select("*", F.explode("lengths").alias("words")).where("at + words - 1 <= size(tokens)")
            .select("material_id", "text_id", "at", F.col("language").alias("lang"),
                    F.concat_ws(" ", F.slice("tokens", F.col("at"), F.col("words"))).alias("name")))
    # One name of a concept, or several that begin at the same place, count as one mention.
    return (runs.join(broadcast_if_small(names.select("lang", "name", "sec_uri")), ["lang", "name"])
            .select("material_id", "text_id", "at", "sec_uri").distinct()
            .groupBy("material_id", "sec_uri").agg(F.count("*").alias("mentions")))
