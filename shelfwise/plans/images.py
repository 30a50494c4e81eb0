"""Searching a third-party image catalog.

Images are ranked by BM25 of the query against their titles, with corpus
statistics over all image titles, inside an allow-list of collections and
any listed licenses ('cc' is dropped from the license list; an emptied list
means no filter).  There is no hit threshold beyond a positive score.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import columns as C
from shelfwise.operators import results as R
from shelfwise.operators import scoring as S
from shelfwise.session import new_work_path
from shelfwise.sources import store

METADATA_PREFIX = "https://images.example/photos/"


def format_images(images: DataFrame, metadata_prefix: str = METADATA_PREFIX,
                  weight=None, rank=None) -> DataFrame:
    """Image records in result form."""
    return images.select(
        (rank if rank is not None else F.lit(None)).cast("int").alias("rank"),
        (weight if weight is not None else F.lit(None)).cast("double").alias("weight"),
        F.col("id").alias("image_id"), "title", "source", "creator", "creator_url",
        F.struct(F.col("license").alias("short_name"), F.split("license", "-").alias("typed_name"),
                 F.lit(C.LICENSE_DISCLAIMER).alias("disclaimer"), F.col("license_url").alias("url")).alias("license"),
        F.col("url").alias("material_url"), F.col("foreign_landing_url").alias("website"),
        "height", "width", F.concat(F.lit(metadata_prefix), F.col("id")).alias("metadata_url"))


class TitleTerms(NamedTuple):
    """Words of the image titles: ``postings`` (term, id, tf, dl) and one row of ``stats`` (n, avgdl)."""

    postings: DataFrame
    stats: DataFrame


def title_terms(images: DataFrame) -> TitleTerms:
    """The words of every image title with a word, and how many such titles there are and their mean length."""
    units = (images.select("id", C.tokens("title").alias("tokens"))
             .withColumn("dl", F.size("tokens").cast("long")).where(F.col("dl") > 0))
    postings = (units.select("id", "dl", F.explode("tokens").alias("term"))
                .groupBy("term", "id", "dl").agg(F.count(F.lit(1)).alias("tf")))
    return TitleTerms(postings, units.agg(F.count(F.lit(1)).alias("n"), F.avg("dl").alias("avgdl")))


_STORED: dict[tuple[str, str], TitleTerms] = {}


def stored_title_terms(images: DataFrame, location: str) -> TitleTerms:
    """:func:`title_terms` of the images at ``location``, written once per application and sorted by term.

    A search then reads only the row groups that hold its words, and no title is split into words again.
    """
    spark = images.sparkSession
    key = (spark.sparkContext.applicationId, location)
    if key not in _STORED:
        target, terms = new_work_path(spark, "image-terms"), title_terms(images)
        store.write_table(terms.postings.repartitionByRange("term", "id"), f"{target}/postings", sort_by=["term", "id"])
        store.write_table(terms.stats, f"{target}/stats")
        _STORED[key] = TitleTerms(*(store.read_table(spark, f"{target}/{part}") for part in TitleTerms._fields))
    return _STORED[key]


def image_title_scores(terms: TitleTerms, text: str) -> DataFrame:
    """(id, score): title BM25 over the image catalog for one query text."""
    spark = terms.postings.sparkSession
    words = S.query_tokens(spark, text)
    postings = terms.postings.where(F.col("term").isin(words))
    corpus = terms.stats.first()
    n, avgdl = float(corpus["n"]), float(corpus["avgdl"] or 0.0)
    df = postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weighted = (F.broadcast(S.single_query_terms(spark, text, words)).join(df, "term")
                .select("term", "qtf", S.idf(F.lit(n), F.col("df")).alias("idf"), F.lit(avgdl).alias("avgdl")))
    contrib = postings.join(F.broadcast(weighted), "term").select(
        "id", (F.col("qtf") * F.col("idf") * F.lit(S.K1 + 1) * F.col("tf")
               / (F.col("tf") + F.lit(S.K1) * (F.lit(1 - S.B) + F.lit(S.B) * F.col("dl") / F.col("avgdl")))).alias("w"))
    return contrib.groupBy("id").agg(F.sum("w").alias("score"))


def image_hits(images: DataFrame, text: str, sources: list[str] | Column,
               licenses: list[str] | None = None, terms: TitleTerms | None = None) -> DataFrame:
    """All images that match a text, from the allowed collections and under the given licenses.

    Without stored ``terms`` the titles are split into words for this search.
    """
    if text is None or not text.strip():
        raise ValueError("image search text is blank")
    lics = [x.lower() for x in (licenses or []) if x is not None and x.lower() != "cc"]
    allowed = images.where(sources if isinstance(sources, Column) else F.col("source").isin(list(sources)))
    if lics:
        allowed = allowed.where(F.lower("license").isin(lics))
    scores = image_title_scores(terms or title_terms(images), text.strip())
    return allowed.join(scores, "id").where(F.col("score") > 0).withColumn("weight", S.round_weight(F.col("score")))


def search_images(images: DataFrame, text: str, sources: list[str] | Column, licenses: list[str] | None = None,
                  limit: int | None = None, page: int | None = None,
                  metadata_prefix: str = METADATA_PREFIX, terms: TitleTerms | None = None) -> DataFrame:
    """One page of image hits in result form, ranked by title relevance.

    ``sources`` is the allow-list of collections (exact names) or a predicate
    on the images' columns.
    """
    lim = limit if limit is not None and 1 <= limit <= 99 else 20
    if page is not None and page < 0:
        raise ValueError(f"negative page {page}")
    pg = page if page else 1
    hits = image_hits(images, text, sources, licenses, terms)
    order = [F.col("score").desc(), F.col("id").asc()]
    page_rows = R.page_of(hits, order, (pg - 1) * lim, lim)
    return format_images(page_rows, metadata_prefix, weight=F.col("weight"), rank=F.col("rank"))
