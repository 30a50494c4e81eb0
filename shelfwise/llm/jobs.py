"""Jobs over a folder of Parquet tables, one for each operator, with the settings used in production.

Each takes (spark, folder).  Models are learned from part of the rows only, chosen by
the CRC-32 of the doc_id, so that the rest can tell how well they do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (fingerprints, jaccard_join, language_model, languages, main_text, mixing, neighbours, packing,
                           quality, ranked_search, secrets, vector_groups)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept out of training: its id falls into this fold of that many."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    documents = table(spark, folder, "documents")
    model = languages.fit(documents.where(~held_out(4, 2)))
    return languages.identify(documents, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score",
                                                       "spans")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract(table(spark, folder, "pages"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return jaccard_join.near_duplicates(table(spark, folder, "documents"), width=4, percent=85)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document."""
    return secrets.secret_report(table(spark, folder, "documents"))


def quality_model(spark: SparkSession, folder: str) -> quality.Model | None:
    labels = table(spark, folder, "labels").where(~held_out(3, 1)).select("doc_id", F.col("quality").alias("label"))
    return quality.fit(table(spark, folder, "documents"), labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    scored = quality.score(table(spark, folder, "documents").select("doc_id", "text"), quality_model(spark, folder))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it."""
    return fingerprints.edited_report(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    return neighbours.search(table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack(table(spark, folder, "documents"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The language model's score of every document."""
    documents = table(spark, folder, "documents").select("doc_id", "text", (~held_out(5, 1)).alias("train"))
    return language_model.score_texts(documents).select("doc_id", held_out(5, 1).alias("held_out"), "n_tokens", "n_known",
                                                        "train_tokens", "base_score", "score", "perplexity")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document the standard mix of sources takes."""
    return mixing.mix_report(table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranked_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.9."""
    return vector_groups.near_duplicates(table(spark, folder, "embeddings"))
