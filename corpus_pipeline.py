"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a table, which is written before the
next stage reads it.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import jaccard_join, jobs, mixing, packing, quality, secrets
from shelfwise.llm.components import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = quality.score(docs, jobs.quality_model(spark, folder), "_quality")
    return scored.where("_quality >= 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest id; rows without id come last.

    Rows are told apart by a key of their own, as ids can repeat or be missing.
    """
    keyed = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents", "zstd")
    groups = jaccard_join.near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = (groups.select(F.col("doc_id").alias("_row"), "component_id").join(keyed.select("_row", "doc_id"), "_row")
            .groupBy("component_id").agg(F.min_by("_row", order).alias("_row")))
    return keyed.join(kept, "_row", "left_semi").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in the texts by a mask."""
    found = secrets.find_secrets(docs, into="_findings")
    clean = found.withColumn("text", secrets.masked(findings="_findings"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.size("_findings") > 0, F.length("text").cast("bigint"))
                                 .otherwise(F.col("n_chars")))
    return clean.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw from the sources by their target weights; a document drawn twice appears twice."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences; one row per piece."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
