"""BM25 relevance, recency bonus and content gate as joins and aggregations.

Scores are computed for a table of queries at once: ``qterms`` holds one row
per (query key, term) with ``qtf``, the number of times the term occurs in the
query.  A single search is the special case of a one-query table, so batch and
single answers come from one implementation.

    idf(t)     = ln(1 + (N - df + 0.5) / (df + 0.5))
    bm25(q, u) = sum over query tokens t of idf(t) * (k1 + 1) * tf / (tf + k1 * (1 - b + b * dl / avgdl))

``N``, ``df`` and ``avgdl`` cover the whole catalog per field, before any
filter; nested fields (contents, concepts) count children, not materials.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import columns as C
from shelfwise.operators.index import CatalogIndex

K1 = 1.2
B = 0.75
RECENCY_YEARS = 5
RECENCY_BONUS = 10.0
CONTENT_EXTENSIONS = ("plain", "webvtt", "dfxp")
LANGUAGE_BONUS = 1.0


def idf(n: Column, df: Column) -> Column:
    return F.log(F.lit(1.0) + (n - df + F.lit(0.5)) / (df + F.lit(0.5)))


def term_score(k1: float = K1, b: float = B) -> Column:
    """What one term of a query adds to a unit that contains it."""
    return (F.col("qtf") * F.col("idf") * F.lit(k1 + 1.0) * F.col("tf")
            / (F.col("tf") + F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.col("dl") / F.col("avgdl"))))


def query_tokens(spark: SparkSession, text: str | None) -> list[str]:
    """Tokens of one query text, computed by the same Spark expression as the index."""
    if text is None:
        return []
    row = spark.range(1).select(C.tokens(F.lit(text)).alias("t")).first()
    return list(row["t"])


def single_query_terms(spark: SparkSession, text: str | None, tokens: list[str] | None = None) -> DataFrame:
    """The term table ``(term, qtf)`` of one literal query text (or of its given tokens).

    Its size is bounded by the length of the text, so it is safe to broadcast.
    """
    counts = Counter(tokens if tokens is not None else query_tokens(spark, text))
    return spark.createDataFrame(sorted(counts.items()), "term string, qtf long")


def query_terms(queries: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Term table ``(key, term, qtf)`` for a table of query texts."""
    return (queries.select(key, F.explode(C.tokens(text)).alias("term"))
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("qtf")))


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def unit_scores(index: CatalogIndex, qterms: DataFrame, field: str, key: str | list[str] = (),
                literal_terms: list[str] | None = None, k1: float = K1, b: float = B) -> DataFrame:
    """BM25 of each query against each unit of ``field`` containing a query term.

    ``qterms`` has the key columns, ``term`` and ``qtf``.  Returns
    ``(keys..., material_id, pos, score)``, hash-partitioned on
    ``(keys..., material_id)`` so that the per-material aggregation and the
    joins on that key reuse one shuffle.  ``literal_terms`` (one query) lets
    the term filter reach the Parquet scans of the term tables.
    """
    keys = _keys(key)
    term_stats = index.term_stats.where(F.col("field") == field)
    postings = index.postings.where(F.col("field") == field)
    if literal_terms is not None:
        term_stats = term_stats.where(F.col("term").isin(literal_terms))
        postings = postings.where(F.col("term").isin(literal_terms))
        qterms = F.broadcast(qterms)
    stats = (term_stats.join(F.broadcast(index.field_stats), "field")
             .select("term", idf(F.col("n"), F.col("df")).alias("idf"), "avgdl"))
    weighted = qterms.join(stats, "term").select(*keys, "term", "qtf", "idf", "avgdl")
    if literal_terms is not None:
        weighted = F.broadcast(weighted)
    contrib = postings.join(weighted, "term").select(
        *keys, "material_id", "pos",
        term_score(k1, b).alias("w"))
    return (contrib.repartition(*keys, "material_id")
            .groupBy(*keys, "material_id", "pos").agg(F.sum("w").alias("score")))


def field_score(index: CatalogIndex, qterms: DataFrame, field: str, key: str | list[str] = (),
                literal_terms: list[str] | None = None, out: str = "score") -> DataFrame:
    """Per (query, material): title BM25, or the mean BM25 over matching children."""
    units = unit_scores(index, qterms, field, key, literal_terms)
    agg = F.sum("score") if field == "title" else F.avg("score")
    return units.groupBy(*_keys(key), "material_id").agg(agg.alias(out))


SEARCH_FIELDS = ("title", "contents", "concepts")


def field_scores() -> list[Column]:
    """Title BM25 and mean BM25 over contents and concepts, from the scores ``s`` of a material's matching units."""
    return [agg(F.when(F.col("field") == field, F.col("s"))).alias(field)
            for field, agg in zip(SEARCH_FIELDS, (F.sum, F.avg, F.avg))]


MATCHES_PER_TASK = 1_000_000     # about 700 MB of memory in a batch search


def tasks_for_matches(index: CatalogIndex, qterms: DataFrame) -> int:
    """Number of tasks that share the matches of all query terms, read from the term counts alone."""
    matches = (qterms.groupBy("term").agg(F.count(F.lit(1)).alias("_q"))
               .join(index.term_stats.where(F.col("field").isin(*SEARCH_FIELDS)), "term")
               .agg(F.sum(F.col("_q") * F.col("df"))).first()[0] or 0)
    least = int(qterms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-matches // MATCHES_PER_TASK))


def material_scores(index: CatalogIndex, qterms: DataFrame, key: str | list[str] = (),
                    literal_terms: list[str] | None = None, k1: float = K1, b: float = B,
                    tasks: int | None = None) -> DataFrame:
    """Per (query, material): title BM25 and mean BM25 over matching contents and concepts.

    One scan of the postings serves all three fields; the contributions are
    shuffled once on (query, material), which both aggregations reuse.  For many
    queries, ``tasks`` deals the postings by material and takes the query terms to
    them instead, so that contributions are added up where they arise; the result
    stays dealt by material.
    Returns ``(keys..., material_id, title, contents, concepts)``; a field the
    material does not match is null.
    """
    keys = _keys(key)
    fields = F.col("field").isin(*SEARCH_FIELDS)
    term_stats = index.term_stats.where(fields)
    postings = index.postings.where(fields)
    if literal_terms is not None:
        term_stats = term_stats.where(F.col("term").isin(literal_terms))
        postings = postings.where(F.col("term").isin(literal_terms))
        qterms = F.broadcast(qterms)
    stats = (term_stats.join(F.broadcast(index.field_stats), "field")
             .select("field", "term", idf(F.col("n"), F.col("df")).alias("idf"), "avgdl"))
    weighted = qterms.join(stats, "term").select(*keys, "field", "term", "qtf", "idf", "avgdl")
    if literal_terms is not None or tasks:
        weighted = F.broadcast(weighted)
    if tasks:
        postings = postings.repartition(tasks, "material_id")
    contrib = postings.join(weighted, ["field", "term"]).select(
        *keys, "field", "material_id", "pos",
        term_score(k1, b).alias("w"))
    if not tasks:
        contrib = contrib.repartition(*keys, "material_id")
    units = contrib.groupBy(*keys, "material_id", "field", "pos").agg(F.sum("w").alias("s"))
    return units.groupBy(*keys, "material_id").agg(*field_scores())


def recency_window(as_of: Column, years: int = RECENCY_YEARS) -> tuple[Column, Column]:
    """[start, end) of the recency window for a reference time, in UTC days."""
    day = F.to_date(as_of)
    start = F.to_timestamp(F.add_months(day, -12 * years))
    end = F.to_timestamp(F.date_add(day, 1))
    return start, end


def recency_score(creation_date: Column, as_of: Column, years: int = RECENCY_YEARS,
                  bonus: float = RECENCY_BONUS) -> Column:
    """Flat bonus for materials created in the ``years`` before the reference day."""
    start, end = recency_window(as_of, years)
    return F.when(creation_date.isNotNull() & (creation_date >= start) & (creation_date < end),
                  F.lit(bonus)).otherwise(F.lit(0.0))


def valid_extension(extension: Column) -> Column:
    """The lower-cased extension when it is one of the selectable ones, else null."""
    e = F.lower(extension)
    return F.when(e.isin(*CONTENT_EXTENSIONS), e)


def has_content(content_keys: Column, extension: Column, languages: Column) -> Column:
    """True when one content has the extension and (if languages given) a listed language."""
    return F.coalesce(F.exists(content_keys, lambda k: (k["extension"] == extension) & (
        languages.isNull() | F.coalesce(F.array_contains(languages, k["language"]), F.lit(False)))),
        F.lit(False))


def gate_weights(index: CatalogIndex) -> DataFrame:
    """``(extension, gate_idf)`` for the selectable extensions.

    N counts all catalog contents with a non-null extension, df those with the
    exact extension; an extension no content has gets df = 0.
    """
    counts = index.extensions.agg(
        F.coalesce(F.sum("df"), F.lit(0)).cast("double").alias("n"),
        *[F.coalesce(F.sum(F.when(F.col("extension") == e, F.col("df"))), F.lit(0)).cast("double").alias(e)
          for e in CONTENT_EXTENSIONS])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(e).alias("extension"), idf(F.col("n"), F.col(e)).alias("gate_idf"))
        for e in CONTENT_EXTENSIONS])).alias("g")).select("g.extension", "g.gate_idf")


def gate_score(gate_idf: Column, qualifies: Column, languages: Column) -> Column:
    """Content gate: idf of the extension plus a bonus when languages are given."""
    bonus = F.when(languages.isNotNull(), F.lit(LANGUAGE_BONUS)).otherwise(F.lit(0.0))
    return F.when(qualifies & gate_idf.isNotNull(), gate_idf + bonus).otherwise(F.lit(0.0))


def round_weight(column: Column) -> Column:
    """Scores are rounded to six decimals before thresholds and ranking."""
    return F.round(column, 6)
