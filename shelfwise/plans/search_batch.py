"""Answering a whole table of search requests in one job.

Each request is its own search at its own time (``asked_at``).  The request
key is carried through scoring, so one set of joins answers every request.

Candidate pairs (request, material) come from three equi-joins, never from a
cross join:

* text matches: request terms joined to the postings on ``term``;
* recency: each request lists the calendar years its five-year window
  touches, joined to materials on their creation year, then cut exactly;
* content gate: each request's extension joined to materials on the
  extensions of their contents.

The pairs are then filtered by the request's options and scored; pages are
per-request windows.  Totals and facets count hits without ranking them, see
``plans.search_counts``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators import filters as FL
from shelfwise.operators import results as R
from shelfwise.operators import scoring as S
from shelfwise.operators.index import CatalogIndex
from shelfwise.plans import search_counts as SC

KEY = "request_id"


def recent_candidates(index: CatalogIndex, frame: DataFrame, keys: list[str] | None = None,
                      as_of: str = "asked_at") -> DataFrame:
    """(keys..., material_id) for materials created in each row's five-year window.

    Each row lists the calendar years its window touches; materials are joined
    on their creation year and the window is then cut exactly.
    """
    keys = keys or [KEY]
    start, end = S.recency_window(F.col(as_of))
    years = frame.select(*keys, F.explode(F.sequence(F.year(start), F.year(end))).alias("_year"),
                         start.alias("_start"), end.alias("_end"))
    facts = index.facts.where(F.col("creation_date").isNotNull()).select(
        "material_id", "creation_date", F.year("creation_date").alias("_year"))
    return (years.join(facts, "_year")
            .where((F.col("creation_date") >= F.col("_start")) & (F.col("creation_date") < F.col("_end")))
            .select(*keys, "material_id"))


def gated_candidates(index: CatalogIndex, reqs: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """(keys..., material_id) for materials having a content with the request's extension."""
    keys = keys or [KEY]
    exts = index.facts.select("material_id", F.explode(F.array_distinct("content_keys.extension")).alias("ext"))
    return reqs.where(F.col("ext").isNotNull()).select(*keys, "ext").join(exts, "ext").select(*keys, "material_id")


def scored_pairs(index: CatalogIndex, reqs: DataFrame, text: str = "qtext", as_of: str = "asked_at",
                 with_recency: bool = True) -> DataFrame:
    """Every (request, candidate material) with its score parts and weight, before filters.

    ``reqs`` carries normalized options (see ``filters.normalized_request_columns``).
    Materials that are not candidates score below any threshold for that request.

    Pairs outnumber requests and materials by far, so they are never exchanged: the
    catalog is dealt by material, and the requests go to every part of it.
    """
    qterms = S.query_terms(reqs, KEY, text)
    tasks = S.tasks_for_matches(index, qterms)
    scores = S.material_scores(index, qterms, key=KEY, tasks=tasks)
    dealt = replace(index, facts=index.facts.repartition(tasks, "material_id"))
    none = F.lit(None).cast("double")
    others = gated_candidates(dealt, F.broadcast(reqs))
    if with_recency:
        others = others.unionByName(recent_candidates(dealt, F.broadcast(reqs), [KEY], as_of))
    others = others.select(KEY, "material_id", none.alias("title"), none.alias("contents"), none.alias("concepts"))
    # Text matches carry their scores; other candidates add none.  One aggregation
    # on (request, material) merges them, so the scores are computed once.
    cands = (scores.unionByName(others).groupBy(KEY, "material_id")
             .agg(F.max("title").alias("title"), F.max("contents").alias("contents"),
                  F.max("concepts").alias("concepts")))
    gates = S.gate_weights(index).withColumnRenamed("extension", "ext")
    req_cols = reqs.join(F.broadcast(gates), "ext", "left")
    pairs = cands.join(F.broadcast(req_cols), KEY).join(dealt.facts.hint("shuffle_hash"), "material_id")
    recency = S.recency_score(F.col("creation_date"), F.col(as_of)) if with_recency else F.lit(0.0)
    qualifies = S.has_content(F.col("content_keys"), F.col("ext"), F.col("clangs"))
    pairs = pairs.select(
        "*",
        F.coalesce("title", F.lit(0.0)).alias("title_score"),
        F.coalesce("contents", F.lit(0.0)).alias("contents_score"),
        F.coalesce("concepts", F.lit(0.0)).alias("concepts_score"),
        recency.alias("recency_score"),
        S.gate_score(F.col("gate_idf"), qualifies, F.col("clangs")).alias("gate_score"))
    total = sum((F.col(f"{p}_score") for p in ("title", "contents", "concepts", "recency", "gate")), F.lit(0.0))
    return pairs.withColumn("weight", S.round_weight(total))


def batch_hits(index: CatalogIndex, reqs: DataFrame, min_score: float = FL.MIN_SCORE) -> DataFrame:
    """All hits of every valid request: (request_id, material_id, weight, facet and sort columns)."""
    ok = reqs.where(F.col("status") == "ok")
    pairs = scored_pairs(index, ok)
    hits = pairs.where(FL.request_condition_columns() & (F.col("weight") >= F.lit(min_score)))
    return hits.select(KEY, "material_id", "weight", "creation_date", "retrieved_date", "sort_col",
                       "language", "type", F.col("license.short_name").alias("license_short"),
                       "provider_name", "website_url", "limit_used", "page_used")


def sort_key() -> Column:
    return (F.when(F.col("sort_col") == "creation_date", F.col("creation_date"))
            .when(F.col("sort_col") == "retrieved_date", F.col("retrieved_date")))


def deepest_rank(reqs: DataFrame) -> int:
    """The last rank on any request's page, read from the request table alone."""
    return reqs.agg(F.max(F.col("page_used").cast("long") * F.col("limit_used"))).first()[0] or 0


def rank_within_requests(hits: DataFrame, keys: list[str] | None = None, deepest: int | None = None) -> DataFrame:
    """Per request: rank hits by its own order and keep its page.

    With the ``deepest`` rank of all pages, Spark keeps only that many hits of a request in
    each task before it gathers them, so a request with very many hits needs no full sort.
    """
    keys = keys or [KEY]
    w = Window.partitionBy(*keys).orderBy(sort_key().desc_nulls_last(), F.col("weight").desc(),
                                          F.col("material_id").asc())
    ranked = hits.withColumn("rank", F.row_number().over(w))
    if deepest is not None:
        ranked = ranked.where(F.col("rank") <= F.lit(deepest))
    first = (F.col("page_used") - 1).cast("long") * F.col("limit_used") + 1
    last = F.col("page_used").cast("long") * F.col("limit_used")
    return ranked.where((F.col("rank") >= first) & (F.col("rank") <= last))


# ------------------------------------------------------------------ per-setting baselines
#
# A material that matches no query word scores only its recency bonus and
# content gate, which depend on the request's day and options but not on the
# request itself.  Requests sharing a *setting* (UTC day, filters, gate and
# sort order) therefore share those hits, the *baseline*.  It is computed and
# ranked once per setting.  Each request adds only its own
# text matches, so the work grows with the text matches and the settings,
# never with requests x recent materials.

SETTING = "setting"
SETTING_COLUMNS = ["type_group", "suffixes", "lic", "langs", "clangs", "ext", "pids", "sort_col"]

HIT_COLUMNS = ["material_id", "weight", "creation_date", "retrieved_date", "sort_col", "language", "type",
               "license_short", "provider_name"]


def with_setting(reqs: DataFrame) -> DataFrame:
    """Valid requests with their setting key (a JSON text of the day and the options)."""
    ok = reqs.where(F.col("status") == "ok")
    day = F.to_date("asked_at")
    return (ok.withColumn("_day", day)
            .withColumn(SETTING, F.to_json(F.struct(day.alias("day"), *SETTING_COLUMNS))))


def _scored(pairs: DataFrame, as_of: Column, min_score: float) -> DataFrame:
    qualifies = S.has_content(F.col("content_keys"), F.col("ext"), F.col("clangs"))
    parts = [F.coalesce(F.col(f), F.lit(0.0)) for f in ("title", "contents", "concepts")]
    parts += [S.recency_score(F.col("creation_date"), as_of),
              S.gate_score(F.col("gate_idf"), qualifies, F.col("clangs"))]
    total = sum(parts, F.lit(0.0))
    weighted = pairs.withColumn("weight", S.round_weight(total))
    return (weighted.where(FL.request_condition_columns() & (F.col("weight") >= F.lit(min_score)))
            .withColumn("license_short", F.col("license.short_name")))


def baseline_hits(index: CatalogIndex, reqs: DataFrame, min_score: float = FL.MIN_SCORE) -> DataFrame:
    """(setting, hit columns...): per setting, the hits of a request whose text matches nothing."""
    settings = (reqs.select(SETTING, "_day", *SETTING_COLUMNS).dropDuplicates([SETTING])
                .withColumn("_as_of", F.col("_day").cast("timestamp")))
    cands = (recent_candidates(index, settings, [SETTING], "_as_of")
             .unionByName(gated_candidates(index, settings, [SETTING])).distinct())
    gates = S.gate_weights(index).withColumnRenamed("extension", "ext")
    pairs = (cands.join(settings.join(F.broadcast(gates), "ext", "left"), SETTING).join(index.facts, "material_id")
             .select("*", *[F.lit(None).cast("double").alias(f) for f in ("title", "contents", "concepts")]))
    return _scored(pairs, F.col("_as_of"), min_score).select(SETTING, *HIT_COLUMNS)


def text_hits(index: CatalogIndex, reqs: DataFrame, min_score: float = FL.MIN_SCORE) -> DataFrame:
    """(request_id, setting, hit columns..., paging): hits among each request's text matches."""
    scores = S.material_scores(index, S.query_terms(reqs, KEY, "qtext"), key=KEY)
    gates = S.gate_weights(index).withColumnRenamed("extension", "ext")
    req_cols = reqs.select(KEY, SETTING, "asked_at", "limit_used", "page_used", *SETTING_COLUMNS) \
        .join(F.broadcast(gates), "ext", "left")
    pairs = scores.join(req_cols, KEY).join(index.facts, "material_id")
    return _scored(pairs, F.col("asked_at"), min_score).select(KEY, SETTING, *HIT_COLUMNS,
                                                               "limit_used", "page_used")


def _parts(index: CatalogIndex, requests: DataFrame, normalized: bool = False):
    reqs = with_setting(requests if normalized else FL.normalized_request_columns(requests))
    base = baseline_hits(index, reqs)
    text = text_hits(index, reqs)
    # Text hits that are also baseline hits of their setting are counted once.
    overlap = text.join(base.select(SETTING, "material_id"), [SETTING, "material_id"], "left_semi")
    return reqs, base, text, overlap


def _counts(frame: DataFrame, key: str, name: str) -> DataFrame:
    return frame.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def batch_pages(index: CatalogIndex, requests: DataFrame, normalized: bool = False) -> DataFrame:
    """(request_id, rank, material_id, weight) for the page of every valid request.

    A request's page is drawn from its text hits and the first
    (last rank + overlap) baseline hits of its setting, which always contain
    the baseline rows the page needs.
    """
    reqs, base, text, overlap = _parts(index, requests, normalized)
    last = F.col("page_used").cast("long") * F.col("limit_used")
    depth = (reqs.select(KEY, SETTING, last.alias("_last"))
             .join(_counts(overlap, KEY, "_overlap"), KEY, "left")
             .select(KEY, SETTING, (F.col("_last") + F.coalesce("_overlap", F.lit(0))).alias("_depth")))
    setting_depth = depth.groupBy(SETTING).agg(F.max("_depth").alias("_sdepth"))
    order = [sort_key().desc_nulls_last(), F.col("weight").desc(), F.col("material_id").asc()]
    # The baseline of one setting is ranked in hash buckets first, so no task sorts a whole baseline.
    buckets = int(reqs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = (base.join(setting_depth, SETTING)
                .withColumn("_bucket", F.pmod(F.xxhash64("material_id"), F.lit(buckets))))
    in_bucket = Window.partitionBy(SETTING, "_bucket").orderBy(*order)
    in_setting = Window.partitionBy(SETTING).orderBy(*order)
    top = (bucketed.withColumn("_r", F.row_number().over(in_bucket)).where(F.col("_r") <= F.col("_sdepth"))
           .withColumn("_r", F.row_number().over(in_setting)).where(F.col("_r") <= F.col("_sdepth")))
    paging = reqs.select(KEY, "limit_used", "page_used")
    from_base = (depth.join(top, SETTING).where(F.col("_r") <= F.col("_depth"))
                 .join(text.select(KEY, "material_id"), [KEY, "material_id"], "left_anti")
                 .join(paging, KEY).select(KEY, *HIT_COLUMNS, "limit_used", "page_used"))
    rows = text.select(KEY, *HIT_COLUMNS, "limit_used", "page_used").unionByName(from_base)
    return rank_within_requests(rows, deepest=deepest_rank(reqs)).select(KEY, F.col("rank").cast("int").alias("rank"), "material_id", "weight")


STRATEGIES = ("auto", "baselines", "pairs")


def pages(index: CatalogIndex, requests: DataFrame, normalized: bool = False, strategy: str = "auto") -> DataFrame:
    """(request_id, rank, material_id, weight) for the page of every valid request.

    Pairs are scored where the material is, and each task sends on no more than a page needs.
    "baselines" ranks what requests of one setting have in common once, but then exchanges
    all text matches, so it suits only texts that match little.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}")
    if strategy == "baselines":
        return batch_pages(index, requests, normalized)
    reqs = requests if normalized else FL.normalized_request_columns(requests)
    return rank_within_requests(batch_hits(index, reqs), deepest=deepest_rank(reqs)).select(
        KEY, F.col("rank").cast("int").alias("rank"), "material_id", "weight")


def search_batch(index: CatalogIndex, requests: DataFrame, strategy: str = "auto") -> DataFrame:
    """(request_id, rank, material_id, weight) for the page of every valid request."""
    return pages(index, requests, strategy=strategy)


def _shared(strategy: str) -> bool:
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}")
    return strategy != "pairs"


def search_batch_totals(index: CatalogIndex, requests: DataFrame, strategy: str = "auto") -> DataFrame:
    """Status and totals of every request; zero-hit requests still get their row.

    Hits that requests of one setting have in common are counted once, except with "pairs".
    """
    all_reqs = FL.normalized_request_columns(requests)
    n = SC.hit_counts(index, all_reqs, KEY, _shared(strategy))
    joined = all_reqs.select(KEY, "status", "limit_used", "page_used").join(n, KEY, "left")
    total = F.coalesce("n", F.lit(0))
    return joined.select(KEY, "status", *R.totals_columns(total, F.col("limit_used"), F.col("page_used"),
                                                          valid=F.col("status") == "ok"))


def search_batch_facets(index: CatalogIndex, requests: DataFrame, strategy: str = "auto") -> DataFrame:
    """Top-10 facet buckets of every valid request with hits, counted as in :func:`search_batch_totals`."""
    return R.top_facets(SC.bucket_counts(index, FL.normalized_request_columns(requests), KEY, _shared(strategy)), [KEY])
