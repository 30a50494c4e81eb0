"""Physical plans: no Python in the data path, no cross joins, filters reach the scans."""

import re

import pytest

from shelfwise.operators import filters as FL
from shelfwise.plans import search as SE
from shelfwise.plans import search_batch as SB
from shelfwise.plans.catalog import stored_index
from shelfwise.plans.request_jobs import first_request, logged_requests, search_options

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")

HEAVY = ["build_catalog", "reject_materials", "search_batch", "search_batch_totals", "search_batch_facets",
         "recommend_batch", "recommend_all_bundles", "recommend_all_bundles_approx", "bundle_concept_profiles",
         "apply_changes", "refresh_term_index", "search_materials", "explain_search_scores", "catalog_facets"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_single_search_pushes_terms_to_postings_scan(spark, data_dir):
    location = str(data_dir / "sf0.01")
    index = stored_index(spark, location)
    row = first_request(spark, location)
    hits = SE.search_hits(index, row["text"], row["asked_at"], search_options(row))
    plan = _plan(hits)
    term = row["text"].strip().lower()
    assert f"EqualTo(term,{term})" in plan or "In(term" in plan
    # Content texts are never read to score and filter one search.
    assert "value:string" not in plan


def test_batch_rows_equal_single_searches(spark, data_dir):
    location = str(data_dir / "sf0.01")
    index = stored_index(spark, location)
    reqs = logged_requests(spark, location)
    batch = SB.search_batch(index, reqs).collect()
    norm = FL.normalized_request_columns(reqs).where("status = 'ok'").collect()
    for row in norm:
        single = SE.search(index, row["text"], row["asked_at"], search_options(row)).page
        expected = sorted((r["rank"], r["material_id"], r["weight"]) for r in single.collect())
        got = sorted((r["rank"], r["material_id"], r["weight"]) for r in batch if r["request_id"] == row["request_id"])
        assert got == expected, row["request_id"]


def test_setting_baselines_equal_exhaustive_pairs(spark, data_dir):
    """Pages and totals from per-setting baselines equal those from scoring every (request, material) pair.

    Each logged request is repeated with the same day and options but the next page, so settings are shared
    and deeper pages draw further into the baseline.
    """
    from pyspark.sql import functions as F

    location = str(data_dir / "sf0.01")
    index = stored_index(spark, location)
    reqs = logged_requests(spark, location)
    more = reqs.withColumn("request_id", F.col("request_id") + 100000).withColumn(
        "page", F.when(F.col("page") >= 0, F.coalesce(F.col("page"), F.lit(1)) + 1).otherwise(F.col("page")))
    both = reqs.unionByName(more)
    norm = FL.normalized_request_columns(both)
    exhaustive = SB.rank_within_requests(SB.batch_hits(index, norm)).select("request_id", "rank", "material_id", "weight")
    expected = sorted(map(tuple, exhaustive.collect()))
    for strategy in ("baselines", "pairs", "auto"):
        assert sorted(map(tuple, SB.search_batch(index, both, strategy).collect())) == expected, strategy
    counts = {r[0]: r[1] for r in SB.batch_hits(index, norm).groupBy("request_id").count().collect()}
    for strategy in ("baselines", "pairs"):
        totals = {r["request_id"]: r["total_hits"] for r in SB.search_batch_totals(index, both, strategy).collect()
                  if r["status"] == "ok"}
        assert totals == {k: counts.get(k, 0) for k in totals}, strategy
    facets = [sorted(map(tuple, SB.search_batch_facets(index, both, strategy).collect()))
              for strategy in ("baselines", "pairs")]
    assert facets[0] == facets[1]
