"""Scores on a six-material catalog, checked against values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions.columns import LICENSE_DISCLAIMER
from shelfwise.operators import filters as FL
from shelfwise.operators.index import index_catalog
from shelfwise.plans import search as SE

CONCEPTS = {
    1: ["Machine learning", "Neural network", "Linear algebra"],
    2: ["Neural network", "Linear algebra", "Calculus"],
    3: ["Music", "Baroque", "History", "Opera"],
    4: ["Neural network", "Linear algebra", "Machine learning"],
    5: ["Linear algebra", "Neural network", "Calculus"],
    6: ["Food", "Chemistry", "Heat", "Nutrition"],
}
CONTENTS = {
    1: [(11, "plain", "en", "machine learning from data"), (12, "webvtt", "de", "maschinelles lernen")],
    2: [(21, "plain", "en", "deep learning learning networks"), (22, "webvtt", "en", "learning")],
    3: [(31, "plain", "de", "musik und geschichte")],
    4: [(41, "plain", "en", "networks of neurons for machine vision")],
    5: [],
    6: [(61, "plain", "en", "heat and salt")],
}
ROWS = [(1, "A", dt.datetime(2010, 1, 1), "Machine learning basics"),
        (2, "A", dt.datetime(2012, 5, 1), "Deep learning"),
        (3, "B", dt.datetime(2019, 3, 1), "Baroque music"),
        (4, "C", None, "Neural networks"),
        (5, "C", dt.datetime(2015, 6, 14), "Matrix methods"),
        (6, "D", dt.datetime(2015, 6, 15), "Cooking")]


@pytest.fixture(scope="module")
def golden(spark):
    rows = []
    for mid, page, created, title in ROWS:
        license = ("by", ["by"], LICENSE_DISCLAIMER, "https://licenses.example.org/licenses/by/4.0/")
        contents = [(cid, "text_extraction", ext, lang, text) for cid, ext, lang, text in CONTENTS[mid]]
        concepts = [("en", None, name, None, name, None, 0.5, 0.1, 1, None) for name in CONCEPTS[mid]]
        rows.append((mid, title, None, created, dt.datetime(2020, 1, 1), "text", "pdf", "application/pdf",
                     f"https://files.example/{mid}.pdf", page, 1, "Provider", "https://provider.example", "en",
                     license, contents, concepts))
    materials = spark.createDataFrame(rows, schemas.MATERIAL)
    return index_catalog(materials)


def _by_id(df, cols):
    return {r["material_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_field_statistics(golden):
    stats = {r["field"]: (r["n"], round(r["avgdl"], 6)) for r in golden.field_stats.collect()}
    assert stats == {"title": (6, 2.0), "contents": (7, 3.285714), "concepts": (20, 1.5)}


def test_search_parts(golden):
    parts = _by_id(SE.explain_search_scores(golden, "machine learning", "2020-06-15"),
                   ["title", "contents", "concepts", "recency", "weight"])
    rounded = {k: tuple(round(x, 6) for x in v) for k, v in parts.items()}
    assert rounded[1] == (2.133638, 1.827321, 3.745688, 0.0, 7.706647)
    assert rounded[2] == (1.029619, 1.113356, 0.0, 0.0, 2.142976)
    assert rounded[3] == (0.0, 0.0, 0.0, 10.0, 10.0)
    assert rounded[4] == (0.0, 0.869356, 3.745688, 0.0, 4.615044)
    assert rounded[5] == (0.0, 0.0, 0.0, 0.0, 0.0)
    assert rounded[6] == (0.0, 0.0, 0.0, 10.0, 10.0)


def test_search_page_and_totals(golden):
    result = SE.search(golden, "machine learning", "2020-06-15")
    page = [(r["rank"], r["material_id"], r["weight"]) for r in result.page.orderBy("rank").collect()]
    assert page == [(1, 3, 10.0), (2, 6, 10.0), (3, 1, 7.706647)]
    totals = result.totals.first()
    assert (totals["total_hits"], totals["total_pages"], totals["prev_page"], totals["next_page"]) == (3, 1, None, None)


def test_content_gate(golden):
    gate = _by_id(SE.explain_search_scores(golden, "machine learning", "2020-06-15", "webvtt"), ["gate"])
    assert round(gate[1][0], 6) == 1.163151
    hits = SE.search(golden, "machine learning", "2020-06-15", FL.SearchOptions(content_extension="webvtt")).hits
    assert [r["material_id"] for r in hits.collect()] == [1]
    with_de = SE.explain_search_scores(golden, "machine learning", "2020-06-15", "webvtt", ["de"])
    assert round(_by_id(with_de, ["gate"])[1][0], 6) == round(1.163151 + 1, 6)
    en = SE.search(golden, "machine learning", "2020-06-15",
                   FL.SearchOptions(content_extension="webvtt", content_languages=["en"])).hits
    # Material 1's English content is not its WebVTT one; material 2 passes the filter but scores below 5.
    assert en.count() == 0


def test_recency_window_edges(spark):
    df = spark.createDataFrame([(dt.datetime(2015, 6, 15, 0, 0),), (dt.datetime(2015, 6, 14, 23, 59),),
                                (dt.datetime(2020, 6, 15, 23, 59),), (dt.datetime(2020, 6, 16),)], "c timestamp")
    from shelfwise.operators.scoring import recency_score

    got = [r[0] for r in df.select(recency_score(F.col("c"), F.lit("2020-06-15 13:00:00").cast("timestamp"))).collect()]
    assert got == [10.0, 0.0, 10.0, 0.0]
