"""Edge cases of cleaning, classification, licenses, filters, paging, facets and table operations."""

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.functions import columns as C
from shelfwise.operators import filters as FL
from shelfwise.operators import results as R
from shelfwise.operators import tables as TB
from shelfwise.operators.catalog import attach_concepts
from shelfwise.plans.images import search_images


def _one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text(spark):
    got = _one_col(spark, [" a\r\n\nb\t\tc\r", "a\r\n\r\nb", "x\ry", "  lead  inner ﻿", None, " \t "],
                   C.clean_text)
    assert got == ["a b c", "a  b", "x\ry", "lead  inner", None, ""]


def test_media_group(spark):
    got = _one_col(spark, ["application/pdf", "video/mpeg", "video/webm", "Application/PDF", None], C.media_group)
    assert got == ["text", "video", None, None, None]


def test_license_record(spark):
    urls = ["https://example.org/licenses/by-nc-sa/4.0/", None, "",
            "https://example.org/licences/by/2.0/"]
    got = _one_col(spark, urls, lambda c: C.license_record(c))
    assert got[0]["short_name"] == "by-nc-sa" and list(got[0]["typed_name"]) == ["by", "nc", "sa"]
    assert got[1]["short_name"] == "unlicensed" and got[1]["typed_name"] is None and got[1]["url"] is None
    assert got[2]["short_name"] == "unlicensed" and got[2]["url"] == ""
    assert got[3]["short_name"] == "by"
    valid = _one_col(spark, urls + ["https://example.org/publicdomain/zero/1.0/", "https://example.org/licenses/by"],
                     C.license_is_valid)
    assert valid == [True, True, True, True, False, False]


def test_tokens(spark):
    got = _one_col(spark, ["Héllo WORLD don't 3.14 a_b", None], C.tokens)
    assert [list(x) for x in got] == [["héllo", "world", "don", "t", "3", "14", "a", "b"], []]


def test_suffix_filter(spark):
    df = spark.createDataFrame([(1, "/a.pdf"), (2, "/4xpdf"), (3, "/a.PDF"), (4, "/a.pdf?x=1"), (5, "pdf"), (6, None)],
                               "material_id long, material_url string")
    got = sorted(r[0] for r in FL.filter_suffix(df, " PDF , ").collect())
    assert got == [1, 2]
    assert FL.filter_suffix(df, " , ").count() == 6


def test_license_filter_cc(spark):
    df = spark.createDataFrame([(1, ("by", None, "d", "u")), (2, ("unlicensed", None, "d", "")),
                                (3, ("unlicensed", None, "d", None)), (4, ("by-sa", None, "d", "v"))],
                               "material_id long, license struct<short_name:string,typed_name:array<string>,"
                               "disclaimer:string,url:string>")
    assert sorted(r[0] for r in FL.filter_licenses(df, ["CC", "by"]).collect()) == [1, 2, 4]
    assert sorted(r[0] for r in FL.filter_licenses(df, ["by"]).collect()) == [1]
    assert FL.filter_licenses(df, []).count() == 4


def test_paging(spark):
    df = spark.createDataFrame([(1, 0, None), (2, -1, 0), (3, 99, 2), (4, 100, -1), (5, None, 3)],
                               "request_id long, limit int, page int")
    got = {r["request_id"]: (r["limit_used"], r["page_used"], r["first_rank"], r["last_rank"], r["status"])
           for r in R.paginate(df).collect()}
    assert got == {1: (20, 1, 1, 20, "ok"), 2: (20, 1, 1, 20, "ok"), 3: (99, 2, 100, 198, "ok"),
                   4: (20, None, None, None, "bad_page"), 5: (20, 3, 41, 60, "ok")}


def test_provider_facet_keeps_case_variants(spark):
    df = spark.createDataFrame([("Alpha",), ("ALPHA",), ("ALPHA",), (None,)], "provider_name string")
    df = df.select(F.lit(None).cast("string").alias("language"), F.lit(None).cast("string").alias("type"),
                   F.lit(None).cast("string").alias("license_short"), "provider_name")
    got = sorted((r["key"], r["doc_count"]) for r in R.facets(df).collect())
    assert got == [("alpha", 1), ("alpha", 2)]


def test_table_operations(spark):
    df = spark.createDataFrame([(1, "en", "a"), (2, None, "b"), (3, "EN", "c"), (4, "de", None)],
                               "id long, language string, title string")
    assert sorted(r[0] for r in TB.select_where(df, [{"language": "en"}, {"title": "c"}]).collect()) == [1, 3]
    assert TB.select_where(df, {"language": None}).count() == 0
    assert TB.select_where(df, None).count() == 4
    kept, removed = TB.delete_where(df, {"language": "en"})
    assert sorted(r[0] for r in kept.collect()) == [2, 3, 4] and removed.count() == 1
    new, updated = TB.update_where(df, {"language": "en"}, {"language": "EN"})
    assert sorted(r["language"] or "" for r in new.collect()) == ["", "de", "en", "en"] and updated.count() == 1
    # Two new rows for id 5: the first (by order) is inserted, the second refused like an existing id.
    rows = spark.createDataFrame([(5, "sl", 10), (1, "fr", 11), (5, "hr", 12)], "id long, language string, seq long")
    inserted, refused = TB.insert_rows(df, rows, key="id", order="seq")
    assert sorted((r["id"], r["language"]) for r in inserted.where("id = 5").collect()) == [(5, "sl")]
    assert sorted(r["seq"] for r in refused.collect()) == [11, 12]


def test_upsert_overwrites_supplied_columns_only(spark):
    df = spark.createDataFrame([(1, "en", "a")], "id long, language string, title string")
    rows = spark.createDataFrame([(1, None, "new", 1, ["title"]), (2, "de", None, 2, ["language"]),
                                  (1, None, None, 3, ["language"])],
                                 "id long, language string, title string, seq long, supplied array<string>")
    new, affected = TB.upsert_rows(df, rows, key="id", order="seq")
    got = sorted((r["id"], r["language"], r["title"]) for r in new.collect())
    assert got == [(1, None, "new"), (2, "de", None)]
    assert affected.count() == 2


def test_json_key_text(spark):
    # Made-up change records for the test, some of them invalid.
    expected = {'{"k": "v"}': "v", '{"k": 1}': "1", '{"k": 1.50}': "1.50", '{"k": 1e3}': "1e3", '{"k": true}': "true",
                '{"k": null}': None, '{"j": "v"}': None, '{"k": "v': None, '{"k": {"a":  [1, 2]} , "j": 1}': '{"a":  [1, 2]}',
                '{"k": "v"} x': None, '{"k": "v"} {}': None, ' { "j" : {"k": 2} , "k" : "\\u00e9" } ': "é", "{}": None,
                '{ }': None, '["k"]': None, '{"k": NaN}': None, "": None, None: None, '{"k": ""}': "",
                '{"k": 1, "k": "last"}': "last", '{"k": ' + "[" * 100_000: None}
    df = spark.createDataFrame([(r,) for r in expected], "record string")
    got = df.select("record", TB.json_key_text("record", "k").alias("text")).collect()
    assert {r["record"]: r["text"] for r in got} == expected


def test_request_normalization(spark):
    from shelfwise import schemas

    row = {f.name: None for f in schemas.SEARCH_REQUESTS.fields}
    row.update(request_id=1, asked_at=dt.datetime(2026, 7, 1), text="  Hello\t", types=" PDF, mp4 ,",
               licenses=["CC"], languages=[], content_extension="WebVTT", sort_by="Creation_Date", limit=100, page=0)
    df = spark.createDataFrame([tuple(row[f.name] for f in schemas.SEARCH_REQUESTS.fields)], schemas.SEARCH_REQUESTS)
    r = FL.normalized_request_columns(df).first()
    assert r["qtext"] == "Hello" and list(r["suffixes"]) == ["pdf", "mp4"] and r["type_group"] is None
    assert list(r["lic"]) == ["cc"] and r["langs"] is None and r["ext"] == "webvtt"
    assert (r["sort_col"], r["limit_used"], r["page_used"], r["status"]) == ("creation_date", 20, 1, "ok")


def test_latest_per_key(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 5, None)], "k long, seq long, v string")
    got = sorted((r["k"], r["seq"], r["v"]) for r in TB.latest_per_key(df, "k", "seq").collect())
    assert got == [(1, 3, "c"), (2, 5, None)]


def test_null_list_items_are_no_condition(spark):
    rows = spark.createDataFrame([(["BY", None], [None, 3]), ([None], [None])], "licenses array<string>, provider_ids array<bigint>")
    got = rows.select(FL._lower_array("licenses"), FL._lower_array("licenses").isNull()).collect()
    assert [tuple(r) for r in got] == [(["by"], False), (None, True)]


def test_page_beyond_the_last_row_number_is_empty(spark):
    hits = spark.range(3)
    assert R.page_of(hits, [F.col("id")], 2**31, 20).count() == 0
    assert [r["rank"] for r in R.page_of(hits, [F.col("id")], 2, 20).collect()] == [3]


def test_json_conditions_parse_only_likely_rows(spark):
    # Records made up for the test; the key or its text is written with escapes in some.
    records = ['{"type": "pdf"}', '{"type": "p\\u0064f"}', '{"t\\u0079pe": "pdf"}', '{"type": "mp4", "x": "pdf"}', '{"x": {"type": "pdf"}}',
               '{"type": "a\\"b"}', '{"type": 5}', '{"type": "pdf"', None]
    rows = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "i int, record string")
    for text, found in (("pdf", [0, 1, 2]), ('a"b', [5]), ("5", [6]), (None, [])):
        assert [r.i for r in TB.select_where(rows, {"record": {"type": text}}).orderBy("i").collect()] == found
    removed = TB.delete_where(rows, [{"record": {"type": "pdf"}, "i": 1}, {"i": 3}])[1]
    assert sorted(r.i for r in removed.collect()) == [1, 3]
    plan = TB.select_where(rows, {"record": {"type": "pdf"}})._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("ArrowEvalPython") < plan.index("Contains(record")


def test_concepts_of_the_feature_store(spark):
    rows = [(1, "oer_materials", "wikipedia_concepts", '{"value": [{"name": "B", "secName": null}, {"name": "A", "cosine": 0.5}]}'),
            (1, "oer_materials", "wikipedia_concepts", '{"value": []}'),
            (2, "oer_materials", "wikipedia_concepts", '{"value": null}'),
            (3, "oer_materials", "text_statistics", '{"value": [{"name": "C"}]}'),
            (4, "oer_materials_staging", "wikipedia_concepts", '{"value": [{"name": "D"}]}')]
    found = attach_concepts(spark.createDataFrame(rows, "record_id long, table_name string, name string, value string"))
    names = [(r.material_id, None if r.concepts is None else [c.name for c in r.concepts]) for r in found.collect()]
    assert sorted(names, key=str) == sorted([(1, ["B", "A"]), (1, []), (2, None)], key=str)


def test_image_pages_beyond_the_last(spark):
    images = spark.createDataFrame([(str(i), f"red fox {'x ' * i}", "wild") for i in range(5)], "id string, title string, source string")
    for name in ("creator", "creator_url", "license", "license_url", "url", "foreign_landing_url"):
        images = images.withColumn(name, F.lit("by"))
    images = images.withColumn("height", F.lit(1)).withColumn("width", F.lit(1))
    ranks = [[r["rank"] for r in search_images(images, "fox", ["wild"], limit=2, page=p).collect()] for p in (1, 3, 4, 30_000_000)]
    assert ranks == [[1, 2], [5], [], []]
    assert search_images(images, "fox", ["wild"], limit=99, page=30_000_000).count() == 0
