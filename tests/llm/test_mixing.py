import numpy as np
import pytest

from shelfwise.llm import mixing


def test_targets_share_out_what_small_sources_cannot_take():
    assert mixing.target_words([100, 100, 100]) == pytest.approx([200, 500 / 3, 250 / 3])
    assert mixing.target_words([10, 1000, 1000]) == pytest.approx([20, 2995 * 2 / 3, 2995 / 3])
    assert mixing.target_words([0, 0]) == [0, 0] and mixing.target_words([]) == []


def test_quotas_are_dealt_exactly():
    quotas = np.array([500, 3, 0, 77])
    dealt = mixing.split_quotas(quotas, 7, np.random.default_rng(1))
    assert dealt.shape == (7, 4) and (dealt.sum(axis=0) == quotas).all() and (dealt >= 0).all()
    assert dealt.sum(axis=1).max() - dealt.sum(axis=1).min() <= 3


def test_taken_words(documents, no_documents):
    found = mixing.mix_report(documents).toPandas()
    assert len(found) == documents.count() and (found.taken <= 2 * found["size"]).all()
    assert found["size"].sum() == sum(len((r.text or "").split()) for r in documents.collect())
    by_source = found.groupby(["source_size", "target"]).agg({"taken": "sum", "size": "max"}).reset_index()
    assert ((by_source.taken - by_source.target).abs() <= by_source["size"]).all()
    again = mixing.mix_report(documents).toPandas()
    order = ["doc_id", "size", "taken"]
    assert found[order].sort_values(order).values.tolist()[:-1] == again[order].sort_values(order).values.tolist()[:-1]
    assert mixing.mix_report(no_documents).count() == 0


def test_mixed_rows(documents):
    single = documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    copies = {r.doc_id: len(r.shards) for r in mixing.plan_mix(single).collect()}
    mixed = mixing.mix(single)
    assert mixed.columns == documents.columns
    drawn = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert drawn == {k: n for k, n in copies.items() if n}


def test_every_row_is_drawn_on_its_own(spark):
    rows = [(None if i % 2 else 5, f"text {i} " * 5, f"s{i % 3}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    drawn = mixing.mix(docs).collect()
    planned = mixing.plan_mix(docs).selectExpr("sum(size(shards))").first()[0]
    assert len(drawn) == planned and {r.doc_id for r in drawn} == {None, 5}
    assert max(sum(r.text == t for r in drawn) for t in {r.text for r in drawn}) <= 2
