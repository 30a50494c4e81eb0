"""Quality, language and language-model scores."""

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shelfwise.llm import languages, quality

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_quality_separates_shouting(spark, documents):
    docs = documents.where("doc_id < 60").dropDuplicates(["doc_id"])
    loud = docs.select((F.col("doc_id") + 1000).alias("doc_id"), F.upper(F.regexp_replace("text", " ", "!! ")).alias("text"))
    both = docs.select("doc_id", "text").union(loud)
    labels = both.where("doc_id % 2 = 0").select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("label"))
    model = quality.fit(both, labels.union(spark.createDataFrame([(1, None), (None, 1)], labels.schema)))
    scored = quality.score(both.where("doc_id % 2 = 1"), model).collect()
    assert all((r.score >= 0.5) == (r.doc_id < 1000) for r in scored)


def test_quality_of_odd_rows(documents, no_documents):
    labels = documents.select("doc_id", F.lit(1).alias("label"))
    scored = quality.score(documents, quality.fit(documents, labels))
    assert sorted(scored.columns) == sorted(documents.columns)
    assert scored.count() == documents.count() and scored.where("score between 0 and 1").count() == documents.count()
    assert quality.fit(no_documents, labels.limit(0)) is None
    assert {r.score for r in quality.score(documents, None).collect()} == {0.5}


def test_languages(documents, no_documents):
    model = languages.fit(documents.where("doc_id % 2 = 0"))
    found = languages.identify(documents, model).join(documents.select("doc_id", "lang").distinct(), "doc_id").collect()
    assert all(r.lang_pred == r.lang for r in found if r.doc_id < 60)
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {200, 201, 202, 204}
    assert languages.identify(documents, model).count() == documents.count()
    nothing = languages.fit(no_documents)
    assert {r.lang_pred for r in languages.identify(documents, nothing).collect()} == {"und"}
    assert languages.identify(no_documents, model).count() == 0


def test_language_spans(spark, documents):
    first = documents.where("doc_id = 4").first().text.lower()
    second = documents.where("doc_id = 3").first().text.lower()
    mixed = spark.createDataFrame([(1, f"{first} {second}")], "doc_id bigint, text string")
    spans = languages.identify(mixed, languages.fit(documents)).first().spans
    assert [s.lang for s in spans] == ["en", "de"] and abs(spans[1].start - len(first)) < 20


def test_best_path_equals_search_of_all_paths():
    rng = np.random.default_rng(1)
    first = np.array([0, 5, 5, 7, 13])
    scores = rng.normal(size=(13, 3)) * 2
    labels = languages.best_path(scores, first, switch=1.5)

    def value(path, own):
        return sum(own[i, k] for i, k in enumerate(path)) - 1.5 * sum(a != b for a, b in zip(path, path[1:]))

    for a, b in zip(first, first[1:]):
        if b > a:
            best = max(value(p, scores[a:b]) for p in np.ndindex(*[3] * (b - a)))
            assert math.isclose(value(labels[a:b].tolist(), scores[a:b]), best)
