import numpy as np

from shelfwise.llm.neighbours import search

SCHEMA = "vec_id bigint, embedding array<float>, rank int"


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32) * rng.uniform(0.5, 2, (3000, 1)).astype(np.float32)
    vectors[100:130] = vectors[100]
    odd = [(5000, None, 0), (5020, [0.0] * 16, 0), (5040, [None] + [1.0] * 15, 0), (5060, [float("nan")] * 16, 0),
           (5080, [float("inf")] * 16, 0), (None, [1.0] * 16, 0), (7, vectors[7].tolist(), 0)]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + odd
    found = search(spark.createDataFrame(rows, SCHEMA), sample=1000).toPandas()
    exact = vectors.astype(np.float64)
    hits = 0
    for query, rows in found.groupby("query_id"):
        scores = (exact * exact[query]).sum(axis=1)
        rows = rows.sort_values("rank")
        assert rows["rank"].tolist() == list(range(1, 21)) and query not in set(rows.vec_id)
        assert np.array_equal(rows.score, scores[rows.vec_id])
        assert rows.sort_values(["score", "vec_id"], ascending=[False, True]).vec_id.tolist() == rows.vec_id.tolist()
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -scores))[:20]) & set(rows.vec_id))
    assert set(found.query_id) == set(range(0, 3000, 20)) and hits / len(found) >= 0.9


def test_long_vectors_outside_the_sample_are_found(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 16))
    vectors = centres[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, 16)) * 0.1
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    long = np.arange(1, 4000, 400)
    vectors[long] *= 20
    found = search(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA), sample=500).toPandas()
    vectors = vectors.astype(np.float32).astype(np.float64)
    for query, rows in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        assert set(np.argsort(-scores)[:20]) & set(long) <= set(rows.vec_id)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [1.0, 1.0], 0), (2, [0.0, 1.0], 0)], SCHEMA)
    assert [tuple(r) for r in search(few).orderBy("rank").collect()] == [(0, 1, 1, 1.0), (0, 2, 2, 0.0)]
    assert search(few.limit(1)).count() == 0 and search(few.limit(0)).count() == 0


def test_vectors_of_another_length_take_no_part(spark):
    rows = [(0, [1.0, 0.0], 0), (1, [1.0, 1.0], 0), (2, [0.0, 1.0], 0), (20, [1.0, 1.0, 1.0], 0), (21, [3.0], 0)]
    found = search(spark.createDataFrame(rows, SCHEMA)).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1.0), (0, 2, 2, 0.0)]
