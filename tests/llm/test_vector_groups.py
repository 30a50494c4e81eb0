"""Groups of near-duplicate vectors equal those found by comparing all pairs in full precision."""

import numpy as np
import pytest

from shelfwise.llm import vector_groups
from shelfwise.llm.vector_groups import near_duplicates

SCHEMA = "vec_id bigint, embedding array<float>, node int, vector string"


def expected(rows) -> dict[int, tuple]:
    """Links, smallest reachable id and whether kept, of distinct ids with usable vectors of one size."""
    ids = np.array([i for i, _ in rows])
    unit = np.array([v for _, v in rows], dtype=np.float32).astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    link = unit @ unit.T >= 0.9
    low = ids.copy()
    while True:
        further = np.where(link, low, low.max()).min(axis=1)
        if (further == low).all():
            break
        low = further
    return {int(i): (int(n) - 1, int(c), bool(i == c)) for i, n, c in zip(ids, link.sum(axis=1), low)}


def rows_of(found) -> dict:
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()}


@pytest.mark.parametrize("tile", [vector_groups.TILE, 64])
def test_links_and_groups(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_groups, "TILE", tile)
    monkeypatch.setattr(vector_groups, "STRIP", 16)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(30, 24))
    # Around the threshold, so that many pairs need full precision; lengths differ widely.
    vectors = centres[rng.integers(0, 30, 600)] + rng.normal(size=(600, 24)) * rng.uniform(0, 0.5, (600, 1))
    vectors *= 10.0 ** rng.uniform(-15, 15, (600, 1))
    vectors[50:90] = vectors[50]
    rows = [(i * 7, v.tolist()) for i, v in enumerate(vectors)]
    found = rows_of(near_duplicates(spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)))
    assert found == expected(rows)
    assert len({c for _, c, _ in found.values()}) > 30 and max(n for n, _, _ in found.values()) >= 39


def test_odd_vectors(spark):
    one, other = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    rows = [(1, one), (2, [2.0, 0.0, 0.0]), (3, other), (3, other), (4, None), (5, []), (6, [0.0] * 3), (7, [None, 1.0, 0.0]),
            (8, [float("nan"), 1.0, 0.0]), (9, [float("inf"), 1.0, 0.0]), (10, [1.0, 0.0]), (11, [1.0, 0.01]),
            (12, [1.0, -0.0, 0.0]), (None, one)]
    found = sorted(((r.vec_id, r.n_links, r.component_id, r.kept) for r in near_duplicates(
        spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)).collect()), key=str)
    alone = [(i, 0, i, True) for i in (4, 5, 6, 7, 8, 9)]
    assert found == sorted([(1, 2, 1, True), (2, 2, 1, False), (12, 2, 1, False), (3, 1, 3, True), (3, 1, 3, True),
                            (10, 1, 10, True), (11, 1, 10, False), (None, 0, None, False), *alone], key=str)


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(none).count() == 0
    assert rows_of(near_duplicates(spark.createDataFrame([(1, None, 0, "x")], SCHEMA))) == {1: (0, 1, True)}


def test_error_bounds_hold():
    rng = np.random.default_rng(2)
    unit = rng.normal(size=(300, 1500)) * rng.exponential(size=(300, 1500))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    codes = vector_groups.Quantised(unit)
    cosine, error = codes.products(slice(0, 300), codes)
    assert (np.abs(cosine - unit @ unit.T) <= error).all() and error.max() < 0.2
