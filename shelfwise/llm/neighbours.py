"""Approximate nearest neighbours by inner product, with balanced posting lists.

Vectors are indexed by ranges of their length, so that a few long ones, which are near
to very many queries, are never lost among the others; a query searches all ranges.  A
bounded sample of each range is split into clusters of equal size, whose means are the
centroids.  Every vector goes to the posting list of its nearest centroid, and
vectors near a boundary also to the lists whose centroid is almost as near.  A query
finds its nearest centroids by walking a graph that links each centroid with its
neighbours, and reads the lists whose distance is within a ratio of the best one.  The
ratio is set on the sample, so that the lists hold the share of true neighbours asked
for.  Lists are searched exactly, as grouped Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shelfwise.llm.components import stored

SAMPLE = 20_000         # most vectors that the index of a range is fitted on
ASKED = 200             # vectors whose neighbours in the sample set the distance ratio
LISTS = 64              # posting lists of a range at most
LIST_ROWS = 40          # vectors in a list at least; a smaller range is one list that every query reads
COPIES = 4              # lists that a boundary vector is in at most
BOUNDARY = 1.05         # distance, as a ratio of the nearest centroid's, up to which a vector is copied
RECALL = 0.97           # of the sample's neighbours that the chosen lists must hold
LINKS = 12              # neighbours of a centroid in the graph
PART_ROWS = 50_000      # rows of a list that one task searches
TOP = 20


class Index(NamedTuple):
    first: int              # number of its first list
    longest: float          # norm of the longest vector
    centroids: np.ndarray   # with one more dimension, which turns inner products into distances
    links: np.ndarray
    ratio: float


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Add a coordinate that gives all vectors one length: the nearest then has the largest inner product."""
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    return np.hstack((vectors, rest[:, None])).astype(np.float32)


def balanced_means(vectors: np.ndarray, lists: int, rng: np.random.Generator) -> np.ndarray:
    """Means of ``lists`` clusters of equal size, by repeated halving between two moving centres."""
    if lists <= 1 or len(vectors) < 2:
        return vectors.mean(axis=0, keepdims=True)
    pair = vectors[rng.choice(len(vectors), 2, replace=False)]
    cut = len(vectors) * (lists // 2) // lists
    for _ in range(6):
        order = np.argsort(vectors @ (pair[1] - pair[0]), kind="stable")
        if not 0 < cut < len(vectors):
            break
        pair = np.stack((vectors[order[:cut]].mean(axis=0), vectors[order[cut:]].mean(axis=0)))
    return np.vstack((balanced_means(vectors[order[:cut]], lists // 2, rng) if cut else pair[:0],
                      balanced_means(vectors[order[cut:]], lists - lists // 2, rng)))


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T
    return np.sqrt(np.maximum(squares, 0))


def walk(vectors: np.ndarray, centroids: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Distances to the centroids seen on a walk over the graph (infinite for the others).

    All vectors walk together.  Each visits the neighbours of its nearest centroid not
    visited yet, and stops when that one is farther than half of those it has seen.
    """
    rows = np.arange(len(vectors))
    seen = np.full((len(vectors), len(centroids)), np.inf, dtype=np.float32)
    visited = np.zeros(seen.shape, dtype=bool)
    seen[:, 0] = _distances(vectors, centroids[:1])[:, 0]
    while len(rows):
        open_ = np.where(visited[rows], np.inf, seen[rows])
        nearest = open_.argmin(axis=1)
        known = np.isfinite(seen[rows])
        middle = np.nanmedian(np.where(known, seen[rows], np.nan), axis=1)
        go = np.isfinite(open_[np.arange(len(rows)), nearest]) & (
            (open_[np.arange(len(rows)), nearest] <= middle) | (known.sum(axis=1) <= LINKS))
        rows, nearest = rows[go], nearest[go]
        visited[rows, nearest] = True
        near = links[nearest]
        seen[rows[:, None], near] = np.linalg.norm(vectors[rows][:, None] - centroids[near], axis=2)
    return seen


def fit(vectors: np.ndarray, ids: np.ndarray, asked: np.ndarray, asked_ids: np.ndarray, longest: float, first: int = 0,
        lists: int = LISTS, recall: float = RECALL) -> Index:
    """Centroids, their graph, and the distance ratio that keeps ``recall`` of the neighbours of ``asked`` in the sample."""
    rng = np.random.default_rng(3)
    lifted = _lifted(vectors, longest)
    centroids = balanced_means(lifted, min(lists, len(vectors)), rng).astype(np.float32)
    links = np.argsort(_distances(centroids, centroids), axis=1, kind="stable")[:, 1:LINKS + 1]
    if not links.shape[1]:
        links = np.zeros((len(centroids), 1), dtype=np.int64)
    index = Index(first, longest, centroids, links, 1.0)
    score = asked @ vectors.T
    score[asked_ids[:, None] == ids] = -np.inf
    top = np.argsort(-score, axis=1)[:, :min(TOP, max(1, len(vectors) - 1))]
    distance = walk(_asked(asked, longest), centroids, links)
    relative = distance / distance.min(axis=1, keepdims=True)
    home = posting_lists(index, vectors)
    needed = np.array([min(relative[q, c] for c in home[v]) for q, near in enumerate(top) for v in near] or [1.0])
    return index._replace(ratio=float(np.quantile(needed, recall, method="higher")))


def _asked(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Queries at the length of the index's vectors; their length does not change the order of neighbours."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * longest
    return np.hstack((unit, np.zeros((len(vectors), 1)))).astype(np.float32)


def posting_lists(index: Index, vectors: np.ndarray) -> list[np.ndarray]:
    """The lists of each vector: the nearest, and up to COPIES in all within BOUNDARY."""
    distance = walk(_lifted(vectors, index.longest), index.centroids, index.links)
    order = np.argsort(distance, axis=1, kind="stable")[:, :COPIES]
    near = np.take_along_axis(distance, order, axis=1)
    keep = near <= near[:, :1] * BOUNDARY
    keep[:, 0] = True
    return [row[k] for row, k in zip(order, keep)]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
            top: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of queries: (query number, vector number, score) of each one's ``top`` best, ties to smaller ids.

    Scores are exact sums in double precision; a faster product only preselects.
    """
    for a in range(0, len(queries), 256):
        block = queries[a:a + 256]
        rough = block @ vectors.T
        rough[query_ids[a:a + 256, None] == ids] = -np.inf
        k = min(top, rough.shape[1])
        least = np.partition(rough, -k, axis=1)[:, -k]
        slack = 1e-9 * (1 + np.abs(least, where=np.isfinite(least), out=np.zeros_like(least)))
        least = np.where(np.isfinite(least), least - slack, -np.finfo(float).max)
        q, v = np.nonzero(rough >= least[:, None])
        score = np.concatenate([(block[q[i:i + 100_000]] * vectors[v[i:i + 100_000]]).sum(axis=1)
                                for i in range(0, max(len(q), 1), 100_000)])
        order = np.lexsort((ids[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        keep = rank < top
        yield q[keep] + a, v[keep], score[keep]


def _searched(top: int):
    def searched(table: pa.Table) -> pa.Table:
        asked = table.column("asked").to_numpy(zero_copy_only=False)
        ids, vectors = table.column("id").to_numpy(), _matrix(table.column("vector"))
        rows = [(ids[asked][q], ids[~asked][v], s) for q, v, s in
                nearest(vectors[asked], ids[asked], vectors[~asked], ids[~asked], top)] \
            if asked.any() and not asked.all() else []
        columns = [np.concatenate(c) for c in zip(*rows)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table({"query_id": columns[0], "vec_id": columns[1], "score": columns[2]})
    return searched


def usable(embeddings: DataFrame) -> DataFrame:
    """Rows (id, vector) whose vector has a direction: not null or zero, every component finite."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.select(F.col("vec_id").cast("bigint").alias("id"), vector.alias("vector"))
            .where(F.col("id").isNotNull() & (F.size("vector") > 0) & F.coalesce(finite, F.lit(False)))
            .where(F.exists("vector", lambda x: x != 0)))


def search(embeddings: DataFrame, every: int = 20, top: int = TOP, lists: int = LISTS, sample: int = SAMPLE) -> DataFrame:
    """The ``top`` nearest of every vector whose id is divisible by ``every``: (query_id, rank, vec_id, score).

    Nearness is the inner product, summed in double precision; ties go to the smaller
    id and a query is not its own neighbour.  Vectors that are null, zero, or hold null
    or non-finite components take no part; neither do those of another length than most.
    Repeated ids count as one vector (an arbitrary one of them if they differ).
    """
    result = "query_id bigint, vec_id bigint, score double"
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    # Within a range the longest vector has at most twice the length of the shortest; unit vectors share one.
    vectors = stored(usable(embeddings).dropDuplicates(["id"]).withColumn("norm", norm)
                     .withColumn("range", F.floor(F.log2("norm") + 0.5)), "vectors")
    usual = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual:
        vectors = vectors.where(F.size("vector") == usual["size"])
    ranges = vectors.groupBy("range").agg(F.max("norm").alias("longest"), F.count("*").alias("n")).orderBy("range").collect()
    if not ranges:
        return embeddings.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")

    def sampled(rows: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
        rows = rows.orderBy(F.xxhash64("id"), "id").limit(most).select("id", "vector").toArrow()
        return _matrix(rows.column("vector")), rows.column("id").to_numpy()

    some, some_ids = sampled(vectors, ASKED)
    indexes: dict[int, Index] = {}
    first = 0
    for r in ranges:
        indexes[r["range"]] = index = fit(*sampled(vectors.where(F.col("range") == r["range"]), sample), some, some_ids,
                                          r["longest"] * 1.0001, first, min(lists, max(1, r["n"] // LIST_ROWS)))
        first += len(index.centroids)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors with their lists, and queries with the lists to read."""
        for batch in batches:
            for start in range(0, batch.num_rows, 2_000):
                part = batch.slice(start, 2_000)
                ids, values = part.column("id").to_numpy(), _matrix(part.column("vector"))
                row, where, asked = [], [], []
                of_range = part.column("range").to_numpy()
                asks = np.flatnonzero(ids % every == 0)
                for number, index in indexes.items():
                    own = np.flatnonzero(of_range == number)
                    if len(own):
                        home = posting_lists(index, values[own])
                        row.append(np.repeat(own, [len(h) for h in home]))
                        where.append(np.concatenate(home) + index.first)
                        asked.append(np.zeros(len(row[-1]), bool))
                    if len(asks):
                        distance = walk(_asked(values[asks], index.longest), index.centroids, index.links)
                        q, c = np.nonzero(distance <= distance.min(axis=1, keepdims=True) * index.ratio)
                        row.append(asks[q])
                        where.append(c + index.first)
                        asked.append(np.ones(len(q), bool))
                at = pa.array(np.concatenate(row))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(at), part.column("vector").take(at), pa.array(np.concatenate(asked)),
                     pa.array(np.concatenate(where), pa.int64())],
                    names=["id", "vector", "asked", "list"])

    rows = stored(vectors.mapInArrow(placed, "id bigint, vector array<double>, asked boolean, list bigint"),
                  "posting-lists")
    # A long list is cut into parts; its queries go to each of them.
    parts = rows.where("not asked").groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    dealt = rows.join(F.broadcast(parts), "list").withColumn(
        "part", F.explode(F.when(F.col("asked"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(own))))
    found = dealt.groupBy("list", "part").applyInArrow(_searched(top), result).distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))
