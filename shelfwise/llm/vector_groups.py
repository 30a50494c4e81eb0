"""Grouping near-duplicate vectors by exact comparison of quantised tiles.

1. Equal vectors become one node with a number of copies.
2. Nodes are sorted by the pivot nearest to them and their angle to it, and cut into tiles
   of bounded size.  Two tiles are compared only if the angles allow a link between them.
3. A task multiplies the int8 codes of two tiles.  How far a product of codes can be from
   the cosine follows from the measured rounding error of both vectors, so most pairs are
   settled by it.  Only the pairs it leaves open are computed in full precision.
4. Links are counted and linked nodes joined into components.

Pivots only save comparisons: every pair that may link is compared.  Where vectors do not
cluster at all, these are all pairs of tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components, stored

TILE = 8192             # vectors of a tile, about
TILE_VALUES = 1 << 23   # components of a tile, about; long vectors have smaller tiles
STRIP = 512             # rows of a tile multiplied at once
SAMPLE = 2_000          # vectors from which the pivots are taken
PIVOTS = 256
APART = 0.5             # largest cosine between two pivots
CODES = 127             # largest int8 code
EXACT_TERMS = 1024      # products of codes that a float32 sum holds exactly
ROUNDING = 1e-6         # more than the rounding of the scaled products


def _matrix(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors of one size as unit vectors in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)     # keeps very long and short ones in range
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class Quantised:
    """Unit vectors as int8 codes with a scale and a bound of the rounding error each."""

    def __init__(self, unit: np.ndarray):
        self.scale = np.abs(unit).max(axis=1) / CODES
        self.codes = np.rint(unit / self.scale[:, None]).astype(np.int8)
        self.error = np.linalg.norm(unit - self.codes * self.scale[:, None], axis=1)

    def products(self, rows: slice, other: Quantised) -> tuple[np.ndarray, np.ndarray]:
        """Cosines of some rows with all of ``other`` from the codes, and how far off each can be.

        With x = x' + e and y = y' + f for codes x' and y', xy - x'y' = ey + x'f, which
        is at most |e| + (1 + |e|)|f| for unit vectors.
        """
        total = np.zeros((len(self.codes[rows]), len(other.codes)))
        for k in range(0, self.codes.shape[1], EXACT_TERMS):
            part = slice(k, k + EXACT_TERMS)
            total += self.codes[rows, part].astype(np.float32) @ other.codes[:, part].astype(np.float32).T
        total *= self.scale[rows, None]
        total *= other.scale
        error = self.error[rows, None]
        return total, error + (1 + error) * other.error + ROUNDING


def links_between(a: np.ndarray, b: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of the rows of ``a`` and ``b`` (unit vectors) with a cosine of at least ``least``, strip by strip."""
    left, right = Quantised(a), Quantised(b)
    for start in range(0, len(a), STRIP):
        cosine, error = left.products(slice(start, start + STRIP), right)
        link = cosine - error >= least
        i, j = np.nonzero((cosine + error >= least) & ~link)
        for k in range(0, len(i), TILE):
            x, y = i[k:k + TILE], j[k:k + TILE]
            link[x, y] = np.einsum("ij,ij->i", a[start + x], b[y]) >= least
        i, j = np.nonzero(link)
        yield i + start, j


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of a[i] and b[i] for all i; ``root`` holds each item's group, its smallest member."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def _compare(least: float):
    def compare(table: pa.Table) -> pa.Table:
        nodes, copies, tile, low, sizes = (table.column(c).to_numpy() for c in ("node", "copies", "tile", "low", "size"))
        first = tile == low         # of a tile compared with itself, all rows
        links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        for size in np.unique(sizes).tolist():
            a, b = np.flatnonzero(first & (sizes == size)), np.flatnonzero(~first & (sizes == size))
            within = table.column("high")[0].as_py() == low[0]
            if not len(a) or not (within or len(b)):
                continue
            unit_a = _matrix(table.column("vector").take(pa.array(a)), size)
            unit_b = unit_a if within else _matrix(table.column("vector").take(pa.array(b)), size)
            b = a if within else b
            for i, j in links_between(unit_a, unit_b, least):
                i, j = a[i], b[j]
                if within:
                    i, j = i[i != j], j[i != j]
                else:
                    links += np.bincount(j, copies[i], len(links)).astype(np.int64)
                links += np.bincount(i, copies[j], len(links)).astype(np.int64)
                unite(root, i, j)
        some = links > 0
        return pa.table({"a": nodes[some], "b": nodes[root[some]], "n_links": links[some]})
    return compare


def _pivots(nodes: DataFrame) -> np.ndarray:
    """Up to PIVOTS vectors of a bounded sample, no two of them close; all of the sample's most frequent size."""
    sample = nodes.orderBy(F.xxhash64("node")).limit(SAMPLE).select("vector").toArrow().column("vector").combine_chunks()
    if not len(sample):
        return np.zeros((0, 1))
    sizes = sample.value_lengths().to_numpy()
    size = int(np.bincount(sizes).argmax())
    unit = _matrix(sample.take(pa.array(np.flatnonzero(sizes == size))), size)
    chosen = [0]
    nearest = unit @ unit[0]
    while len(chosen) < PIVOTS and nearest.min() < APART:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, unit @ unit[chosen[-1]])
    return unit[chosen]


def _placed(pivots: np.ndarray):
    """Add each vector's nearest pivot and its angle to it; vectors of another size stand apart, with angle 0."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            pivot, angle = -sizes, np.zeros(len(sizes))
            same = np.flatnonzero(sizes == pivots.shape[1])
            for start in range(0, len(same), TILE):
                some = same[start:start + TILE]
                cosine = _matrix(batch.column("vector").take(pa.array(some)), pivots.shape[1]) @ pivots.T
                pivot[some] = cosine.argmax(axis=1)
                angle[some] = np.arccos(np.clip(cosine.max(axis=1), -1, 1))
            yield (batch.append_column("pivot", pa.array(pivot, pa.int64())).append_column("angle", pa.array(angle)))
    return placed


def _tile_pairs(pivots: np.ndarray, rings: pd.DataFrame, least: float):
    """For each ring (tile, pivot, near, far): the tiles that may hold links to it.

    A ring holds vectors whose angle to the pivot is from ``near`` to ``far``.  Angles obey
    the triangle inequality, which bounds the angle between vectors of two rings from below.
    """
    between = np.arccos(np.clip(pivots @ pivots.T, -1, 1))
    widest = math.acos(least) + 1e-6
    tiles, pivot, near, far = (rings[c].to_numpy() for c in ("tile", "pivot", "near", "far"))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile, p, low, high in zip(*(batch.column(c).to_pylist() for c in ("tile", "pivot", "near", "far"))):
                least_angle = np.where(pivot == p, np.maximum(low - far, near - high), np.inf)
                if p >= 0:
                    other = (pivot >= 0) & (pivot != p)
                    least_angle[other] = between[p, pivot[other]] - high - far[other]
                others = np.unique(tiles[(least_angle <= widest) & (tiles >= tile)])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(others), tile)), pa.array(others)],
                                                 names=["low", "high"])
    return pairs


def _tiles(rings: pd.DataFrame, most: int) -> pd.DataFrame:
    """Give each part of the sorted vectors its tile, so that neighbouring small parts share one."""
    sizes = rings.groupby("part")["n"].sum()
    return rings.assign(tile=rings["part"].map((sizes.cumsum() - sizes) // most)).astype({"tile": "int64"})


def near_duplicates(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Rows (vec_id, n_links, component_id, kept), one per row of ``vectors`` (vec_id bigint, embedding array).

    Vectors link when their cosine is at least ``least`` (above 0).  ``n_links`` counts the
    other rows linked with this one, ``component_id`` is the smallest vec_id reachable by
    links, and ``kept`` marks the rows that have it.  A vector that is null, empty or zero,
    or holds null or non-finite components, links with nothing; neither do vectors of
    different sizes.  Repeated rows are linked copies.  A row without vec_id takes no
    part: it has 0 links, a null component and is not kept.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    kind = "float" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "double"
    vector = F.col("embedding").cast(f"array<{kind}>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    # Adding 0 makes -0 and 0 the same, so that equal vectors share a hash.
    plain = F.transform(vector, lambda x: x + F.lit(0).cast(kind))
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.when(usable, plain).alias("vector"))
    rows = rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    nodes = stored(rows.where("node is not null").groupBy("node").agg(
        F.first("vector").alias("vector"), F.min("vec_id").alias("lowest"), F.count("*").alias("copies"))
        .withColumn("size", F.size("vector").cast("bigint")), "vectors")

    pivots = _pivots(nodes)
    most = max(STRIP, min(TILE, TILE_VALUES // pivots.shape[1]))
    columns = f"node bigint, copies bigint, size bigint, vector array<{kind}>"
    sorted_nodes = stored(
        nodes.select("node", "copies", "size", "vector")
        .mapInArrow(_placed(pivots), f"{columns}, pivot bigint, angle double")
        .repartitionByRange(1 + nodes.count() // most, "pivot", "angle", "node")
        .withColumn("part", F.spark_partition_id().cast("bigint")), "sorted-vectors")
    rings = _tiles(sorted_nodes.groupBy("part", "pivot").agg(
        F.min("angle").alias("near"), F.max("angle").alias("far"), F.count("*").alias("n")).toPandas(), most)
    ring_rows = spark.createDataFrame(rings, "part bigint, pivot bigint, near double, far double, n bigint, tile bigint")
    pairs = ring_rows.mapInArrow(_tile_pairs(pivots, rings, least), "low bigint, high bigint").distinct()
    ends = pairs.withColumn("tile", F.explode(F.array_distinct(F.array("low", "high"))))
    tasks = ring_rows.select("part", "tile").distinct().join(ends, "tile")
    found = stored(sorted_nodes.drop("pivot", "angle").join(tasks, "part").groupBy("low", "high")
                   .applyInArrow(_compare(least), "a bigint, b bigint, n_links bigint"), "links")

    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("others"))
    grouped = (nodes.select("node", "lowest", "copies").join(connected_components(found), "node", "left")
               .join(counts, "node", "left").withColumn("component", F.coalesce("component", "node")))
    lowest = grouped.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = grouped.join(lowest, "component").select(
        "node", "component_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "node").join(named, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
