"""Joining near-duplicate documents: exact Jaccard similarity of their word shingles.

1. Every text becomes a set of shingle hashes.  Equal sets are one node.
2. MinHash bands gather nodes that can be similar into rough groups.  The number of
   bands follows from the similarity asked for: a pair exactly at that similarity is
   missed with a chance below ``MISS``.
3. Inside a rough group a signature tree finds the links.  Its leaves hold token
   bitmaps and sizes, its inner nodes the OR of the bitmaps and the range of sizes.
   Two tree nodes are walked together and dropped as soon as the largest overlap
   their bitmaps and sizes allow is too small.  All pairs of documents that remain are
   compared shingle by shingle, a leaf at a time, and counted as links of both.
4. Linked nodes are joined into components.

A rough group too large for one task is cut into blocks, and every pair of blocks is
compared in a task of its own, so no group has to fit into one executor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components, stored
from shelfwise.llm.memory import releasing
from shelfwise.llm.words import mixed, shingle_sets, slices

MISS = 1e-7             # chance that the bands miss a pair exactly at the asked similarity
BAND_ROWS = 6           # hashes that must agree in a band
BLOCK_SHINGLES = 2_000_000
BITMAP_WORDS = 32       # 64-bit words of a token bitmap
LEAF, FANOUT = 16, 8
FILTER_BITS = 1 << 24


def bands_for(percent: int) -> int:
    """Bands needed so that a pair at ``percent`` similarity is missed with a chance below MISS."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_ROWS))


def _node_ids(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each set of shingles; none may be empty."""
    return mixed(np.add.reduceat(mixed(values), starts) + sizes.astype(np.uint64))


def _min_hashes(values: np.ndarray, begin: np.ndarray, bands: int) -> np.ndarray:
    """One hash per text and band, from the smallest values of BAND_ROWS permutations each."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    rng = np.random.default_rng(11)
    keys = np.zeros((len(begin) - 1, bands), dtype=np.uint64)
    for band in range(bands):
        key = np.full(len(begin) - 1, band + 1, dtype=np.uint64)
        for _ in range(BAND_ROWS):
            factor, shift = rng.integers(0, 2**32, 2, dtype=np.uint32)
            low = np.minimum.reduceat(short * (factor | np.uint32(1)) ^ shift, begin[:-1])
            key = mixed(key + low)
        keys[:, band] = key
    return keys


def _set_rows(width: int, bands: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, begin = shingle_sets(batch.column("text"), width)
            sizes = np.diff(begin)
            full = np.flatnonzero(sizes)
            node = np.zeros(len(sizes), dtype=np.uint64)
            keys = np.zeros((0, bands), dtype=np.uint64)
            if len(full):
                starts = begin[:-1][full]
                node[full] = _node_ids(values, starts, sizes[full])
                keys = _min_hashes(values, np.append(starts, len(values)), bands)
            ends = np.concatenate(([0], np.cumsum(np.where(sizes > 0, bands, 0)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()),
                pa.array(node.view(np.int64), mask=sizes == 0),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))],
                names=["doc_id", "n_shingles", "node", "bands"])
    return rows


class SignatureTree:
    """Bitmaps and sizes of shingle sets, packed bottom-up into a tree."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.size = np.array([len(s) for s in sets])
        self.bits = np.zeros((len(sets), BITMAP_WORDS), dtype=np.uint64)
        for row, s in zip(self.bits, sets):
            np.bitwise_or.at(row, (s >> np.uint64(6)) % np.uint64(BITMAP_WORDS), np.uint64(1) << (s & np.uint64(63)))
        # Shingles beyond the first in a bit: what a count of common bits can hide.
        self.spare = self.size - np.bitwise_count(self.bits).sum(axis=1)
        self.levels = []
        bits, low, high, spare, step = self.bits, self.size, self.size, self.spare, LEAF
        while True:
            cuts = np.arange(0, len(low), step)
            bits, low = np.bitwise_or.reduceat(bits, cuts), np.minimum.reduceat(low, cuts)
            high, spare = np.maximum.reduceat(high, cuts), np.maximum.reduceat(spare, cuts)
            self.levels.append((bits, low, high, spare))
            if len(low) == 1:
                break
            step = FANOUT


def linked(sets: list[np.ndarray], percent: int, copies: np.ndarray | None = None, block: np.ndarray | None = None,
           inner: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For sorted sets in order of size: the first member of each one's linked group, and its number of links.

    Two sets link when 100 * intersection >= percent * union.  A link counts as often as
    the other set has ``copies``.  Two sets of the same ``block`` are compared only if
    they are ``inner``.  By default each set is there once, and all pairs are compared.
    """
    parent = list(range(len(sets)))
    links = np.zeros(len(sets), dtype=np.int64)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    if len(sets) < 2:
        return np.array(parent, dtype=np.int64), links
    copies = np.ones(len(sets), np.int64) if copies is None else copies
    block = np.zeros(len(sets), np.int64) if block is None else block
    inner = np.ones(len(sets), bool) if inner is None else inner
    tree = SignatureTree(sets)
    share = percent / (100 + percent)   # overlap needed, as a share of both sizes together
    begin = np.concatenate(([0], np.cumsum(tree.size)))
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    holds = np.zeros((codes.max() + 1, LEAF), dtype=np.uint8)      # which sets of one leaf hold each shingle
    held = -1

    def leaves(i: int, j: int) -> None:
        nonlocal held
        a, b = (slice(k * LEAF, min(len(sets), (k + 1) * LEAF)) for k in (i, j))
        common = np.bitwise_count(tree.bits[a, None] & tree.bits[None, b]).sum(axis=2)
        both = tree.size[a, None] + tree.size[None, b]
        most = common + np.minimum(tree.spare[a, None], tree.spare[None, b])
        most = np.minimum(most, np.minimum(tree.size[a, None], tree.size[None, b]))
        possible = (most >= share * both - 1e-6) & ((block[a, None] != block[None, b]) | inner[a, None])
        if i == j:
            possible = np.triu(possible, 1)
        if not possible.any():
            return
        if held != i:
            if held >= 0:
                holds[codes[begin[held * LEAF]:begin[min(len(sets), (held + 1) * LEAF)]]] = 0
            holds[codes[begin[a.start]:begin[a.stop]], np.repeat(np.arange(a.stop - a.start), tree.size[a])] = 1
            held = i
        there = holds[codes[begin[b.start]:begin[b.stop]]]
        same = np.add.reduceat(there, begin[b] - begin[b.start], axis=0, dtype=np.int64).T[:a.stop - a.start]
        link = possible & (100 * same >= percent * (both - same))
        links[a] += link @ copies[b]
        links[b] += copies[a] @ link
        roots_a, roots_b = (np.array([root(x) for x in range(k.start, k.stop)]) for k in (a, b))
        for x, y in np.argwhere(link & (roots_a[:, None] != roots_b)).tolist():
            rx, ry = root(a.start + x), root(b.start + y)
            parent[max(rx, ry)] = min(rx, ry)

    stack = [(len(tree.levels) - 1, 0, 0)]
    while stack:
        level, i, j = stack.pop()
        bits, low, high, spare = tree.levels[level]
        if i != j:
            most = int(np.bitwise_count(bits[i] & bits[j]).sum()) + min(spare[i], spare[j])
            if min(most, high[i], high[j]) < share * (low[i] + low[j]) - 1e-6:
                continue
            # Sets whose sizes differ too much cannot link, whatever they hold.
            if 100 * high[i] < percent * low[j] or 100 * high[j] < percent * low[i]:
                continue
        if level == 0:
            leaves(i, j)
            continue
        below = len(tree.levels[level - 1][1])
        kids = [range(k * FANOUT, min(below, (k + 1) * FANOUT)) for k in (i, j)]
        stack.extend((level - 1, x, y) for x in kids[0] for y in kids[1] if i != j or x <= y)
    return np.array([root(i) for i in range(len(sets))], dtype=np.int64), links


def _links(width: int, percent: int):
    def links(table: pa.Table) -> pa.Table:
        sets: list[np.ndarray] = []
        own = []
        for batch in slices(iter(table.to_batches()), "text"):
            values, begin = shingle_sets(batch.column("text"), width)
            sets += [values[i:j] for i, j in zip(begin[:-1], begin[1:])]
            full = np.flatnonzero(np.diff(begin))
            ids = np.zeros(batch.num_rows, dtype=np.uint64)
            if len(full):
                ids[full] = _node_ids(values, begin[:-1][full], np.diff(begin)[full])
            own.append(ids.view(np.int64))
        # A repeated doc_id brings every text under it: each node keeps its own, once.
        nodes = table.column("node").to_numpy()
        right = np.flatnonzero(np.concatenate(own) == nodes)
        right = right[np.unique(nodes[right], return_index=True)[1]]
        order = right[np.argsort([len(sets[i]) for i in right], kind="stable")]
        copies, block, inner = (table.column(c).to_numpy()[order] for c in ("copies", "block", "inner"))
        first, n = linked([sets[i] for i in order], percent, copies, block, inner)
        a, b = nodes[order], nodes[order[first]]
        some = (a != b) | (n > 0)
        return pa.table({"a": pa.array(a[some], pa.int64()), "b": pa.array(b[some], pa.int64()),
                         "n_links": pa.array(n[some], pa.int64())})
    return links


def only_possible(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most rows whose doc_id is not in ``wanted``, so that fewer texts are shuffled to a join.

    The wanted ids set bits of a bitmap of FILTER_BITS, which is broadcast as a table of
    64-bit words.  Its size is fixed; with very many ids it only lets more rows through.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    mask = F.expr("shiftleft(1L, cast(_bit % 64 as int))")
    words = (wanted.select(bit.alias("_bit")).groupBy(F.floor(F.col("_bit") / 64).alias("_word"))
             .agg(F.bit_or(mask).alias("_bits")))
    return (docs.withColumn("_bit", bit).withColumn("_word", F.floor(F.col("_bit") / 64))
            .join(F.broadcast(words), "_word").where(F.col("_bits").bitwiseAND(mask) != 0)
            .drop("_word", "_bit", "_bits"))


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id, n_links), one per row of ``documents`` (doc_id bigint, text).

    ``n_shingles`` counts the distinct ``width``-word shingles; a text with fewer
    words has one shingle, its whole sequence.  Documents link when their sets'
    Jaccard similarity is at least ``percent``; ``component_id`` is the smallest
    doc_id reachable by links, and ``n_links`` counts the rows linked with this one.  A null text or one without words has 0 shingles and
    links with nothing.  A row without doc_id takes no part: it has a null component and 0 links.
    Repeated rows are linked copies.  Other columns are ignored.
    """
    bands = bands_for(percent)
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sets = stored(docs.mapInArrow(releasing(_set_rows(width, bands)),
                                  "doc_id bigint, n_shingles bigint, node bigint, bands array<bigint>"), "shingle-sets")
    named = sets.where("node is not null and doc_id is not null")

    # Rough groups: every node is tied to the smallest node of each of its bands.
    in_band = (named.groupBy("node").agg(F.first("bands").alias("bands"))
               .select("node", F.explode("bands").alias("band")).repartition("band"))
    leads = in_band.groupBy("band").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(in_band.join(leads.select("band", "a"), "band")
                                  .select("a", F.col("node").alias("b")))

    # One text for each node in a group, with the group's block count.
    nodes = named.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"),
                                      F.count("*").alias("copies"))
    chosen = stored(nodes.join(groups, "node"), "grouped-sets")
    sizes = chosen.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    parts = (chosen.join(sizes, "component")
             .withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .where("blocks = 1 or block != other")
             # Pairs within a block are compared in one of its tasks only, the one with the next block.
             .withColumn("inner", F.col("other") == (F.col("block") + 1) % F.col("blocks"))
             .select("doc_id", "node", "component", "copies", "block", "inner", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")))
    found = stored(only_possible(docs, chosen).join(parts, "doc_id").groupBy("component", "low", "high")
                   .applyInArrow(_links(width, percent), "a bigint, b bigint, n_links bigint"), "links")
    joined = connected_components(found)
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("others"))
    grouped = nodes.select("node", "copies").join(joined, "node", "left").join(counts, "node", "left").select(
        "node", "component", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))

    labelled = sets.drop("bands").join(grouped, "node", "left").withColumn(
        "component", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node")))
    lowest = labelled.groupBy("component").agg(F.min("doc_id").alias("lowest")).where("component is not null")
    return labelled.join(lowest, "component", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("lowest")).alias("component_id"),
        F.when(F.col("doc_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("bigint").alias("n_links"))
