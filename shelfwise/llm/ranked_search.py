"""Ranked lexical search: the best documents for each of many query texts.

1. Each document becomes a short vector: its number of terms, and how often it holds each
   term that occurs in a query.  Frequencies of terms are counted over all documents.
2. A task keeps its documents in prefix trees.  Vectors are ordered from the rarest term on,
   so documents that share rare terms share a path.  Every node knows, for each term, the
   largest frequency in each of its subtrees, and each subtree's smallest length factor.
   Together they bound the score of all documents below.
3. Each query walks down a tree depth-first, best subtree first, and leaves out subtrees
   whose bound is below its best scores so far.  Scores are whole numbers and the bound is
   the same sum, so no document is lost to rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.components import stored
from shelfwise.llm.words import buffer_of, slices, word_bounds, word_hashes

LENGTH_PERCENT = 90         # how much a document's length counts
UNIT = 1_000_000_000
QUERY_CHARS = 20_000_000    # characters of the queries answered in one pass over the documents
TREE_ENTRIES = 2_000_000    # terms of the documents in one tree, about
LEAF = 64                   # documents that need no further split

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
_TERM = np.full(256, 32, dtype=np.uint8)
for _first, _last in ((48, 57), (65, 90), (97, 122), (128, 255)):
    _TERM[_first:_last + 1] = np.arange(_first, _last + 1)
_TERM[65:91] += 32


class Vectors(NamedTuple):
    """Documents as sorted lists of terms: those of document i stand from begin[i] to begin[i + 1]."""
    begin: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def take(self, order: np.ndarray) -> Vectors:
        sizes = np.diff(self.begin)[order]
        begin = np.concatenate(([0], np.cumsum(sizes)))
        at = np.arange(begin[-1]) + np.repeat(self.begin[order] - begin[:-1], sizes)
        return Vectors(begin, self.terms[at], self.counts[at])


def term_hashes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every term of the texts, and where each text's terms begin in that list."""
    raw, offsets = buffer_of(texts)
    raw = _TERM[raw]
    starts, ends, first = word_bounds(raw, offsets)
    return word_hashes(raw, starts, ends), first


def _restricted(wanted: np.ndarray):
    """Documents as counts of the ``wanted`` terms (sorted hashes), each named by its place there."""
    def restricted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, first = term_hashes(batch.column("text"))
            document = np.repeat(np.arange(batch.num_rows), np.diff(first))
            term = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
            known = wanted[term] == hashes
            pairs, counts = np.unique(document[known] * len(wanted) + term[known], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(wanted)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(first), pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(pairs % len(wanted), pa.int32())),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(counts, pa.int32()))],
                names=["doc_id", "n", "terms", "counts"])
    return restricted


def saturated(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """How much a term's occurrences count: it grows with them and falls with the length factor."""
    return UNIT * counts // (1000 * counts + 8 * factors)


class Node:
    """Subtrees side by side: for each term, the subtrees that hold it and how often at most.

    A subtree is a ``Node`` or a single document.  The table is sorted by term.
    """

    def __init__(self, vectors: Vectors, factors: np.ndarray, documents: np.ndarray, depth: int = 0):
        """Documents must be in the order of their vectors and share their first ``depth`` terms."""
        sizes = np.diff(vectors.begin)
        self.documents = documents
        self.nodes: list[Node | None] = [None] * len(documents)
        self.factors = factors
        child = np.repeat(np.arange(len(documents)), sizes)
        if len(documents) > LEAF:
            # Sorted vectors share what the first and the last of them share.
            ends = [vectors.terms[vectors.begin[i]:vectors.begin[i + 1]] for i in (0, len(documents) - 1)]
            short = min(map(len, ends))
            differ = np.flatnonzero(ends[0][:short] != ends[1][:short])
            depth = int(differ[0]) if len(differ) else short
            at = np.minimum(vectors.begin[:-1] + depth, len(vectors.terms) - 1)
            following = np.where(sizes > depth, vectors.terms[at], -1)
            edge = np.flatnonzero(np.concatenate(([True], following[1:] != following[:-1])))
            # Equal vectors have no next term and stay side by side.
            if len(edge) > 1:
                self._group(vectors, edge, depth)
                child = np.repeat(np.repeat(np.arange(len(edge)), np.diff(np.append(edge, len(sizes)))), sizes)
        order = np.lexsort((child, vectors.terms))
        terms, child, counts = vectors.terms[order], child[order], vectors.counts[order]
        fresh = np.flatnonzero(np.concatenate(([True], (terms[1:] != terms[:-1]) | (child[1:] != child[:-1])))[:len(terms)])
        self.terms, self.child = terms[fresh], child[fresh]
        self.counts = np.maximum.reduceat(counts, fresh) if len(fresh) else counts

    def _group(self, vectors: Vectors, edge: np.ndarray, depth: int) -> None:
        documents, factors = self.documents, self.factors
        self.documents, self.factors = documents[edge], np.minimum.reduceat(factors, edge)
        self.nodes = []
        for a, b in zip(edge.tolist(), [*edge[1:].tolist(), len(documents)]):
            part = np.arange(a, b)
            self.nodes.append(Node(vectors.take(part), factors[a:b], documents[a:b], depth) if b - a > 1 else None)

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The highest score that each subtree allows; for a document, its score."""
        first, last = np.searchsorted(self.terms, terms), np.searchsorted(self.terms, terms, side="right")
        sizes = last - first
        at = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
        child = self.child[at]
        worth = np.repeat(weights, sizes) * saturated(self.counts[at], self.factors[child])
        # Sums stay far below 2^53, so doubles hold them exactly.
        return np.bincount(child, worth, len(self.documents)).astype(np.int64)


class Best:
    """The ``k`` best documents found for a query: highest score first, then smallest id."""

    def __init__(self, k: int):
        self.k = k
        self.scores, self.documents = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The score that a document needs to be among them."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, documents: np.ndarray) -> None:
        scores, documents = np.append(self.scores, scores), np.append(self.documents, documents)
        order = np.lexsort((documents, -scores))[:self.k]
        self.scores, self.documents = scores[order], documents[order]

    def search(self, node: Node, terms: np.ndarray, weights: np.ndarray) -> None:
        """Find the documents below a node that belong here."""
        bounds = node.bounds(terms, weights)
        single = np.array([n is None for n in node.nodes])
        good = np.flatnonzero(single & (bounds >= self.least()))
        if len(good):
            self.add(bounds[good], node.documents[good])
        inner = np.flatnonzero(~single & (bounds >= self.least()))
        for child in inner[np.argsort(-bounds[inner], kind="stable")].tolist():
            if bounds[child] < self.least():
                break
            self.search(node.nodes[child], terms, weights)


def _grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches until they fill a tree."""
    held, entries = [], 0
    for batch in batches:
        held.append(batch)
        entries += len(batch.column("terms").flatten())
        if entries >= TREE_ENTRIES:
            yield pa.Table.from_batches(held)
            held, entries = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _tree(table: pa.Table, rarity: np.ndarray) -> Node:
    """The prefix tree of documents; ``rarity`` gives each term's place from the rarest on."""
    lists = table.column("terms").combine_chunks()
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    begin = np.concatenate(([0], np.cumsum(sizes)))
    terms = rarity[lists.flatten().to_numpy()]
    counts = table.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
    order = np.lexsort((terms, np.repeat(np.arange(len(sizes)), sizes)))
    vectors = Vectors(begin, terms[order], counts[order])
    # Texts of big-endian numbers sort as the lists of numbers do.
    data, edges = vectors.terms.astype(">u4").tobytes(), (4 * begin).tolist()
    keys = [data[a:b] for a, b in zip(edges[:-1], edges[1:])]
    rows = np.array(sorted(range(len(keys)), key=keys.__getitem__), dtype=np.int64)
    return Node(vectors.take(rows), table.column("factor").to_numpy()[rows], table.column("doc_id").to_numpy()[rows])


def _searched(queries: list[tuple[int, np.ndarray, np.ndarray]], rarity: np.ndarray, k: int):
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        for table in _grown(batches):
            tree = _tree(table, rarity)
            for found, (_, terms, weights) in zip(best, queries):
                found.search(tree, terms, weights)
        for found, (query, _, _) in zip(best, queries):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found.scores), query)), pa.array(found.documents),
                                              pa.array(found.scores)], names=["item_id", "doc_id", "score"])
    return searched


def _search_block(documents: DataFrame, items: pa.Table, k: int) -> DataFrame | None:
    """The best documents of every task for some queries (item_id, text), or nothing if none can be found."""
    hashes, first = term_hashes(items.column("text"))
    wanted = np.unique(hashes)
    if not len(wanted):
        return None
    vectors = stored(documents.mapInArrow(
        _restricted(wanted), "doc_id bigint, n bigint, terms array<int>, counts array<int>"), "term-vectors")
    n_documents, total = vectors.agg(F.count(F.when(F.col("n") > 0, 1)), F.sum("n")).first()
    if not total:
        return None
    holding = np.zeros(len(wanted))
    held = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    holding[held["term"]] = held["count"]
    weights = np.floor(1000 * np.log((2 * n_documents + 2) / (2 * holding + 1))).astype(np.int64)
    rarity = np.empty(len(wanted), dtype=np.int64)
    rarity[np.argsort(holding, kind="stable")] = np.arange(len(wanted))
    places = np.searchsorted(wanted, hashes)
    queries: dict[int, np.ndarray] = {}
    for item, a, b in zip(items.column("item_id").to_pylist(), first[:-1].tolist(), first[1:].tolist()):
        queries[item] = np.union1d(queries.get(item, places[:0]), places[a:b])
    known = [(item, rarity[terms], weights[terms]) for item, terms in queries.items()]
    factor = F.expr(f"{100 - LENGTH_PERCENT} + (({LENGTH_PERCENT} * n * {n_documents}L) div {total}L)")
    return (vectors.where("doc_id is not null and size(terms) > 0")
            .select("doc_id", "terms", "counts", factor.alias("factor"))
            .mapInArrow(_searched(known, rarity, k), "item_id bigint, doc_id bigint, score bigint"))


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Rows (item_id, rank, doc_id, score): the ``k`` best documents (doc_id, text) for each item (item_id, text).

    A document's score sums, over the item's distinct terms, the term's rarity times how
    often the document holds it, with less for each further time and for long documents.
    Only scores above 0 count; equal scores are ranked by ascending doc_id.  A null text
    has no terms, and an item without terms or documents has no rows.  Documents without
    doc_id count in the frequencies but are not returned; repeated rows are ranked each.
    Rows of one item_id are one item, and an item without id is left out.  Any number of
    items is answered, in blocks of bounded size.  Other columns are ignored.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    items = items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("item_id is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // QUERY_CHARS
    found = spark.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for block in range(blocks):
        part = _search_block(documents, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow(), k)
        found = found if part is None else found.unionByName(part)
    best = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
