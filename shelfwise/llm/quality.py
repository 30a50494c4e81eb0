"""Document quality by the votes of the most similar labelled documents.

A document is described by the terms it uses: hashed words, and the layout of its
characters (runs of three characters where letters, digits and white space stand for
their class), so that shouting, tables or symbol noise look alike in any language.
Latent-semantic analysis of a bounded sample of labelled documents turns term counts
into short vectors.  The sample's vectors are sent to every task, which computes the
exact cosine of each of its documents with all of them, in blocks, and lets the
nearest ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shelfwise.llm.memory import releasing
from shelfwise.llm.words import buffer_of, lowered, slices, word_bounds, word_hashes

LABELLED = 4000     # most labelled documents that a model is fitted on
TERMS = 1024        # hashed columns of each of the two kinds of terms
DIMENSIONS = 64
NEIGHBOURS = 15


def _layout_classes() -> np.ndarray:
    """Class of each byte: lower-case or non-ASCII letter, capital, digit, blank, line end, else the byte itself."""
    table = np.arange(256, dtype=np.int64) + 5
    table[128:] = 0
    table[97:123], table[65:91], table[48:58] = 0, 1, 2
    table[[9, 32]], table[[10, 11, 12, 13]] = 3, 4
    return table


_CLASS = _layout_classes()


def term_counts(texts: pa.Array) -> np.ndarray:
    """Damped term frequencies, one row per text: layout terms, word terms, and how often words repeat."""
    raw, offsets = buffer_of(texts)
    rows = len(offsets) - 1
    kinds = _CLASS[raw]
    at = np.repeat(np.arange(rows), np.diff(offsets))
    inner = at[2:] == at[:-2]
    codes = ((kinds[:-2] * 140 + kinds[1:-1]) * 140 + kinds[2:]) * 2654435761 % 4294967296 * TERMS >> 32
    layout = np.bincount((at[2:] * TERMS + codes)[inner], minlength=rows * TERMS).reshape(rows, TERMS)
    low = lowered(raw)
    starts, ends, first = word_bounds(low, offsets)
    hashes = word_hashes(low, starts, ends)
    owner = np.repeat(np.arange(rows), np.diff(first))
    words = np.bincount(owner * TERMS + (hashes % np.uint64(TERMS)).astype(np.int64),
                        minlength=rows * TERMS).reshape(rows, TERMS)
    again = np.bincount(owner[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])], minlength=rows)
    share = again / np.maximum(np.diff(first), 1)
    parts = []
    for part in (layout, words):
        part = np.log1p(part.astype(np.float32))
        parts.append(part / np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-9))
    return np.hstack((parts[0], 0.5 * parts[1], share[:, None].astype(np.float32)))


class Model(NamedTuple):
    centre: np.ndarray
    axes: np.ndarray        # terms x dimensions
    vectors: np.ndarray     # of the labelled documents, of length 1
    labels: np.ndarray


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        terms = term_counts(batch.column("text")).astype(np.float16)
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([r.tobytes() for r in terms], pa.binary())],
                                         names=["label", "terms"])


def fit(documents: DataFrame, labels: DataFrame, most: int = LABELLED) -> Model | None:
    """Fit on documents (doc_id, text) with a label in ``labels`` (doc_id, label; 0 or 1).

    At most ``most`` labelled documents are used, picked by a hash of their ids.
    Null labels are left out; an id with several labels counts as 1 if any is.
    Returns None when nothing is labelled.
    """
    picked = (labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = (documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select("text", F.col("label").cast("double").alias("label"))
            .mapInArrow(_counted, "label double, terms binary").toArrow())
    if not rows.num_rows:
        return None
    terms = np.frombuffer(b"".join(rows.column("terms").to_pylist()), np.float16).reshape(rows.num_rows, -1)
    terms = terms.astype(np.float32)
    labels_ = rows.column("label").to_numpy()
    order = np.lexsort((*terms[:, :3].T, labels_))     # the same model, whatever order the rows came in
    terms, labels_ = terms[order], labels_[order]
    centre = terms.mean(axis=0)
    _, axes = np.linalg.eigh((terms - centre).T @ (terms - centre))
    axes = np.ascontiguousarray(axes[:, ::-1][:, :DIMENSIONS])
    return Model(centre, axes, _unit((terms - centre) @ axes), labels_)


def votes(model: Model, texts: pa.Array) -> np.ndarray:
    """Share of the similarity-weighted votes for label 1, from the NEIGHBOURS nearest labelled documents."""
    near = _unit((term_counts(texts) - model.centre) @ model.axes) @ model.vectors.T
    k = min(NEIGHBOURS, near.shape[1])
    top = np.argpartition(-near, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(near, top, axis=1), 1e-6).astype(np.float64) ** 4
    return np.clip((weight * model.labels[top]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def score(documents: DataFrame, model: Model | None, column: str = "score") -> DataFrame:
    """``documents`` with ``column``, 0 to 1: how much its nearest labelled documents vote for label 1.

    Null and empty texts are scored like an empty text.  Without a model every
    score is 0.5.  A column of that name is replaced.
    """
    documents = documents.drop(column)
    if model is None:
        return documents.withColumn(column, F.lit(0.5))
    names = documents.columns

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(votes(model, batch.column("text")))],
                                             names=[*names, column])

    return documents.mapInArrow(releasing(scored), StructType([*documents.schema, StructField(column, DoubleType())]))
