"""Packing tokenized documents into training sequences of fixed length.

Documents are tokenized whole and cut only where they exceed a sequence.  Pieces are
dealt at random into groups of bounded size, and each group is packed on its own by
first-fit decreasing: the longest piece first, into the first sequence with room.  A
tournament tree over the free space of the sequences finds it in logarithmic time.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import stored
from shelfwise.llm.memory import releasing
from shelfwise.llm.words import buffer_of, slices, word_hashes

SEQUENCE = 2048
END_ID = 1
GROUP_PIECES = 20_000
KNOWN_UNITS = 100_000       # tokenized words that a worker remembers
RANKS = "byte_bpe_50k.tiktoken"
# How the vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[*range(9, 14), *range(28, 33), 127]] = True


class Tokenizer:
    """Token ids of many texts, tokenizing each distinct word only once.

    The vocabulary never merges across the start of white space that follows other
    text, so a text is the chain of its units: white space and the word after it.
    """

    _by_ranks: dict[int, Tokenizer] = {}

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self._forget()

    @classmethod
    def of(cls, ranks: bytes) -> Tokenizer:
        """One tokenizer per worker process and vocabulary."""
        key = zlib.crc32(ranks)
        if key not in cls._by_ranks:
            cls._by_ranks[key] = cls(ranks)
        return cls._by_ranks[key]

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids: list[int] = []
        self.ends: list[int] = [0]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin (one more entry closes the last)."""
        raw, offsets = buffer_of(texts)
        if not len(raw):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        blank = _SPACE[raw]
        # Rare wide blanks also glue to what follows; a unit never starts right after one.
        after = blank.copy()
        for mark in ("\u0085", "\u00a0", "\u1680", *map(chr, range(0x2000, 0x200B)), "\u2028", "\u2029", "\u202f",
                     "\u205f", "\u3000"):
            code = mark.encode()
            hit = raw[len(code) - 1:] == code[-1]
            for k in range(len(code) - 1):
                hit = hit & (raw[k:len(raw) - len(code) + 1 + k] == code[k]) if hit.any() else hit
            if hit.any():
                after[len(code) - 1:] |= hit
        start = np.zeros(len(raw) + 1, dtype=bool)
        start[1:-1] = blank[1:] & ~after[:-1]
        start[offsets] = True
        starts = np.flatnonzero(start[:-1])
        ends = np.append(starts[1:], len(raw))
        hashes, first, place = np.unique(word_hashes(raw, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_UNITS:
            self._forget()
        data, at = raw.tobytes(), np.empty(len(hashes), dtype=np.int64)
        known, encode = self.known, self.encoding.encode_ordinary
        for n, (key, a, b) in enumerate(zip(hashes.tolist(), starts[first].tolist(), ends[first].tolist())):
            found = known.get(key)
            if found is None:
                found = known[key] = len(self.ends) - 1
                self.ids += encode(data[a:b].decode())
                self.ends.append(len(self.ids))
            at[n] = found
        pool, edges = np.array(self.ids, dtype=np.uint32), np.array(self.ends)
        unit = at[place]
        sizes = edges[unit + 1] - edges[unit]
        total = np.concatenate(([0], np.cumsum(sizes)))
        ids = pool[np.arange(total[-1]) + np.repeat(edges[unit] - total[:-1], sizes)]
        return ids, total[np.searchsorted(starts, offsets)]


def _pieces(ranks: bytes, length: int, end_id: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.of(ranks)
        for batch in slices(batches, "text"):
            ids, begin = tokenizer.encode(batch.column("text"))
            rows = []
            for n, (a, b) in enumerate(zip(begin[:-1].tolist(), begin[1:].tolist())):
                whole = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                for start in range(0, len(whole), length):
                    piece = whole[start:start + length]
                    rows.append((n, start, len(piece), zlib.crc32(piece.tobytes()), len(whole)))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(columns[0]), *columns[1:]],
                                             names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
    return pieces


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset there, for items no larger than ``capacity``."""
    leaves = 1 << max(0, int(len(sizes) - 1).bit_length())
    free = [capacity] * (2 * leaves)        # free[1] is the most free space of all bins
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def _packed(length: int):
    def packed(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        bins, offsets = first_fit_decreasing(table.column("length").to_numpy(), length)
        group = table.column("group").to_numpy()
        return (table.drop_columns("group").append_column("sequence_id", pa.array(group * 2**32 + bins))
                .append_column("offset", pa.array(offsets)))
    return packed


def pack(documents: DataFrame, tokenizer_dir: str | None = None, length: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Pack documents (doc_id, text) into sequences of at most ``length`` tokens; one row per piece.

    Columns: doc_id, start (the document's tokens before the piece), length, ids_crc32
    (of its ids as little-endian 32-bit numbers), doc_tokens (with the end id),
    sequence_id and offset (its place there; pieces follow without gaps).  A document
    is its token ids and then ``end_id``; a null or empty text is the end id alone.
    Repeated rows are packed each.  ``tokenizer_dir`` holds the vocabulary and
    defaults to the environment variable TOKENIZER_DIR; only the driver reads it.
    """
    ranks = (Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANKS).read_bytes()
    pieces = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    cut = stored(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
                 .mapInArrow(releasing(_pieces(ranks, length, end_id)), pieces), "pieces")
    groups = 1 + cut.count() // GROUP_PIECES
    return (cut.withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
            .groupBy("group").applyInArrow(_packed(length), f"{pieces}, sequence_id bigint, offset bigint"))
