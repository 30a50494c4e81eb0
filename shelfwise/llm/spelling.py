"""Grouping spelling variants of words.

1. Every run of letters is counted over all texts; one aggregation gives the vocabulary.
2. The letters of each word are hashed to a few symbols.  Words one edit apart stay at most
   one edit apart when reduced, so the full one-edit neighbourhood of each reduced word is
   generated and joined to the reduced vocabulary.  Neighbourhoods are over few symbols,
   so they stay small, and they are kept as 64-bit hashes, whatever the words' length.
   A bitmap of the reduced vocabulary drops most neighbours that are no word before the join.
3. Every pair found is verified on the original words.
4. Each word takes the most frequent word near it as its form, if that is much more
   frequent, and forms are followed to their root.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import stored
from shelfwise.llm.words import mixed

LETTERS = "[A-Za-zÀ-ÿ]"
SHORTEST = 6                # characters of a word
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = 8                 # letters are hashed to this many
SLICE_KEYS = 1_000_000      # neighbours made at once; one very long word may need more
FILTER_BITS = 1 << 26       # of the bitmap; a larger vocabulary only lets more neighbours through
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 2**64))


def letter_runs(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Rows (doc_id, word) for every maximal run of ``shortest`` or more letters, lower-cased in A-Z only."""
    pattern = F.lit(f"({LETTERS}{{{shortest},}})")
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all("text", pattern, 1)).alias("word"))
    # Pure ASCII, where every character is one byte, has a faster way to lower case.
    ascii_only = F.octet_length("word") == F.length("word")
    return runs.select("doc_id", F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", UPPER, LOWER)).alias("word"))


def vocabulary(words: DataFrame, shortest: int = SHORTEST, fewest: int = 5) -> DataFrame:
    """Rows (word, n): the distinct words of at least ``shortest`` characters that occur ``fewest`` times or more."""
    return stored(words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
                  .where(F.col("n") >= fewest), "vocabulary")


def neighbourhoods(symbols: np.ndarray) -> np.ndarray:
    """Sorted hashes of all strings at most one edit from each row of ``symbols``; the first column is the row's own."""
    rows, length = symbols.shape
    value = symbols.astype(np.uint64) + np.uint64(1)
    power = np.full(length + 1, _BASE, dtype=np.uint64)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    before = np.zeros((rows, length + 1), dtype=np.uint64)
    np.cumsum(value * power[:-1], axis=1, out=before[:, 1:])
    own = before[:, -1:]
    letters = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    deleted = before[:, :-1] + (own - before[:, 1:]) * _INVERSE
    replaced = (own - value * power[:-1])[:, :, None] + letters * power[:-1, None]
    inserted = (before + (own - before) * np.uint64(_BASE))[:, :, None] + letters * power[:, None]
    near = np.concatenate((own, deleted, replaced.reshape(rows, -1), inserted.reshape(rows, -1)), axis=1)
    own = mixed(own)
    near = np.sort(mixed(near), axis=1)
    return np.concatenate((own, near), axis=1)


def _reduced(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Which words, and the ``neighbourhoods`` of their reduced forms, for words of one length at a time."""
    texts = words.to_pylist()
    lengths = np.array([len(t) for t in texts])
    for length in np.unique(lengths).tolist():
        same = np.flatnonzero(lengths == length)
        step = max(1, SLICE_KEYS // (2 * SYMBOLS * (length + 1)))
        for start in range(0, len(same), step):
            some = same[start:start + step]
            codes = np.frombuffer("".join(texts[i] for i in some).encode("utf-32-le"), "<u4").reshape(len(some), length)
            yield some, neighbourhoods(mixed(codes.astype(np.uint64)) % np.uint64(SYMBOLS))


def _own_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = np.zeros(batch.num_rows, dtype=np.uint64)
        for some, near in _reduced(batch.column("word")):
            keys[some] = near[:, 0]
        yield batch.append_column("key", pa.array(keys.view(np.int64)))


def _near_keys(bitmap: Broadcast):
    def near_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bitmap.value
        for batch in batches:
            for some, near in _reduced(batch.column("word")):
                own, near = near[:, 0], near[:, 1:]
                bit = near % np.uint64(FILTER_BITS)
                good = (bits[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) != 0
                good[:, 1:] &= near[:, 1:] != near[:, :-1]
                at = np.repeat(np.arange(len(some)), good.sum(axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(own[at].view(np.int64)), pa.array(near[good].view(np.int64))],
                                                 names=["key", "near"])
    return near_keys


def _bitmap(keys: DataFrame) -> Broadcast:
    """A bit for each key, by its lowest bits; at most FILTER_BITS in all."""
    bit = F.col("key").bitwiseAND(FILTER_BITS - 1)
    words = (keys.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(bits)


def near_words(words: DataFrame) -> DataFrame:
    """Rows (word, n, other, other_n) for every ordered pair of words (word, n) that are one edit apart.

    The neighbourhood of a reduced word is made once, however many words share it.
    """
    keyed = stored(words.select("word", "n").mapInArrow(_own_keys, "word string, n bigint, key bigint"), "reduced-words")
    reduced = keyed.groupBy("key").agg(F.min("word").alias("word"))
    around = reduced.select("word").mapInArrow(_near_keys(_bitmap(keyed)), "key bigint, near bigint")
    pairs = around.join(reduced.select(F.col("key").alias("near")), "near")
    others = keyed.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("key").alias("near"))
    return (pairs.join(keyed, "key").join(others, "near")
            .where((F.abs(F.length("word") - F.length("other")) <= 1) & (F.levenshtein("word", "other", 1) == 1))
            .select("word", "n", "other", "other_n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``: the word at the end of the chain of forms that begins at each word (word, form).

    Each pass doubles the length of the chains followed.  Forms must not run in circles.
    """
    links = stored(forms.select("word", F.coalesce("form", "word").alias("root")), "word-roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("_next")).where("root != _next")
        if not links.join(further, "root", "left_semi").head(1):
            return forms.join(links, "word")
        links = stored(links.join(further, "root", "left")
                       .select("word", F.coalesce("_next", "root").alias("root")), "word-roots")


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Rows (word, form, root, n, n_near, form_n), one per row of ``words`` (word, n; each word once).

    Two words are near if exactly one inserted, deleted or replaced character tells them
    apart; ``n_near`` counts them.  A word's form is its near word of largest n (ties: the
    smallest in code-point order) if that n is at least ``times`` its own, which must be 2 or more;
    else null.  ``root`` follows the forms to the last; it is the word itself if it has no form.
    """
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other", "other_n"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    much = F.col("best.other_n") >= times * F.col("n")
    forms = stored(words.select("word", "n").join(near, "word", "left").select(
        "word", F.when(much, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(much, F.col("best.other_n")).alias("form_n")), "word-forms")
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")

