"""Language identification of whole texts, with spans for mixed ones.

The script of a word narrows the languages it can belong to.  Each remaining language
scores the word by its letter trigrams.  The Viterbi algorithm then labels the words of
a text in one go: it follows the scores but pays a penalty for every switch, so single
borrowed words do not break a span while a real change of language does.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import buffer_of, slices

BUCKETS = 1 << 16       # hashed letter trigrams
PER_LANGUAGE = 2_000    # documents, about, that a language is learned from at most
SWITCH = 12.0           # cost of changing the language between two words, in nats
SCRIPT_SHARE = 0.01     # of a language's words: from here on the script belongs to it
UNKNOWN = "und"

# First code points of Unicode script blocks, and the script from there on ("" is any other).
SCRIPTS = ((0x0041, "latin"), (0x0250, ""), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
           (0x0590, "hebrew"), (0x0600, "arabic"), (0x0780, ""), (0x0900, "devanagari"), (0x0980, ""),
           (0x0E00, "thai"), (0x0E80, ""), (0x1100, "hangul"), (0x1200, ""), (0x1E00, "latin"), (0x1F00, "greek"),
           (0x2000, ""), (0x3040, "kana"), (0x3100, ""), (0x3400, "han"), (0xA000, ""), (0xAC00, "hangul"),
           (0xD7B0, ""), (0xF900, "han"), (0xFB00, ""))
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
_FROM = np.array([start for start, _ in SCRIPTS])
_SCRIPT = np.array([SCRIPT_NAMES.index("")] + [SCRIPT_NAMES.index(name) for _, name in SCRIPTS])
_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _letters:
        _letters.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    return _letters[0]


class Words(NamedTuple):
    """Words (runs of letters) of many texts, with their letters' trigrams."""

    start: np.ndarray       # code point of the text where the word begins
    length: np.ndarray
    script: np.ndarray
    first: np.ndarray       # each text's first word; one more entry closes the last
    trigrams: np.ndarray    # one for each letter
    letter: np.ndarray      # each word's first letter in ``trigrams``


def words_of(texts: pa.Array) -> Words:
    """Split lower-case texts into words of letters."""
    raw, offsets = buffer_of(texts)
    points = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
    edges = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))[offsets]
    inside = np.append(_is_letter()[points], False)
    edge = np.zeros(len(points) + 1, dtype=bool)
    edge[edges] = True
    start = np.flatnonzero(inside & (edge | ~np.concatenate(([False], inside[:-1]))))
    end = np.flatnonzero(inside[:-1] & (edge[1:] | ~inside[1:])) + 1
    first = np.searchsorted(start, edges)
    length = end - start
    letter = np.cumsum(length) - length
    kept = points[np.flatnonzero(inside)] if len(start) else points[:0]
    before, after = np.roll(kept, 1), np.roll(kept, -1)
    before[letter], after[letter + length - 1] = 0, 0
    codes = (before * 0x9E3779B1 + kept * 0x85EBCA6B + after * 0xC2B2AE35) & 0xFFFFFFFF
    trigrams = ((codes ^ (codes >> 15)) * 0x2C1B3C6D & 0xFFFFFFFF) >> 16
    own = start - np.repeat(edges[:-1], np.diff(first))
    return Words(own, length, _SCRIPT[np.searchsorted(_FROM, points[start], side="right")], first, trigrams, letter)


class Model(NamedTuple):
    languages: list[str]
    trigrams: np.ndarray    # language x bucket: log probability
    scripts: np.ndarray     # language x script: whether the language is written in it


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language: trigram counts, then word counts by script."""
    totals: dict[str, np.ndarray] = {}
    for batch in slices(batches, "text"):
        words, names = words_of(batch.column("text")), np.array(batch.column("lang").to_pylist())
        owner = np.repeat(np.arange(len(names)), np.diff(words.first))
        for name in np.unique(names):
            own = (names == name)[owner]
            row = np.concatenate((np.bincount(words.trigrams[np.repeat(own, words.length)], minlength=BUCKETS),
                                  np.bincount(words.script[own], minlength=len(SCRIPT_NAMES))))
            totals[name] = totals.get(name, 0) + row
    for name, row in totals.items():
        at = np.flatnonzero(row)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(row[at])],
                                         names=["lang", "at", "n"])


def fit(documents: DataFrame, most: int = PER_LANGUAGE) -> Model:
    """Learn from documents (doc_id, text, lang); rows with a null among them are left out.

    Each language is learned from about ``most`` documents at most, picked by a hash of their ids.
    """
    known = documents.select("doc_id", "text", "lang").dropna()
    rates = known.groupBy("lang").agg((most / F.count("*")).alias("rate")).withColumnRenamed("lang", "name")
    picked = known.join(F.broadcast(rates), F.col("lang") == F.col("name")).where(
        F.xxhash64("doc_id") / 2.0**64 + 0.5 < F.col("rate"))
    rows = (picked.select(F.lower("text").alias("text"), "lang").mapInArrow(_counts, "lang string, at bigint, n bigint")
            .groupBy("lang", "at").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    table = np.zeros((len(languages), BUCKETS + len(SCRIPT_NAMES)))
    table[np.searchsorted(languages, rows["lang"]) if len(rows) else [], rows["at"]] = rows["n"]
    grams, scripts = table[:, :BUCKETS] + 0.1, table[:, BUCKETS:]
    return Model(languages, np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32),
                 scripts > SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True))


def _word_scores(model: Model, words: Words) -> np.ndarray:
    """Score of each word (rows) in each language; a script that no language uses says nothing."""
    scores = np.stack([np.add.reduceat(table[words.trigrams], words.letter) for table in model.trigrams], axis=1)
    usable = model.scripts[:, words.script].T
    known = usable.any(axis=1, keepdims=True)
    return np.where(known, np.where(usable, scores, scores.min(axis=1, keepdims=True) - 2 * SWITCH), 0)


def best_path(scores: np.ndarray, first: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The labels of all texts' words that maximise their scores less ``switch`` per change of label.

    All texts take each step together, the longest first, so a step is a few array operations.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begin, counts = first[:-1][order], counts[order]
    active = np.searchsorted(-counts, -np.arange(counts.max(initial=0)), side="left")
    own = np.arange(scores.shape[1])
    came = np.zeros(scores.shape, dtype=np.int16)
    value = np.zeros((len(counts), scores.shape[1]))
    for step, n in enumerate(active.tolist()):
        at, now = begin[:n] + step, value[:n]
        if step:
            top = now.argmax(axis=1)
            jump = now[np.arange(n), top][:, None] - switch
            came[at] = np.where(now >= jump, own, top[:, None])
            now = np.maximum(now, jump)
        value[:n] = now + scores[at]
    labels = np.zeros(len(scores), dtype=np.int64)
    label = value.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        at = begin[:active[step]] + step
        labels[at] = label[:active[step]]
        label[:active[step]] = came[at, labels[at]]
    return labels


def label_texts(model: Model, texts: pa.Array) -> tuple[list[str], np.ndarray, list[list[dict]]]:
    """Main language, its share of the letters, and the spans of each lower-case text."""
    words = words_of(texts)
    rows, kinds = len(texts), len(model.languages)
    main, share, spans = [UNKNOWN] * rows, np.zeros(rows), [[] for _ in range(rows)]
    if not len(words.start) or not kinds:
        return main, share, spans
    labels = best_path(_word_scores(model, words), words.first)
    owner = np.repeat(np.arange(rows), np.diff(words.first))
    letters = np.bincount(owner * kinds + labels, weights=words.length, minlength=rows * kinds).reshape(rows, kinds)
    total = letters.sum(axis=1)
    for row in np.flatnonzero(total).tolist():
        main[row] = model.languages[int(letters[row].argmax())]
        share[row] = letters[row].max() / total[row]
    change = np.flatnonzero(np.append(True, (labels[1:] != labels[:-1]) | (owner[1:] != owner[:-1])))
    last = np.append(change[1:], len(labels)) - 1
    for row, label, a, b in zip(owner[change].tolist(), labels[change].tolist(), words.start[change].tolist(),
                                (words.start[last] + words.length[last]).tolist()):
        spans[row].append({"start": a, "end": b, "lang": model.languages[label]})
    return main, share, spans


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """Rows (doc_id, lang_pred, score, spans), one per row of ``documents`` (doc_id, text).

    ``lang_pred`` is the language of most letters (the first by name if equal), ``score``
    its share of them, and ``spans`` the labelled stretches in code points of the
    lower-case text.  A null text or one without a letter is ``und`` with score 0 and
    no spans, and so is every text if the model knows no language.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            main, share, spans = label_texts(model, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(main), pa.array(share),
                                              pa.array(spans, kind)], names=["doc_id", "lang_pred", "score", "spans"])

    return (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.lower("text").alias("text"))
            .mapInArrow(labelled, "doc_id bigint, lang_pred string, score double, "
                                  "spans array<struct<start: bigint, end: bigint, lang: string>>"))
