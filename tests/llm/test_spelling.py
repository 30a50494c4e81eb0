"""Spelling variants equal those found by comparing all words."""

import random
import re
from collections import Counter

from shelfwise.llm.spelling import group_variants, letter_runs, vocabulary


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[k:] == b[k + 1:] or len(a) == len(b) and a[k + 1:] == b[k + 1:])


def expected(counts: dict[str, int], times: int) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_all_pairs_are_found(spark):
    rng = random.Random(3)
    counts = {}
    for _ in range(40):         # words made up for the test, with one or two typing errors each
        word = "".join(rng.choice("abcdeßéÿ") for _ in range(rng.randint(6, 12)))
        for _ in range(12):
            k = rng.randrange(len(word))
            word = rng.choice([word[:k] + word[k + 1:], word[:k] + "a" + word[k:], word[:k] + "é" + word[k + 1:], word])
            counts[word] = rng.choice([5, 5, 6, 30, 200, 1000])
    counts |= {"a" * 5000: 5, "a" * 5001: 25, "a" * 5002: 125, "aaaaaa": 10}
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    rows = {tuple(r) for r in group_variants(words).collect()}
    assert rows == expected(counts, 5)
    assert any(root != form for _, form, root, *_ in rows if form)      # some forms have a form themselves


def test_no_words(spark, no_documents):
    assert group_variants(vocabulary(letter_runs(no_documents))).count() == 0


def test_words_of_odd_documents(spark, documents):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    runs = Counter((r.doc_id, run.translate(lower)) for r in documents.collect()
                   for run in re.findall("[A-Za-zÀ-ÿ]+", r.text or "") if len(run) >= 6)
    found = letter_runs(documents)
    assert Counter(tuple(r) for r in found.collect()) == runs
    counts = Counter()
    for (_, run), n in runs.items():
        counts[run] += n
    words = {r.word: r.n for r in vocabulary(found).collect()}
    assert words == {w: n for w, n in counts.items() if n >= 5}
