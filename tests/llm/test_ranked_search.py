"""The best documents equal those found by scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from shelfwise.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
ITEMS = "item_id bigint, text string, score int"


def expected(documents, items, k: int) -> set[tuple]:
    counted = [(r.doc_id, Counter(TERM.findall((r.text or "").translate(LOWER)))) for r in documents]
    n_documents = sum(1 for _, terms in counted if terms)
    total = sum(sum(terms.values()) for _, terms in counted)
    holding = Counter(t for _, terms in counted for t in terms)
    wanted: dict[int, set[str]] = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(TERM.findall((text or "").translate(LOWER)))
    rows = set()
    for item, terms in wanted.items():
        scores = []
        for doc_id, counts in counted:
            factor = 10 + 90 * sum(counts.values()) * n_documents // total
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 8 * factor)) for t in terms if t in counts)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        rows |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return rows


@pytest.mark.parametrize("entries", [ranked_search.TREE_ENTRIES, 300])
def test_best_documents(spark, documents, monkeypatch, entries):
    monkeypatch.setattr(ranked_search, "TREE_ENTRIES", entries)
    monkeypatch.setattr(ranked_search, "LEAF", 4)
    rng = random.Random(9)
    words = [f"w{k}" for k in range(60)]
    # Texts made up for the test: rare and frequent words, many equal texts.
    texts = [" ".join(words[min(59, int(rng.expovariate(0.1)))] for _ in range(rng.randint(1, 40))) for _ in range(300)]
    texts += [texts[0]] * 80 + [texts[0] + " w59"] * 10
    rows = documents.select("doc_id", "text").union(
        spark.createDataFrame(list(enumerate(texts, 1000)), "doc_id bigint, text string")).repartition(3)
    items = [(i, " ".join(rng.sample(words, 8))) for i in range(20)]
    items += [(50, texts[0]), (51, "Water, WATER und Straße!"), (52, None), (53, "!?"), (54, "unknown"), (50, "w7")]
    found = ranked_search.search(rows, spark.createDataFrame([(*i, 0) for i in [*items, (None, "water")]], ITEMS))
    assert {tuple(r) for r in found.collect()} == expected(rows.collect(), items, 10)


def test_items_in_several_blocks(spark, documents, monkeypatch):
    items = spark.createDataFrame([(i, f"water thing{i} night und", 0) for i in range(9)], ITEMS)
    whole = sorted(ranked_search.search(documents, items).collect())
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", 60)
    assert sorted(ranked_search.search(documents, items).collect()) == whole and len(whole) == 90


def test_no_documents_or_items(spark, documents, no_documents):
    items = spark.createDataFrame([(1, "water", 0)], ITEMS)
    assert ranked_search.search(no_documents, items).count() == 0
    assert ranked_search.search(documents, items.limit(0)).count() == 0
