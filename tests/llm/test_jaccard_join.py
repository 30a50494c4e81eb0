import re
from itertools import combinations

import numpy as np
import pytest

from shelfwise.llm import jaccard_join
from shelfwise.llm.jaccard_join import linked, near_duplicates

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def brute_force(rows, width, percent):
    sets = [shingles(r.text, width) for r in rows]
    group = list(range(len(rows)))
    links = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if None in (rows[a].doc_id, rows[b].doc_id) or not sets[a] or not sets[b]:
            continue
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    lowest = {g: min(r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None)
              for g in {g for g, r in zip(group, rows) if r.doc_id is not None}}
    return sorted(((r.doc_id, len(s), lowest.get(g) if r.doc_id is not None else None, n)
                   for r, s, g, n in zip(rows, sets, group, links)), key=str)


@pytest.mark.parametrize("width, percent", [(5, 80), (4, 85)])
def test_groups_equal_brute_force(documents, width, percent):
    found = near_duplicates(documents, width, percent).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(documents.collect(), width, percent)


def test_links_in_blocks_equal_brute_force(documents, monkeypatch):
    """Near copies that all link, in a group cut into several blocks; one id stands for two texts."""
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 400)
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*words, f"end{i % 25}"])) for i in range(30)] + [(3, "another text under a known id")]
    docs = documents.sparkSession.createDataFrame(rows, "doc_id bigint, text string")
    found = near_duplicates(docs.where("text like 'w%'")).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(docs.where("text like 'w%'").collect(), 5, 80)
    assert {r.n_links for r in near_duplicates(docs).collect()} == {29, 0}


def test_empty_table(no_documents):
    assert near_duplicates(no_documents).count() == 0


@pytest.mark.parametrize("percent", [60, 80, 95])
def test_signature_tree_finds_all_links(percent):
    rng = np.random.default_rng(percent)
    base = [rng.integers(0, 2**63, 60, dtype=np.uint64) for _ in range(12)]
    sets = []
    for i in range(400):
        own = base[i % 12].copy()
        own[:rng.integers(0, 12)] = rng.integers(0, 2**63, dtype=np.uint64)
        sets.append(np.unique(own))
    sets.sort(key=len)
    group = list(range(len(sets)))
    plain = [set(s.tolist()) for s in sets]
    links = [0] * len(sets)
    for a, b in combinations(range(len(sets)), 2):
        if 100 * len(plain[a] & plain[b]) >= percent * len(plain[a] | plain[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert [x.tolist() for x in linked(sets, percent)] == [group, links]
