"""Courses, concepts found in texts and spelling suggestions, against plain Python."""

import random
import re

from shelfwise.operators.concepts import find_concepts
from shelfwise.operators.courses import materials_under_pages
from shelfwise.operators.spellings import suggest_spellings


def test_courses_follow_links_through_loops(spark):
    # A chain of eleven pages that ends in a loop, shortcuts, repeated links and unknown ends.
    links = [(i, i + 1) for i in range(1, 12)] + [(11, 8), (2, 5), (2, 5), (3, 3), (4, 99), (98, 1), (7, 20), (1, 21)]
    material = {5: 50, 12: 120, 20: 200, 21: 0, 3: 30, 9: 50}
    ids = [*range(1, 13), 20, 21]
    urls = [(i, f"u{i}", material.get(i)) for i in ids]
    want = {}
    for page in {a for a, b in links if a in ids and b in ids}:
        level, seen, depth = {page}, set(), 0
        while level:
            depth += 1
            level = {b for a, b in links if a in level and b in ids} - seen
            seen |= level
            for url in level:
                if material.get(url):
                    want.setdefault((page, f"u{page}", material[url]), depth)
    found = materials_under_pages(spark.createDataFrame(links, "container_id long, contains_id long"),
                                  spark.createDataFrame(urls, "id long, url string, material_id long"))
    assert sorted(map(tuple, found.collect())) == sorted((*key, depth) for key, depth in want.items())


def test_pages_without_links_have_no_course(spark):
    links = spark.createDataFrame([], "container_id long, contains_id long")
    urls = spark.createDataFrame([(1, "u", 1)], "id long, url string, material_id long")
    assert materials_under_pages(links, urls).isEmpty()


def test_concepts_are_found_as_whole_words_in_their_language(spark):
    names = spark.createDataFrame([("en", "graph", 1, "G"), ("en", "graph theory", 2, "T"), ("en", "theory", 1, "T"),
                                   ("en", "graph theory", 2, "G"), ("sl", "graf", 1, "G")],
                                  "lang string, name string, words int, sec_uri string")
    texts = [(1, "EN", "Graph-Theory: a graph, graphs"), (1, "en", "theory"), (2, "sl", "graph graf"),
             (3, None, "graph"), (4, "en", None), (5, "en", ""), (6, "de", "graph")]
    found = find_concepts(spark.createDataFrame(texts, "material_id long, language string, text string"), names)
    # Both names of G that begin at "Graph" count once; "graph theory" and "theory" begin at two places.
    assert sorted(map(tuple, found.collect())) == [(1, "G", 2), (1, "T", 3), (2, "G", 1)]


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]
