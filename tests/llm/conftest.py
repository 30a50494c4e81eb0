import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, node string"


def sentence(rng: random.Random, words: list[str], n: int) -> str:
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="session")
def documents(spark):
    """Documents made up for the tests: two languages, near copies, repeated rows, nulls, empty and long texts.

    ``score`` and ``node`` are extra columns whose names the operators use themselves.
    """
    rng = random.Random(5)
    english = ["the", "of", "and", "thing", "house", "water", "would", "which", "there", "through", "night", "Light"]
    german = ["der", "und", "nicht", "schön", "Straße", "über", "zwischen", "auch", "möchte", "Wasser", "ich", "für"]
    texts = [sentence(rng, english if i % 3 else german, 30 + i) for i in range(60)]
    rows = [(i, t, "en" if i % 3 else "de", f"s{i % 4}") for i, t in enumerate(texts)]
    rows += [(100 + i, " ".join([*texts[-1 - i].split()[:-1], f"changed{i}"]), None, None) for i in range(5)]
    rows += [(200, None, "en", "s1"), (201, "", "de", "s1"), (202, " \n\t ", None, "s2"), (203, "one", None, "s2"),
             (204, "... 123 !!", "en", None), (205, sentence(rng, english, 30_000), "en", "s3"),
             (206, texts[0], "de", "s0"), (207, texts[0].upper(), "de", "s0")]
    rows += [rows[3], rows[3], (None, texts[1], "en", "s1")]
    return spark.createDataFrame([(*r, len(r[1] or ""), 0.1, "x") for r in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
