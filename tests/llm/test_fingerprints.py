import hashlib

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import fingerprints


def test_next_document_and_edit(documents, no_documents):
    docs = documents.dropDuplicates(["doc_id"])
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect() if r.doc_id is not None), reverse=True)
    expected = {}
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        third = len(text) // 3
        expected[doc_id] = hashlib.sha256((text[:len(text) - third] + following[:third]).encode()).hexdigest()
    found = fingerprints.edited_report(docs).collect()
    assert {r.doc_id: r.edited_sha256 for r in found} == expected
    prints = {r.doc_id: r.fingerprint for r in found}
    assert prints[0] == prints[206] and prints[200] == prints[201] == "0" * 16
    long = [r for r in found if r.n_chars > 100]
    assert sum(r.near_edited for r in long) > 1.2 * sum(r.near_next for r in long)
    assert fingerprints.edited_report(documents).count() >= len(expected)
    assert fingerprints.edited_report(no_documents).count() == 0


def test_all_fingerprints_within_radius(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(-2**63, 2**63, 20)
    values = {int(b) for b in base}
    for b in base.tolist():
        for bits in range(1, 6):
            flip = sum(1 << int(i) for i in rng.choice(64, bits, replace=False))
            values.add(int(np.uint64((b & (2**64 - 1)) ^ flip).astype(np.int64)))
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "fingerprint bigint")
    found = fingerprints.within_radius(df, df, 3).collect()
    close = {(a, b) for a in values for b in values if ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert len(found) == len(close) and {tuple(r) for r in found} == close


def test_runs_without_python(documents):
    plan = fingerprints.fingerprints(documents.select("doc_id", "text"), ["doc_id"])
    assert "Python" not in plan._jdf.queryExecution().toString() and plan.where(F.col("fingerprint").isNull()).count() == 0
