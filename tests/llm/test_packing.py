import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from shelfwise.llm import packing

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def plain_ids(texts):
    tokenizer = tokenizers.Tokenizer.from_file(str(Path(FOLDER) / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_ids_equal_those_of_whole_texts():
    texts = ["a  b\n\n d's   x　y ", "  lead", "", None, "tab\t\tx\r\n\r\n  end \n", "<|endoftext|> hi\u0085 there \x1c x",
             "日本語 テスト，です 123 45,6 'll", " é ü  z  "]
    ids, begin = packing.Tokenizer((Path(FOLDER) / packing.RANKS).read_bytes()).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(begin, begin[1:])] == plain_ids(texts)


def test_every_id_lies_in_one_piece(documents, no_documents):
    found = packing.pack(documents).toPandas()
    docs = documents.collect()
    expected = []
    for row, ids in zip(docs, plain_ids([r.text for r in docs])):
        ids = np.array([*ids, 1], dtype="<u4")
        expected += [(row.doc_id, s, len(ids[s:s + 2048]), zlib.crc32(ids[s:s + 2048].tobytes()), len(ids))
                     for s in range(0, len(ids), 2048)]
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    rows = [tuple(None if x != x else int(x) for x in r) for r in found[columns].itertuples(index=False)]
    assert sorted(rows, key=str) == sorted(expected, key=str)
    for _, pieces in found.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()[:-1]] and pieces.length.sum() <= 2048
    assert packing.pack(no_documents).count() == 0


def test_first_fit_decreasing_equals_plain_search():
    sizes = np.random.default_rng(3).integers(1, 101, 500)
    bins, offsets = packing.first_fit_decreasing(sizes, 100)
    used = []
    for item in np.argsort(-sizes, kind="stable"):
        at = next((i for i, u in enumerate(used) if u + sizes[item] <= 100), len(used))
        used += [0] * (at == len(used))
        assert (bins[item], offsets[item]) == (at, used[at])
        used[at] += sizes[item]
