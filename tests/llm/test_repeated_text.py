"""Removed bytes against a table of all 400-byte strings."""

import hashlib
import random
from collections import Counter

import pytest

from salarium.llm import repeated_text as rt


def brute_force(texts):
    data = {i: (t or "").encode() for i, t in texts}
    count = Counter(d[i : i + 400] for d in data.values() for i in range(len(d) - 399))
    out = {}
    for key, d in data.items():
        gone, upto = bytearray(len(d)), 0
        for i in range(len(d) - 399):
            if count[d[i : i + 400]] > 1:
                gone[max(i, upto) : i + 400] = b"\1" * (i + 400 - max(i, upto))
                upto = i + 400
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[key] = (len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g))
    return out


def test_odd_texts(spark):
    pick = random.Random(6)
    noise = lambda n: "".join(pick.choices("abcdefgh é\n", k=n))
    shared, common = noise(900), noise(350)
    texts = [None, "", "a" * 399, "a" * 400, "a" * 401, "a" * 3000, "To " * 700, "x" + "To " * 300, "To " * 133 + "T", shared, shared + "!"]
    texts += [noise(pick.randint(0, 500)) + shared[pick.randint(0, 500) :][: pick.randint(395, 700)] + noise(300) for _ in range(40)]
    texts += [noise(200) + common + noise(200) for _ in range(40)]
    texts += [noise(300) + shared[:450] + noise(100) + shared[:450], noise(1500)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, id int")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rt.without_repeats(docs).collect()}
    expected = brute_force(rows)
    assert {i for i in expected if got[i] != expected[i]} == set()
    assert len(got) == len(rows)
    assert rt.without_repeats(docs.limit(0)).collect() == []


@pytest.mark.parametrize("tables", ["odd"])
def test_report(spark, data_root, tables):
    rows = spark.read.parquet(f"{data_root}/{tables}/documents.parquet").select("doc_id", "text").collect()
    expected = brute_force(rows)
    for r in rt.repeated_text_report(spark, f"{data_root}/{tables}").collect():
        n, removed, spans, kept = expected[r.doc_id]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (n, removed, spans, hashlib.sha256(kept).hexdigest())
