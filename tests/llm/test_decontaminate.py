"""Benchmark passages in documents against a brute-force window search."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from salarium.llm import decontaminate as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def brute_force(texts, items):
    windows = {}
    for item_id, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i : i + 13]), set()).add(str(item_id))
    lengths = {len(w) for w in windows}
    out = []
    for text in texts:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if items_here := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= items_here
        out.append((len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)))
    return out


PASSAGE = " ".join(f"w{i}" for i in range(30))


def test_odd_texts(spark):
    items = [(1, PASSAGE), (10, "Two words"), (2, None), (3, "..."), (4, " ".join(f"w{i}" for i in range(13))), (None, "é")]
    texts = [
        None, "", "!!", PASSAGE, "x " * 500 + PASSAGE.upper(), " ".join(PASSAGE.split()[:12]),
        " ".join(PASSAGE.split()[5:18]) + " gap " + " ".join(PASSAGE.split()[5:19]), "two, WORDS two words É é", "a" * 50000,
    ]
    docs = spark.createDataFrame([(None if i == 3 else 7, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    table = spark.createDataFrame(items, "item_id long, text string")
    got = dc.contamination(docs, table).collect()
    expected = dict(zip(texts, brute_force(texts, [x for x in items if x[0] is not None]), strict=True))
    assert len(got) == len(texts)
    for r in got:
        if r.text and "É" in r.text:
            assert (r.n_words, r.n_hit) == (6, 5)  # only A-Z change case; the item without an id still counts
        else:
            assert (r.n_words, r.n_hit, r.item_ids, r.contaminated) == expected[r.text], r.text


def test_words(spark):
    texts = ["", " ", "One, TWO_three\n4", "É Été ABC", "\u212a K", "\x00a\x7fB\x80", "-x-", "日本 ÀB"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", dc.words_of(F.col("text")).alias("words"))
    assert {r.text: r.words for r in rows.collect()} == {t: words(t) for t in texts}


def test_texts_are_searched_once(spark, monkeypatch):
    searched, words_of = [], dc.words_of
    monkeypatch.setattr(dc, "words_of", lambda text: searched.append(text) or words_of(text))
    texts = spark.createDataFrame([(1, "x " + PASSAGE), (2, "two words")], "row long, body string")
    items = spark.createDataFrame([(1, PASSAGE), (2, "two words"), (3, "x")], "item_id long, text string")
    assert {r.row: r.n_hit for r in dc.benchmark_hits(texts, items).collect()} == {1: 31, 2: 2}
    # Once in all texts, once in those that may match; the words of both are kept for items of every length.
    assert sum("body" in str(text) for text in searched) == 2


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, PASSAGE)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in dc.contamination(docs, none).collect()] == [0]
    assert dc.contamination(docs.limit(0), none).collect() == []


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_report_matches_brute_force(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()
    expected = dict(zip([d.doc_id for d in docs], brute_force([d.text for d in docs], items), strict=True))
    report = dc.contamination_report(spark, folder).collect()
    assert len(report) == len(docs)
    for r in report:
        n_words, n_hit, found, verdict = expected[r.doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n_words, n_hit, len(found), verdict)
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
    assert any(r.contaminated for r in report)
