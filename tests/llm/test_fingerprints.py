"""Fingerprints of edited, equal, unrelated and odd texts."""

import hashlib
import random

from pyspark.sql import functions as F

from salarium.llm.fingerprints import fingerprint_report, fingerprints, fit_lexicon, likeness

SCHEMA = "doc_id long, text string, term string"


def documents(rnd):
    """Made-up prose: each text takes its words from a large vocabulary."""
    words = [f"w{i}" for i in range(20_000)]
    return [(i, " ".join(rnd.choices(words, k=rnd.choice([40, 200, 1500])))) for i in range(300)]


def compared(spark, rows):
    """Likeness of each pair of texts, with a lexicon fitted on all of them."""
    pairs = [(2 * i + side, text, "own") for i, pair in enumerate(rows) for side, text in enumerate(pair)]
    docs = spark.createDataFrame(pairs, SCHEMA).repartition(4)
    found = fingerprints(docs, fit_lexicon(docs))
    one, other = (found.where(f"doc_id % 2 = {s}").selectExpr("doc_id div 2 AS id", f"fingerprint AS f{s}") for s in (0, 1))
    rows = one.join(other, "id").select("id", likeness(F.col("f0"), F.col("f1"))).collect()
    return [x for _, x in sorted(map(tuple, rows))]


def test_likeness_follows_the_share_of_common_words(spark):
    rnd = random.Random(2)
    texts = [t for _, t in documents(rnd)]
    edited = [(a, a[: len(a) * 4 // 5] + b[: len(a) // 5]) for a, b in zip(texts, texts[1:])]
    near = compared(spark, edited)
    assert sum(x > 0.4 for x in near) >= 0.95 * len(near)
    far = compared(spark, list(zip(texts, texts[1:])))
    assert sum(x < 0.2 for x in far) >= 0.95 * len(far)


def test_equal_and_odd_texts(spark):
    rnd = random.Random(3)
    texts = [t for _, t in documents(rnd)[:50]]
    odd = [(None, ""), ("", "…"), ("w1 w2", "W2, w1!"), ("same", "same"), ("x" * 200_000, "x" * 200_000), (texts[0], texts[0])]
    near = compared(spark, [*odd, *zip(texts, texts)])
    assert near[0] == 1 and near[1] == 0 and near[3:6] == [1, 1, 1] and set(near[6:]) == {1}


def test_one_row_per_document_and_none_for_none(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (2, None, "x")], SCHEMA)
    assert fingerprints(docs, fit_lexicon(docs)).count() == 2
    none = docs.where("doc_id > 5")
    assert fingerprints(none, fit_lexicon(none)).collect() == []


def test_the_report_edits_with_the_next_document(spark, tmp_path):
    rows = [(i * 3 % 101, t) for i, t in documents(random.Random(4))[:100]] + [(200, None), (201, "é" * 5)]
    rows = list(dict(rows).items())
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in fingerprint_report(spark, str(tmp_path)).collect()}
    ids = sorted(got, reverse=True)
    assert len(got) == len(rows)
    texts = {i: t or "" for i, t in rows}
    prints = {i: r["fingerprint"] for i, r in got.items()}
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, n = texts[i], len(texts[i])
        edited = text[: n - n // 3] + texts[after][: n // 3]
        assert got[i]["n_chars"] == n and got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[i]["near_next"] == 1) == (prints[i] == prints[after])
