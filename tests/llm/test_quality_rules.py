"""Counts against plain rules, decoding against all labellings, the verdict on held-out labels."""

import itertools
import re

import pytest

from salarium.llm import quality_rules as qr


def test_viterbi_finds_the_best_labelling():
    model = qr.LineModel([0.5, -1.0, -2.0, 0.3, 0, 0, 1.5, -0.7, 0.4], [[0.6, -0.4], [-0.9, 0.2]])
    features = [qr.line_features(w.split(), i % 2 == 0) for i, w in enumerate(["a b", "# ** x", "AB C! d", "1 2 3", "e e e"])]

    def score(labels):
        total = sum(sum(w * v for w, v in zip(model.emission, f)) for f, on in zip(features, labels) if on)
        return total + sum(model.transition[a][b] for a, b in itertools.pairwise((1, *labels)))

    best = max(itertools.product([0, 1], repeat=5), key=score)
    assert [int(x) for x in model.content_lines(features)] == list(best)
    assert model.content_lines([]) == []


def plain_counts(text):
    text = text or ""
    w = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    inside = {j for i, x in enumerate(windows) if windows.count(x) > 1 for j in (i, i + 1, i + 2)}
    lines = text.split("\n")
    dup = sum(bool(re.search("[^\x20\x09-\x0d]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text)), dup, len(inside)


def test_odd_texts(spark):
    texts = [None, "", " \n\n ", "a", "a b a b a b", "x\nx\n\n\nx ", "#|<\x0b>é é", "w " * 3000, "\n".join(f"line {i}" for i in range(900))]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, kept int")
    rows = qr.judge_quality(docs, qr.LineModel([1.0] * qr.FEATURES, [[0, 0], [0, 0]])).collect()
    for r in rows:
        if len(r.text or "") < 5000:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(r.text)
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert not (r.base_failed and r.kept)


@pytest.mark.parametrize("tables", ["sf0.01"])
def test_held_out_labels(spark, data_root, tables):
    docs = spark.read.parquet(f"{data_root}/{tables}/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/{tables}/labels.parquet")
    model = qr.fit_line_model(docs, labels.where("doc_id % 2 = 0"))
    rows = qr.judge_quality(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    judged = [r for r in rows if not r.base_failed]
    assert sum(r.kept == bool(r.quality) for r in judged) >= 0.95 * len(judged)
    assert sum(r.kept for r in judged if r.quality) >= 0.95 * sum(r.quality for r in judged)


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "good text " * 5)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert qr.judge_quality(docs, qr.fit_line_model(docs, none)).collect()[0].content_share == 1.0


def test_footer_of_a_good_text_is_boilerplate(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = qr.fit_line_model(docs, spark.read.parquet(f"{data_root}/sf0.01/labels.parquet"))
    prose = [
        "The river rose early that spring, and the people of the valley moved their herds uphill.",
        "Nobody had expected so much water, since snow had been rare in the mountains all winter.",
        "By May most families were back, mending fences and sowing late barley between the stones.",
        "Their grandchildren still tell how an old ferryman saved eleven goats with one small boat.",
    ]
    footer = ["Copyright. All rights reserved.", "Privacy policy | Terms | Contact"]
    lines, repeats = qr.lines_of("\n".join(prose + footer))
    assert model.content_lines(list(map(qr.line_features, lines, repeats))) == [True] * 4 + [False] * 2
    whole = spark.createDataFrame([(1, "\n".join(prose + footer))], "doc_id long, text string")
    row = qr.judge_quality(whole, model).first()
    assert 0 < row.content_share < 1 and row.kept
