"""Similar documents against a comparison of all pairs."""

import random
import re

import pytest

from salarium.llm import jaccard_join as jj
from salarium.llm.components import connected_components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, width):
    w = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def all_pairs(rows, width, percent):
    sets = {i: shingles(t, width) for i, t in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets, key=lambda i: len(sets[i]))
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if 100 * len(sets[a]) < percent * len(sets[b]):
                break
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_copies_with_edits(spark, monkeypatch, width, percent):
    monkeypatch.setattr(jj, "BLOCK_DOCUMENTS", 40)
    monkeypatch.setattr(jj, "BLOCK_CHARACTERS", 50_000)
    pick = random.Random(4)
    texts = [None, "", " \t\n", "one", "ONE", "one two", "one  Two", "two one", "É é", "é é"]
    for size in (8, 30, 150, 700):
        base = pick.choices(range(900), k=size)
        for _ in range(60):
            edited = list(base)
            for at in pick.sample(range(size), pick.randint(0, 1 + size // 20)):
                edited[at] = pick.randint(0, 900)
            texts.append(" ".join(map(str, edited)))
    rows = list(enumerate(texts, 5))
    pick.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, id int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jj.similar_documents(docs, width, percent).collect()}
    assert got == all_pairs(rows, width, percent)
    assert 10 < len({c for _, c in got.values()}) < len(got)


@pytest.mark.parametrize("tables", ["odd"])
def test_report_matches_all_pairs(spark, data_root, tables):
    rows = spark.read.parquet(f"{data_root}/{tables}/documents.parquet").select("doc_id", "text").collect()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jj.similarity_report(spark, f"{data_root}/{tables}").collect()}
    assert got == all_pairs(rows, 3, 90)


def test_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (3, "a b c")], "doc_id long, text string")
    got = jj.similar_documents(docs).collect()
    assert sorted(str(r.component_id) for r in got) == ["3", "None", "None"]
    assert jj.similar_documents(docs.limit(0)).collect() == []


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(1, 70)] + [(100, i) for i in range(101, 130)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {i: 1 if i < 100 else 100 for i in [*range(1, 71), *range(100, 130)]}
    assert len(got) == 100
