"""Collocations against counts made in plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from salarium.llm.collocations import _runs, collocations


def expected(rows, top, least, percent):
    n, f = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    often = {p: a for p, a in f.items() if a >= least and len(p) > 2}
    longer = Counter()
    for (lang, *words), a in often.items():
        if len(words) == 3:
            for part in (words[:2], words[1:]):
                longer[lang, *part] = max(longer[lang, *part], a)
    for (lang, *words), a in often.items():
        if longer[lang, *words] and 100 * longer[lang, *words] >= percent * a:
            continue
        cuts = [(f[lang, *words[:k]], f[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        out.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranked, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(out):
        rank[lang] += 1
        if rank[lang] <= top:
            ranked.append((lang, rank[lang], phrase.decode(), -a, l, r, n[lang], -score))
    return ranked


def texts():
    rnd = random.Random(11)
    words = ["new", "York", "CITY", "of", "the", "the", "é", " ", "Über", "x\x00y", "a-b", "…"]
    gaps = [" ", " ", " ", "\t", "  ", ", ", ".", "\n", "\r\n", "?! "]
    rows = [
        ("".join(rnd.choice(words) + rnd.choice(gaps) for _ in range(rnd.randint(0, 60))), rnd.choice(["en", "de", None, "und", "a\tb"]))
        for _ in range(400)
    ]
    return rows + [("the new york city " * 300, "en"), (None, "en"), ("", None), ("word", "fr")] + [("one two three", "fr")] * 12


@pytest.mark.parametrize(("top", "least", "percent"), [(2000, 10, 50), (5, 3, 90)])
def test_phrases_equal_plain_counts(spark, top, least, percent):
    rows = texts()
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    got = collocations(docs, top, least, percent).orderBy("lang", "rank").collect()
    assert list(map(tuple, got)) == expected(rows, top, least, percent)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_counted_phrases_are_passed_on_in_shares():
    codes = np.random.default_rng(5).integers(0, 2**64, 8000, dtype=np.uint64)
    runs = list(_runs(2, np.r_[codes, codes], np.ones(16_000, dtype=bool), np.zeros(16_001, dtype=np.uint64), 5))
    sizes = [len(r.column("counts").flatten()) for r in runs]
    assert sum(sizes) == 8000 and max(sizes) < 2000
    assert all(set(r.column("counts").flatten().to_pylist()) == {2} for r in runs)
