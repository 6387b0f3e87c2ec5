"""Merkle manifests against a plain tree built in Python."""

import hashlib
import random
import zlib
from itertools import chain

import pytest

from salarium.llm.manifest import manifest_report

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*fields):
    return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(nodes):
    """The last node, and for each leaf the digests beside it: pairs of those before and after."""
    paths, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, where):
            start = at - at % 16
            path.append((nodes[start:at], nodes[at + 1 : start + 16]))
        nodes = [sha("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
        where = [at // 16 for at in where]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[3], []).append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    built = {}
    for name in names:
        own = [(r[0], leaf(r[0], r[3], r[2], r[4], r[1]), r) for r in groups[name]]
        own.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        built[name] = own, *tree([x[1] for x in own])
    root, over = tree([built[n][1] for n in names])
    out = []
    for name, above in zip(names, over):
        own, subroot, paths = built[name]
        for (doc_id, node, r), path in zip(own, paths):
            path = path + above
            folded = node
            if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0 and r[1] is not None:
                lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in r[1])
                folded = leaf(r[0], r[3], r[2], r[4], lowered)
            for before, after in path:
                folded = sha("".join([*before, folded, *after]))
            proof = sha("".join(chain.from_iterable(b + a for b, a in path)))
            out.append((doc_id, node, subroot, root, proof, folded, folded == root))
    return sorted(out, key=str)


def documents():
    rnd = random.Random(5)
    rows = [(i * 7, f"Text {i} É", rnd.choice(["en", None]), "large", i) for i in range(700)]
    rows += [(rnd.randint(-(2**62), 2**62), "far Apart", "de", "sparse", None) for _ in range(40)]
    rows += [(i, "A b", "en", f"s{i % 19}", 3) for i in range(1, 60)]
    # Repeated rows, repeated ids and missing values.
    rows += [(5, "same", "fr", None, 4)] * 3 + [(5, "Other", "fr", None, 4), (None, "x", None, None, None), (6, None, "fr", None, 0)]
    rows += [(2**40, "", "fr", "é", 0)]
    return [(*r, "own root") for r in rows]


@pytest.mark.parametrize("size", [0, 1, 1000])
def test_the_manifest_equals_a_plain_tree(spark, tmp_path, size):
    rows = documents()[:size]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = manifest_report(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect()), key=str) == (expected(rows) if rows else [])


def test_tampering_is_noticed(spark, data_root):
    found = manifest_report(spark, f"{data_root}/sf0.001").toPandas()
    tampered = found.doc_id.map(lambda i: zlib.crc32(str(i).encode()) % 5 == 0)
    assert found.verified[~tampered].all() and not found.verified[tampered].all()
