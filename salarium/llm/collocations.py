"""Phrases whose words stand together more often than their parts would suggest.

The counts of words, pairs and triples are streams that are summed outside of memory:
tasks count a stretch of text at a time and pass on sorted runs, and a run's key range
decides which task adds it up. No word or pair is gathered in one place, since every
stretch sends it once.

Counts then meet in merge joins. Triples in prefix order find their first pair, in
suffix order their last one, and pairs find their words, so a phrase learns the counts
of both sides of each cut, and a pair how often a triple extends it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salarium.llm.shingles import byte_hashes, mix
from salarium.llm.tables import corpus_table
from salarium.plans import stage
from salarium.plans.stage import shuffle_partitions

NO_LANGUAGE = "und"
#: Characters of text that are searched for words at once, and words that are counted at once.
SLICE_CHARACTERS, STRETCH_WORDS = 250_000, 3_000_000
#: The first bits of a code deal a stretch's phrases into shares, which are sorted and passed on one after the other.
SHARE_BITS = 3

_ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_OUTSIDE = _ENDS | np.isin(np.arange(256), [0x20, 0x09])
_ODD = np.uint64(0x9E3779B97F4A7C15)
_RUNS = "part int, size int, firsts array<long>, lasts array<long>, counts array<int>, labels array<string>"
_COUNTS = "size int, code long, first long, last long, n long, label string"


def _joined(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Codes of phrases, given those of the longest phrases that they begin and end with."""
    return mix(first * _ODD + last)


def _words(texts: list[str], langs: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Codes of all words, whether each is followed by another of its piece, and the distinct codes with their words.

    A word's code depends on its language, so counts of languages never mix.
    """
    encoded = [t.encode().lower() for t in texts]
    data = b"\n".join(encoded) + b"\n"
    octets = np.frombuffer(data, dtype=np.uint8)
    inside = np.r_[False, ~_OUTSIDE[octets], False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    begins = np.cumsum([0] + [len(t) + 1 for t in encoded])
    owner = np.searchsorted(begins, starts, side="right") - 1
    seeds = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in langs], dtype=np.uint64)
    codes = mix(byte_hashes(data)(starts, ends - starts) + seeds[owner])
    piece = np.cumsum(_ENDS[octets])[starts]
    goes_on = np.r_[piece[1:] == piece[:-1], False] if len(starts) else np.empty(0, dtype=bool)
    known, first = np.unique(codes, return_index=True)
    names = [f"{langs[owner[i]]}\t{data[starts[i]:ends[i]].decode()}" for i in first.tolist()]
    return codes, goes_on, known, pa.array(names, type=pa.string())


def _runs(
    size: int, codes: np.ndarray, wanted: np.ndarray, shorter: np.ndarray, parts: int, labels: tuple[np.ndarray, pa.Array] | None = None
) -> Iterator[pa.RecordBatch]:
    """The `wanted` phrases counted, in runs of one range of codes each.

    `shorter` has the codes of phrases with a word less, by the place where they begin.
    """
    share = (codes >> np.uint64(64 - SHARE_BITS)).astype(np.uint8)
    for number in range(1 << SHARE_BITS):
        at = np.flatnonzero(wanted & (share == number))
        if not len(at):
            continue
        code, first, n = np.unique(codes[at], return_index=True, return_counts=True)
        at = at[first]
        part = ((code >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        new = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        offsets = pa.array(np.r_[new, len(part)], type=pa.int32())
        last = shorter[at + 1] if size > 1 else np.zeros_like(code)
        values = [shorter[at].view(np.int64), last.view(np.int64), n.astype(np.int32)]
        columns = [pa.array(x, type=pa.int32()) for x in (part[new] + (size - 1) * parts, np.full(len(new), size))]
        columns += [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in values]
        if labels:
            known, names = labels
            columns.append(pa.ListArray.from_arrays(offsets, names.take(pa.array(np.searchsorted(known, code)))))
        else:
            columns.append(pa.nulls(len(new), pa.list_(pa.string())))
        yield pa.RecordBatch.from_arrays(columns, names=["part", "size", "firsts", "lasts", "counts", "labels"])


def phrase_counts(docs: DataFrame, least: int = 10, text: str = "text", lang: str = "lang") -> DataFrame:
    """Words, pairs and triples that occur at least `least` times in a language: ``size, code, first, last, n, label``.

    Codes stand for the words and phrases of a language. A pair has those of its words, a
    triple those of its two pairs. `label` names a word as its language, a tab and the
    word itself. Rows of size 0 hold the number of all words of a language.
    """
    parts = shuffle_partitions(docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]] = []

        def stretch() -> Iterator[pa.RecordBatch]:
            codes, goes_on, known, names = zip(*held)
            held.clear()
            codes, goes_on = np.concatenate(codes), np.concatenate(goes_on)
            known, first = np.unique(np.concatenate(known), return_index=True)
            names = pa.concat_arrays(names).take(pa.array(first))
            yield from _runs(1, codes, np.ones(len(codes), dtype=bool), codes, parts, (known, names))
            pairs, paired = _joined(codes[:-1], codes[1:]), goes_on[:-1]
            yield from _runs(2, pairs, paired, codes, parts)
            yield from _runs(3, _joined(pairs[:-1], pairs[1:]), paired[:-1] & paired[1:], pairs, parts)

        words = 0
        for texts, langs in _slices(batches):
            held.append(_words(texts, langs))
            words += len(held[-1][0])
            if words >= STRETCH_WORDS:
                yield from stretch()
                words = 0
        if held:
            yield from stretch()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = [b for b in batches if b.num_rows]
        if not runs:
            return
        size = runs[0].column("size")[0].as_py()
        flat = {n: pa.concat_arrays([b.column(n).flatten() for b in runs]) for n in runs[0].schema.names[2:]}
        runs.clear()
        firsts, lasts = (flat[n].to_numpy().view(np.uint64) for n in ("firsts", "lasts"))
        codes = firsts if size == 1 else _joined(firsts, lasts)
        order = np.argsort(codes)
        new = codes[order]
        new = np.flatnonzero(np.r_[True, new[1:] != new[:-1]])
        n = np.add.reduceat(flat["counts"].to_numpy()[order], new, dtype=np.int64)
        first = order[new]
        labels = flat["labels"].take(pa.array(first)) if size == 1 else pa.nulls(len(first), pa.string())
        if size == 1:  # the languages' totals
            langs = pa.table({"lang": [x.rpartition("\t")[0] for x in labels.to_pylist()], "n": n}).group_by("lang").aggregate([("n", "sum")])
            none = np.zeros(langs.num_rows, dtype=np.uint64)
            yield _counted(0, [none] * 3, langs.column("n_sum").to_numpy(), langs.column("lang").combine_chunks())
        often = np.flatnonzero(n >= least)
        yield _counted(size, [c[first[often]] for c in (codes, firsts, lasts)], n[often], labels.take(pa.array(often)))

    texts = docs.select(F.coalesce(text, F.lit("")).alias("text"), F.coalesce(lang, F.lit(NO_LANGUAGE)).alias("lang"))
    runs = texts.mapInArrow(count, _RUNS).repartitionById(3 * parts, "part")
    return runs.mapInArrow(add_up, _COUNTS)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[str]]]:
    """Texts and languages, about `SLICE_CHARACTERS` at a time."""
    texts: list[str] = []
    langs: list[str] = []
    size = 0
    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang")):
            texts.append(text.as_py())
            langs.append(lang.as_py())
            size += len(texts[-1])
            if size >= SLICE_CHARACTERS:
                yield texts, langs
                texts, langs, size = [], [], 0
    if texts:
        yield texts, langs


def _counted(size: int, codes: list[np.ndarray], n: np.ndarray, labels: pa.Array) -> pa.RecordBatch:
    columns = [pa.array(np.full(len(n), size), type=pa.int32()), *[pa.array(c.view(np.int64)) for c in codes], pa.array(n), labels]
    return pa.RecordBatch.from_arrays(columns, names=["size", "code", "first", "last", "n", "label"])


def _score(both: str, left: str, right: str) -> Column:
    """Millionths of both² / (left * right), rounded down, exact for counts below 10^14."""
    a, l, r = (F.col(c).cast("decimal(14,0)") for c in (both, left, right))
    top, bottom = a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r
    return F.call_function("div", top, bottom)


def collocations(docs: DataFrame, top: int = 2000, least: int = 10, percent: int = 50) -> DataFrame:
    """The strongest phrases of two or three words in each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts end at punctuation marks and line breaks, A-Z count as small letters. A phrase
    occurs `a` times, at least `least`; cut in two, its parts occur `l` and `r` times, and
    its score is a million times a² / (l * r) at the cut where that is lowest. Phrases
    that stand inside a longer one in `percent` of a hundred cases or more give way to it. `n` is the number
    of words in the language. Null texts have no words, null languages are ``und``.
    """
    counts = stage(phrase_counts(docs, least), "phrase-counts")
    words = counts.where("size = 1")
    begin = words.select(F.col("code").alias("first"), F.col("n").alias("n1"), "label")
    end = words.select(F.col("code").alias("last"), F.col("n").alias("n2"), _word("label").alias("word2"))
    pairs = counts.where("size = 2").select("code", "first", "last", F.col("n").alias("a"))
    pairs = pairs.join(begin.hint("merge"), "first").join(end.hint("merge"), "last").drop("first", "last")
    pairs = stage(pairs, "pairs")
    triples = counts.where("size = 3").select("first", "last", F.col("n").alias("a"))
    prefix = pairs.select(F.col("code").alias("first"), F.col("a").alias("n12"), "n1", "label", "word2")
    suffix = pairs.select(
        F.col("code").alias("last"), F.col("a").alias("n23"), F.col("n2").alias("n3"), F.col("word2").alias("word3")
    )
    long = triples.join(prefix.hint("merge"), "first").join(suffix.hint("merge"), "last")
    cuts = long.withColumns({"cut1": _score("a", "n1", "n23"), "cut2": _score("a", "n12", "n3")})
    later = F.col("cut2") < F.col("cut1")
    three = cuts.select(
        F.concat_ws(" ", "label", "word2", "word3").alias("label"),
        "a",
        F.when(later, F.col("n12")).otherwise(F.col("n1")).alias("l"),
        F.when(later, F.col("n3")).otherwise(F.col("n23")).alias("r"),
        F.least("cut1", "cut2").alias("score"),
    )
    # How often a pair stands in its most frequent triple.
    longer = triples.select(F.col("first").alias("code"), F.col("a").alias("within")).union(triples.select("last", "a"))
    longer = longer.groupBy("code").agg(F.max("within").alias("within"))
    two = pairs.join(longer.hint("merge"), "code", "left").where(f"within IS NULL OR 100 * within < {int(percent)} * a")
    two = two.select(F.concat_ws(" ", "label", "word2").alias("label"), "a", F.col("n1").alias("l"), F.col("n2").alias("r"), _score("a", "n1", "n2").alias("score"))
    found = two.union(three).select(_language("label").alias("lang"), _word("label").alias("phrase"), "a", "l", "r", "score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    total = counts.where("size = 0").groupBy(F.col("label").alias("lang")).agg(F.sum("n").alias("n"))
    return found.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _word(label: str) -> Column:
    return F.substring_index(label, "\t", -1)


def _language(label: str) -> Column:
    return F.expr(f"left({label}, length({label}) - length(substring_index({label}, '\t', -1)) - 1)")


def collocation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations(corpus_table(spark, tables_dir, "documents"))
