"""Encoding, decoding and counting against the tokenizer libraries."""

import base64
import hashlib
import os
import random
from dataclasses import replace

import numpy as np
import pytest
import sentencepiece
import tiktoken

from salarium.llm import byte_bpe, token_counts

ODD = [
    None, "", " ", "   ", "a", "  two  spaces ", "tab\t\nnew\r\n\n line", "don't we'll I'D", "é😀ẞ你好 ½²Ⅷ",
    "<s> </s> <unk> <|endoftext|> <0x0A>", "▁▁ ▁x", "aaaa" * 3000, "ab" * 2001, "  x\u0000y", "=" * 999 + " " * 999,
    "".join(random.Random(1).choices("abcdeXYZ019+/", k=6000)),
]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def library(folder):
    lines = open(f"{folder}/byte_bpe_50k.tiktoken", "rb").read().splitlines()
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    return tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def pieces(folder):
    return sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def texts_of(spark, data_root, tables):
    return spark.read.parquet(f"{data_root}/{tables}/documents.parquet").select("doc_id", "text").collect()


def test_merges_match_the_library_on_random_words(folder, library):
    pick = random.Random(5)
    vocabulary = byte_bpe.Vocabulary.read(f"{folder}/byte_bpe_50k.tiktoken")
    words = ["".join(pick.choices("aeinrst hé=0", k=pick.randint(1, 40))) for _ in range(5000)]
    words += ["".join(pick.choices(words, k=3)) for _ in range(50)]
    got = byte_bpe.replay_merges([w.encode() for w in words], vocabulary)
    assert got == [library._core_bpe.encode_single_piece(w.encode()) for w in words]


def test_usual_words_are_merged_together(folder, library):
    """Pairs of new words are looked up for all words at once, not one by one."""
    asked = []

    class Pairs(dict):
        def get(self, pair, default=None):
            asked.append(pair)
            return super().get(pair, default)

    vocabulary = byte_bpe.Vocabulary.read(f"{folder}/byte_bpe_50k.tiktoken")
    vocabulary = replace(vocabulary, pairs=Pairs(vocabulary.pairs))
    pick = random.Random(7)
    # Made-up words, up to the longest usual one, with bytes that arrays might take for padding.
    words = ["".join(pick.choices("aeinrst\0é", k=n)).encode()[:30] for n in range(1, 31) for _ in range(20)]
    assert byte_bpe.replay_merges(words, vocabulary) == [library._core_bpe.encode_single_piece(w) for w in words]
    assert not asked
    assert byte_bpe.replay_merges([b"th" * 16, b"the"], vocabulary)[1] == library._core_bpe.encode_single_piece(b"the")
    assert asked


def test_encode_and_decode_odd_texts(spark, folder, library):
    path = f"{folder}/byte_bpe_50k.tiktoken"
    docs = spark.createDataFrame([(t, "x") for t in ODD], "text string, decoded string")
    for r in byte_bpe.decode(byte_bpe.encode(docs, path), path).collect():
        assert r.token_ids == library.encode_ordinary(r.text or ""), r.text
        assert bytes(r.decoded) == (r.text or "").encode()


def test_counts_of_odd_texts(spark, folder, pieces):
    docs = spark.createDataFrame([(t, "x") for t in ODD], "text string, n_tokens string")
    for r in token_counts.count_tokens(docs, f"{folder}/piece_bpe_32k.model").collect():
        assert r.n_tokens == len(pieces.encode(r.text or "")), r.text


def test_every_piece_merges_like_the_library(folder, pieces):
    table = token_counts.PieceTable.read(f"{folder}/piece_bpe_32k.model")
    pick = random.Random(3)
    words = ["▁" + "".join(pick.choices("aeinrsthé=0你", k=pick.randint(1, 60))) for _ in range(5000)]
    got = token_counts.surviving_symbols(words, table)
    assert np.array_equal(got, [len(pieces.encode(w[1:])) for w in words])


@pytest.mark.parametrize("tables", ["odd"])
def test_reports(spark, data_root, folder, library, pieces, tables):
    texts = {r.doc_id: r.text or "" for r in texts_of(spark, data_root, tables)}
    for r in byte_bpe.round_trip_report(spark, f"{data_root}/{tables}", folder).collect():
        ids = library.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    for r in token_counts.token_count_report(spark, f"{data_root}/{tables}", folder).collect():
        n = len(pieces.encode(texts[r.doc_id]))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 4096)


def test_empty_table(spark, folder):
    none = spark.createDataFrame([], "text string")
    path = f"{folder}/byte_bpe_50k.tiktoken"
    assert byte_bpe.decode(byte_bpe.encode(none, path), path).collect() == []
