"""Byte-level BPE: texts to token ids and back.

A text is split into words by the vocabulary's pattern, and each word's bytes
are merged pair by pair, lowest rank first. Words repeat, so the distinct new
words of a batch are encoded together: an index holds the rank of the mergeable
pair at every position. Merges are then replayed in rank order over the whole
batch, and each touches only the neighbours of the merged pair. Usual words lie side
by side in arrays, so that the next merge of all of them is a single step. Long words,
which need many steps, have an index that lists the positions of every pair.
A task remembers the words that it has met lately, so common words are merged once in it.
"""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.llm.tables import add_columns, add_from_text, corpus_table

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Encoded words in each of the two halves of a task's memory.
REMEMBERED = 100_000
#: Bytes of the longest words that are merged side by side.
USUAL_BYTES = 30
_SHIFT = 20
# Bits that hold a position in a usual word, below the rank of the pair that stands there.
_PLACE_BITS = 5
_NO_PAIR = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Vocabulary:
    """Tokens by rank, and the token that each mergeable pair of ranks gives."""

    tokens: list[bytes]
    pairs: dict[int, int]
    byte_ranks: np.ndarray
    byte_pairs: np.ndarray
    #: The keys of `pairs` in ascending order and what each gives, both with an end mark.
    sorted_pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a file with a base64 token and its rank on each line."""
        ranks = {}
        for line in Path(path).read_bytes().splitlines():
            if line:
                token, rank = line.split()
                ranks[base64.b64decode(token)] = int(rank)
        tokens = [b""] * (max(ranks.values()) + 1)
        pairs = {}
        for token, rank in ranks.items():
            tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << _SHIFT | right] = rank
        byte_ranks = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        byte_pairs = np.full((byte_ranks.max() + 1,) * 2, -1, dtype=np.int32)
        for left in byte_ranks.tolist():
            for right in byte_ranks.tolist():
                byte_pairs[left, right] = pairs.get(left << _SHIFT | right, -1)
        in_order = sorted(pairs)
        sorted_pairs = np.array([*in_order, _NO_PAIR], dtype=np.int64)
        merged = np.array([*map(pairs.get, in_order), -1], dtype=np.int64)
        return cls(tokens, pairs, byte_ranks, byte_pairs, sorted_pairs, merged)


def replay_merges(words: list[bytes], vocabulary: Vocabulary) -> list[list[int]]:
    """The token ids of each word, by one replay of the merges over all of them."""
    usual = merge_side_by_side([w for w in words if len(w) <= USUAL_BYTES], vocabulary)
    long = merge_by_position([w for w in words if len(w) > USUAL_BYTES], vocabulary)
    if not long:
        return usual
    usual, long = iter(usual), iter(long)
    return [next(usual if len(w) <= USUAL_BYTES else long) for w in words]


def merge_side_by_side(words: list[bytes], vocabulary: Vocabulary) -> list[list[int]]:
    """`replay_merges` for words of at most `USUAL_BYTES`: each step makes the next merge of every word."""
    if not words:
        return []
    count, sizes = len(words), np.fromiter(map(len, words), dtype=np.int64)
    height = int(sizes.max()) + 2
    # A column for each word, with an empty row above and below, so that every symbol has neighbours.
    symbols = np.full((height, count), -1, dtype=np.int64)
    letters = np.array(words, dtype=f"S{height - 2}").view(np.uint8).reshape(count, height - 2).T
    symbols[1:-1] = np.where(np.arange(height - 2)[:, None] < sizes, vocabulary.byte_ranks[letters], -1)
    symbols = symbols.ravel()
    after, before = np.arange(symbols.size) + count, np.arange(symbols.size) - count

    def pairs_at(places: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index entries, which compare by rank and then by position."""
        pairs = np.where((left < 0) | (right < 0), -1, left << _SHIFT | right)
        found = np.searchsorted(vocabulary.sorted_pairs, pairs)
        known = vocabulary.sorted_pairs[found] == pairs
        return np.where(known, vocabulary.merged[found] << _PLACE_BITS | places // count, _NO_PAIR)

    index = np.full(symbols.size, _NO_PAIR)
    ranks = vocabulary.byte_pairs[symbols[:-count], symbols[count:]]
    paired = np.flatnonzero((ranks >= 0) & (symbols[:-count] >= 0) & (symbols[count:] >= 0))
    index[paired] = ranks[paired].astype(np.int64) << _PLACE_BITS | paired // count
    while True:
        lowest = index.reshape(height, count).min(axis=0)
        word = np.flatnonzero(lowest != _NO_PAIR)
        if not len(word):
            break
        lowest = lowest[word]
        at, rank = (lowest & (1 << _PLACE_BITS) - 1) * count + word, lowest >> _PLACE_BITS
        gone, previous = after[at], before[at]
        following = after[gone]
        symbols[at], symbols[gone], index[gone] = rank, -1, _NO_PAIR
        after[at], before[following] = following, at
        index[at] = pairs_at(at, rank, symbols[following])
        index[previous] = pairs_at(previous, symbols[previous], rank)
    symbols = symbols.reshape(height, count).T
    left = symbols >= 0
    ids, ends = symbols[left].tolist(), np.cumsum(left.sum(axis=1)).tolist()
    return [ids[a:b] for a, b in zip([0, *ends], ends)]


def merge_by_position(words: list[bytes], vocabulary: Vocabulary) -> list[list[int]]:
    """`replay_merges` for words of any length, in time that hardly depends on how long each is."""
    if not words:
        return []
    merged = vocabulary.pairs.get
    # The words lie end to end; -1 behind each keeps pairs from crossing.
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    flat = vocabulary.byte_ranks[np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)]
    flat[ends] = -1
    ranks = np.where(flat[1:] < 0, -1, vocabulary.byte_pairs[flat[:-1], flat[1:]])
    ranks[flat[:-1] < 0] = -1
    places = np.flatnonzero(ranks >= 0)
    places = places[np.argsort(ranks[places], kind="stable")]
    found, first = np.unique(ranks[places], return_index=True)
    index = dict(zip(found.tolist(), [x.tolist() for x in np.split(places, first[1:])])) if len(found) else {}
    waiting = list(index)  # sorted, so a heap already
    symbols = flat.tolist()
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    while waiting:
        rank = heappop(waiting)
        positions = index.pop(rank)
        positions.sort()
        for done, at in enumerate(positions, 1):
            left, gone = symbols[at], after[at]
            if left < 0 or symbols[gone] < 0 or merged(left << _SHIFT | symbols[gone]) != rank:
                continue  # an earlier merge took one of the two
            symbols[at], symbols[gone] = rank, -2
            following, previous = after[gone], before[at]
            after[at], before[following] = following, at
            lower = False
            for start, left, right in (
                (at, rank, symbols[following]),
                (previous, symbols[previous] if previous >= 0 else -1, rank),
            ):
                if left >= 0 and right >= 0 and (new := merged(left << _SHIFT | right)) is not None:
                    if new in index:
                        index[new].append(start)
                    else:
                        index[new] = [start]
                        heappush(waiting, new)
                    lower = lower or new < rank
            if lower:  # the lower rank goes first, then the rest of these
                if rank not in index:
                    index[rank] = []
                    heappush(waiting, rank)
                index[rank].extend(positions[done:])
                break
    out, start = [], 0
    for end in ends.tolist():
        out.append([s for s in symbols[start:end] if s >= 0])
        start = end + 1
    return out


class Memory:
    """Encoded words, each as the bytes of its 32-bit ids; the older half goes when the newer one is full."""

    def __init__(self) -> None:
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def learn(self, words: set[str], vocabulary: Vocabulary) -> dict[str, bytes]:
        """A table that holds all of `words`."""
        if len(self.new) > REMEMBERED:
            self.new, self.old = {}, self.new
        known, old = self.new, self.old
        missing = [w for w in words if w not in known]
        known.update((w, old[w]) for w in missing if w in old)
        missing = [w for w in missing if w not in known]
        found = replay_merges([w.encode() for w in missing], vocabulary)
        ids = np.fromiter(chain.from_iterable(found), dtype=np.int32).tobytes()
        ends = (4 * np.cumsum([0, *map(len, found)])).tolist()
        known.update((w, ids[a:b]) for w, a, b in zip(missing, ends, ends[1:]))
        return known


def encode(docs: DataFrame, vocabulary_path: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add `into`: the token ids of `text`, without special tokens; none for null or empty texts."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(vocabulary_path))
    split, memory = regex.compile(SPLIT_PATTERN), Memory()

    def work(texts: list[str]) -> list[list]:
        words = [split.findall(t) for t in texts]
        known = memory.learn(set(chain.from_iterable(words)), shared.value)
        return [[np.frombuffer(b"".join(map(known.__getitem__, w)), dtype=np.int32) for w in words]]

    return add_from_text(docs, text, f"`{into}` array<int>", work)


def decode(docs: DataFrame, vocabulary_path: str, token_ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add `into`: the bytes that the ids in `token_ids` stand for; none for null."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(vocabulary_path).tokens)

    def work(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = batch.column(token_ids)
        ends = np.cumsum(np.r_[0, pc.fill_null(pc.list_value_length(ids), 0).to_numpy()])
        tokens = pa.array(shared.value, type=pa.binary()).take(ids.flatten())
        return [pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()), tokens), b"")]

    return add_columns(docs, f"`{into}` binary", work)


def round_trip_report(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded bytes.

    `tokenizers` is the folder of vocabulary files (default: $TOKENIZER_DIR).
    """
    vocabulary_path = f"{tokenizers or os.environ['TOKENIZER_DIR']}/{VOCABULARY}"
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    tokens = encode(docs, vocabulary_path).select("doc_id", "token_ids")
    return decode(tokens, vocabulary_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
