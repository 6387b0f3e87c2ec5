"""Token counts by a sentence-piece BPE model, without building the tokens.

Spaces become the marker of the model, one is put in front, and the text falls
into pre-tokens that no piece crosses: a run of markers and what follows up to
the next. The distinct new pre-tokens of a batch lie end to end in numpy
arrays. Each round merges the lowest-ranked pair of every pre-token at once,
until none is left; the symbols that survive are the tokens. A character that
the model doesn't know counts one token per UTF-8 byte.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.llm.tables import add_from_text, corpus_table

#: Documents with more tokens are reported as over the limit.
TOKEN_LIMIT = 4096
MODEL = "piece_bpe_32k.model"
REMEMBERED = 500_000
SPACE = "▁"
_PRE_TOKEN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_NONE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class PieceTable:
    """Symbols by number, and what each mergeable pair gives, as arrays sorted by pair."""

    characters: dict[str, int]
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    size: int

    @classmethod
    def read(cls, path: str) -> PieceTable:
        """From a BPE model file that leaves texts unchanged but for spaces."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(len(model)) if not (model.IsControl(i) or model.IsUnknown(i) or model.IsByte(i))]
        scores = {model.IdToPiece(i): model.GetScore(i) for i in ids}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in scores):
            raise ValueError(f"{path}: pieces of this model cross spaces")
        number = {p: n for n, p in enumerate(scores)}
        for c in set(chain.from_iterable(scores)):
            number.setdefault(c, len(number))
        order = {s: n for n, s in enumerate(sorted(set(scores.values()), reverse=True))}
        size, found = len(number), []
        for piece, score in scores.items():
            for cut in range(1, len(piece)):
                left, right = number.get(piece[:cut]), number.get(piece[cut:])
                if left is not None and right is not None:
                    found.append((left * size + right, order[score], number[piece]))
        pairs, ranks, merged = np.array(sorted(found), dtype=np.int64).T
        known = {c: n for c, n in number.items() if len(c) == 1 and c in scores}
        return cls(known, pairs, ranks.astype(np.int32), merged.astype(np.int32), size)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; rank ``_NONE`` where it can't be merged."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        found = (self.pairs[at] == wanted) & (left >= 0) & (right >= 0)
        return np.where(found, self.ranks[at], _NONE), self.merged[at]


def surviving_symbols(tokens: list[str], table: PieceTable) -> np.ndarray:
    """How many tokens each pre-token ends up as."""
    counts = np.zeros(len(tokens), dtype=np.int64)
    if not tokens:
        return counts
    text = "".join(tokens)
    lengths = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
    owner = np.repeat(np.arange(len(tokens)), lengths)
    symbol = np.fromiter((table.characters.get(c, -1) for c in text), dtype=np.int32, count=len(text))
    for at in np.flatnonzero(symbol < 0):  # unknown: one token a byte instead of one
        counts[owner[at]] += len(text[at].encode()) - 1

    def pairs(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging the symbols at `at` with those after them."""
        after = np.minimum(at + 1, len(symbol) - 1)
        ranks, merged = table.look_up(symbol[at], symbol[after])
        alone = (owner[at] != owner[after]) | (at == after)
        return np.where(alone, _NONE, ranks).astype(np.int32), merged

    rank, result = pairs(np.arange(len(symbol)))
    while len(symbol):
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        sizes = np.diff(np.r_[starts, len(owner)])
        lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
        active = lowest != _NONE
        if not active.all():  # finished pre-tokens leave the arrays
            done = owner[starts[~active[starts]]]
            counts[done] += sizes[~active[starts]]
            symbol, owner, rank, result, lowest = (x[active] for x in (symbol, owner, rank, result, lowest))
            if not len(symbol):
                break
        hit = np.flatnonzero(rank == lowest)
        # In a run of overlapping pairs ("aaaa") every other one merges, from the left.
        run = np.flatnonzero(np.r_[True, np.diff(hit) != 1])
        hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(np.r_[run, len(hit)]))) % 2 == 0]
        symbol[hit] = result[hit]
        stays = np.ones(len(symbol), dtype=bool)
        stays[hit + 1] = False
        at = np.cumsum(stays)[hit] - 1
        symbol, owner, rank, result = (x[stays] for x in (symbol, owner, rank, result))
        changed = np.union1d(at, np.maximum(at - 1, 0))
        rank[changed], result[changed] = pairs(changed)
    return counts


def count_tokens(docs: DataFrame, model_path: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add `into`: how many tokens the model makes of `text`; 0 for null and empty texts."""
    shared = docs.sparkSession.sparkContext.broadcast(PieceTable.read(model_path))
    known: dict[str, int] = {}

    def work(texts: list[str]) -> list[list]:
        tokens = [_PRE_TOKEN.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(known) > REMEMBERED:
            known.clear()
        new = [t for t in set(chain.from_iterable(tokens)) if t not in known]
        known.update(zip(new, surviving_symbols(new, shared.value).tolist(), strict=True))
        return [[sum(map(known.__getitem__, t)) for t in tokens]]

    return add_from_text(docs, text, f"`{into}` long", work)


def token_count_report(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit.

    `tokenizers` is the folder of model files (default: $TOKENIZER_DIR).
    """
    model_path = f"{tokenizers or os.environ['TOKENIZER_DIR']}/{MODEL}"
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, model_path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
