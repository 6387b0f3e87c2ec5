"""Word shingles of texts as sets of 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np

_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers so that every bit depends on all others (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=3)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    up, down = (np.full(size, b, dtype=np.uint64) for b in (_BASE, _INVERSE))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def byte_hashes(data: bytes) -> Callable[[np.ndarray, int | np.ndarray], np.ndarray]:
    """A function that hashes the substrings of `data` with given starts and lengths."""
    codes = _CODES[np.frombuffer(data, dtype=np.uint8)]
    up, down = _powers(1 << max(17, len(data).bit_length()))
    sums = np.r_[np.uint64(0), np.cumsum(codes * up[: len(data)])]
    return lambda starts, lengths: mix((sums[starts + lengths] - sums[starts]) * down[starts])


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each run of non-space bytes, with A-Z in lower case."""
    inside = np.r_[False, ~_SPACES[data], False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.r_[np.uint64(0), np.cumsum(_CODES[_LOWER[data]] * up[: len(data)])]
    return starts, mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_sets(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text: their hashes, sorted within a text, and where each text begins.

    A shingle is `width` consecutive words; a text with fewer words, but not none,
    has all of them as its one shingle. Texts without words have an empty set.
    """
    encoded = [t.encode() for t in texts]
    sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(texts))
    begins = np.cumsum(np.r_[0, sizes + 1])
    starts, words = _word_hashes(np.frombuffer(b"\n".join(encoded) or b"\n", dtype=np.uint8))
    owner = np.searchsorted(begins, starts, side="right") - 1
    count = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(np.r_[0, count])
    odd = np.uint64(_CODES[7])
    hashes = words[: max(0, len(words) - width + 1)].copy()
    for j in range(1, width):
        hashes = mix(hashes * odd + words[j : j + len(hashes)])
    whole = owner[: len(hashes)] == owner[width - 1 : width - 1 + len(hashes)]
    hashes, owner = hashes[whole], owner[: len(whole)][whole]
    short = np.flatnonzero((count > 0) & (count < width))
    single = words[first[short]]
    for j in range(1, width):
        longer = count[short] > j
        at = np.minimum(first[short] + j, len(words) - 1)
        single = np.where(longer, mix(single * odd + words[at]), single)
    hashes, owner = np.r_[hashes, mix(single + count[short].astype(np.uint64))], np.r_[owner, short]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])][: len(hashes)]
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(texts) + 1))
