"""Secrets in texts: known shapes, and strings too random to be words.

Three shapes are reported wherever they stand: values assigned to a name such
as ``password`` or ``api_key``, cloud access keys and long hexadecimal strings.

Other secrets show by their randomness. Candidates are long strings of base64 or
hexadecimal characters, each in the narrowest class that holds its letters. A window slides over each, and its Shannon entropy follows
from character counts updated by the one character that enters and the one that
leaves. A candidate is reported when a window reaches the limit of its character
class and no allow-list pattern explains it.
"""

from __future__ import annotations

import re
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.llm.tables import add_from_text, corpus_table

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex")
_NAMES = ("passw", "secret", "token", "apikey", "api_key")

#: Characters in a window, and the bits per character from which it looks random: at
#: least 19 of 20 random strings of the class reach them, even those of one window.
WINDOW = 20
ENTROPY_LIMITS = {"hexadecimal": 3.0, "capitals": 3.45, "lower": 3.5, "base64": 3.75}
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
_CLASSES = {
    "hexadecimal": re.compile(r"[0-9A-Fa-f-]+"),
    "capitals": re.compile(r"[^a-z]+"),
    "lower": re.compile(r"[^A-Z]+"),
    "base64": re.compile(r".+"),
}

#: Random-looking strings that are no secrets.
ALLOWED = re.compile(
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"  # identifiers of records
    r"|[^0-9]*[0-9]{0,4}|[^A-Za-z]*"  # words joined by signs, perhaps with a number or year, and numbers
    r"|sha(?:1|256|384|512)-.*"  # published checksums
    r"|(?:/?[A-Za-z]+[0-9]*)(?:[/_-][A-Za-z]+[0-9]*)+/?"  # paths and hyphenated names
)

SPANS = "array<struct<kind:string,start:int,end:int>>"


def peak_entropy(string: str, window: int = WINDOW) -> float:
    """The highest Shannon entropy, in bits per character, of any window of a string."""
    weight = [0.0] + [n * log2(n) for n in range(1, window + 1)]
    counts: dict[str, int] = {}
    total = 0.0  # the sum of n * log2(n) over the counts
    lowest = float("inf")
    for i, c in enumerate(string):
        n = counts.get(c, 0)
        if i >= window:
            gone = string[i - window]
            m = counts[gone]
            total += weight[m - 1] - weight[m]
            counts[gone] = m - 1
            n = counts.get(c, 0)
        total += weight[n + 1] - weight[n]
        counts[c] = n + 1
        if i >= window - 1:
            lowest = min(lowest, total)
    return log2(window) - lowest / window if len(string) >= window else 0.0


def secrets_of(text: str) -> list[tuple[str, int, int]]:
    """The spans of a text as (kind, start, end), by start, then in the order of kinds."""
    spans = []
    lowered = text.lower()
    if any(name in lowered for name in _NAMES):
        spans += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = [(start, end) for _, start, end in spans]
    for m in _CANDIDATE.finditer(text):
        if ALLOWED.fullmatch(m[0]) or any(s < m.end() and m.start() < e for s, e in known):
            continue
        kind = next(name for name, shape in _CLASSES.items() if shape.fullmatch(m[0]))
        if peak_entropy(m[0]) >= ENTROPY_LIMITS[kind]:
            spans.append((f"random-{kind}", *m.span()))
    order = {kind: n for n, kind in enumerate(KINDS)}
    return sorted(spans, key=lambda s: (s[1], order.get(s[0], len(order)), s[2]))


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add `into`: the secrets in `text` as ``struct<kind, start, end>``, by start.

    Offsets count code points and the end is exclusive. Null and empty texts have none.
    """

    def work(texts: list[str]) -> list[list]:
        return [[[{"kind": k, "start": s, "end": e} for k, s, e in secrets_of(t)] for t in texts]]

    return add_from_text(docs, text, f"`{into}` {SPANS}", work)


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known shapes, their digest, and all spans."""
    docs = find_secrets(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return docs.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*KINDS))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
