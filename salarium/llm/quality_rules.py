"""Which documents are worth keeping, from a labelling of their lines.

Plain counts reject texts that are too short or mostly repeat themselves. For the
rest, a linear-chain conditional random field labels each line as content or
boilerplate: weights on simple line features say how a line looks, and transition
weights say which labels follow each other. Viterbi decoding finds the best
labelling, and a document stays when enough of its characters are in content lines.

The field is fitted by gradient ascent on the likelihood, on documents with known
quality. Lines of bad documents count as boilerplate, those of good ones as content,
but for lines that stood earlier in the text and lines rich in the words of notices
and menus.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.llm.tables import add_from_text, corpus_table

#: Labelled documents that the line model is fitted on, at most.
TRAINING_DOCUMENTS = 1500
#: Longer training documents are cut into chains of so many lines; all of them count.
CHAIN_LINES = 60
#: Share of notice words from which a line of a good document is no content either.
NOTICE_SHARE = 0.25
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Share of a document's word characters that content lines must hold.
MIN_CONTENT = 0.5

_WORD = re.compile("[^\x20\x09-\x0d]+")
_SYMBOLS = "#*$%&|<>"
_LETTERS = re.compile(r"[^\W\d_]+")
#: Pull of the weights towards zero while fitting.
DECAY = 0.0001
#: Words of notices, menus and footers.
NOTICE_WORDS = frozenset(
    "©|account|agreement|click|contact|cookie|cookies|copyright|disclaimer|home|legal|license|licensed|login|menu|"
    "newsletter|policy|privacy|register|released|reserved|rights|share|sitemap|subscribe|terms|under".split("|")
)
FEATURES = 9


def line_features(words: list[str], seen: bool) -> list[float]:
    """How a line with words looks; every value lies between 0 and 1.

    A constant, brevity, symbols, words in capitals, exclamation marks, repeated
    words, characters that are no letters, whether the line stood earlier, and the
    words of notices.
    """
    joined = "".join(words)
    size, n = len(joined), len(words)
    symbols = sum(map(joined.count, _SYMBOLS))
    letters = sum(map(len, _LETTERS.findall(joined)))
    capitals = sum(w.isupper() for w in words)
    return [
        1.0,
        1 / n,
        min(1.0, 4 * symbols / size),
        capitals / n,
        min(1.0, 4 * joined.count("!") / size),
        1 - len(set(words)) / n,
        1 - letters / size,
        float(seen),
        sum(w.strip(".,:;!?()|").lower() in NOTICE_WORDS for w in words) / n,
    ]


def repeated_words(words: list[str]) -> int:
    """Words inside any three-word window that the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    inside = bytearray(len(words))
    for i, w in enumerate(windows):
        if counts[w] > 1:
            inside[i] = inside[i + 1] = inside[i + 2] = 1
    return sum(inside)


def lines_of(text: str) -> tuple[list[list[str]], list[bool]]:
    """The words of each line that has any, and whether the same line stood earlier."""
    lines, repeats, seen = [], [], set()
    for line in text.split("\n"):
        if words := _WORD.findall(line):
            lines.append(words)
            repeats.append(line in seen)
            seen.add(line)
    return lines, repeats


@dataclass(frozen=True)
class LineModel:
    """A linear-chain field with two labels, 0 boilerplate and 1 content.

    `emission` weighs the line features for content against boilerplate;
    ``transition[a][b]`` weighs label b after label a. A first line counts as following content.
    """

    emission: list[float]
    transition: list[list[float]]

    def content_lines(self, features: list[list[float]]) -> list[bool]:
        """The best labelling of a document's lines (Viterbi)."""
        (stay0, up), (down, stay1) = self.transition
        best0, best1, back = 0.0, 0.0, []
        for i, values in enumerate(features):
            score = sum(w * v for w, v in zip(self.emission, values))
            if i:
                from0, from1 = best0 + up > best1 + stay1, best0 + stay0 > best1 + down
                back.append((from1, from0))
                best0, best1 = (
                    best0 + stay0 if from1 else best1 + down,
                    (best0 + up if from0 else best1 + stay1) + score,
                )
            else:
                best0, best1 = down, stay1 + score
        label, labels = best1 >= best0, []
        for zero_from_zero, one_from_zero in reversed(back):
            labels.append(label)
            label = not one_from_zero if label else not zero_from_zero
        return [label, *reversed(labels)] if features else []

    @classmethod
    def fit(cls, documents: list[tuple[str, int]], rounds: int = 300, rate: float = 0.15) -> LineModel:
        """Fit to texts with their quality (0 or 1) by gradient ascent on the likelihood."""
        chains = []
        for text, quality in documents:
            lines, repeats = lines_of(text)
            features = list(map(line_features, lines, repeats))
            content = [bool(quality) and not r and f[-1] < NOTICE_SHARE for r, f in zip(repeats, features)]
            for at in range(0, len(lines), CHAIN_LINES):
                chains.append((features[at : at + CHAIN_LINES], content[at : at + CHAIN_LINES], quality))
        if not chains:
            return cls([0.0] * FEATURES, [[0.0, 0.0], [0.0, 0.0]])
        steps = max(len(f) for f, _, _ in chains)
        x = np.zeros((len(chains), steps, FEATURES))
        present = np.zeros((len(chains), steps))
        label = np.zeros((len(chains), steps))
        good = np.array([q for _, _, q in chains])
        for i, (features, content, _) in enumerate(chains):
            x[i, : len(features)] = features
            present[i, : len(features)] = 1
            label[i, : len(features)] = content
        # Lines of good and of bad documents weigh the same in sum.
        share = present[good == 1].sum() / present.sum()
        balance = np.where(good == 1, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9))
        weights, moments = np.zeros(FEATURES + 4), np.zeros((2, FEATURES + 4))
        links, before, after = present[:, 1:] * balance[:, None], label[:, :-1], label[:, 1:]
        seen_links = np.array(
            [(links * (before == a) * (after == b)).sum() for a in (0, 1) for b in (0, 1)]
        )
        seen_links[2:] += (balance * (1 - label[:, 0])).sum(), (balance * label[:, 0]).sum()
        for turn in range(1, rounds + 1):
            emission, moves = x @ weights[:FEATURES], weights[FEATURES:].reshape(2, 2)
            unary = np.stack([np.zeros_like(emission), emission], axis=2)
            ahead, behind = np.zeros_like(unary), np.zeros_like(unary)
            ahead[:, 0] = unary[:, 0] + moves[1]
            for t in range(1, steps):
                ahead[:, t] = unary[:, t] + np.logaddexp(
                    ahead[:, t - 1, :1] + moves[0], ahead[:, t - 1, 1:] + moves[1]
                )
                ahead[:, t] = np.where(present[:, t, None] > 0, ahead[:, t], ahead[:, t - 1])
            for t in range(steps - 2, -1, -1):
                later = unary[:, t + 1] + behind[:, t + 1]
                behind[:, t] = np.logaddexp(later[:, :1] + moves[:, 0], later[:, 1:] + moves[:, 1])
                behind[:, t] = np.where(present[:, t + 1, None] > 0, behind[:, t], 0)
            whole = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
            content = np.exp(ahead[:, :, 1] + behind[:, :, 1] - whole[:, None]) * present
            pairs = np.exp(
                ahead[:, :-1, :, None]
                + moves
                + (unary + behind)[:, 1:, None, :]
                - whole[:, None, None, None]
            )
            expected = np.einsum("dtab,dt,d->ab", pairs, present[:, 1:], balance).ravel()
            expected[2:] += (balance * (1 - content[:, 0])).sum(), (balance * content[:, 0]).sum()
            surprise = (label - content) * balance[:, None]
            gradient = np.r_[np.einsum("dt,dtf->f", surprise, x), seen_links - expected]
            gradient = gradient / present.sum() - DECAY * weights
            moments[0] = 0.9 * moments[0] + 0.1 * gradient
            moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
            weights += rate * (moments[0] / (1 - 0.9**turn)) / (np.sqrt(moments[1] / (1 - 0.99**turn)) + 1e-8)
        return cls(weights[:FEATURES].tolist(), weights[FEATURES:].reshape(2, 2).tolist())


def fit_line_model(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit the line model on up to `limit` labelled documents, chosen by a hash of their id.

    Only the id and text of documents and the id and quality of labels are used.
    Without usable labels, every line counts as content.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality")
    sample = known.orderBy(F.xxhash64("doc_id"), "quality").limit(limit)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where("text IS NOT NULL")
    return LineModel.fit(sorted((r.text, r.quality) for r in rows.limit(2 * limit).collect()))


def judge_quality(docs: DataFrame, model: LineModel, text: str = "text") -> DataFrame:
    """Add word and repetition counts of `text`, the share of content and the verdict `kept`.

    Null and empty texts count as texts without words and are never kept.
    """
    columns = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "content_share double, base_failed boolean, kept boolean"
    )

    def judge(text: str) -> tuple:
        lines, repeats = lines_of(text)
        words = [w for line in lines for w in line]
        repeated = repeated_words(words)
        failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
        sizes = [sum(map(len, line)) for line in lines]
        content = model.content_lines(list(map(line_features, lines, repeats)))
        share = sum(n for n, c in zip(sizes, content) if c) / max(1, sum(sizes))
        symbols = sum(map(text.count, _SYMBOLS))
        kept = not failed and share >= MIN_CONTENT
        return len(words), sum(sizes), symbols, sum(repeats), repeated, share, failed, kept

    def work(texts: list[str]) -> list[list]:
        return list(map(list, zip(*map(judge, texts)))) if texts else [[]] * 8

    return add_from_text(docs, text, columns, work)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_line_model(docs, corpus_table(spark, tables_dir, "labels"))
    return judge_quality(docs, model).drop("text")
