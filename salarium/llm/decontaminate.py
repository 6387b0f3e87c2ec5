"""Documents that hold passages of a benchmark, found by winnowed word fingerprints.

A word is a run of letters, digits and characters beyond ASCII, with A-Z taken
in lower case. A document is hit where ``WINDOW`` consecutive words of a
benchmark item occur in it; an item with fewer words counts as one window.

Winnowing makes the search small: of every ``WINDOW - GRAM + 1`` consecutive hashes of
``GRAM`` words, only the smallest is a fingerprint. Two texts that share a
whole window share that minimum, so joining fingerprints misses no document.
Items of fewer words are looked up whole in the same pass. Documents with a common
fingerprint are then compared window by window, which extends each hit to its full
length and drops chance matches.

Only Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.llm.tables import corpus_table, let
from salarium.plans import stage

#: Words in a window, and in each hashed group of words.
WINDOW = 13
GRAM = 7

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text; none for null."""
    text = F.coalesce(text, F.lit(""))
    # Where all characters are ASCII, `lower` changes A-Z alone, and much faster.
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _CAPITALS, _SMALL))
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def _from_each(values: Column, length: int, reduce: Callable[[Column], Column]) -> Column:
    """`reduce` over each `length` consecutive values, by start; empty for shorter arrays."""
    starts = F.sequence(F.lit(1), F.size(values) - length + 1)
    reduced = F.transform(starts, lambda i: reduce(F.slice(values, i, F.lit(length))))
    return F.when(F.size(values) >= length, reduced).otherwise(F.array().cast("array<bigint>"))


def gram_hashes(words: Column, length: int) -> Column:
    """A hash of each `length` consecutive words, by start; empty for shorter texts."""
    return let(words, lambda w: _from_each(w, length, F.xxhash64))


def fingerprints(words: Column) -> Column:
    """The distinct smallest hashes over each window's groups of words."""
    reach = WINDOW - GRAM + 1
    return F.array_distinct(let(gram_hashes(words, GRAM), lambda g: _from_each(g, reach, F.array_min)))


def benchmark_windows(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Every window of every item: ``item_id, length, window`` (a hash), each once."""
    words = items.select(F.col(item_id).alias("item_id"), words_of(F.col(text)).alias("words"))
    words = words.where(F.size("words") > 0)
    long = words.where(F.size("words") >= WINDOW).select(
        "item_id", F.lit(WINDOW).alias("length"), F.explode(gram_hashes(F.col("words"), WINDOW)).alias("window")
    )
    short = words.where(F.size("words") < WINDOW).select(
        "item_id", F.size("words").alias("length"), F.xxhash64("words").alias("window")
    )
    return long.unionByName(short).distinct()


def _occurrences(words: DataFrame, windows: DataFrame, length: int) -> DataFrame:
    """Where windows of one length occur: ``row, start, length, item_id``."""
    grams = words.select("row", F.posexplode(gram_hashes(F.col("words"), length)).alias("start", "window"))
    wanted = windows.where(F.col("length") == length)
    return grams.join(wanted, "window").select("row", "start", "length", "item_id")


def _covered(runs: Column) -> Column:
    """How many words the sorted ``(start, length)`` runs cover together."""
    return F.aggregate(
        runs,
        F.expr("struct(0 AS upto, 0L AS covered)"),
        lambda s, r: F.struct(
            F.greatest(s["upto"], r["start"] + r["length"]).alias("upto"),
            (
                s["covered"]
                + F.greatest(r["start"] + r["length"] - F.greatest(s["upto"], r["start"]), F.lit(0))
            ).alias("covered"),
        ),
        lambda s: s["covered"],
    )


def benchmark_hits(
    texts: DataFrame,
    items: DataFrame,
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Benchmark windows found in `texts` (``row, body``): ``row, n_hit, item_ids``.

    `n_hit` counts the words inside any occurrence, `item_ids` lists the items
    found, sorted as text. Texts without a hit have no row. Null and empty
    texts, and items without words, match nothing.
    """
    windows = stage(benchmark_windows(items, item_id, item_text), "benchmark-windows")
    lengths = [r["length"] for r in windows.select("length").distinct().collect()]  # at most WINDOW lengths
    short = sorted(n for n in lengths if n < WINDOW)
    # Stored first, so that Spark knows its size and broadcasts it only when it is small.
    marks = items.select(F.explode(fingerprints(words_of(F.col(item_text)))).alias("mark"))
    marks = stage(marks.union(windows.where(F.col("length") < WINDOW).select("window")).distinct(), "benchmark-marks")
    # One pass over the texts finds those that may match. With `explode_outer`, Spark doesn't
    # compute the marks a second time to leave out texts without any.
    of_text = let(words_of(F.col("body")), lambda w: F.concat(fingerprints(w), *[gram_hashes(w, n) for n in short]))
    marked = texts.select("row", F.explode_outer(of_text).alias("mark"))
    suspects = stage(marked.join(marks, "mark", "left_semi").select("row").distinct(), "suspects")
    words = stage(
        texts.join(suspects, "row", "left_semi").select("row", words_of(F.col("body")).alias("words")), "suspect-words"
    )
    found = _occurrences(words, windows, WINDOW)
    for length in short:
        found = found.unionByName(_occurrences(words, windows, length))
    runs = found.groupBy("row").agg(
        F.collect_set(F.struct("start", "length")).alias("runs"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"),
    )
    return runs.select("row", _covered(F.array_sort("runs")).alias("n_hit"), "item_ids")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words are benchmark words."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with ``n_words, n_hit, item_ids, contaminated`` added (replaced where present).

    Rows are told apart by id and text together, so null and repeated ids are
    judged by their own texts. A text without words is never contaminated.
    """
    row = F.xxhash64(doc_id, text)
    hits = benchmark_hits(docs.select(row.alias("row"), F.col(text).alias("body")), items)
    hits = hits.toDF("__row", "__n_hit", "__item_ids")
    return (
        docs.withColumns({"n_words": F.size(words_of(F.col(text))).cast("long"), "__key": row})
        .join(hits, F.col("__key") == F.col("__row"), "left")
        .withColumn("n_hit", F.coalesce("__n_hit", F.lit(0)))
        .withColumn("item_ids", F.coalesce("__item_ids", F.array().cast("array<string>")))
        .withColumn("contaminated", is_contaminated(F.col("n_hit"), F.col("n_words")))
        .drop("__key", "__row", "__n_hit", "__item_ids")
    )


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: its words, those inside benchmark windows, the items found and the verdict."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = contamination(docs, corpus_table(spark, tables_dir, "benchmark"))
    return judged.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
