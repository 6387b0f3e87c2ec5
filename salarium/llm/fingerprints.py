"""Document fingerprints that survive edits: I-Match over randomised lexicons.

Only terms of middling frequency tell documents apart, so a lexicon keeps those found in
a certain share of all documents. A fingerprint has 64 hashes. Each belongs to a series
of random lexicons in which every one is half of the one before, and covers the distinct terms that
the text has in the smallest of them that still knows one. An edit changes
only the hashes whose terms it touches, however long the text is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salarium.llm.tables import corpus_table
from salarium.plans import range_buckets, stage

#: Hashes in a fingerprint, as a power of two.
SERIES_BITS = 6
#: Shares of all documents between which a term belongs to the lexicon. The lower one bounds
#: the lexicon: at most 1 / 0.0005 times the distinct terms of an average document.
RAREST, COMMONEST = 0.0005, 0.1
SEPARATORS = r"[^\p{L}\p{N}]+"
NOTHING = "-"


def _terms(docs: DataFrame, text: str, *keep: Column | str) -> DataFrame:
    """The columns `keep` with a hash of each distinct word of the text: ``term``, null where there is no text."""
    words = F.explode_outer(F.array_remove(F.array_distinct(F.split(F.lower(text), SEPARATORS)), ""))
    rows = docs.select(*keep, words.alias("__word"))
    return rows.withColumn("term", F.when(F.col("__word").isNotNull(), F.xxhash64("__word"))).drop("__word")


def fit_lexicon(docs: DataFrame, text: str = "text", rarest: float = RAREST, commonest: float = COMMONEST) -> DataFrame:
    """The terms found in more than one document and in a share of all between `rarest` and `commonest`: ``term``."""
    documents = docs.count()
    found = _terms(docs, text).groupBy("term").count()
    return stage(found.where(F.col("count").between(max(2, rarest * documents), commonest * documents)).select("term"), "lexicon")


def fingerprints(docs: DataFrame, lexicon: DataFrame, by: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns `by` of `docs` with the ``fingerprint`` of `text`, one row for each of their values.

    Equal texts have equal fingerprints. A text without a term of the lexicon, an
    empty or a null one too, has the hash of all of it instead. Rows that agree in `by` count as one text.
    """
    whole = F.xxhash64(F.coalesce(text, F.lit("")))
    terms = _terms(docs, text, *by, whole.alias("__whole"))
    terms = terms.join(F.broadcast(lexicon.withColumn("__known", F.lit(True))), "term", "left")
    # The low bits choose the series, the zeros above them how far down it the term is known.
    spread = F.xxhash64("term", F.lit(1))
    depth = F.bit_count(F.expr(f"(shiftright(xxhash64(term, 1), {SERIES_BITS}) - 1) & ~shiftright(xxhash64(term, 1), {SERIES_BITS})"))
    series = F.when(F.col("__known"), spread.bitwiseAND((1 << SERIES_BITS) - 1))
    keys = [*by, "__whole"]
    sets = terms.groupBy(*keys, series.alias("__series"), F.when(F.col("__known"), depth).alias("__depth")).agg(
        F.bit_xor("term").alias("__set")
    )
    # One number holds the depth and half of the hash, so that Spark can keep the largest in place.
    deepest = F.max(F.shiftleft(F.col("__depth").cast("long"), 32) + F.col("__set").bitwiseAND(0xFFFFFFFF))
    smallest = sets.groupBy(*keys, "__series").agg(deepest.alias("__set"))
    entry = F.struct("__series", F.lpad(F.hex(F.col("__set").bitwiseAND(0xFFFFFFFF)), 8, "0").alias("hash"))
    found = smallest.groupBy(*keys).agg(F.collect_list(F.when(F.col("__series").isNotNull(), entry)).alias("__sets"))
    hashes = F.map_from_entries("__sets")
    listed = F.transform(
        F.sequence(F.lit(0).cast("long"), F.lit((1 << SERIES_BITS) - 1).cast("long")),
        lambda i: F.coalesce(hashes[i], F.lit(NOTHING)),
    )
    return found.select(
        *by,
        F.when(F.size("__sets") > 0, F.array_join(listed, " ")).otherwise(F.hex("__whole")).alias("fingerprint"),
    )


def likeness(one: Column, other: Column) -> Column:
    """Share of the hashes that two fingerprints have in common, from 0 to 1; about that of their texts' terms."""
    pairs = F.arrays_zip(F.split(one, " ").alias("a"), F.split(other, " ").alias("b"))
    used = F.filter(pairs, lambda p: (p["a"] != NOTHING) | (p["b"] != NOTHING))
    same = F.filter(used, lambda p: p["a"] == p["b"])
    return F.when(one == other, 1.0).otherwise(F.size(same) / F.size(used))


def _following(docs: DataFrame) -> DataFrame:
    """Each id with the next smaller one; the smallest is followed by the largest: ``doc_id, next_id``."""
    order = F.col("doc_id").desc()
    ids = range_buckets(docs.select("doc_id"), [order], "bucket")
    firsts = ids.groupBy("bucket").agg(F.max("doc_id").alias("first"))
    # One row for each range of ids.
    over = Window.orderBy("bucket")
    whole = over.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = firsts.select("bucket", F.coalesce(F.lead("first").over(over), F.max("first").over(whole)).alias("first"))
    following = F.lead("doc_id").over(Window.partitionBy("bucket").orderBy(order))
    return ids.withColumn("next_id", following).join(F.broadcast(firsts), "bucket").select(
        "doc_id", F.coalesce("next_id", "first").alias("next_id")
    )


def fingerprint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited texts, whose last third comes from another document.

    That document is the one with the next smaller id, and lends the characters it begins with.
    """
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = fit_lexicon(docs)
    following = stage(
        _following(docs).join(docs.select("doc_id", F.length("text").cast("long").alias("n_chars")), "doc_id"), "following"
    )
    changed = F.expr("n_chars div 3").cast("int")
    # Both joins read the texts by id, so Spark shuffles them once.
    lender = docs.alias("lender")
    lent = following.join(lender, F.col("next_id") == F.col("lender.doc_id")).select(
        following["doc_id"], "next_id", "n_chars", F.substring("lender.text", F.lit(1), changed).alias("lent")
    )
    kept = F.substring("text", F.lit(1), (F.col("n_chars") - changed).cast("int"))
    both = docs.join(lent, "doc_id").withColumn("edited", F.concat(kept, "lent"))
    keys = ["doc_id", "next_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256")]
    texts = both.select(*keys, F.posexplode(F.array("text", "edited")).alias("side", "text"))
    names = ["doc_id", "next_id", "n_chars", "edited_sha256"]
    found = fingerprints(texts, lexicon, [*names, "side"]).groupBy(*names).agg(
        F.max(F.when(F.col("side") == 0, F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("side") == 1, F.col("fingerprint"))).alias("edited_fingerprint"),
    )
    found = stage(found, "fingerprints")
    other = found.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next"))
    return found.join(other, "next_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
    )
