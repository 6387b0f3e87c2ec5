"""From raw documents to clean token ids, in five stages.

`STAGES` lists them in order. Each takes the documents that the one before kept and
returns documents again, the last one their token ids. `run` writes every stage's
result to the shared work folder and reads it back, so that a lost executor costs
no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.llm import byte_bpe, decontaminate, jaccard_join, pii, quality_rules
from salarium.llm.tables import corpus_table
from salarium.plans import stage


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    known = corpus_table(spark, sf_dir, "documents")
    model = quality_rules.fit_line_model(known, corpus_table(spark, sf_dir, "labels"))
    return quality_rules.judge_quality(docs, model).where("kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share most of their five-word shingles, keep the one with the smallest id."""
    return jaccard_join.drop_similar(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by benchmark passages."""
    judged = decontaminate.contamination(docs, corpus_table(spark, sf_dir, "benchmark"))
    return judged.where(~F.col("contaminated")).select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; the number of characters follows the new text."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, with a check that they decode to it."""
    path = f"{os.environ['TOKENIZER_DIR']}/{byte_bpe.VOCABULARY}"
    # A digest stands for the text in decoding, so that no task holds text, ids and decoded bytes at once.
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    ids = byte_bpe.encode(docs.select("doc_id", "lang", "source", "text", digest.alias("digest")), path).drop("text")
    # Stored, so that encoding and decoding don't hold their vocabularies and batches in memory side by side.
    ids = stage(ids, "token-ids")
    return byte_bpe.decode(ids, path).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.sha2("decoded", 256) == F.col("digest")).alias("decodes"),
    )


STAGES = [
    ("quality rules", keep_good),
    ("similar documents", keep_one_of_each),
    ("benchmark passages", keep_unseen),
    ("personal data", hide_personal_data),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
