"""The stages together on a small set of tables."""

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from salarium.llm import decontaminate
from salarium.llm.tables import light_batches
from salarium.plans import stage


def test_all_stages(spark, data_root):
    folder = f"{data_root}/odd"
    source = docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = []
    for _, function in corpus_pipeline.STAGES[:-1]:
        docs = stage(function(spark, docs, folder), "tested")
        assert docs.columns == source.columns
        seen.append(docs.count())
    assert source.count() > seen[0] > seen[1] > seen[2] == seen[3] > 0
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    assert not decontaminate.contamination(docs, items).where("contaminated").count()
    tokens = corpus_pipeline.to_tokens(spark, docs, folder)
    assert tokens.where(~F.col("decodes") | (F.col("n_tokens") == 0)).count() == 0


def test_similar_rows_leave_one(spark):
    text = " ".join(map(str, range(60)))
    rows = [(4, text), (2, text + " x"), (2, text + " x"), (None, text), (9, None), (8, "other words stay here now")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted(str(r.doc_id) for r in kept) == ["2", "8", "9", "None"]


def test_decoding_gets_no_texts(spark, capsys):
    docs = spark.createDataFrame([(1, "a", "b", "some text")], "doc_id long, lang string, source string, text string")
    corpus_pipeline.to_tokens(spark, docs, "").explain()
    (decoding,) = [x for x in capsys.readouterr().out.splitlines() if "MapInArrow" in x and "decoded#" in x]
    assert " text#" not in decoding


def test_encoding_and_decoding_run_one_after_the_other(spark, capsys):
    docs = spark.createDataFrame([(1, "a", "b", "some text")], "doc_id long, lang string, source string, text string")
    corpus_pipeline.to_tokens(spark, docs, "").explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_long_texts_come_in_small_batches():
    batch = pa.RecordBatch.from_pydict({"text": ["x" * 10_000] * 950 + ["y" * 3_000_000]})
    parts = list(light_batches([batch, batch.slice(0, 0), batch.slice(0, 3)]))
    assert pa.Table.from_batches(parts).column("text").to_pylist() == batch.column("text").to_pylist() + ["x" * 10_000] * 3
    assert max(p.num_rows for p in parts) <= 100
