"""Removing long passages that stand elsewhere too, to the byte.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts at another
place, in the same text or another. To find such strings without comparing all of
them:

1. Each string is filed under the smallest hash of its ``GRAM``-byte parts. Equal
   strings have the same one, and neighbouring strings mostly share it, so a text
   falls into runs of strings filed alike, one per hundred bytes or so.
2. Runs with equal bytes are equal string by string: counting runs settles them.
3. Only where different runs are filed alike, their single strings are hashed and
   counted, once per distinct run.

Repeats within one text are found where the text is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salarium.llm.shingles import byte_hashes, mix
from salarium.llm.tables import add_from_text, corpus_table, whole_groups
from salarium.plans import stage

LENGTH = 400
GRAM = 200
_REACH = LENGTH - GRAM + 1


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each `width` consecutive values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def _ranges(starts: np.ndarray) -> np.ndarray:
    """Sorted distinct numbers as begin, end, begin, end and so on (ends exclusive)."""
    if not len(starts):
        return np.empty(0, dtype=np.int64)
    cut = np.flatnonzero(np.diff(starts) != 1)
    return np.c_[starts[np.r_[0, cut + 1]], starts[np.r_[cut, len(starts) - 1]] + 1].ravel()


def runs_of(data: bytes) -> tuple[np.ndarray, ...]:
    """The runs of a text: start, number of strings, the hash they are filed under, a hash of it all.

    Last come the ranges of strings that the text itself holds twice or more.
    """
    if len(data) < LENGTH:
        return (np.empty(0, dtype=np.int64),) * 5
    hashes = byte_hashes(data)
    grams = hashes(np.arange(len(data) - GRAM + 1), GRAM)
    marks = _lowest(grams, _REACH)
    start = np.flatnonzero(np.r_[True, marks[1:] != marks[:-1]])
    size = np.diff(np.r_[start, len(marks)])
    mark = marks[start]
    # A string can only repeat here if its mark does: several runs or several grams have it.
    extent = size + _REACH - 1
    offset = np.arange(extent.sum()) - np.repeat(np.cumsum(extent) - extent, extent)
    same = grams[np.repeat(start, extent) + offset] == np.repeat(mark, extent)
    hits = np.add.reduceat(same, np.cumsum(extent) - extent, dtype=np.int64)
    _, group, members = np.unique(mark, return_inverse=True, return_counts=True)
    again = np.repeat((hits > 1) | (members[group] > 1), size)
    own = np.flatnonzero(again)
    if len(own):
        _, group, members = np.unique(hashes(own, LENGTH), return_inverse=True, return_counts=True)
        own = own[members[group] > 1]
    run = mix(hashes(start, size + LENGTH - 1) + mix(mark) + size.astype(np.uint64))
    return start, size, mark.view(np.int64), run.view(np.int64), _ranges(own)


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct strings of chosen runs (``text, runs``): their hash, run and offset in the run."""
    for batch in batches:
        for text, runs in zip(batch.column("text"), batch.column("runs")):
            hashes = byte_hashes(text.as_py().encode())
            out: list[list[np.ndarray]] = [[], [], []]
            for run in runs.as_py():
                string = hashes(np.arange(run["start"], run["start"] + run["size"]), LENGTH)
                string, at = np.unique(string, return_index=True)
                for column, values in zip(out, (string.view(np.int64), np.full(len(at), run["run"]), at)):
                    column.append(values)
            columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in out]
            yield pa.RecordBatch.from_arrays(columns, names=["string", "run", "at"])


def _twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of strings sorted by hash (``string, run, at``), the run and offset of those that stand in several runs."""
    for table in whole_groups(batches, 100_000):
        string = table.column("string").to_numpy()
        same = string[1:] == string[:-1]
        chosen = table.select(["run", "at"]).filter(pa.array(np.r_[False, same] | np.r_[same, False]))
        yield from chosen.to_batches()


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """Where strings of ``LENGTH`` bytes start that also start elsewhere, for texts ``id, text``.

    Gives ``id, ranges``: begin and end in turn, in bytes, ends exclusive, possibly
    overlapping. Texts without such strings have no row. Ids must be unique.
    """

    def work(batch: list[str]) -> list[list]:
        return list(map(list, zip(*(runs_of(t.encode()) for t in batch)))) if batch else [[]] * 5

    columns = "start array<int>, size array<int>, mark array<long>, run array<long>, own array<long>"
    found = stage(add_from_text(texts, "text", columns, work).drop("text").where("size(start) > 0"), "text-runs")
    runs = found.select("id", F.explode(F.arrays_zip("start", "size", "mark", "run")).alias("r")).select("id", "r.*")
    # Most runs stand once and are filed alone; they need no further look.
    kinds = F.count("run").over(Window.partitionBy("mark")).alias("kinds")
    distinct = runs.repartition("mark").groupBy("mark", "run", "size").agg(
        F.count("id").alias("n"), F.min(F.struct("id", "start")).alias("sample")
    )
    distinct = stage(distinct.select("run", "size", "n", "sample", kinds).where("n > 1 OR kinds > 1"), "shared-runs")
    samples = distinct.where("kinds > 1").select(
        F.col("sample.id").alias("id"), F.struct(F.col("sample.start").alias("start"), "size", "run").alias("r")
    )
    samples = samples.groupBy("id").agg(F.collect_list("r").alias("runs"))
    strings = texts.join(samples, "id").select("text", "runs").mapInArrow(_strings, "string long, run long, at long")
    twice = strings.repartition("string").sortWithinPartitions("string").mapInArrow(_twice, "run long, at long")
    single = twice.groupBy("run").agg(F.collect_list("at").alias("offsets"))
    settled = distinct.where("n > 1").select("run", F.lit(True).alias("whole"))
    verdict = settled.join(single, "run", "full")
    across = runs.join(verdict, "run").select(
        "id",
        F.when(F.col("whole"), F.array(F.col("start"), F.col("start") + F.col("size")))
        .otherwise(F.flatten(F.transform("offsets", lambda o: F.array(F.col("start") + o, F.col("start") + o + 1))))
        .alias("ranges"),
    )
    within = found.where("size(own) > 0").select("id", F.col("own").alias("ranges"))
    return across.union(within).groupBy("id").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's remaining bytes: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    `n_spans` counts the removed stretches. `kept` is binary, as a cut may fall inside
    a character. Null and empty texts keep nothing. Ids should be unique; of rows with
    a null id only repeats within their own text would be judged, so they are kept whole.
    """
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    known = texts.where("id IS NOT NULL")
    ranges = repeated_ranges(known)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], [], []]
            for text, ranges in zip(batch.column("text"), batch.column("ranges")):
                data = np.frombuffer(text.as_py().encode(), dtype=np.uint8)
                ends = np.zeros(len(data) + 1, dtype=np.int64)
                if ranges.is_valid:
                    pairs = ranges.values.to_numpy().reshape(-1, 2)
                    np.add.at(ends, pairs[:, 0], 1)
                    np.add.at(ends, pairs[:, 1] - 1 + LENGTH, -1)
                gone = np.cumsum(ends)[:-1] > 0
                spans = np.count_nonzero(np.diff(np.r_[False, gone].astype(np.int8)) == 1)
                for column, value in zip(out, (len(data), int(gone.sum()), int(spans), data[~gone].tobytes())):
                    column.append(value)
            arrays = [pa.array(c, type=t) for c, t in zip(out, [pa.int64()] * 3 + [pa.binary()])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *arrays], names=[doc_id, "n_bytes", "n_removed", "n_spans", "kept"]
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"`{doc_id}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    unknown = texts.where("id IS NULL").withColumn("ranges", F.lit(None).cast("array<long>"))
    return known.join(ranges, "id", "left").select("id", "text", "ranges").union(unknown).mapInArrow(cut, schema)


def repeated_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: its bytes, those removed as repeats, and a digest of what is left."""
    left = without_repeats(corpus_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
