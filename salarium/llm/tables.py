"""Reading the corpus tables of a folder, and helpers that several operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BATCH_ROWS = 1000
#: Bytes of rows that a function of texts gets at once, about: its own tables take many times as much.
BATCH_BYTES = 1_000_000


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` applied to `value`, which is computed once.

    Spark may copy an expression into each place that uses it. Inside the
    function of a higher-order expression it would then run for every element.
    """
    return F.transform(F.array(value), body)[0]


def add_columns(docs: DataFrame, columns: str, work: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """Add `columns` (a DDL schema), which `work` computes from batches of rows in Python.

    Other columns pass through untouched; those with the name of a new one are replaced.
    Nothing is shuffled, and a task holds one batch of rows at a time.
    """
    added = StructType.fromDDL(columns)
    kept = [f for f in docs.schema.fields if f.name not in added.names]
    names = [f.name for f in kept] + added.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in light_batches(batches):
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + work(batch), names=names)

    return docs.mapInArrow(run, StructType(kept + added.fields))


def add_from_text(
    docs: DataFrame, text: str, columns: str, work: Callable[[list[str]], list[list]]
) -> DataFrame:
    """`add_columns` for functions of one text.

    `work` gets the texts of a batch, "" for null, and returns one list of
    values per new column.
    """
    types = [to_arrow_type(f.dataType) for f in StructType.fromDDL(columns)]

    def from_texts(batch: pa.RecordBatch) -> list[pa.Array]:
        values = work([t or "" for t in batch.column(text).to_pylist()])
        return [pa.array(v, type=t) for v, t in zip(values, types, strict=True)]

    return add_columns(docs, columns, from_texts)


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `BATCH_ROWS`."""
    return (b.slice(at, BATCH_ROWS) for b in batches for at in range(0, b.num_rows, BATCH_ROWS))


def light_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `BATCH_ROWS` and, unless single rows are longer, about `BATCH_BYTES`."""
    for b in batches:
        rows = max(1, min(BATCH_ROWS, BATCH_BYTES * b.num_rows // max(1, b.nbytes)))
        yield from (b.slice(at, rows) for at in range(0, b.num_rows, rows))


def whole_groups(batches: Iterator[pa.RecordBatch], limit: int | None = None) -> Iterator[pa.Table]:
    """Sorted rows regrouped so that no group (equal values in the first column) is cut.

    With `limit`, a group beyond so many rows comes in parts of at least two rows.
    """
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        if not table.num_rows:
            continue
        keys = table.column(0).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if limit and table.num_rows - last > limit + 2:
            last = table.num_rows - 2
        if last:
            yield table.slice(0, last).combine_chunks()
        held = table.slice(last)
    if held is not None and held.num_rows:
        yield held.combine_chunks()
