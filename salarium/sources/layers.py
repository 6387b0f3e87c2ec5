"""Layers as tables of the session's catalogue, replaced by switching a view.

Every write makes a table of its own, named after the layer and the time. A view
with the layer's plain name points at the current one and is switched once all
tables of a build are complete. So a session on the same catalogue queries layers by
name, a run that fails or is stopped changes none, and a reader keeps the table
that it has opened. Earlier tables stay until they are dropped.

Tables belong to the session's current database, so datasets that are kept side by
side have one each (``spark.catalog.setCurrentDatabase``). Their files lie in the
shared work folder.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.plans.stage import COMPRESSION, work_folder


def work_dir(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``."""
    return work_folder(spark.range(0))


def input_fingerprint(df: DataFrame, *extra: str) -> str:
    """A digest of the files behind `df` (path, size, modification time) and `extra`.

    The files come from the scan's own file index and are listed through the
    binary-file source without reading their content: one row per file, not
    per record. The digest is summed on the executors, so one row reaches the
    driver. Any rewritten, added or removed file changes it.
    """
    files = df.inputFiles()
    listing = (
        df.sparkSession.read.format("binaryFile")
        .load(files)
        .select("path", "length", "modificationTime")
    )
    row = listing.agg(
        F.count(F.lit(1)).alias("files"),
        # Summed as a decimal: a sum of 64-bit hashes overflows a long.
        F.coalesce(
            F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")), F.lit(0)
        ).alias("digest"),
    ).first()
    text = "|".join([str(row["files"]), str(row["digest"]), *extra])
    return hashlib.blake2b(text.encode(), digest_size=8).hexdigest()


def new_version() -> str:
    """A version name that sorts by creation time and never repeats."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}_{uuid.uuid4().hex[:10]}"


def _new_files(df: DataFrame, table: str) -> str:
    return f"{work_folder(df)}/salarium/tables/{table}"


def save_version(df: DataFrame, name: str) -> str:
    """Write `df` as a new table of the layer `name`, not yet visible by that name; return the table's own name."""
    table = f"{name}_{new_version()}".lower()
    df.write.options(path=_new_files(df, table), compression=COMPRESSION).saveAsTable(table)
    return table


def append_rows(df: DataFrame, name: str) -> None:
    """Append `df` to the table `name`, which is made when missing."""
    writer = df.write.mode("append")
    if not df.sparkSession.catalog.tableExists(name):
        writer = writer.option("path", _new_files(df, f"{name}_{new_version()}".lower()))
    writer.saveAsTable(name)


def switch_layers(spark: SparkSession, tables: Mapping[str, str]) -> None:
    """Point each layer's view at its new table."""
    for name, table in tables.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM `{table}`")


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Replace the layer `name` in full; later steps query it by name in SQL.

    Returns the new table itself, which a later replacement doesn't change.
    """
    table = save_version(df, name)
    switch_layers(df.sparkSession, {name: table})
    return df.sparkSession.table(table)


def scan_parquet(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """A stored table by path, optionally only some columns (pruned at the scan)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def export_parquet(df: DataFrame, path: str, order_by: str = "employee_id") -> str:
    """Publish `df` as Parquet files under `path` that follow one another in key order, each sorted."""
    df.repartitionByRange(order_by).sortWithinPartitions(order_by).write.parquet(path)
    return path
