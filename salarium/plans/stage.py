"""Intermediate tables written to the shared work folder.

A table read by several passes (quantile cuts, bucket totals, the final
plan) is written once as Parquet and read back: later passes read only the
columns they need, and the lineage back to the raw scan is cut, so a lost
executor costs a re-read of the staged files rather than a re-parse of the
input. Staged files live in ``<spark.checkpoint.dir>/salarium/stage``.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame

# Ids and sorted pay take far less space with it than with Spark's default.
COMPRESSION = "zstd"


def shuffle_partitions(df: DataFrame, fallback: int = 200) -> int:
    """The session's shuffle partition count (`fallback` when it is not a number)."""
    try:
        return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return fallback


def work_folder(df: DataFrame) -> str:
    spark = df.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet under the work folder and return the table read back."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    path = f"{work_folder(df)}/salarium/stage/{stamp}-{uuid.uuid4().hex[:10]}-{label}"
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the session's parallelism when it arrived in fewer splits.

    Inputs made of a few large files (or one row group) would otherwise be
    parsed by a few tasks. Rows are dealt in turn, not by their values, so a common
    value is spread as well. Inputs with a split for every core are left untouched, as
    shuffling all their text would cost more than it gains; the rows are the same either way.
    """
    if df.rdd.getNumPartitions() >= df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.repartition(shuffle_partitions(df))
