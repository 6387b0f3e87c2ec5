"""Number all rows of a table in a given order, with a single shuffle.

Rows are range-partitioned on the order, sorted within each range and stored with their
place in it. A row's number is its place plus the rows of all earlier ranges, so every
table derived from the stored rows gets its numbers without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salarium.plans.stage import shuffle_partitions, stage

# Rows that one task sorts, about: more rows make more tasks, not larger ones.
ROWS_PER_TASK = 2_000_000
# Equal rows are dealt to up to so many ranges.
TIES = 1000
# Bits that hold a row's place in its partition in `monotonically_increasing_id`.
PLACE_BITS = 33


def task_count(df: DataFrame, rows: int) -> int:
    """Tasks for sorting `rows` rows: the session's shuffle partitions, or more for large tables."""
    return max(shuffle_partitions(df), -(-rows // ROWS_PER_TASK))


def ordered_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """`df` sorted by `order` over all tasks, with each row's range and place in it as ``_at``.

    Rows that are equal in `order` must be equal in all columns. Store the result before
    numbering it: ranges differ each time they are sampled.
    """
    # Stored with the tie-breaker, so that sampling the ranges neither repeats the work nor changes it.
    tie = (F.monotonically_increasing_id() % TIES).cast("short")
    rows = stage(df.withColumn("_tie", tie), "unordered")
    ranges = rows.repartitionByRange(task_count(df, rows.count()), *order, F.col("_tie"))
    return ranges.drop("_tie").sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())


def numbered_rows(ordered: DataFrame, out: str) -> DataFrame:
    """Stored `ordered_rows` with their numbers 1..N in `out`."""
    of_range = F.shiftright("_at", PLACE_BITS)
    sizes = ordered.groupBy(of_range.alias("_range")).agg(F.count(F.lit(1)).alias("_size"))
    # One row per range, not per row of the table.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_at") - F.shiftleft("_range", PLACE_BITS)
    rows = ordered.join(F.broadcast(starts), of_range == F.col("_range"))
    return rows.withColumn(out, F.col("_before") + place + 1).drop("_at", "_range", "_before")


def in_number_order(df: DataFrame, number: str) -> DataFrame:
    """`df`, whose `number` runs 1..N, in tasks that follow one another in that order."""
    rows = df.agg(F.max(number)).first()[0] or 0
    tasks = task_count(df, rows)
    share = max(1, -(-rows // tasks))
    part = F.floor((F.col(number) - 1) / share).cast("int")
    return df.repartitionById(tasks, part).sortWithinPartitions(number)
