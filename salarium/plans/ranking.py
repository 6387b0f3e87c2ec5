"""Global order statistics without a single-partition window.

A window with no PARTITION BY sends every row to one task. The operators here
instead cut the ordering into contiguous key ranges (buckets) with Spark's
range partitioner, sort each bucket in its own task, and add the totals of all
earlier buckets, which form a table of at most a few thousand rows. The range
bounds only decide how evenly work is spread; results are exact whatever they
are.

Callers pre-aggregate identical keys first (a value and its multiplicity), so a
value held by a third of all rows is still a single row here.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salarium.plans.stage import shuffle_partitions, stage


def join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` present in both, treating NULL keys as equal (as grouping does).

    The right side's keys are renamed first, so inputs derived from one
    another join without ambiguity; the result keeps the left side's keys.
    """
    renamed = right.select(
        *[F.col(c).alias(f"{c}__r") if c in keys else F.col(c) for c in right.columns]
    )
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"{k}__r"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"{k}__r" for k in keys])


def bucket_count(df: DataFrame) -> int:
    """Buckets to cut an ordering into: one per shuffle partition."""
    return shuffle_partitions(df)


def range_buckets(
    df: DataFrame, order: Sequence[Column], out: str, n_buckets: int | None = None
) -> DataFrame:
    """Add integer column `out`, non-decreasing along `order` (any sortable keys).

    Rows are range-partitioned on the whole ordering by Spark's range
    partitioner, whose bounds come from a sample of the keys, so even keys
    that share a leading column (many texts at one pay) are split evenly.
    The partition index is the bucket: ranges are contiguous and in order.
    An explicit partition count keeps adaptive execution from merging them.

    The bounds differ each time Spark samples them, so the rows are written with
    their bucket and read back: every later branch of a plan sees the same ones.
    """
    n_buckets = n_buckets or bucket_count(df)
    return stage(df.repartitionByRange(n_buckets, *order).withColumn(out, F.spark_partition_id()), "buckets")


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    sums: dict[str, Column],
    bucket: str,
    partition: Sequence[str] = (),
) -> DataFrame:
    """For each row add `<name>` = sum of `sums[name]` over rows strictly before it.

    "Before" means earlier in `order` within the same `partition` values. The
    `bucket` column must be non-decreasing along `order`; each (partition,
    bucket) is sorted in its own task, and the totals of earlier buckets come
    from a per-bucket aggregate. Keys in `order` should be unique within a
    partition (pre-aggregate duplicates), else ties are summed in any order.
    """
    partition = list(partition)
    keys = [*partition, bucket]
    inner = Window.partitionBy(*keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = df.select(
        "*", *[(F.sum(expr).over(inner) - expr).alias(f"{name}__in") for name, expr in sums.items()]
    )
    # Bucket totals by partial aggregation: each task sends one row per bucket.
    totals = df.groupBy(*keys).agg(*[F.sum(expr).alias(f"{name}__bt") for name, expr in sums.items()])
    across = Window.partitionBy(*partition).orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    starts = totals.select(
        *keys,
        *[
            (F.sum(f"{name}__bt").over(across) - F.col(f"{name}__bt")).alias(f"{name}__start")
            for name in sums
        ],
    )
    joined = join_keys(within, starts, keys)
    return joined.select(
        *df.columns,
        *[(F.col(f"{name}__start") + F.col(f"{name}__in")).alias(name) for name in sums],
    )


def _result_type(df: DataFrame, value: str):
    """Exact output type: decimals keep two more places (quarter steps), others double."""
    dtype = df.schema[value].dataType
    if isinstance(dtype, DecimalType):
        return f"decimal(38,{min(dtype.scale + 2, 18)})"
    return "double"


def _magnitude(value: Column) -> Column:
    """A class for each value, 64 to a doubling and never lower for a larger value; 0 for zero."""
    # Exponents of doubles start at -1074, so the sum is positive.
    steps = F.floor(F.log2(F.abs(value)) * 64) + 70_000
    return F.coalesce(F.signum(value) * steps, F.lit(0)).cast("int")


def exact_percentiles(
    df: DataFrame,
    value: str,
    quantiles: Sequence[float],
    by: Sequence[str] = (),
    weight: str | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Exact, linearly interpolated percentiles per group, optionally weighted.

    For each group with n non-null values (counting weights), percentile q is
    interpolated at 0-based position q * (n - 1) of the ascending values, so
    q = 0.5 is the middle value or the mean of the two middle ones. Output:
    `by` columns, `n`, and one column per quantile, exact (decimal input gives
    decimals with two more places). Groups without a non-null value are absent.

    Rows are counted by classes of about one percent in width. Only the values of classes
    that hold a wanted rank are then gathered and sorted, each class in a task of its own,
    so few rows are shuffled and a group holding most of them is split across many tasks.
    `df` is read twice, so store it first where it is costly.
    """
    names = list(names or [f"p{int(round(q * 100))}" for q in quantiles])
    by = list(by)
    out_type = _result_type(df, value)
    keys = by or ["_all"]
    base = df if by else df.withColumn("_all", F.lit(0))
    w = F.col(weight) if weight else F.lit(1)
    vals = base.where(F.col(value).isNotNull()).select(
        *keys, F.col(value).alias("_v"), w.cast("long").alias("_w"), _magnitude(F.col(value).cast("double")).alias("_b")
    )

    # Each wanted position, and the 0-based ranks on both sides of it, given a group's size `_n`.
    positions = [F.lit(Decimal(repr(float(q)))) * (F.col("_n") - F.lit(1)) for q in quantiles]
    ranks = [f"_{side}{i}" for i in range(len(positions)) for side in ("lo", "hi")]
    at = [f(p).cast("long") for p in positions for f in (F.floor, F.ceil)]

    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = vals.groupBy(*keys, "_b").agg(F.sum("_w").alias("_size")).select(
        *keys,
        "_b",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"),
        "_size",
        F.sum("_size").over(group).alias("_n"),
    )
    buckets = buckets.withColumns(dict(zip(ranks, at)))
    wanted = [(F.col(r) >= F.col("_start")) & (F.col(r) < F.col("_start") + F.col("_size")) for r in ranks]
    # Stored, so that Spark knows how small this table is and need not shuffle the values to join it.
    buckets = stage(buckets.where(reduce(or_, wanted)).drop("_size"), "wanted-classes")
    near = join_keys(vals, buckets.select(*keys, "_b"), [*keys, "_b"], "left_semi")
    near = near.groupBy(*keys, "_b", "_v").agg(F.sum("_w").alias("_w"))
    rows = join_keys(near, buckets, [*keys, "_b"])
    inner = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_end", F.col("_start") + F.sum("_w").over(inner))
    held = {r: (F.col(r) < F.col("_end")) & (F.col(r) >= F.col("_end") - F.col("_w")) for r in ranks}
    found = rows.where(reduce(or_, held.values())).groupBy(*keys, "_n").agg(
        *[F.max(F.when(here, F.col("_v"))).alias(r) for r, here in held.items()]
    )
    values = [
        (F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * (p - F.floor(p))).cast(out_type).alias(name)
        for i, (p, name) in enumerate(zip(positions, names))
    ]
    return found.select(*by, F.col("_n").alias("n"), *values)
