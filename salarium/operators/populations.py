"""Two populations in one payroll: supplemental and full-time staff.

Stipends and part-time pay lie far below full salaries. The threshold that parts them
best leaves the least squared distance between each pay and the mean of its side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.operators.common import PAY_SUM_TYPE, ratio_pct, weight_of
from salarium.plans import exact_percentiles, join_keys, range_buckets, running_totals

PAY = "gross_pay"
# Splits whose quality differs by less than rounding errors count as equal.
ROUNDING = 1e-14


def best_threshold(emp: DataFrame, step: int = 1000, weight: str | None = None) -> DataFrame:
    """The multiple of `step` dollars that parts the pay best; among equals the lowest.

    One row ``threshold, _n, _pay`` (all employees and their pay); none when all pay lies
    within one step. Employees are summed per step first, and a threshold's quality
    follows from the sums below it, so no pay is looked at twice.
    """
    w = weight_of(weight)
    steps = (
        emp.where(F.col(PAY).isNotNull())
        .groupBy(F.floor(F.col(PAY) / F.lit(step)).cast("long").alias("_step"))
        .agg(F.sum(w).cast("long").alias("_in"), F.sum(F.col(PAY) * w).cast(PAY_SUM_TYPE).alias("_in_pay"))
    )
    order = [F.col("_step")]
    steps = range_buckets(steps, order, "_b")
    sums = {"_lower": F.col("_in"), "_lower_pay": F.col("_in_pay")}
    whole = steps.agg(F.sum("_in").alias("_n"), F.sum("_in_pay").cast(PAY_SUM_TYPE).alias("_pay"))
    splits = running_totals(steps, order, sums, bucket="_b").crossJoin(F.broadcast(whole))
    below, below_pay = F.col("_lower") + F.col("_in"), (F.col("_lower_pay") + F.col("_in_pay")).cast(PAY_SUM_TYPE)
    splits = splits.select(
        ((F.col("_step") + 1) * step).alias("threshold"), "_n", "_pay", below.alias("_below"), below_pay.alias("_below_pay")
    ).where("_below < _n")
    # The spread between the two means, which is largest where that within the sides is smallest.
    apart = (F.col("_below_pay") * F.col("_n") - F.col("_pay") * F.col("_below")).cast("double")
    sides = F.col("_below").cast("double") * (F.col("_n") - F.col("_below"))
    splits = splits.withColumn("_apart", F.try_divide(apart * apart, sides))
    most = splits.agg(F.max("_apart").alias("_most"))
    equals = splits.crossJoin(F.broadcast(most)).where(F.col("_apart") >= F.col("_most") * (1 - ROUNDING))
    best = equals.agg(F.min("threshold").alias("threshold"), F.first("_n").alias("_n"), F.first("_pay").alias("_pay"))
    return best.where("threshold IS NOT NULL")


def pay_populations(emp: DataFrame, step: int = 1000, weight: str | None = None) -> DataFrame:
    """Head count, pay and median of the employees below and from the best threshold on."""
    w = weight_of(weight)
    best = best_threshold(emp, step, weight)
    side = F.when(F.col(PAY) < F.col("threshold"), "lower").otherwise("upper")
    rows = emp.where(F.col(PAY).isNotNull()).crossJoin(F.broadcast(best)).withColumn("population", side)
    totals = rows.groupBy("population", "threshold", "_n", "_pay").agg(
        F.sum(w).cast("long").alias("employees"), F.sum(F.col(PAY) * w).cast(PAY_SUM_TYPE).alias("total_pay")
    )
    medians = exact_percentiles(rows, PAY, [0.5], by=["population"], weight=weight, names=["_median"]).drop("n")
    return join_keys(totals, medians, ["population"], "left").select(
        "population",
        "threshold",
        "employees",
        ratio_pct(F.col("employees"), F.col("_n")).alias("pct_employees"),
        "total_pay",
        ratio_pct(F.col("total_pay"), F.col("_pay")).alias("pct_payroll"),
        F.col("_median").cast("double").alias("median_pay"),
    )
