"""Headline figures of the published dataset card.

Each figure is its own operator (so it can be reported alone); the card puts
them side by side in one row. Role-grain operators group per employee on
`id_cols` with a multiplicity `weight`, as the quality rules do, so they run
on stored role rows (``employee_id``) or on role runs (``first_id`` and ``n``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salarium.operators.common import (
    PAY_SUM_TYPE,
    counted,
    one_row_left,
    ratio_pct,
    truncated_cents,
    weight_of,
)
from salarium.operators.distribution import pay_median
from salarium.operators.model import with_contract_days, with_role_count
from salarium.plans import exact_percentiles

DASH0 = "-0"


def _employees(weight: str | None) -> Column:
    return F.coalesce(F.sum(weight_of(weight)), F.lit(0)).cast("long")


def _multi(weight: str | None) -> Column:
    return counted(F.col("n_roles") > 1, weight)


def _with_days(weight: str | None) -> Column:
    return counted(F.col("contract_days").isNotNull(), weight)


def _suffix_rows(weight: str | None) -> Column:
    return counted(F.col("role_suffix") == DASH0, weight)


def payroll_totals(emp: DataFrame, weight: str | None = None, ranked: bool = False) -> DataFrame:
    """Employees, exact total pay, median truncated toward zero to cents, maximum.

    `ranked`: `emp` is complete keyed runs, so the median is read by rank.
    """
    head = emp.agg(
        _employees(weight).alias("employees"),
        F.sum(F.col("gross_pay") * weight_of(weight)).cast(PAY_SUM_TYPE).alias("total_pay"),
        F.max("gross_pay").alias("max_pay"),
    )
    median = pay_median(emp, weight, ranked=ranked).select(truncated_cents(F.col("median")).alias("median_pay"))
    return one_row_left(head, median).select("employees", "total_pay", "median_pay", "max_pay")


def multi_role_share(emp: DataFrame, weight: str | None = None) -> DataFrame:
    """Employees with more than one role row, as a count and a percentage of all."""
    stats = emp.agg(_multi(weight).alias("multi"), _employees(weight).alias("_all"))
    return stats.select("multi", ratio_pct(F.col("multi"), F.col("_all")).alias("multi_pct"))


def contract_days_coverage(gold: DataFrame, weight: str | None = None) -> DataFrame:
    """Employees that have a contract-day count."""
    return gold.agg(_with_days(weight).alias("with_days"))


def _per_employee(roles: DataFrame, id_cols: Sequence[str], weight: str | None) -> DataFrame:
    """Per employee: role rows, ``-0`` rows and the employee's multiplicity."""
    return roles.groupBy(*id_cols).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("role_suffix") == DASH0, 1)).alias("_dash0"),
        F.max(weight_of(weight)).alias("_w"),
    )


def _holders(per_employee: DataFrame) -> DataFrame:
    """``-0`` holders, and those of them with other roles, from `_per_employee` rows."""
    return per_employee.agg(
        counted(F.col("_dash0") > 0, "_w").alias("suffix_employees"),
        counted((F.col("_dash0") > 0) & (F.col("_rows") > 1), "_w").alias("with_others"),
    )


def suffix_counts(
    roles: DataFrame, id_cols: Sequence[str] = ("employee_id",), weight: str | None = None
) -> DataFrame:
    """Role rows ending in ``-0`` and the distinct employees holding them."""
    rows = roles.agg(_suffix_rows(weight).alias("suffix_rows"))
    return rows.crossJoin(_holders(_per_employee(roles, id_cols, weight)).drop("with_others"))


def suffix_with_other_roles(
    roles: DataFrame, id_cols: Sequence[str] = ("employee_id",), weight: str | None = None
) -> DataFrame:
    """Employees with a ``-0`` row and more than one role row in all."""
    holders = _holders(_per_employee(roles, id_cols, weight))
    return holders.select(F.col("with_others").alias("employees"))


def compare_role_medians(
    role_pay: DataFrame,
    a: str = "TEACHER-0",
    b: str = "TEACHER",
    weight: str | None = None,
) -> DataFrame:
    """Median pay (truncated to cents) over role rows labelled exactly `a`, and `b`.

    One value per role row, so someone listing a label twice weighs twice.
    NULL for a label nobody holds.
    """
    meds = exact_percentiles(
        role_pay.where(F.col("role").isin(a, b)),
        "gross_pay",
        [0.5],
        by=["role"],
        weight=weight,
        names=["_m"],
    )
    return meds.agg(
        F.max(F.when(F.col("role") == a, truncated_cents(F.col("_m")))).alias("median_a"),
        F.max(F.when(F.col("role") == b, truncated_cents(F.col("_m")))).alias("median_b"),
    )


def dataset_card_stats(
    runs: DataFrame,
    role_runs: DataFrame,
    weight: str = "n",
    id_cols: Sequence[str] = ("first_id",),
    compare: tuple[str, str] = ("TEACHER-0", "TEACHER"),
) -> DataFrame:
    """All card figures in one row: totals, role counts, multi-role share,
    day-count coverage, ``-0`` figures and the two compared role medians.

    `runs` are the complete keyed employee runs and `role_runs` their role rows.
    """
    emp = with_role_count(with_contract_days(runs))
    # One pass over the employees, one over the role rows, one per-employee
    # grouping of the role rows, plus the two medians.
    head = emp.agg(
        _employees(weight).alias("employees"),
        F.sum(F.col("gross_pay") * F.col(weight)).cast(PAY_SUM_TYPE).alias("total_pay"),
        F.max("gross_pay").alias("max_pay"),
        _multi(weight).alias("multi"),
        _with_days(weight).alias("with_days"),
    )
    median = pay_median(runs, weight, ranked=True).select(
        truncated_cents(F.col("median")).alias("median_pay")
    )
    roles = role_runs.agg(
        F.coalesce(F.sum(F.col(weight)), F.lit(0)).cast("long").alias("role_rows"),
        F.count_distinct("role").cast("long").alias("distinct_roles"),
        _suffix_rows(weight).alias("suffix_rows"),
    )
    card = (
        one_row_left(head, median)
        .crossJoin(roles)
        .crossJoin(_holders(_per_employee(role_runs, id_cols, weight)))
        .crossJoin(compare_role_medians(role_runs, *compare, weight=weight))
        .withColumn("multi_pct", ratio_pct(F.col("multi"), F.col("employees")))
    )
    return card.select(
        "employees",
        "total_pay",
        "median_pay",
        "max_pay",
        "role_rows",
        F.col("distinct_roles").cast("long").alias("distinct_roles"),
        F.col("multi").alias("multi_role"),
        F.col("multi_pct").alias("multi_role_pct"),
        "with_days",
        F.col("suffix_rows").alias("dash0_rows"),
        F.col("suffix_employees").alias("dash0_employees"),
        F.col("with_others").alias("dash0_with_others"),
        F.col("median_a").alias("median_teacher_dash0"),
        F.col("median_b").alias("median_teacher"),
    )
