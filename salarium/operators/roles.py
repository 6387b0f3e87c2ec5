"""Role-grain analytics: label frequencies, medians by role, payroll by first
role, multi-role holders, pay per contracted day.

Role tables here carry the employee's ``gross_pay`` on every role row (a role
run from `salarium.operators.model.run_roles` already does; for stored tables
use `attach_pay`). As in the employee operators, `weight` names a multiplicity
column when a row stands for several identical role rows. A person holding two
rows of one base role counts twice and weighs twice in that role's median.
Top-k lists break ties by the group key ascending (code-point order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.functions import role_count
from salarium.operators.common import (
    PAY_SUM_TYPE,
    ratio_pct,
    top_k,
    weight_of,
    whole_dollars,
)
from salarium.plans import exact_percentiles, expand_runs, join_keys

PAY = "gross_pay"
GUIDANCE = "Guidance counsellors"
OTHER_CONTRACTED = "Secretaries & part-time teachers"


def attach_pay(roles: DataFrame, emp: DataFrame) -> DataFrame:
    """Role rows of stored tables with their employee's pay and role count."""
    pay = emp.select("employee_id", PAY, role_count("positions").alias("n_roles"))
    return roles.join(pay, "employee_id")


def _group_medians(
    rows: DataFrame,
    keys: list[str],
    weight: str | None,
    groups: DataFrame | None,
) -> DataFrame:
    """Exact median pay of each group in `groups` (NULL when a group has no pay).

    With None, every group of `rows` gets its median.
    """
    wanted = join_keys(rows, groups.select(*keys), keys, "left_semi") if groups is not None else rows
    med = exact_percentiles(wanted, PAY, [0.5], by=keys, weight=weight, names=["_median"])
    return med.drop("n")


def role_frequency(
    roles: DataFrame, by: str = "role", k: int | None = 15, weight: str | None = None
) -> DataFrame:
    """Role rows per label (`by` is ``role`` or ``role_base``), most frequent first."""
    counts = roles.groupBy(by).agg(F.sum(weight_of(weight)).cast("long").alias("n"))
    return top_k(counts, "n", by, k)


def role_cardinality(roles: DataFrame, weight: str | None = None) -> DataFrame:
    """Role rows and the exact number of distinct raw labels."""
    return roles.agg(
        F.coalesce(F.sum(weight_of(weight)), F.lit(0)).cast("long").alias("role_rows"),
        F.count_distinct("role").cast("long").alias("distinct_roles"),
    )


def top_roles_median_pay(
    role_pay: DataFrame, k: int | None = 15, weight: str | None = None
) -> DataFrame:
    """Base roles with most role rows, ``-0`` rows left out, with whole-dollar median pay."""
    rows = role_pay.where(F.col("role_suffix").isNull())
    counts = rows.groupBy("role_base").agg(F.sum(weight_of(weight)).cast("long").alias("employees"))
    top = top_k(counts, "employees", "role_base", k)
    med = _group_medians(rows, ["role_base"], weight, top)
    return top_k(
        join_keys(top, med, ["role_base"], "left").select(
            "role_base", "employees", whole_dollars(F.col("_median")).alias("median_pay")
        ),
        "employees",
        "role_base",
        None,
    )


def position_combinations(
    emp: DataFrame, k: int | None = 15, weight: str | None = None
) -> DataFrame:
    """Most common position strings holding a ``;``, with whole-dollar median pay.

    Grouping is on the exact text, so order, spacing and case all matter.
    """
    rows = emp.where(F.col("positions").contains(";"))
    counts = rows.groupBy("positions").agg(F.sum(weight_of(weight)).cast("long").alias("employees"))
    top = top_k(counts, "employees", "positions", k)
    med = _group_medians(rows, ["positions"], weight, top)
    return top_k(
        join_keys(top, med, ["positions"], "left").select(
            "positions", "employees", whole_dollars(F.col("_median")).alias("median_pay")
        ),
        "employees",
        "positions",
        None,
    )


def primary_role_payroll(
    role_pay: DataFrame, emp: DataFrame, k: int | None = 12, weight: str | None = None
) -> DataFrame:
    """Each employee's whole pay credited to the base of their first role.

    The share is of all payroll, employees without roles included. ``-0``
    first roles stay in.
    """
    w = weight_of(weight)
    first = role_pay.where(F.col("role_seq") == 1).groupBy(F.col("role_base").alias("role")).agg(
        F.sum(w).cast("long").alias("employees"),
        F.sum(F.col(PAY) * w).cast(PAY_SUM_TYPE).alias("total_pay"),
    )
    whole = emp.agg(F.sum(F.col(PAY) * w).alias("_all"))
    top = top_k(first, "total_pay", "role", k)
    out = top.crossJoin(F.broadcast(whole)).select(
        "role", "employees", "total_pay", ratio_pct(F.col("total_pay"), F.col("_all")).alias("pct_payroll")
    )
    return top_k(out, "total_pay", "role", None)


def pay_by_role_count(
    emp: DataFrame, weight: str | None = None
) -> DataFrame:
    """Head count and exact median pay (half cent kept) by number of roles held.

    `emp` needs ``n_roles``; employees with no role rows are left out.
    """
    rows = emp.where(F.col("n_roles") > 0).withColumn("n_roles", F.col("n_roles").cast("long"))
    counts = rows.groupBy("n_roles").agg(F.sum(weight_of(weight)).cast("long").alias("employees"))
    med = _group_medians(rows, ["n_roles"], weight, None)
    return join_keys(counts, med, ["n_roles"], "left").select(
        "n_roles", "employees", F.col("_median").cast("double").alias("median_pay")
    ).orderBy("n_roles")


def roles_of_multi_holders(
    role_pay: DataFrame, min_roles: int = 3, k: int | None = 6, weight: str | None = None
) -> DataFrame:
    """Base roles most often held by employees with at least `min_roles` role rows."""
    rows = role_pay.where(F.col("n_roles") >= min_roles)
    counts = rows.groupBy("role_base").agg(F.sum(weight_of(weight)).cast("long").alias("employees"))
    return top_k(counts, "employees", "role_base", k)


def pay_per_contract_day(
    role_pay: DataFrame, weight: str | None = None
) -> DataFrame:
    """Per (contract_days, role_base): role rows, median pay and median pay per day."""
    rows = role_pay.where(F.col("contract_days").isNotNull())
    keys = ["contract_days", "role_base"]
    counts = rows.groupBy(*keys).agg(F.sum(weight_of(weight)).cast("long").alias("employees"))
    med = _group_medians(rows, keys, weight, None)
    out = join_keys(counts, med, keys, "left")
    median = F.col("_median").cast("double")
    return out.select(
        *keys,
        "employees",
        median.alias("median_pay"),
        F.when(F.col("contract_days") != 0, median / F.col("contract_days")).alias("per_day"),
    ).orderBy(*keys)


def segment_day_rates(
    rates: DataFrame,
    prefix: str = "GUIDANCE",
    inside: str = GUIDANCE,
    outside: str = OTHER_CONTRACTED,
) -> DataFrame:
    """Label day-rate rows by whether their base role starts with `prefix` (case-sensitive)."""
    return rates.withColumn(
        "segment", F.when(F.col("role_base").startswith(prefix), F.lit(inside)).otherwise(F.lit(outside))
    )


def sole_role_rows(emp: DataFrame, role: str = "TEACHER") -> DataFrame:
    """Employees whose one and only role is exactly `role`.

    A single-piece position string is its own (trimmed) role, so this is the
    position text equal to `role` with one role row.
    """
    return emp.where((F.col("n_roles") == 1) & (F.col("positions") == F.lit(role)))


def sole_role_pay(keyed: DataFrame, role: str = "TEACHER", weight: str = "n") -> DataFrame:
    """Pay of every sole-`role` employee of keyed runs, one row each, NULL pay included."""
    return expand_runs(sole_role_rows(keyed, role), count=weight).select(PAY)


__all__ = [
    "attach_pay",
    "pay_by_role_count",
    "pay_per_contract_day",
    "position_combinations",
    "primary_role_payroll",
    "role_cardinality",
    "role_frequency",
    "roles_of_multi_holders",
    "segment_day_rates",
    "sole_role_pay",
    "sole_role_rows",
    "top_roles_median_pay",
]
