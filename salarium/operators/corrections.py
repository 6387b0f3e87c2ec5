"""Payroll files delivered again, and what a corrected release changes.

A file delivered again replaces its first delivery as a whole, unless any of its pay
can't be read: then the first delivery stays and the unreadable lines are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.functions.money import is_wellformed_money

RELEASE_KEY = ("positions", "contract_days", "gross_pay")


def unreadable_lines(resent: DataFrame, pay: str = "Gross") -> DataFrame:
    """Lines with malformed pay, as received. Each makes its whole file rejected."""
    return resent.where(~is_wellformed_money(pay))


def split_deliveries(raw: DataFrame, resent: DataFrame, pay: str = "Gross") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Lines of `raw` that stay, those that are replaced, and the accepted lines of `resent`."""
    files = resent.groupBy("file_id").agg(F.max(~is_wellformed_money(pay)).alias("_bad"))
    accepted = files.where(~F.coalesce("_bad", F.lit(False))).select("file_id")
    return (
        raw.join(accepted, "file_id", "left_anti").select(raw.columns),
        raw.join(accepted, "file_id", "left_semi").select(raw.columns),
        resent.join(accepted, "file_id", "left_semi").select(raw.columns),
    )


def corrected_payroll(raw: DataFrame, resent: DataFrame, pay: str = "Gross") -> DataFrame:
    """`raw` with every accepted file of `resent` in place of its first delivery.

    Repeated lines stay repeated, and accepted files that `raw` lacks are added.
    """
    kept, _, accepted = split_deliveries(raw, resent, pay)
    return kept.union(accepted)


def release_changes(before: DataFrame, after: DataFrame, weight: str = "n") -> DataFrame:
    """Employee records whose number differs between two releases, NULLs being equal.

    Both are runs with their head count `weight`. Employee ids change with every
    release, so records are told apart by their content alone.
    """
    none = F.lit(0).cast("long")
    old = before.select(*RELEASE_KEY, F.col(weight).alias("old"), none.alias("new"))
    new = after.select(*RELEASE_KEY, none.alias("old"), F.col(weight).alias("new"))
    counts = old.union(new).groupBy(*RELEASE_KEY).agg(
        F.sum("old").cast("long").alias("employees_before"), F.sum("new").cast("long").alias("employees_after")
    )
    return counts.where("employees_before <> employees_after")
