"""What roles are worth: pay explained by the roles held, and roles by job family."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salarium.functions import position_pieces, role_base, trim_spaces
from salarium.operators.common import PAY_SUM_TYPE, weight_of

PAY = "gross_pay"
# The most base roles whose amounts are solved for: their table of pairs is held in memory.
MOST_ROLES = 4000

# Words that a base role of the family starts a word with. The first family that fits counts.
FAMILIES = {
    "Activities": ["COACH", "CLUB", "BAND", "ATHL"],
    "Transport": ["BUS", "DRIVER", "SUPPL ROUTE", "ROUTE"],
    "Food service": ["FOOD", "COOK", "CAFETERIA"],
    "Buildings and technology": ["CUSTODIAN", "MAINT", "GROUNDS", "TECH"],
    "Student support": ["GUIDANCE", "PSYCHOLOGIST", "NURSE", "SPEECH", "MONITOR", "DETENTION", "MENTOR"],
    "Administration": [
        "PRINCIPAL", "ASST PRIN", "DIRECTOR", "SUPERVISOR", "COORD", "TREASURER", "SUPT", "SECRETARY", "CLERK", "DEPT CHAIR",
    ],
    "Instruction": [
        "TEACHER", "TUTOR", "AIDE", "INT-AIDE", "PARA", "SUB-", "SUMMER SCH", "EXT-DAY", "INTERVENTION", "LTS", "LIBRARIAN",
        "ÉDUCATEUR",
    ],
}


def role_pay_contributions(runs: DataFrame, weight: str | None = None) -> DataFrame:
    """Dollars that each base role adds to the pay of those who hold it.

    The amounts are the least-squares solution of pay as the sum of the roles held,
    each counted once. Spark adds up the pairs of roles held together and the pay of
    each role's holders; only these sums, which grow with the square of the number of
    labels and not with the payroll, are solved in memory. More than `MOST_ROLES`
    labels fail the job. Roles that are always held together share their amount evenly.
    """
    w = weight_of(weight)
    held = F.array_distinct(F.transform(position_pieces("positions"), lambda piece: role_base(trim_spaces(piece))))
    sets = (
        runs.where(F.col(PAY).isNotNull() & F.col("positions").isNotNull())
        .groupBy(F.array_sort(held).alias("_held"))
        .agg(F.sum(w).cast("long").alias("_n"), F.sum(F.col(PAY) * w).cast(PAY_SUM_TYPE).alias("_pay"))
    )
    one = sets.select(F.explode("_held").alias("a"), "_held", "_n", "_pay")
    labels = one.groupBy("a").agg(F.sum("_n").alias("n"), F.sum("_pay").alias("pay")).orderBy("a").limit(MOST_ROLES + 1).collect()
    if len(labels) > MOST_ROLES:
        raise ValueError(f"more than {MOST_ROLES} base roles; their amounts can't be solved for in memory")
    pairs = one.select("a", F.explode("_held").alias("b"), "_n").where("a < b").groupBy("a", "b").agg(F.sum("_n").alias("n"))
    at = {row["a"]: i for i, row in enumerate(labels)}
    together = np.diag([float(row["n"]) for row in labels]) if labels else np.zeros((0, 0))
    for a, b, n in pairs.toLocalIterator():
        together[at[a], at[b]] = together[at[b], at[a]] = n
    # Scaled to a unit diagonal, so that rare roles weigh as much in the solution as common ones.
    scale = np.sqrt(np.diag(together))
    paid = np.array([float(row["pay"]) for row in labels])
    amounts = np.linalg.lstsq(together / np.outer(scale, scale), paid / scale, rcond=1e-12)[0] / scale if labels else []
    rows = [(row["a"], row["n"], float(x)) for row, x in zip(labels, amounts, strict=True)]
    return runs.sparkSession.createDataFrame(rows, "role_base string, employees long, amount double")


def role_family(base: Column) -> Column:
    """The job family of a base role, in any case; ``Other`` where no word tells."""
    family = F.lit("Other")
    for name, words in reversed(FAMILIES.items()):
        family = F.when(F.upper(base).rlike(rf"(^|[^\p{{L}}])({'|'.join(words)})"), name).otherwise(family)
    return family


def role_families(role_pay: DataFrame, weight: str | None = None) -> DataFrame:
    """Every base role with its job family, role rows and payroll.

    An employee's pay is split evenly over their roles, so that summed payroll by
    family is that of all employees with a role.
    """
    w = weight_of(weight)
    share = F.col(PAY).cast("double") * w / F.col("n_roles")
    return (
        role_pay.groupBy("role_base")
        .agg(F.sum(w).cast("long").alias("role_rows"), F.sum(share).alias("payroll"))
        .select(role_family(F.col("role_base")).alias("family"), "role_base", "role_rows", "payroll")
        .orderBy("family", F.col("role_rows").desc(), "role_base")
    )
