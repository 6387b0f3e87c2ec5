"""From raw payroll text to the employee, role and gold tables.

Employees with the same pay and the same position text are identical in every
published column, so reports collapse them into *runs*: one row per distinct
(gross_pay, positions) with its head count ``n``. A pay value or position held by a
large share of all employees is then a single row in every shuffle.

Row-level tables start from all employees instead, sorted and numbered once
(`Payroll.numbered`): most pay is unique, so runs would save no rows there.

Employee ids run 1..N with no gaps by gross pay descending, then position text
ascending (code-point order), NULLs last in both. A run owns the id range
``first_id .. first_id + n - 1``; ``pay_before`` is the pay of all lower ids.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.functions import (
    contract_days,
    parse_money,
    position_pieces,
    role_base,
    role_count,
    role_suffix,
    trim_spaces,
)
from salarium.functions.roles import ROLE_SEPARATOR
from salarium.plans import expand_runs, in_number_order, numbered_rows, ordered_rows, range_buckets, running_totals
from salarium.plans.stage import spread, stage
from salarium.sources.layers import input_fingerprint, replace_table

PAY_SUM_TYPE = "decimal(38,2)"
EMPLOYEE_COLUMNS = ("employee_id", "positions", "gross_pay")
GOLD_COLUMNS = ("employee_id", "positions", "contract_days", "gross_pay")
ROLE_COLUMNS = ("employee_id", "role_seq", "role", "role_base", "contract_days", "role_suffix")


def employee_order() -> list:
    """Key order of employees: pay descending, then position text, NULLs last in both."""
    return [F.col("gross_pay").desc_nulls_last(), F.col("positions").asc_nulls_last()]


def type_payroll(raw: DataFrame, position: str = "Position", pay: str = "Gross") -> DataFrame:
    """Trimmed position text and pay parsed to exact cents; other columns dropped.

    A malformed non-null pay value fails the job (see `parse_money`).
    """
    return raw.select(
        trim_spaces(position).alias("positions"), parse_money(pay).alias("gross_pay")
    )


def collapse_runs(typed: DataFrame) -> DataFrame:
    """Identical employees as one row with their head count ``n``."""
    return typed.groupBy("gross_pay", "positions").agg(F.count(F.lit(1)).alias("n"))


def key_runs(runs: DataFrame, n_buckets: int | None = None, stored: bool = False) -> DataFrame:
    """Give each run its id range (``first_id``) and the pay of all earlier ids.

    Runs are range-partitioned on the full employee order (pay, then position
    text), each range is sorted in its own task and offset by the totals of
    the ranges before it. Runs are unique on that order, so a pay value held
    by many different position texts is still split over many ranges. Unless
    `stored` says `runs` already is a stored table, it is staged first, so
    that sampling the ranges doesn't compute it twice.
    """
    if not stored:
        runs = stage(runs, "runs")
    bucketed = range_buckets(runs, employee_order(), "_b", n_buckets)
    paid = F.coalesce(F.col("gross_pay"), F.lit(0)) * F.col("n")
    keyed = running_totals(
        bucketed,
        employee_order(),
        {"_ids_before": F.col("n"), "_pay_before": paid},
        bucket="_b",
    )
    return keyed.select(
        "gross_pay",
        "positions",
        "n",
        (F.col("_ids_before") + 1).cast("long").alias("first_id"),
        F.col("_pay_before").cast(PAY_SUM_TYPE).alias("pay_before"),
    )


def run_roles(runs: DataFrame) -> DataFrame:
    """One row per (run, position piece) with the role parts split out.

    Adds ``n_roles`` (pieces in the run's positions), ``role_seq`` (1-based),
    ``role`` (trimmed piece), ``role_base``, ``contract_days`` and
    ``role_suffix``. Empty and repeated pieces are kept; NULL positions give no
    rows. Every run column, including its pay, is carried along, so role
    analytics need no join back to the employees.
    """
    cols = runs.columns
    exploded = runs.select(
        *cols,
        role_count("positions").alias("n_roles"),
        F.posexplode(position_pieces("positions")).alias("_pos", "_piece"),
    )
    role = trim_spaces("_piece")
    exploded = exploded.select(
        *cols, "n_roles", (F.col("_pos") + 1).cast("long").alias("role_seq"), role.alias("role")
    )
    return exploded.select(
        "*",
        role_base("role").alias("role_base"),
        contract_days("role").alias("contract_days"),
        role_suffix("role").alias("role_suffix"),
    )


def with_role_count(runs: DataFrame) -> DataFrame:
    """Add ``n_roles``: the number of role rows each employee of the run has."""
    return runs.withColumn("n_roles", role_count("positions"))


def with_contract_days(runs: DataFrame) -> DataFrame:
    """Add the largest day count among each run's roles (NULL when none)."""
    days = F.array_max(
        F.transform(position_pieces("positions"), lambda piece: contract_days(trim_spaces(piece)))
    )
    return runs.withColumn("contract_days", days)


def assign_employee_id(typed: DataFrame) -> DataFrame:
    """Typed rows (positions, gross_pay) numbered 1..N by pay descending, then positions.

    Tied rows are identical in every column, so which of them gets which id
    does not matter; the result is the same table on every run.
    """
    return numbered_rows(stage(ordered_rows(typed, employee_order()), "ordered"), "employee_id").select(*EMPLOYEE_COLUMNS)


def explode_roles(emp: DataFrame, sep: str = ROLE_SEPARATOR) -> DataFrame:
    """Role rows of stored employee rows: employee_id, role_seq (from 1), trimmed role.

    Pieces are split at every `sep`; empty and repeated pieces are kept and
    NULL positions give no rows.
    """
    pieces = F.split(F.col("positions"), _literal(sep), -1)
    rows = emp.select("employee_id", F.posexplode(pieces).alias("_pos", "_piece"))
    return rows.select(
        "employee_id", (F.col("_pos") + 1).cast("long").alias("role_seq"), trim_spaces("_piece").alias("role")
    )


def decompose_roles(roles: DataFrame) -> DataFrame:
    """Add role_base, contract_days and role_suffix to role rows."""
    return roles.select(
        "*",
        role_base("role").alias("role_base"),
        contract_days("role").alias("contract_days"),
        role_suffix("role").alias("role_suffix"),
    )


def model_gold(emp: DataFrame, roles: DataFrame) -> DataFrame:
    """Gold rows from stored employee and role rows: each employee's largest day count.

    The per-employee maximum is aggregated before the join (partial aggregation
    on the role side), and employees without roles are kept by the left join.
    """
    days = roles.groupBy("employee_id").agg(F.max("contract_days").alias("contract_days"))
    return emp.join(days, "employee_id", "left").select(
        "employee_id", "positions", "contract_days", "gross_pay"
    )


def _literal(sep: str) -> str:
    """`sep` as a regular expression matching itself (split takes a pattern)."""
    return re.escape(sep)


def employees(keyed: DataFrame) -> DataFrame:
    """Silver employee rows: employee_id, positions, gross_pay."""
    rows = expand_runs(keyed)
    return rows.select("employee_id", "positions", "gross_pay")


def salary_roles(keyed: DataFrame) -> DataFrame:
    """Silver role rows: one per employee and position piece."""
    rows = expand_runs(run_roles(keyed))
    return rows.select(
        "employee_id", "role_seq", "role", "role_base", "contract_days", "role_suffix"
    )


def gold(keyed: DataFrame) -> DataFrame:
    """Gold employee rows in id order: ids, positions, the employee's contract days and pay."""
    rows = expand_runs(with_contract_days(keyed))
    return rows.select("employee_id", "positions", "contract_days", "gross_pay")


# Part of the fingerprint of stored runs: bump when typing or keying changes.
MODEL_REVISION = "runs-v1"


class Payroll:
    """Raw payroll rows and the tables derived from them, built lazily once each.

    ``runs`` is written once as Parquet and read back: it feeds several passes
    (quantile cuts, bucket totals, the final plan), and storing it cuts
    lineage back to the raw scan. With `reuse`, these tables are entered in the
    catalogue under a fingerprint of the raw files, so later jobs on the same,
    unchanged input read them instead of parsing the input again. Without
    it, they are staged in the work folder for this object only.
    """

    def __init__(
        self,
        raw: DataFrame,
        position: str = "Position",
        pay: str = "Gross",
        reuse: bool = False,
    ):
        self.raw = raw
        self._position, self._pay = position, pay
        self._reuse = reuse
        self._fingerprint: str | None = None
        self._typed: DataFrame | None = None
        self._runs: DataFrame | None = None
        self._keyed: DataFrame | None = None
        self._keyed_stored = False
        self._role_runs: DataFrame | None = None
        self._numbered: DataFrame | None = None
        self._position_runs: DataFrame | None = None

    def _stored(self, label: str, build) -> DataFrame:
        """`build()` written once: reused from the catalogue when the input is unchanged."""
        if not self._reuse:
            return stage(build(), label)
        if self._fingerprint is None:
            self._fingerprint = input_fingerprint(self.raw, self._position, self._pay, MODEL_REVISION)
        name = f"{label}_{self._fingerprint}"
        spark = self.raw.sparkSession
        return spark.table(name) if spark.catalog.tableExists(name) else replace_table(build(), name)

    @property
    def typed(self) -> DataFrame:
        if self._typed is None:
            wanted = self.raw.select(self._position, self._pay)
            self._typed = type_payroll(spread(wanted), self._position, self._pay)
        return self._typed

    @property
    def people(self) -> DataFrame:
        """Typed rows as runs of one employee each, for reports that need neither ids nor a shuffle of all rows."""
        return self.typed.withColumn("n", F.lit(1).cast("long"))

    @property
    def position_runs(self) -> DataFrame:
        """Employees per position text, with and without pay apart: their number ``n`` and highest pay.

        Roles follow from the text alone, so reports on roles or missing pay need no
        row for every amount.
        """
        if self._position_runs is None:
            unpaid = F.col("gross_pay").isNull()
            counts = self.typed.groupBy("positions", unpaid.alias("_unpaid")).agg(
                F.max("gross_pay").alias("gross_pay"), F.count(F.lit(1)).alias("n")
            )
            self._position_runs = self._stored("positions", lambda: counts.drop("_unpaid"))
        return self._position_runs

    @property
    def runs(self) -> DataFrame:
        if self._runs is None:
            self._runs = self._stored("runs", lambda: collapse_runs(self.typed))
        return self._runs

    @property
    def keyed(self) -> DataFrame:
        if self._keyed is None:
            self._keyed = key_runs(self.runs, stored=True)
        return self._keyed

    def keyed_staged(self) -> DataFrame:
        """The keyed runs written once, for building several tables from them."""
        if not self._keyed_stored:
            self._keyed = self._stored("keyed", lambda: self.keyed)
            self._keyed_stored = True
        return self._keyed

    def role_runs_staged(self) -> DataFrame:
        """Role rows of the keyed runs (`run_roles`) written once for several analyses."""
        if self._role_runs is None:
            keyed = self.keyed_staged()
            self._role_runs = self._stored("roles", lambda: run_roles(keyed))
        return self._role_runs

    @property
    def numbered(self) -> DataFrame:
        """All employees with their ids, sorted and stored once for building several tables."""
        if self._numbered is None:
            ordered = self._stored("ordered", lambda: ordered_rows(self.typed, employee_order()))
            self._numbered = numbered_rows(ordered, "employee_id")
        return self._numbered

    def employees(self) -> DataFrame:
        """Silver employee rows."""
        return self.numbered.select(*EMPLOYEE_COLUMNS)

    def roles(self) -> DataFrame:
        """Silver role rows: one per employee and position piece."""
        return run_roles(self.numbered).select(*ROLE_COLUMNS)

    def gold(self) -> DataFrame:
        """Gold employee rows in id order."""
        return with_contract_days(in_number_order(self.numbered, "employee_id")).select(*GOLD_COLUMNS)
