"""Data-quality rules on the built tables, their descriptions and source headers.

Each rule yields one row (check, violations, passed). Rules:

- null_pay: gold rows without pay.
- empty_role_base: role rows whose base role is ''.
- contract_days_range: role rows with a day count outside the plausible range.
- employee_count: |gold rows - expected rows| (the raw row count by default).
- roles_outnumber: 0 when role rows outnumber gold rows, else 1.
- duplicate_first_role, multiple_dash0, conflicting_days: employees with several
  first roles, several ``-0`` rows, or two different day counts. The last one is
  what makes taking the largest day count per employee safe.
- undocumented_columns: exported columns without a non-empty description.
- name_in_source, name_in_export: source files and exported columns whose
  header names a person-name column; names must never enter or leave.

Role tables are grouped per employee on `id_cols`; for collapsed runs pass the
run key and its multiplicity column as `weight`, since all employees of a run
share their role rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.functions import trim_spaces
from salarium.functions.text import header_name
from salarium.operators.common import counted, weight_of

# Column names that would carry a person's name (compared trimmed, lower-cased).
NAME_COLUMNS = ("first_name", "last_name", "full_name", "first", "last", "name", "employee_name")

GOLD_COLUMNS = ("employee_id", "positions", "contract_days", "gross_pay")
ROLE_COLUMNS = ("employee_id", "role_seq", "role", "role_base", "contract_days", "role_suffix")
EXPORTED = {"salaries_gold": GOLD_COLUMNS, "salary_roles": ROLE_COLUMNS}

CHECKS = (
    "null_pay",
    "empty_role_base",
    "contract_days_range",
    "employee_count",
    "roles_outnumber",
    "duplicate_first_role",
    "multiple_dash0",
    "conflicting_days",
    "undocumented_columns",
    "name_in_source",
    "name_in_export",
)


def row_rules(
    gold: DataFrame,
    roles: DataFrame,
    days: tuple[int, int] = (150, 300),
    weight: str | None = None,
) -> DataFrame:
    """null_pay, empty_role_base and contract_days_range as one row of counts,
    with the gold and role row counts the other rules use (one pass over each)."""
    lo, hi = days
    d = F.col("contract_days")
    g = gold.agg(
        counted(F.col("gross_pay").isNull(), weight).alias("null_pay"),
        F.coalesce(F.sum(weight_of(weight)), F.lit(0)).cast("long").alias("_gold_rows"),
    )
    r = roles.agg(
        counted(F.col("role_base") == "", weight).alias("empty_role_base"),
        counted(d.isNotNull() & ~d.between(lo, hi), weight).alias("contract_days_range"),
        F.coalesce(F.sum(weight_of(weight)), F.lit(0)).cast("long").alias("_role_rows"),
    )
    return g.crossJoin(r)


def count_rule(rows: DataFrame, expected: DataFrame | int | None) -> DataFrame:
    """employee_count: |gold rows - expected|, on `rows` holding ``_gold_rows``.

    `expected` is a table whose rows to count, a number, or None to skip the rule.
    """
    if isinstance(expected, DataFrame):
        rows = rows.crossJoin(expected.agg(F.count(F.lit(1)).alias("_expected")))
        expect = F.col("_expected")
    else:
        expect = F.lit(expected).cast("long") if expected is not None else F.col("_gold_rows")
    return rows.withColumn("employee_count", F.abs(F.col("_gold_rows") - expect).cast("long")).drop(
        "_expected"
    )


def at_most_one_rules(
    roles: DataFrame, id_cols: Sequence[str] = ("employee_id",), weight: str | None = None
) -> DataFrame:
    """duplicate_first_role, multiple_dash0 and conflicting_days, counted in employees."""
    per = roles.groupBy(*id_cols).agg(
        F.count(F.when(F.col("role_seq") == 1, 1)).alias("_first"),
        F.count(F.when(F.col("role_suffix") == "-0", 1)).alias("_dash0"),
        F.count_distinct("contract_days").alias("_days"),
        F.max(weight_of(weight)).alias("_w"),
    )
    return per.agg(
        counted(F.col("_first") > 1, "_w").alias("duplicate_first_role"),
        counted(F.col("_dash0") > 1, "_w").alias("multiple_dash0"),
        counted(F.col("_days") > 1, "_w").alias("conflicting_days"),
    )


def documentation_rule(docs: DataFrame, exported: Mapping[str, Sequence[str]] = EXPORTED) -> DataFrame:
    """undocumented_columns: exported columns lacking a non-empty description."""
    spark = docs.sparkSession
    wanted = spark.createDataFrame(
        [(t, c) for t, cols in exported.items() for c in cols], "table_name string, column_name string"
    )
    described = docs.where(
        F.col("description").isNotNull() & (trim_spaces("description") != "")
    ).select("table_name", "column_name")
    missing = wanted.join(described, ["table_name", "column_name"], "left_anti")
    return missing.agg(F.count(F.lit(1)).cast("long").alias("undocumented_columns"))


def name_rules(
    source_files: DataFrame,
    exported: Mapping[str, Sequence[str]] = EXPORTED,
    names: Sequence[str] = NAME_COLUMNS,
) -> DataFrame:
    """name_in_source (files with a name column in their header) and name_in_export."""
    spark = source_files.sparkSession
    banned = F.array(*[F.lit(n) for n in names])
    fields = F.transform(F.split(F.col("header"), ",", -1), header_name)
    src = source_files.agg(
        counted(F.exists(fields, lambda f: F.array_contains(banned, f)), None).alias("name_in_source")
    )
    cols = spark.createDataFrame([(c,) for cols in exported.values() for c in cols], "c string")
    exp = cols.agg(counted(F.array_contains(banned, header_name(F.col("c"))), None).alias("name_in_export"))
    return src.crossJoin(exp)


def check_report(
    gold: DataFrame,
    roles: DataFrame,
    docs: DataFrame,
    source_files: DataFrame,
    expected: DataFrame | int | None = None,
    days: tuple[int, int] = (150, 300),
    id_cols: Sequence[str] = ("employee_id",),
    weight: str | None = None,
    exported: Mapping[str, Sequence[str]] = EXPORTED,
    require_multi: bool = True,
) -> DataFrame:
    """All rules as rows (check, violations, passed), in a fixed order.

    With `expected` None the employee count is not checked (reported as 0);
    with `require_multi` False neither is the role-rows rule, for data where
    nobody need hold several roles.
    """
    rows = count_rule(row_rules(gold, roles, days, weight), expected)
    allrules = (
        rows.withColumn(
            "roles_outnumber",
            F.when(F.col("_role_rows") > F.col("_gold_rows"), F.lit(0))
            .otherwise(F.lit(1 if require_multi else 0))
            .cast("long"),
        )
        .crossJoin(at_most_one_rules(roles, id_cols, weight))
        .crossJoin(documentation_rule(docs, exported))
        .crossJoin(name_rules(source_files, exported))
    )
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("violations"), F.lit(i).alias("_i"))
            for i, c in enumerate(CHECKS)
        ]
    )
    return (
        allrules.select(F.inline(entries))
        .select("check", "violations", (F.col("violations") == 0).alias("passed"))
    )
