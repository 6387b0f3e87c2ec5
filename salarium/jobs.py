"""Runnable jobs: each takes a SparkSession and the folder holding the tables
(``payroll_raw``, ``source_files``, ``column_docs`` as Parquet) and returns a
DataFrame. Jobs that build layers or exports enter them in the session's current
database, with files in the shared work folder (``spark.checkpoint.dir``). A
rerun replaces the previous output in full and a failed run replaces nothing.

Analytics run on collapsed runs of identical employees (see
`salarium.operators.model`), weighting each run by its head count ``n``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.operators import distribution as dist
from salarium.operators import roles as rol
from salarium.operators import card, comparisons, contributions, corrections, employers, populations
from salarium.operators.common import one_row_left
from salarium.operators.model import (
    Payroll,
    run_roles,
    with_contract_days,
    with_role_count,
)
from salarium.operators.quality import EXPORTED, check_report
from salarium.plans import join_keys, spread, stage
from salarium.sources import (
    append_rows,
    export_csv,
    land_raw_csv,
    publish_csv,
    read_published_csv,
    replace_table,
    save_version,
    switch_layers,
    work_dir,
    write_data_dictionary,
)
from salarium.sources.layers import new_version

LAYER_NAMES = ("salaries", "salary_roles", "salaries_gold")
RECORD = ("positions", "gross_pay")
GOLD_SCHEMA = "employee_id bigint, positions string, contract_days int, gross_pay decimal(12,2)"
ROLES_SCHEMA = (
    "employee_id bigint, role_seq bigint, role string, role_base string, "
    "contract_days int, role_suffix string"
)
LANDED_SCHEMA = "file_id bigint, Employer string, Position string, Gross string, run int"
DICTIONARY_SCHEMA = "table_name string, column_name string, description string"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` in `tables_dir`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def payroll(spark: SparkSession, tables_dir: str) -> Payroll:
    """The payroll model of a table folder, reusing runs stored for unchanged input."""
    return Payroll(table(spark, tables_dir, "payroll_raw"), reuse=True)


# ---------------------------------------------------------------- modelling


def build_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh: bronze (all text), silver employees and roles, gold in key order.

    Afterwards ``bronze``, ``salaries``, ``salary_roles`` and ``salaries_gold`` can be
    queried by name. They change only after all are written; a malformed pay value
    fails the silver step and changes none. Returns gold as stored.
    """
    return _replace_layers(spark, spread(table(spark, tables_dir, "payroll_raw")))


def _replace_layers(spark: SparkSession, raw: DataFrame, aside: dict[str, DataFrame] | None = None) -> DataFrame:
    """Build all layers from `raw` and make them current, with the tables in `aside`."""
    written = {"bronze": save_version(raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns]), "bronze")}
    p = Payroll(spark.table(written["bronze"]))
    written["salaries"] = save_version(p.employees(), "salaries")
    written["salary_roles"] = save_version(p.roles(), "salary_roles")
    written["salaries_gold"] = save_version(p.gold(), "salaries_gold")
    for name, rows in (aside or {}).items():
        written[name] = save_version(rows, name)
    switch_layers(spark, written)
    return spark.table(written["salaries_gold"])


def apply_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh in which files delivered again replace their first delivery.

    A file delivered again with unreadable pay is rejected: its first delivery stays,
    and the unreadable lines go to the layer ``quarantine``. Returns gold as stored.
    """
    resent = table(spark, tables_dir, "payroll_resent")
    corrected = corrections.corrected_payroll(table(spark, tables_dir, "payroll_raw"), resent)
    return _replace_layers(spark, corrected, {"quarantine": corrections.unreadable_lines(resent)})


def release_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee records that the corrected release adds to or removes from the one before."""
    raw, resent = table(spark, tables_dir, "payroll_raw"), table(spark, tables_dir, "payroll_resent")
    kept, replaced, accepted = (Payroll(lines) for lines in corrections.split_deliveries(raw, resent))
    # Only records of replaced or accepted lines can change in number; the others are left out early.
    touched = stage(replaced.runs.select(*RECORD).union(accepted.runs.select(*RECORD)).distinct(), "touched")
    same = stage(join_keys(kept.people, touched, RECORD, "left_semi").groupBy(*RECORD).agg(F.sum("n").alias("n")), "kept")
    return corrections.release_changes(
        with_contract_days(same.unionByName(replaced.runs)), with_contract_days(same.unionByName(accepted.runs))
    )


def typed_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver employee table (ids by pay descending), stored and read back."""
    return replace_table(payroll(spark, tables_dir).employees(), "salaries")


def salary_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver role table (one row per position piece), stored and read back."""
    return replace_table(payroll(spark, tables_dir).roles(), "salary_roles")


# ---------------------------------------------------------------- distribution


def layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the raw, employee and role layers; raw and employees always agree."""
    p = payroll(spark, tables_dir)
    return dist.layer_row_counts(p.raw, with_role_count(p.runs), weight="n")


def payroll_summary_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees, total and median pay rounded to whole dollars, and the exact maximum."""
    return dist.payroll_summary(payroll(spark, tables_dir).keyed_staged(), weight="n", ranked=True)


def describe_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the gold number columns.

    Employee ids are exactly 1..N, so their profile follows from N alone, and no
    employee needs to be numbered for it.
    """
    columns = ["contract_days", "gross_pay"]
    numbers = stage(with_contract_days(payroll(spark, tables_dir).typed).select(*columns), "gold-numbers")
    return dist.describe_dense_key(numbers, "employee_id").unionByName(dist.describe_numeric(numbers, columns))


def _sole_teachers(p: Payroll) -> DataFrame:
    """Runs of employees whose only role is exactly TEACHER."""
    return rol.sole_role_rows(with_role_count(p.runs), "TEACHER")


def sole_teacher_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, quartiles and range of the pay of sole-role teachers."""
    p = payroll(spark, tables_dir)
    return dist.describe_numeric(_sole_teachers(p), ["gross_pay"], weight="n")


def pay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seventy equal-width pay bins, the sparse tail above 165,000 dollars capped into the last."""
    return dist.pay_histogram(payroll(spark, tables_dir).runs, bins=70, clip=165000, weight="n")


def sole_teacher_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifty-five equal-width bins of sole-role teacher pay, uncapped."""
    return dist.pay_histogram(_sole_teachers(payroll(spark, tables_dir)), bins=55, clip=None, weight="n")


def pay_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees paid above 165,000 dollars, with the uncapped maximum and the median."""
    return dist.pay_tail(payroll(spark, tables_dir).keyed_staged(), cut=165000, weight="n", ranked=True)


def pay_threshold_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees under 5,000 and 25,000 dollars and at or over 100,000, with the median."""
    return dist.pay_threshold_counts(payroll(spark, tables_dir).keyed_staged(), weight="n", ranked=True)


def concentration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative payroll share against staff share, highest paid first, one point per employee."""
    return dist.concentration_curve(payroll(spark, tables_dir).keyed_staged())


def concentration_at_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payroll share held by the top 25% and top 50% of staff, read off the curve."""
    return dist.concentration_at(payroll(spark, tables_dir).keyed_staged(), marks=(25, 50))


def sole_teacher_vs_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sole-role teacher head count and median pay against the all-staff median."""
    p = payroll(spark, tables_dir)
    teachers = _sole_teachers(p)
    head = teachers.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("teachers"))
    tmed = dist.pay_median(teachers, "n").select(
        F.col("median").cast("double").alias("teacher_median")
    )
    smed = dist.pay_median(p.keyed_staged(), "n", ranked=True).select(
        F.col("median").cast("double").alias("staff_median")
    )
    return one_row_left(one_row_left(head, tmed), smed)


def highest_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-paid employees: gold rows with ids 1 to 10."""
    return dist.highest_paid_runs(with_contract_days(payroll(spark, tables_dir).keyed_staged()), n=10)


def approx_pay_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate pay quartiles in one pass, for payrolls too large for exact medians."""
    return dist.approx_pay_quartiles(payroll(spark, tables_dir).typed)


def dataset_card_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every headline figure of the published dataset card, in one row."""
    p = payroll(spark, tables_dir)
    roles = p.role_runs_staged()
    return card.dataset_card_stats(p.keyed_staged(), roles, weight="n")


def payroll_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees, exact total, median truncated to cents and maximum pay."""
    return card.payroll_totals(payroll(spark, tables_dir).keyed_staged(), weight="n", ranked=True)


def role_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role rows and the number of distinct raw role labels."""
    return rol.role_cardinality(payroll(spark, tables_dir).role_runs_staged(), weight="n")


def multi_role_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees holding more than one role, as a count and a share."""
    return card.multi_role_share(with_role_count(payroll(spark, tables_dir).runs), weight="n")


def contract_days_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose roles carry a contract-day count."""
    return card.contract_days_coverage(with_contract_days(payroll(spark, tables_dir).runs), weight="n")


def suffix_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role rows ending in -0 and the employees holding them."""
    roles = payroll(spark, tables_dir).role_runs_staged()
    return card.suffix_counts(roles, id_cols=("first_id",), weight="n")


def suffix_with_other_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees with a -0 role who hold other roles too."""
    roles = payroll(spark, tables_dir).role_runs_staged()
    return card.suffix_with_other_roles(roles, id_cols=("first_id",), weight="n")


def compare_role_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median pay over TEACHER-0 role rows against TEACHER role rows."""
    roles = payroll(spark, tables_dir).role_runs_staged()
    return card.compare_role_medians(roles, "TEACHER-0", "TEACHER", weight="n")


# ---------------------------------------------------------------- roles


def role_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen most frequent raw role labels."""
    return rol.role_frequency(payroll(spark, tables_dir).role_runs_staged(), by="role", k=15, weight="n")


def role_base_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role rows per base role, day-count and -0 variants folded together."""
    return rol.role_frequency(payroll(spark, tables_dir).role_runs_staged(), by="role_base", k=None, weight="n")


def top_roles_median_pay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen most held base roles (-0 rows left out) with their median pay."""
    roles = payroll(spark, tables_dir).role_runs_staged()
    return rol.top_roles_median_pay(roles, k=15, weight="n")


def position_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen most common multi-role position strings with their median pay."""
    runs = payroll(spark, tables_dir).runs
    return rol.position_combinations(runs, k=15, weight="n")


def primary_role_payroll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve base roles taking most payroll when pay goes to each first role."""
    people = payroll(spark, tables_dir).people
    return rol.primary_role_payroll(run_roles(people), people, k=12, weight="n")


def pay_by_role_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head count and median pay by number of roles held."""
    runs = payroll(spark, tables_dir).runs
    return rol.pay_by_role_count(with_role_count(runs), weight="n")


def roles_of_multi_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six base roles most held by employees with three or more roles."""
    return rol.roles_of_multi_holders(payroll(spark, tables_dir).role_runs_staged(), min_roles=3, k=6, weight="n")


def pay_per_contract_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median pay and pay per contracted day per day count and base role."""
    roles = run_roles(payroll(spark, tables_dir).people).where("contract_days IS NOT NULL")
    roles = stage(roles.select("contract_days", "role_base", "gross_pay", "n"), "contracted-roles")
    return rol.pay_per_contract_day(roles, weight="n")


def segment_day_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-rate rows labelled as guidance counsellors or other contracted staff."""
    return rol.segment_day_rates(pay_per_contract_day(spark, tables_dir), prefix="GUIDANCE")


def sole_role_pay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay of every employee whose only role is exactly TEACHER."""
    return rol.sole_role_pay(with_role_count(payroll(spark, tables_dir).keyed_staged()), "TEACHER", weight="n")


def employer_payroll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head count, total and median pay and payroll share per delivering employer."""
    raw = table(spark, tables_dir, "payroll_raw")
    return employers.employer_payroll(
        spread(raw.select("file_id", "Gross")),
        table(spark, tables_dir, "source_files"),
    )


def _employer_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees with their employer."""
    raw = spread(table(spark, tables_dir, "payroll_raw").select("file_id", "Position", "Gross"))
    return employers.employer_runs(raw, table(spark, tables_dir, "source_files"))


def employer_role_pay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median pay of each role at each employer against the role's median everywhere."""
    return employers.employer_role_pay(_employer_runs(spark, tables_dir))


def identifiable_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whom their set of roles singles out at their employer."""
    return employers.identifiable_employees(_employer_runs(spark, tables_dir))


def employer_pay_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employer's mean pay against everyone's, split into its mix of roles and what it pays for them."""
    return comparisons.employer_pay_gap(_employer_runs(spark, tables_dir))


def records_to_verify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose pay is far out of line with others in the same role."""
    raw = spread(table(spark, tables_dir, "payroll_raw").select("file_id", "Position", "Gross"))
    return comparisons.records_to_verify(raw, table(spark, tables_dir, "source_files"))


def lookalike_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each role, the three others whose holders' pay is distributed most alike."""
    return comparisons.lookalike_roles(payroll(spark, tables_dir).people)


def pay_populations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplemental and full-time staff, parted at the thousand dollars that divide them best."""
    return populations.pay_populations(payroll(spark, tables_dir).runs, weight="n")


def role_pay_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dollars that each base role adds to an employee's pay, other roles considered."""
    return contributions.role_pay_contributions(payroll(spark, tables_dir).runs, weight="n")


def role_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base roles by job family, with their role rows and share of pay."""
    return contributions.role_families(payroll(spark, tables_dir).role_runs_staged(), weight="n")


# ---------------------------------------------------------------- quality and publishing


def _report(spark: SparkSession, tables_dir: str, p: Payroll) -> DataFrame:
    """The quality report on the position texts of `p`, the column docs and the file catalogue."""
    return check_report(
        gold=with_contract_days(p.position_runs),
        roles=run_roles(p.position_runs),
        docs=table(spark, tables_dir, "column_docs"),
        source_files=table(spark, tables_dir, "source_files"),
        expected=p.raw,
        id_cols=("positions", "gross_pay"),
        weight="n",
    )


def check_built_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per data-quality rule with its violation count."""
    return _report(spark, tables_dir, payroll(spark, tables_dir))


def gated_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every check; only when all pass, export gold, roles and the data dictionary.

    The report is computed (and kept) before anything is written. The files of an
    export lie in a folder of their own. Once all are complete, the tables
    ``published_gold``, ``published_roles`` and ``published_dictionary`` show them
    (``inputFiles()`` lists them); a failed gate writes nothing at all.
    """
    p = payroll(spark, tables_dir)
    report_rows = _report(spark, tables_dir, p).collect()
    report = spark.createDataFrame(report_rows, "check string, violations long, passed boolean")
    if all(r["passed"] for r in report_rows):
        base = f"{work_dir(spark)}/salarium/exports/{new_version()}"
        docs = table(spark, tables_dir, "column_docs")
        export_csv(p.gold(), f"{base}/salaries_gold")
        export_csv(p.roles(), f"{base}/salary_roles")
        write_data_dictionary(docs, EXPORTED, f"{base}/data_dictionary")
        published = {
            "published_gold": publish_csv(spark, f"{base}/salaries_gold", "published_gold", GOLD_SCHEMA),
            "published_roles": publish_csv(spark, f"{base}/salary_roles", "published_roles", ROLES_SCHEMA),
            "published_dictionary": publish_csv(
                spark, f"{base}/data_dictionary", "published_dictionary", DICTIONARY_SCHEMA
            ),
        }
        switch_layers(spark, published)
    return report


def published_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export gold and roles as CSV (no gate), read both back typed; return gold as read.

    Fails when the role table doesn't read back as it was, but for empty strings,
    which CSV can't tell from NULL.
    """
    p = payroll(spark, tables_dir)
    base = f"{work_dir(spark)}/salarium/roundtrip/{new_version()}"
    export_csv(p.gold(), f"{base}/salaries_gold")
    export_csv(p.roles(), f"{base}/salary_roles")
    check_same_rows(p.roles(), read_published_csv(spark, f"{base}/salary_roles", ROLES_SCHEMA), "salary_roles")
    return read_published_csv(spark, f"{base}/salaries_gold", GOLD_SCHEMA)


def check_same_rows(expected: DataFrame, actual: DataFrame, name: str) -> None:
    """Fail unless both tables hold the same rows, in any order, an empty string counting as NULL."""

    def digest(df: DataFrame) -> tuple:
        columns = [
            F.when(F.col(c) != "", F.col(c)) if kind == "string" else F.col(c) for c, kind in df.dtypes
        ]
        # Placeholders keep a NULL from hashing like a missing column.
        parts = [x for c in columns for x in (c.isNull(), c)]
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*parts).cast("decimal(38,0)"))).first())

    if digest(expected) != digest(actual):
        raise ValueError(f"{name} does not read back as it was written")


def layers_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the layers and describe their columns, read by name in a session that didn't build them.

    One row per column: its place and type, the table's rows, non-null values and
    distinct values.
    """
    build_layers(spark, tables_dir)
    session = spark.newSession()
    session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    described = None
    for name in LAYER_NAMES:
        layer = session.table(name)
        for place, (column, kind) in enumerate(layer.dtypes, 1):
            row = column_figures(layer, column).select(
                F.lit(name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(place).alias("place"),
                F.lit(kind).alias("data_type"),
                "n_rows",
                "filled",
                "distinct_values",
            )
            described = row if described is None else described.union(row)
    return described


def column_figures(table: DataFrame, column: str) -> DataFrame:
    """One row: rows of `table`, and non-null and distinct values of `column`, which alone is read.

    Long integers are marked as bits in words of 64, so that an id of every row
    shuffles one word for up to 64 ids.
    """
    filled = F.count(column).alias("filled")
    if dict(table.dtypes)[column] != "bigint":
        return table.agg(F.count(F.lit(1)).alias("n_rows"), filled, F.count_distinct(column).alias("distinct_values"))
    bit = F.expr(f"shiftleft(1L, CAST(`{column}` & 63 AS int))")
    words = table.groupBy(F.shiftright(column, 6).alias("_word")).agg(
        F.count(F.lit(1)).alias("n_rows"), filled, F.bit_or(bit).alias("_bits")
    )
    sums = {"n_rows": F.col("n_rows"), "filled": F.col("filled"), "distinct_values": F.bit_count("_bits")}
    return words.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name) for name, c in sums.items()])


def land_bronze(
    spark: SparkSession, csv_dir: str, source_files: DataFrame, delivery: Column | None = None
) -> DataFrame:
    """Land every delivered CSV under `csv_dir` as the all-text bronze table, replacing the earlier one.

    `delivery` names the file that a line came from; see `land_raw_csv`.
    """
    return replace_table(land_raw_csv(spark, csv_dir, source_files, delivery=delivery), "bronze")


def land_new_files(
    spark: SparkSession,
    csv_dir: str,
    source_files: DataFrame,
    into: str = "landed",
    delivery: Column | None = None,
) -> DataFrame:
    """Append the catalogued files that no earlier run landed; return all landed lines.

    The catalogue table `into` grows by the lines of each run, and ``<into>_files`` by the
    files. Lines carry the number of their run and count only once its files are
    entered, so a stopped run leaves nothing behind and can be started again. Only new files
    are read, each at its ``file_name`` under `csv_dir`; one that is missing there
    fails the run. Runs on one table must not overlap.
    """
    files, number, new = f"{into}_files", 1, source_files
    if spark.catalog.tableExists(files):
        entered = spark.table(files)
        number += entered.agg(F.max("run")).first()[0]
        new = new.join(entered.select("file_id"), "file_id", "left_anti")
    new = stage(new, "new-files")
    mark = [F.lit(number).alias("run"), F.lit(new_version()).alias("attempt")]
    # One name per file delivered since the last run.
    paths = [f"{csv_dir}/{row['file_name']}" for row in new.select("file_name").collect()]
    if paths:
        append_rows(land_raw_csv(spark, paths, new, delivery=delivery).select("*", *mark), into)
    # A row without a file counts runs that find none.
    run = spark.range(1).select(F.lit(None).cast("long").alias("file_id"))
    append_rows(new.select("file_id").union(run).select("*", *mark), files)
    return landed_lines(spark, into)


def landed_lines(spark: SparkSession, into: str = "landed") -> DataFrame:
    """The lines that `land_new_files` has landed, without those of runs that were stopped."""
    if not spark.catalog.tableExists(into):
        return spark.createDataFrame([], LANDED_SCHEMA)
    complete = spark.table(f"{into}_files").select("attempt").distinct()
    return spark.table(into).join(complete, "attempt", "left_semi").drop("attempt")


# The runnable jobs, each a function of (spark, tables_dir) returning a DataFrame.
JOB_NAMES = (
    "build_layers",
    "typed_salaries",
    "salary_roles",
    "layer_row_counts",
    "payroll_summary",
    "payroll_summary_rounded",
    "dataset_card_stats",
    "role_cardinality",
    "multi_role_share",
    "contract_days_coverage",
    "suffix_counts",
    "suffix_with_other_roles",
    "compare_role_medians",
    "describe_gold",
    "sole_teacher_profile",
    "pay_histogram",
    "sole_teacher_histogram",
    "pay_tail",
    "pay_threshold_counts",
    "concentration_curve",
    "concentration_at_marks",
    "sole_teacher_vs_staff",
    "highest_paid",
    "approx_pay_quartiles",
    "role_frequency",
    "role_base_frequency",
    "top_roles_median_pay",
    "position_combinations",
    "primary_role_payroll",
    "pay_by_role_count",
    "roles_of_multi_holders",
    "pay_per_contract_day",
    "segment_day_rates",
    "sole_role_pay",
    "employer_payroll",
    "employer_role_pay",
    "identifiable_employees",
    "employer_pay_gap",
    "records_to_verify",
    "lookalike_roles",
    "pay_populations",
    "role_pay_contributions",
    "role_families",
    "apply_corrections",
    "release_changes",
    "check_built_data",
    "gated_export",
    "published_csv_roundtrip",
    "layers_by_name",
)
