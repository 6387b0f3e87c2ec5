"""Each bad input trips its rule; the clean fixture passes every rule."""

import pytest

from salarium.operators.model import Payroll, run_roles, with_contract_days
from salarium.operators.quality import check_report
from tests.fixtures import GOLDEN, raw_frame

DOCS = [
    (c, t, f"description of {c}")
    for t, cols in {
        "salaries_gold": ("employee_id", "positions", "contract_days", "gross_pay"),
        "salary_roles": ("employee_id", "role_seq", "role", "role_base", "contract_days", "role_suffix"),
    }.items()
    for c in cols
]


def report(spark, rows, docs=DOCS, headers=("Employer,Position,Gross",), expected=None, roles=None):
    p = Payroll(raw_frame(spark, rows))
    docs_df = spark.createDataFrame(docs, "column_name string, table_name string, description string")
    files = spark.createDataFrame([(h,) for h in headers], "header string")
    out = check_report(
        gold=with_contract_days(p.runs),
        roles=roles if roles is not None else run_roles(p.runs),
        docs=docs_df,
        source_files=files,
        expected=expected if expected is not None else len(rows),
        id_cols=("gross_pay", "positions"),
        weight="n",
    )
    return {r["check"]: r["violations"] for r in out.collect()}


def failing(result):
    return {k for k, v in result.items() if v}


def test_clean_fixture_passes(spark):
    assert failing(report(spark, GOLDEN)) == set()


@pytest.mark.parametrize(
    "extra,rule",
    [
        (("COACH", None), "null_pay"),
        (("COACH;", "$10.00"), "empty_role_base"),
        (("AIDE 149", "$10.00"), "contract_days_range"),
        (("AIDE 301", "$10.00"), "contract_days_range"),
        (("AIDE-0; COACH-0", "$10.00"), "multiple_dash0"),
        (("AIDE 183; CLERK 260", "$10.00"), "conflicting_days"),
    ],
)
def test_bad_row_trips_its_rule(spark, extra, rule):
    assert failing(report(spark, GOLDEN + [extra])) == {rule}


def test_range_is_inclusive(spark):
    assert failing(report(spark, GOLDEN + [("AIDE 150", "$1.00"), ("AIDE 300", "$1.00")])) == set()


def test_expected_count(spark):
    assert failing(report(spark, GOLDEN, expected=13)) == {"employee_count"}


def test_roles_must_outnumber_employees(spark):
    single = [r for r in GOLDEN if ";" not in r[0]]
    assert failing(report(spark, single)) == {"roles_outnumber"}


def test_duplicated_first_role(spark):
    p = Payroll(raw_frame(spark, GOLDEN))
    roles = run_roles(p.runs)
    doubled = roles.unionByName(roles.where("role = 'GUIDANCE 197'"))
    assert failing(report(spark, GOLDEN, roles=doubled)) == {"duplicate_first_role"}


@pytest.mark.parametrize("header", ["Employer,Position,Gross,First_Name", '"Employer","first_name","Gross"'])
def test_name_column_in_source(spark, header):
    assert failing(report(spark, GOLDEN, headers=("Employer,Position,Gross", header))) == {"name_in_source"}


def test_missing_or_blank_description(spark):
    docs = [d for d in DOCS if d[0] != "role_suffix"] + [("role_suffix", "salary_roles", "  ")]
    assert report(spark, GOLDEN, docs=docs)["undocumented_columns"] == 1
