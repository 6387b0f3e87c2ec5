"""Operators give the same answers on stored row-level tables as on runs."""

import tempfile

import pytest

from salarium.operators import distribution as dist
from salarium.operators import roles as rol
from salarium.operators.model import Payroll, gold, run_roles, salary_roles, with_role_count
from salarium.sources import export_csv, read_published_csv
from tests.fixtures import GOLDEN, raw_frame

GOLD = "employee_id bigint, positions string, contract_days int, gross_pay decimal(12,2)"
ROLES = "employee_id bigint, role_seq bigint, role string, role_base string, contract_days int, role_suffix string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_published_tables_answer_like_runs(spark):
    p = Payroll(raw_frame(spark, GOLDEN * 3 + [("TEACHER; COACH", "$7.00"), ("AIDE 183", None)]))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    emp = read_published_csv(spark, export_csv(gold(p.keyed), f"{folder}/gold"), GOLD)
    roles = read_published_csv(spark, export_csv(salary_roles(p.keyed), f"{folder}/roles"), ROLES)
    role_pay = rol.attach_pay(roles, emp)
    emp_counted = with_role_count(emp)
    runs, role_runs = p.runs, run_roles(p.runs)

    assert rows(rol.role_frequency(roles)) == rows(rol.role_frequency(role_runs, weight="n"))
    assert rows(rol.top_roles_median_pay(role_pay)) == rows(rol.top_roles_median_pay(role_runs, weight="n"))
    assert rows(rol.primary_role_payroll(role_pay, emp)) == rows(rol.primary_role_payroll(role_runs, runs, weight="n"))
    assert rows(rol.pay_by_role_count(emp_counted)) == rows(rol.pay_by_role_count(with_role_count(runs), weight="n"))
    assert rows(rol.pay_per_contract_day(role_pay)) == rows(rol.pay_per_contract_day(role_runs, weight="n"))
    assert rows(dist.payroll_summary(emp)) == rows(dist.payroll_summary(runs, weight="n"))
    assert rows(dist.pay_histogram(emp)) == rows(dist.pay_histogram(runs, weight="n"))
    (flat,) = rows(dist.describe_numeric(emp, ["gross_pay"]))
    (weighted,) = rows(dist.describe_numeric(runs, ["gross_pay"], weight="n"))
    assert flat[:2] == weighted[:2]
    assert flat[2:] == pytest.approx(weighted[2:], rel=1e-12)  # sums of doubles in another order
