"""Plans stay in the JVM and never put employee rows through one task."""

import re

import pytest

from salarium import jobs
from salarium.operators import corrections, model
from salarium.operators.model import Payroll

PLAN_JOBS = [
    "payroll_summary_rounded",
    "role_frequency",
    "primary_role_payroll",
    "pay_histogram",
    "concentration_curve",
    "top_roles_median_pay",
    "check_built_data",
]


@pytest.fixture
def plan_text(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain(mode="formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_udf(spark, data_root, plan_text, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_scan_prunes_columns(spark, data_root, plan_text):
    df = jobs.approx_pay_quartiles(spark, f"{data_root}/sf0.001")
    text = plan_text(df)
    assert "ReadSchema: struct<Gross:string>" in text


def test_ids_window_is_partitioned_by_bucket(spark, data_root, plan_text):
    text = plan_text(jobs.payroll(spark, f"{data_root}/sf0.001").keyed)
    # The ranges of the employee order are stored with the runs, never sampled again, and
    # the window runs per range; the only single-partition exchange carries their totals.
    assert "rangepartitioning" not in text
    assert "hashpartitioning(_b" in text


@pytest.mark.parametrize("name", ["lookalike_roles", "segment_day_rates", "describe_gold", "primary_role_payroll"])
def test_reports_without_ids_number_no_employees(spark, data_root, monkeypatch, name):
    monkeypatch.setattr(Payroll, "_stored", lambda self, label, build: pytest.fail(f"{name} needs no {label}"))
    assert getattr(jobs, name)(spark, f"{data_root}/sf0.001").count() > 0


@pytest.mark.parametrize("layer", ["employees", "roles"])
def test_layers_of_numbered_employees_shuffle_no_text(spark, data_root, plan_text, layer):
    text = plan_text(getattr(jobs.payroll(spark, f"{data_root}/sf0.001"), layer)())
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", text)
    assert not [columns for columns in shuffled if "positions" in columns or "role" in columns]


@pytest.mark.parametrize("name", ["build_layers", "apply_corrections", "published_csv_roundtrip", "check_built_data", "gated_export"])
def test_row_level_tables_group_no_employees(spark, data_root, monkeypatch, name):
    monkeypatch.setattr(model, "collapse_runs", lambda typed: pytest.fail(f"{name} groups employees by their pay"))
    assert getattr(jobs, name)(spark, f"{data_root}/sf0.001").count() > 0
