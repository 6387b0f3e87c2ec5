"""The twelve-employee fixture through the model and every analysis."""

from decimal import Decimal

import pytest

from salarium.operators import distribution as dist
from salarium.operators import roles as rol
from salarium.operators.card import dataset_card_stats
from salarium.operators.model import Payroll, run_roles, with_contract_days, with_role_count
from tests.fixtures import GOLDEN, GOLDEN_GOLD, raw_frame


@pytest.fixture(scope="module")
def golden(spark):
    return Payroll(raw_frame(spark, GOLDEN))


def test_gold_table(golden):
    rows = sorted(tuple(r) for r in golden.gold().collect())
    assert rows == [(i, p, d, Decimal(g)) for i, p, d, g in GOLDEN_GOLD]


def test_role_table(golden):
    roles = golden.roles().orderBy("employee_id", "role_seq").collect()
    assert len(roles) == 17
    assert len({r["role"] for r in roles}) == 12
    first = [(r["role_seq"], r["role"], r["role_base"]) for r in roles if r["employee_id"] == 8]
    assert first == [(1, "SUB-CLAS", "SUB-CLAS"), (2, "INT-AIDE", "INT-AIDE"), (3, "FOOD-SVC", "FOOD-SVC")]


def test_summary(golden):
    row = dist.payroll_summary(golden.runs, "n").first()
    assert row["employees"] == 12
    assert row["total_payroll"] == Decimal("788801")
    assert row["median_pay"] == 50800.0
    assert row["max_pay"] == Decimal("250000.00")


def test_card(golden):
    row = dataset_card_stats(golden.keyed, run_roles(golden.keyed)).first()
    assert row["total_pay"] == Decimal("788800.51")
    assert row["median_pay"] == Decimal("50800.00")
    assert (row["role_rows"], row["distinct_roles"]) == (17, 12)
    assert (row["multi_role"], row["with_days"]) == (4, 3)
    assert (row["dash0_rows"], row["dash0_employees"], row["dash0_with_others"]) == (1, 1, 1)
    assert (row["median_teacher_dash0"], row["median_teacher"]) == (
        Decimal("5000.00"),
        Decimal("100000.00"),
    )


def test_quartiles_interpolate(golden):
    row = dist.describe_numeric(golden.runs, ["gross_pay"], weight="n").first()
    assert (row["p25"], row["p50"], row["p75"]) == (4125.0, 50800.0, 101125.125)
    assert row["count"] == 12


def test_tail_and_thresholds(golden):
    assert dist.pay_tail(golden.runs, weight="n").first()["n_above"] == 1
    t = dist.pay_threshold_counts(golden.runs, weight="n").first()
    assert (t["under_5k"], t["under_25k"], t["over_100k"]) == (3, 4, 4)


def test_concentration_marks(golden):
    rows = {r["mark"]: r for r in dist.concentration_at(golden.keyed).collect()}
    assert round(rows[25]["pct_payroll"], 6) == 59.926495
    assert round(rows[50]["pct_payroll"], 6) == 90.986314


def test_concentration_curve_ends_at_100(golden):
    rows = dist.concentration_curve(golden.keyed).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 13))
    assert rows[-1]["pct_employees"] == 100.0
    assert round(rows[-1]["pct_payroll"], 9) == 100.0


def test_sole_teachers(golden):
    pays = sorted(r["gross_pay"] for r in rol.sole_role_pay(with_role_count(golden.keyed)).collect())
    assert pays == [Decimal("80000.01"), Decimal("100000.00")]
    med = dist.pay_median(rol.sole_role_rows(with_role_count(golden.runs)), "n").first()["median"]
    assert med == Decimal("90000.005")


def test_primary_role_payroll(golden):
    top = rol.primary_role_payroll(run_roles(golden.runs), golden.runs, weight="n").first()
    # TEACHER-0 as a first role counts toward TEACHER: -0 first roles stay in.
    assert (top["role"], top["employees"], top["total_pay"]) == ("TEACHER", 4, Decimal("289500.51"))
    assert top["pct_payroll"] == pytest.approx(100 * 289500.51 / 788800.51, rel=1e-12)


def test_pay_by_role_count(golden):
    rows = [tuple(r) for r in rol.pay_by_role_count(with_role_count(golden.runs), "n").collect()]
    assert rows == [(1, 8, 50800.0), (2, 3, 104500.5), (3, 1, 25000.0)]


def test_pay_per_contract_day(golden):
    rows = {r["contract_days"]: r["per_day"] for r in rol.pay_per_contract_day(run_roles(golden.runs), "n").collect()}
    assert rows == {183: 200.0, 197: 600.0, 260: 250.0}


def test_histogram_sums_to_count(golden):
    bins = dist.pay_histogram(golden.runs, bins=70, clip=165000, weight="n").collect()
    assert len(bins) == 70
    assert sum(b["n"] for b in bins) == 12
    assert bins[-1]["n"] == 1  # the capped maximum lands in the last bin


def test_highest_paid(golden):
    rows = dist.highest_paid_runs(with_contract_days(golden.keyed), n=3).collect()
    assert [r["employee_id"] for r in rows] == [1, 2, 3]
    assert rows[1]["contract_days"] == 197
    assert rows == dist.highest_paid(golden.gold(), n=3).collect()


def test_describe_defaults_to_numeric_columns(golden):
    described = [r["column"] for r in dist.describe_numeric(golden.gold()).collect()]
    assert described == ["employee_id", "contract_days", "gross_pay"]


def test_histogram_single_value(spark):
    p = Payroll(raw_frame(spark, [("A", "$5.00"), ("B", "$5.00")]))
    bins = dist.pay_histogram(p.runs, bins=70, weight="n").collect()
    assert [(b["bin"], b["bin_lo"], b["bin_hi"], b["n"]) for b in bins] == [(0, 5.0, 5.0, 2)]


def test_no_pay_gives_null_medians_and_no_bins(spark):
    p = Payroll(raw_frame(spark, [("A", None), (None, None)]))
    row = dist.payroll_summary(p.runs, "n").first()
    assert (row["employees"], row["total_payroll"], row["median_pay"], row["max_pay"]) == (2, None, None, None)
    assert dist.pay_histogram(p.runs, weight="n").count() == 0
    assert [tuple(r) for r in p.gold().orderBy("employee_id").collect()] == [(1, "A", None, None), (2, None, None, None)]


def test_row_level_operators_agree_with_runs(spark, golden):
    from salarium.operators.model import assign_employee_id, decompose_roles, explode_roles, model_gold

    emp = assign_employee_id(golden.typed)
    roles = decompose_roles(explode_roles(emp))
    assert sorted(map(tuple, model_gold(emp, roles).collect())) == sorted(map(tuple, golden.gold().collect()))
    assert sorted(map(tuple, roles.collect())) == sorted(map(tuple, golden.roles().collect()))


def test_explode_roles_other_separator(spark):
    from salarium.operators.model import explode_roles

    emp = spark.createDataFrame([(1, "A|B||C")], "employee_id long, positions string")
    assert [r["role"] for r in explode_roles(emp, sep="|").orderBy("role_seq").collect()] == ["A", "B", "", "C"]


def test_ranked_median_equals_aggregated(golden):
    by_rank = dist.payroll_summary(golden.keyed, "n", ranked=True).first()
    aggregated = dist.payroll_summary(golden.runs, "n").first()
    assert by_rank == aggregated
    q = dist.rank_percentiles(golden.keyed, [0.25, 0.5, 0.75]).first()
    assert (q["p25"], q["p50"], q["p75"]) == (Decimal("4125"), Decimal("50800"), Decimal("101125.125"))
