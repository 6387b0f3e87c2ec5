"""Reports that compare employers, populations and roles, on small invented payrolls."""

from decimal import Decimal

import pytest

from salarium.operators import contributions, populations
from salarium.operators.model import run_roles

RAW = "file_id long, Position string, Gross string"


def brute_threshold(pay: list[int]) -> int | None:
    """The best threshold by trying all of them (whole dollars, compared as exact fractions)."""
    from fractions import Fraction

    def error(side):
        mean = Fraction(sum(side), len(side))
        return sum((x - mean) ** 2 for x in side)

    found = []
    for t in range(min(pay) // 1000 * 1000, max(pay) + 1001, 1000):
        low, high = [x for x in pay if x < t], [x for x in pay if x >= t]
        if low and high:
            found.append((error(low) + error(high), t))
    return min(found)[1] if found else None


@pytest.mark.parametrize(
    "pay",
    [
        [1500, 1500, 2500, 60000, 80000, 81000, 300000],
        [0, 1000, 2000],  # two thresholds are equally good
        [-2500, -1, 0, 999, 1000],
        [5, 7, 999],  # no threshold lies between
        [3000],
    ],
)
def test_pay_populations(spark, pay):
    emp = spark.createDataFrame([(Decimal(p),) for p in pay] + [(None,)], "gross_pay decimal(12,2)")
    rows = {r["population"]: r for r in populations.pay_populations(emp).collect()}
    threshold = brute_threshold(pay)
    if threshold is None:
        assert rows == {}
        return
    low = [p for p in pay if p < threshold]
    assert {r["threshold"] for r in rows.values()} == {threshold}
    assert (rows["lower"]["employees"], rows["upper"]["employees"]) == (len(low), len(pay) - len(low))
    assert rows["lower"]["total_pay"] == sum(low)
    assert rows["lower"]["pct_employees"] == pytest.approx(100 * len(low) / len(pay))
    assert sum(r["pct_payroll"] for r in rows.values()) == pytest.approx(100)


def test_role_pay_contributions(spark):
    paid = spark.createDataFrame(
        [("T", "100", 3), ("T; C", "130", 2), ("C 180;C-0", "30", 1), ("X;Y", "50", 4), (None, "9", 1), ("Z", None, 1)],
        "positions string, pay string, n long",
    ).selectExpr("positions", "CAST(pay AS decimal(12,2)) AS gross_pay", "n")
    rows = {r["role_base"]: (r["employees"], r["amount"]) for r in contributions.role_pay_contributions(paid, "n").collect()}
    assert {k: v[0] for k, v in rows.items()} == {"T": 5, "C": 3, "X": 4, "Y": 4}
    assert {k: v[1] for k, v in rows.items()} == pytest.approx({"T": 100, "C": 30, "X": 25, "Y": 25})
    assert contributions.role_pay_contributions(paid.limit(0), "n").count() == 0


def test_role_families(spark):
    paid = spark.createDataFrame(
        [("Teacher; BUS DRIVER", 100.0, 2), ("BAND DIR", 7.0, 1), ("99", None, 1), ("AIDE – SPECIAL ED", 1.0, 1)],
        "positions string, gross_pay double, n long",
    )
    rows = {r["role_base"]: (r["family"], r["role_rows"], r["payroll"]) for r in contributions.role_families(run_roles(paid), "n").collect()}
    assert rows == {
        "Teacher": ("Instruction", 2, 100.0),
        "BUS DRIVER": ("Transport", 2, 100.0),
        "BAND DIR": ("Activities", 1, 7.0),
        "99": ("Other", 1, None),
        "AIDE – SPECIAL ED": ("Instruction", 1, 1.0),
    }
