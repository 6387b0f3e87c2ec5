"""Reports that compare pay, against plain recounts of the same employees."""

from bisect import bisect_right
from collections import defaultdict
from fractions import Fraction
from math import log
from statistics import median

import pytest

from salarium import jobs
from salarium.functions import parse_money, trim_spaces
from salarium.operators import comparisons
from salarium.operators.model import run_roles, type_payroll


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def people(spark, folder):
    """Employees as (file_id, employer, positions, pay, role rows), the roles split by the table job's own code."""
    raw = spark.read.parquet(f"{folder}/payroll_raw.parquet")
    files = spark.read.parquet(f"{folder}/source_files.parquet").select("file_id", "employer")
    roles = defaultdict(list)
    for r in run_roles(type_payroll(raw).select("positions").distinct()).orderBy("role_seq").collect():
        roles[r.positions].append((r.role_base, r.role_suffix))
    rows = raw.select("file_id", "Position", "Gross").join(files, "file_id", "left").select(
        "file_id", "employer", trim_spaces("Position").alias("positions"), parse_money("Gross").alias("pay")
    )
    return [(*r, roles[r.positions] if r.positions is not None else []) for r in rows.collect()]


def test_employer_pay_gap(spark, folder, people):
    by_role, by_employer = defaultdict(list), defaultdict(list)
    for _, employer, _, pay, roles in people:
        if pay is not None:
            role = roles[0][0] if roles else None
            by_role[role].append(float(pay))
            by_employer[employer].append((float(pay), role))
    usual = {k: sum(v) / len(v) for k, v in by_role.items()}
    everyone = sum(map(sum, by_role.values())) / sum(map(len, by_role.values()))
    rows = jobs.employer_pay_gap(spark, folder).collect()
    assert len(rows) == len(by_employer)
    for r in rows:
        pays = by_employer[r.employer]
        mean, expected = sum(p for p, _ in pays) / len(pays), sum(usual[k] for _, k in pays) / len(pays)
        assert r.employees == len(pays)
        assert (r.mean_pay, r.gap, r.gap_from_roles, r.gap_from_pay) == pytest.approx(
            (mean, mean - everyone, expected - everyone, mean - expected), abs=0.005
        )


def test_records_to_verify(spark, folder, people):
    groups = defaultdict(list)
    for _, _, _, pay, roles in people:
        if pay is not None and pay > 0:
            groups[roles[0] if roles else (None, None)].append(float(pay))
    typical = {k: median(v) for k, v in groups.items()}
    spread = {k: median(abs(log(p / typical[k])) for p in v) for k, v in groups.items()}
    expected = []
    for file, employer, positions, pay, roles in people:
        key = roles[0] if roles else (None, None)
        if pay is None:
            continue
        far = abs(log(float(pay) / typical[key])) if pay > 0 else None
        if far is None or far > 5 * spread[key]:
            times = round(far / spread[key], 6) if far is not None and spread[key] else None
            usual = round(typical[key], 4) if key in typical else None
            expected.append((file, employer, positions, pay, usual, times))
    got = [
        (*tuple(r)[:4], *[None if x is None else round(x, n) for x, n in ((r.typical_pay, 4), (r.times_spread, 6))])
        for r in jobs.records_to_verify(spark, folder).collect()
    ]
    assert expected and sorted(got, key=str) == sorted(expected, key=str)


def nearest_roles(pay: dict, places: int = 3) -> set:
    """The most alike roles by comparing all pairs at every amount, in exact fractions."""
    pay = {k: sorted(v) for k, v in pay.items()}
    found = set()
    for a, x in pay.items():
        others = []
        for b, y in pay.items():
            if a != b:
                apart = max(abs(Fraction(bisect_right(x, p), len(x)) - Fraction(bisect_right(y, p), len(y))) for p in {*x, *y})
                others.append((apart, -len(y), b))
        found |= {(a, i, b, round(float(d), 9), len(x), -n) for i, (d, n, b) in enumerate(sorted(others)[:places], 1)}
    return found


def test_lookalike_roles(spark, folder, people):
    pay = defaultdict(list)
    for _, _, _, amount, roles in people:
        if amount is not None and len(roles) == 1 and roles[0][1] is None:
            pay[roles[0][0]].append(amount)
    got = {(r[0], r[1], r[2], round(r[3], 9), r[4], r[5]) for r in jobs.lookalike_roles(spark, folder).collect()}
    assert got == nearest_roles(pay)


def test_roles_are_compared_only_where_they_may_be_farthest_apart(spark, monkeypatch):
    kept, store = {}, comparisons.stage
    monkeypatch.setattr(comparisons, "stage", lambda df, label: kept.setdefault(label, store(df, label)))
    runs = spark.range(6000).selectExpr(
        "IF(id % 2 = 0, 'A', 'B') AS positions", "CAST(id * (1 + id % 2) AS decimal(12,2)) AS gross_pay", "1L AS n"
    )
    assert [r.distance for r in comparisons.lookalike_roles(runs).collect()] == [0.5, 0.5]
    (pair,) = kept["likely-pairs"].collect()
    assert 0 < len(pair.stretches) < comparisons.CUTS / 10


def test_few_and_equal_roles(spark):
    rows = [("A", 1, 2), ("B", 1, 4), ("C", 1, 4), ("D", 9, 1), ("E-0", 1, 1), ("A;B", 1, 1), (None, 1, 1), ("F", None, 1)]
    runs = spark.createDataFrame(rows, "positions string, gross_pay int, n long").selectExpr(
        "positions", "CAST(gross_pay AS decimal(12,2)) AS gross_pay", "n"
    )
    got = {(r.role_base, r.place): (r.like_role, r.distance) for r in comparisons.lookalike_roles(runs).collect()}
    assert got["A", 1] == ("B", 0.0) and got["A", 2] == ("C", 0.0) and got["A", 3] == ("D", 1.0)
    assert got["D", 1] == ("B", 1.0) and got["D", 3] == ("A", 1.0) and len(got) == 12
    assert comparisons.lookalike_roles(runs.limit(0)).count() == 0
    assert comparisons.lookalike_roles(runs.where("positions = 'A'")).count() == 0
