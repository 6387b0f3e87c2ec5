"""Approximate quartiles stay within their rank tolerance of the exact ones."""

from decimal import Decimal

import pytest

from salarium import jobs


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_quartiles_within_one_percent_of_rank(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    got = jobs.approx_pay_quartiles(spark, tables_dir).first()
    rows = jobs.typed_salaries(spark, tables_dir).select("gross_pay").collect()
    values = sorted(r[0] for r in rows if r[0] is not None)
    n = len(values)
    for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        v = Decimal(repr(got[name])).quantize(Decimal("0.01"))
        positions = [i + 1 for i, x in enumerate(values) if x == v]
        assert positions, f"{name}={v} is not a pay value"
        assert any(abs(p - q * n) <= 0.01 * n for p in positions)
    assert got["p25"] <= got["p50"] <= got["p75"]
