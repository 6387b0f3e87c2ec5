"""Column expressions: trimming, money parsing and role parts."""

from decimal import Decimal

import pytest

from salarium.functions import (
    contract_days,
    parse_money,
    position_pieces,
    role_base,
    role_count,
    role_suffix,
    trim_spaces,
)
from salarium.functions.text import header_name


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("$1.005", Decimal("1.01")),
        ("-$12.50", Decimal("-12.50")),
        ("1,2,3", Decimal("123.00")),
        ("$1,500", Decimal("1500.00")),
        ("$1234,56.00", Decimal("123456.00")),
        ("$1,234.565", Decimal("1234.57")),
        (" $80,000.01 ", Decimal("80000.01")),
        ("$0.00", Decimal("0.00")),
        ("+5", Decimal("5.00")),
        (".5", Decimal("0.50")),
        ("7.", Decimal("7.00")),
        ("-1.005", Decimal("-1.01")),
        ("9999999999.99", Decimal("9999999999.99")),
        (None, None),
    ],
)
def test_parse_money(spark, text, expected):
    assert one(spark, parse_money("v"), text) == expected


@pytest.mark.parametrize(
    "text", ["$", "N/A", "($5.00)", "$12,345,678,901.00", "", "1.2.3", "1e5", "$12.50\t", "- 5", "."]
)
def test_malformed_money_fails_the_job(spark, text):
    with pytest.raises(Exception, match="malformed pay text"):
        one(spark, parse_money("v"), text)


def test_trim_keeps_tabs_and_strips_unicode_spaces(spark):
    assert one(spark, trim_spaces("v"), "   AIDE\t　 ") == "AIDE\t"
    assert one(spark, trim_spaces("v"), None) is None


@pytest.mark.parametrize(
    "role,base,days,suffix",
    [
        ("AIDE 260", "AIDE", 260, None),
        ("AIDE-0", "AIDE", None, "-0"),
        ("AIDE 260-0", "AIDE 260", None, "-0"),
        ("AIDE-0 260", "AIDE", 260, None),
        ("AIDE 2600", "AIDE 2600", None, None),
        ("AIDE 007", "AIDE", 7, None),
        ("260", "260", None, None),
        ("-0", "", None, "-0"),
        ("AIDE-0-0", "AIDE-0", None, "-0"),
        ("", "", None, None),
        ("AIDE 183\t", "AIDE 183\t", None, None),
        ("Teacher 185", "Teacher", 185, None),
    ],
)
def test_role_parts(spark, role, base, days, suffix):
    row = (
        spark.createDataFrame([(role,)], "v string")
        .select(role_base("v").alias("b"), contract_days("v").alias("d"), role_suffix("v").alias("s"))
        .first()
    )
    assert (row["b"], row["d"], row["s"]) == (base, days, suffix)


@pytest.mark.parametrize(
    "positions,pieces",
    [
        ("A;;B", ["A", "", "B"]),
        ("A;", ["A", ""]),
        ("A; A", ["A", " A"]),
        ("A; B", ["A", " B"]),
        (None, None),
    ],
)
def test_position_pieces(spark, positions, pieces):
    assert one(spark, position_pieces("v"), positions) == pieces
    assert one(spark, role_count("v"), positions) == (len(pieces) if pieces else 0)


@pytest.mark.parametrize(
    "field,name",
    [('\ufeff"Employer"', "employer"), (" First_Name ", "first_name"), ('"NAME"', "name")],
)
def test_header_name(spark, field, name):
    assert one(spark, header_name("v"), field) == name


@pytest.mark.parametrize(
    "value,cents",
    [("1.015", "1.01"), ("-1.015", "-1.01"), ("90000.005", "90000.00"), ("33164.395", "33164.39"), ("7", "7.00")],
)
def test_truncated_cents(spark, value, cents):
    from salarium.operators.common import truncated_cents

    got = spark.createDataFrame([(Decimal(value),)], "v decimal(38,4)").select(truncated_cents("v")).first()[0]
    assert got == Decimal(cents)
