"""Money and role parsing agree with straightforward Python versions of their rules
on many generated strings, odd characters included."""

import random
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from salarium.functions import contract_days, is_wellformed_money, money_text, role_base, role_suffix

SPACES = "".join(ch for ch in map(chr, range(0x3001)) if unicodedata.category(ch) == "Zs")


def py_trim(s: str) -> str:
    return s.strip(SPACES)


def py_money(s: str):
    """(well_formed, value) by the rules: trim, drop $ and commas, sign, <= 10 integer digits."""
    t = py_trim(s).replace("$", "").replace(",", "")
    m = re.fullmatch(r"([+-]?)(\d*)(?:\.(\d*))?", t)
    if not m or not (m.group(2) or m.group(3)) or len(m.group(2)) > 10:
        return False, None
    value = Decimal(t if not t.endswith(".") else t[:-1] or "0")
    return True, value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def py_role(role: str):
    m = re.search(r" ([0-9]{3})\Z", role)
    days = int(m.group(1)) if m else None
    base = re.sub(r" [0-9]{3}\Z", "", role)
    base = py_trim(re.sub(r"-0\Z", "", base))
    return base, days, "-0" if role.endswith("-0") else None


def test_money_rules(spark):
    rnd = random.Random(5)
    alphabet = ["$", ",", ".", "-", "+", " ", " ", "\t", "1", "2", "0", "9", "5", "a", "e", "(", ")"]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 9))) for _ in range(600)]
    texts += [f"${rnd.randint(0, 10**11):,}.{rnd.randint(0, 999)}" for _ in range(200)]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    ok = is_wellformed_money("v")
    out = df.select(
        "v",
        ok.alias("ok"),
        F.when(ok & (F.length(F.regexp_extract(money_text("v"), r"^[+-]?0*([0-9]*)", 1)) <= 10),
               money_text("v").cast("decimal(20,2)")).alias("value"),
    ).collect()
    for row in out:
        well, value = py_money(row["v"])
        assert row["ok"] == well, row["v"]
        if well:
            assert row["value"] == value, row["v"]


def test_role_rules(spark):
    rnd = random.Random(9)
    parts = ["AIDE", "TEACHER", " ", "-0", "0", "-", "183", "2600", "007", "\t", " ", "É", "9"]
    roles = ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 5))) for _ in range(800)]
    df = spark.createDataFrame([(r,) for r in roles], "v string")
    out = df.select(
        "v", role_base("v").alias("b"), contract_days("v").alias("d"), role_suffix("v").alias("s")
    ).collect()
    for row in out:
        assert (row["b"], row["d"], row["s"]) == py_role(row["v"]), repr(row["v"])
