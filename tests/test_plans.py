"""Distributed ordering, exact percentiles and run expansion against brute force."""

import random
import zlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salarium.operators.distribution import concentration_curve
from salarium.operators.model import Payroll, collapse_runs, key_runs, type_payroll
from salarium.plans import exact_percentiles, expand_runs, spread
from tests.fixtures import raw_frame


def _rows(seed, n):
    rnd = random.Random(seed)
    roles = ["TEACHER", "COACH", "AIDE 183", "SUB-CLAS; TUTOR", "TEACHER-0; COACH", "", None]
    out = []
    for _ in range(n):
        pay = rnd.choice([None, "$1,500.00", "$0.00", "-$12.50", f"${rnd.randint(0, 200000)}.{rnd.randint(0, 99):02d}"])
        out.append((rnd.choice(roles), pay))
    return out


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_ids_are_gapless_and_ordered_at_any_bucket_count(spark, buckets):
    rows = _rows(7, 400)
    runs = collapse_runs(type_payroll(raw_frame(spark, rows)))
    keyed = key_runs(runs, n_buckets=buckets)
    emp = expand_runs(keyed).select("employee_id", "positions", "gross_pay").collect()
    assert sorted(r["employee_id"] for r in emp) == list(range(1, len(rows) + 1))

    def key(r):
        pay, pos = r["gross_pay"], r["positions"]
        return (pay is None, -(pay or 0), pos is None, (pos or "").encode("utf-8"))

    by_id = sorted(emp, key=lambda r: r["employee_id"])
    assert by_id == sorted(emp, key=key)


def test_runs_are_cut_where_tasks_meet(spark):
    df = spark.createDataFrame([(5, 1, 23), (40, 24, 1), (7, 25, 0)], "v int, first_id long, n long")
    out = expand_runs(df, partitions=3).withColumn("task", F.spark_partition_id()).collect()
    assert [r["employee_id"] for r in out] == list(range(1, 25))  # in id order
    assert [r["v"] for r in out] == [5] * 23 + [40]
    assert [r["task"] for r in out] == [0] * 8 + [1] * 8 + [2] * 8
    assert expand_runs(df.where("v = 0"), partitions=3).count() == 0


def test_long_and_short_runs_give_even_tasks(spark):
    """Many runs of 60,000 members beside many of one, as common pay steps stand beside rare ones."""
    long = spark.range(20).selectExpr("id * 60000 + 1 first_id", "60000L n")
    short = spark.range(300_000).selectExpr("1200001 + id first_id", "1L n")
    ids = expand_runs(long.union(short), partitions=10)
    tasks = ids.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.count_distinct("employee_id").alias("ids"))
    assert [(r["n"], r["ids"]) for r in tasks.collect()] == [(150_000, 150_000)] * 10


def _interp(values, q):
    values = sorted(values)
    pos = q * (len(values) - 1)
    lo, hi = int(pos // 1), -int(-pos // 1)
    return values[lo] + (values[hi] - values[lo]) * Decimal(str(pos - lo))


def test_exact_percentiles_match_brute_force(spark):
    rnd = random.Random(3)
    data = [
        (rnd.choice("abc"), Decimal(rnd.randint(-500, 5000)) / 100, rnd.randint(1, 4))
        for _ in range(300)
    ] + [("d", None, 2)]
    df = spark.createDataFrame(data, "g string, v decimal(12,2), w long")
    got = {
        r["g"]: r
        for r in exact_percentiles(
            df, "v", [0.25, 0.5, 0.75], by=["g"], weight="w"
        ).collect()
    }
    assert set(got) == {"a", "b", "c"}
    for g in "abc":
        values = [v for k, v, w in data if k == g and v is not None for _ in range(w)]
        assert got[g]["n"] == len(values)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert got[g][name] == _interp(values, q)


def test_ungrouped_median_of_two(spark):
    df = spark.createDataFrame([(Decimal("1.01"),), (Decimal("1.02"),)], "v decimal(12,2)")
    assert exact_percentiles(df, "v", [0.5]).first()["p50"] == Decimal("1.015")


def test_concentration_matches_serial_running_sum(spark):
    rows = _rows(11, 300)
    p = Payroll(raw_frame(spark, rows))
    curve = {r["rank"]: r["pct_payroll"] for r in concentration_curve(p.keyed).collect()}
    emp = sorted(p.employees().collect(), key=lambda r: r["employee_id"])
    total = sum(r["gross_pay"] for r in emp if r["gross_pay"] is not None)
    running = Decimal(0)
    for r in emp:
        running += r["gross_pay"] or 0
        assert curve[r["employee_id"]] == pytest.approx(float(100 * running / total), rel=1e-12)


def test_one_pay_with_many_positions_spreads_over_buckets(spark):
    from salarium.operators.model import employee_order
    from salarium.plans import range_buckets

    # Invented: 400 distinct position texts all paid the same, plus a few others.
    rows = [(f"ROLE {i:04d}", "$1,500.00") for i in range(400)] + [("TEACHER", "$90,000.00"), ("AIDE", None)]
    runs = collapse_runs(type_payroll(raw_frame(spark, rows)))
    buckets = range_buckets(runs, employee_order(), "_b", 8)
    sizes = [r["count"] for r in buckets.groupBy("_b").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 120
    keyed = key_runs(runs, n_buckets=8).collect()
    order = sorted(keyed, key=lambda r: r["first_id"])
    assert [r["positions"] for r in order][:2] == ["TEACHER", "ROLE 0000"]
    assert order[-1]["positions"] == "AIDE"
    assert [r["first_id"] for r in order] == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ids_and_percentiles_over_many_runs(spark, reuse):
    """More distinct runs than range sampling looks at, so that bounds differ between samples."""
    runs = spark.range(60_000).selectExpr(
        "cast(id * 7919 % 50000 / 4 AS decimal(12,2)) gross_pay", "concat('ROLE ', id) positions", "1 + id % 3 n"
    )
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        keyed = key_runs(runs, n_buckets=40).orderBy("first_id").collect()
        medians = exact_percentiles(runs.withColumn("g", F.expr("crc32(positions) % 5")), "gross_pay", [0.5], by=["g"], weight="n")
        medians = {r["g"]: (r["n"], r["p50"]) for r in medians.collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    following = 1
    for r in keyed:
        assert r["first_id"] == following
        following += r["n"]
    values = {g: [] for g in range(5)}
    for r in keyed:
        values[zlib.crc32(r["positions"].encode()) % 5] += [r["gross_pay"]] * r["n"]
    assert medians == {g: (len(v), _interp(v, 0.5)) for g, v in values.items()}


def test_percentiles_keep_a_null_group(spark):
    df = spark.createDataFrame(
        [(None, Decimal("1.00")), (None, Decimal("3.00")), ("a", Decimal("2.00"))], "g string, v decimal(12,2)"
    )
    got = {r["g"]: r["p50"] for r in exact_percentiles(df, "v", [0.5], by=["g"]).collect()}
    assert got == {None: Decimal("2.0000"), "a": Decimal("2.0000")}


def test_percentiles_gather_only_values_near_the_wanted_ranks(spark, capsys):
    values = spark.range(1000).withColumnRenamed("id", "v")
    median = exact_percentiles(values, "v", [0.5])
    median.explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")  # shuffled after most values are gone
    assert median.first().p50 == 499.5


def test_inputs_with_a_split_for_every_core_are_not_shuffled(spark):
    wide = spark.range(0, 100, 1, spark.sparkContext.defaultParallelism)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "500")
    try:
        assert spread(wide) is wide
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
