"""Hot keys through whole jobs: one run holding most employees, one pay held by many texts."""

import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from salarium import jobs


def _tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Invented payroll: 70,000 identical stipend lines, 500 texts at one pay, a few others.
    hot = spark.range(70000).select(
        F.lit(1).cast("long").alias("file_id"),
        F.lit("NORTH").alias("Employer"),
        F.lit("COACH").alias("Position"),
        F.lit("$1,500.00").alias("Gross"),
    )
    same_pay = spark.range(500).select(
        F.lit(2).cast("long").alias("file_id"),
        F.lit("SOUTH").alias("Employer"),
        F.format_string("ROLE %04d", F.col("id")).alias("Position"),
        F.lit("$2,000.00").alias("Gross"),
    )
    others = spark.createDataFrame(
        [(3, "WEST", "TEACHER", "$90,000.00"), (3, "WEST", "AIDE 183; COACH", None)],
        "file_id long, Employer string, Position string, Gross string",
    )
    hot.unionByName(same_pay).unionByName(others).write.parquet(f"{folder}/payroll_raw.parquet")
    spark.createDataFrame(
        [(i, f"f{i}.csv", e, "Employer,Position,Gross") for i, e in ((1, "NORTH"), (2, "SOUTH"), (3, "WEST"))],
        "file_id long, file_name string, employer string, header string",
    ).write.parquet(f"{folder}/source_files.parquet")
    return folder


def test_hot_run_and_hot_pay_through_the_jobs(spark):
    tables = _tables(spark)
    emp = jobs.typed_salaries(spark, tables)
    total = 70000 + 500 + 2
    ids = emp.agg(F.min("employee_id"), F.max("employee_id"), F.count_distinct("employee_id")).first()
    assert tuple(ids) == (1, total, total)
    order = emp.where(F.col("employee_id") <= 3).orderBy("employee_id").collect()
    assert [r["positions"] for r in order] == ["TEACHER", "ROLE 0000", "ROLE 0001"]
    assert emp.where("positions = 'COACH'").count() == 70000
    edge = {r["employee_id"]: r["gross_pay"] for r in emp.where("employee_id >= 70501").collect()}
    assert edge == {70501: Decimal("1500.00"), 70502: None}  # NULL pay ranks last

    roles = jobs.salary_roles(spark, tables)
    assert roles.count() == total + 1
    summary = jobs.payroll_summary(spark, tables).first()
    assert (summary["employees"], summary["median_pay"]) == (total, Decimal("1500.00"))
    by_employer = {r["employer"]: r["employees"] for r in jobs.employer_payroll(spark, tables).collect()}
    assert by_employer == {"NORTH": 70000, "SOUTH": 500, "WEST": 2}
