"""Files delivered again, and landing only what is new, on small invented payrolls."""

import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salarium import jobs
from salarium.sources import append_rows, replace_table

RAW = "file_id long, Employer string, Position string, Gross string"
FIRST = [(1, "N", "A", "$1"), (1, "N", "A", "$1"), (2, "S", "B 180", "$2"), (3, "S", None, None)]
# File 1 loses an employee, file 2 has unreadable pay (made up for this test), file 4 is new.
AGAIN = [(1, "N", "A", "$1"), (2, "S", "B 180", "$9"), (2, "S", "C", "9 or so"), (4, "W", "D", None)]


def write(spark, folder, first, again):
    spark.createDataFrame(first, RAW).write.parquet(f"{folder}/payroll_raw.parquet")
    spark.createDataFrame(again, RAW).write.parquet(f"{folder}/payroll_resent.parquet")
    return str(folder)


def test_corrections_replace_whole_files(spark, tmp_path):
    folder = write(spark, tmp_path, FIRST, AGAIN)
    rows = [tuple(r) for r in jobs.apply_corrections(spark, folder).orderBy("employee_id").collect()]
    assert rows == [(1, "B 180", 180, Decimal(2)), (2, "A", None, Decimal(1)), (3, "D", None, None), (4, None, None, None)]
    assert [tuple(r) for r in spark.table("quarantine").collect()] == [(2, "S", "C", "9 or so")]
    assert spark.table("bronze").count() == 4
    changes = {tuple(r) for r in jobs.release_changes(spark, folder).collect()}
    assert changes == {("A", None, Decimal(1), 2, 1), ("D", None, None, 0, 1)}


def test_unreadable_pay_that_stays_replaces_nothing(spark, tmp_path):
    replace_table(spark.range(7), "salaries_gold")
    folder = write(spark, tmp_path, [*FIRST, (5, "N", "A", "none")], AGAIN)
    with pytest.raises(Exception, match="malformed pay"):
        jobs.apply_corrections(spark, folder)
    assert spark.table("salaries_gold").count() == 7


def test_only_new_files_are_landed(spark, tmp_path):
    header = "Employer,Position,Gross"
    for name, lines in {"a.csv": ["N,A,$1", "N,A,$1"], "b.csv": [], "c.csv": ["N,A,$1"]}.items():
        (tmp_path / name).write_text("\n".join([header, *lines]) + "\n")
    files = spark.createDataFrame(
        [(1, "a.csv", header), (2, "b.csv", header), (3, "c.csv", header)], "file_id long, file_name string, header string"
    )

    def land(found):
        rows = jobs.land_new_files(spark, str(tmp_path), found, into).select("file_id", "Gross", "run")
        return sorted(map(tuple, rows.collect()))

    into = f"landed_{uuid.uuid4().hex}"

    assert land(files.where("file_id = 2")) == []
    assert land(files.where("file_id < 3")) == [(1, "$1", 2)] * 2
    assert land(files.where("file_id < 3")) == [(1, "$1", 2)] * 2
    # A run that was stopped after it wrote its lines.
    append_rows(spark.table(into).withColumn("attempt", F.lit("stopped")), into)
    assert land(files) == [(1, "$1", 2), (1, "$1", 2), (3, "$1", 4)]
