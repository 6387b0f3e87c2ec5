"""The publish gate: exports appear only when every rule passes."""

import tempfile
import uuid

import pytest

from salarium import jobs
from tests.fixtures import GOLDEN
from tests.test_quality import DOCS


def _tables(spark, rows, header="Employer,Position,Gross"):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Invented employer and file names for a clean, documented delivery.
    spark.createDataFrame(
        [(1, "NORTH DISTRICT", p, g) for p, g in rows], "file_id long, Employer string, Position string, Gross string"
    ).write.parquet(f"{folder}/payroll_raw.parquet")
    spark.createDataFrame(
        [(1, "north.csv", "NORTH DISTRICT", header)], "file_id long, file_name string, employer string, header string"
    ).write.parquet(f"{folder}/source_files.parquet")
    spark.createDataFrame(DOCS, "column_name string, table_name string, description string").write.parquet(
        f"{folder}/column_docs.parquet"
    )
    return folder


@pytest.fixture
def database(spark):
    """A database of its own, empty at first."""
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tempfile.mkdtemp(prefix='run-', dir='/tmp')}'")
    spark.catalog.setCurrentDatabase(name)
    yield name
    spark.catalog.setCurrentDatabase("default")


def test_clean_tables_are_exported(spark, database):
    tables = _tables(spark, GOLDEN)
    report = {r["check"]: r["passed"] for r in jobs.gated_export(spark, tables).collect()}
    assert all(report.values())
    files = spark.table("published_gold").inputFiles()
    back = spark.read.option("header", "true").csv(files)
    assert back.columns == ["employee_id", "positions", "contract_days", "gross_pay"]
    assert back.count() == len(GOLDEN)
    assert spark.table("published_roles").agg({"role_seq": "max"}).first()[0] == 3
    dictionary = spark.table("published_dictionary")
    assert dictionary.count() == 10
    assert dictionary.where("description IS NULL").count() == 0


def test_failing_rule_exports_nothing(spark, database):
    tables = _tables(spark, GOLDEN + [("COACH", None)])
    report = {r["check"]: r["violations"] for r in jobs.gated_export(spark, tables).collect()}
    assert report["null_pay"] == 1
    assert not spark.catalog.tableExists("published_gold")


def test_malformed_pay_fails_build_and_keeps_layers(spark, database):
    tables = _tables(spark, GOLDEN)
    jobs.build_layers(spark, tables)
    # An invented malformed pay value, delivered again to the same table folder.
    spark.createDataFrame(
        [(1, "NORTH DISTRICT", "COACH", "N/A")], "file_id long, Employer string, Position string, Gross string"
    ).write.mode("append").parquet(f"{tables}/payroll_raw.parquet")
    with pytest.raises(Exception, match="malformed pay text"):
        jobs.build_layers(spark, tables)
    session = spark.newSession()
    for name in ("bronze", "salaries", "salaries_gold"):
        assert session.table(f"{database}.{name}").count() == len(GOLDEN)
