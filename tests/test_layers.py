"""Layers in the catalogue, failed runs, CSV export and landing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from salarium.jobs import column_figures
from salarium.operators.model import Payroll, gold
from salarium.sources import (
    export_csv,
    export_parquet,
    land_raw_csv,
    read_published_csv,
    replace_table,
    save_version,
    scan_parquet,
    switch_layers,
)
from tests.fixtures import GOLDEN, raw_frame

GOLD_SCHEMA = "employee_id bigint, positions string, contract_days int, gross_pay decimal(12,2)"


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_a_layer_changes_when_its_view_is_switched(spark):
    first = replace_table(spark.range(3), "small")
    table = save_version(spark.range(5).toDF("other"), "small")
    session = spark.newSession()
    assert session.sql("SELECT count(*) FROM small").first()[0] == 3
    switch_layers(spark, {"small": table})
    assert session.sql("SELECT count(other) FROM small").first()[0] == 5
    assert first.count() == 3


def test_failed_write_replaces_nothing(spark):
    replace_table(spark.range(2), "kept")
    bad = Payroll(raw_frame(spark, GOLDEN + [("COACH", "$12,abc")]))
    with pytest.raises(Exception, match="malformed pay text"):
        replace_table(bad.employees(), "kept")
    assert spark.table("kept").count() == 2


def test_rerun_gives_identical_gold(spark):
    first = sorted(tuple(r) for r in Payroll(raw_frame(spark, GOLDEN)).gold().collect())
    again = sorted(tuple(r) for r in Payroll(raw_frame(spark, GOLDEN)).gold().collect())
    assert first == again


def test_csv_round_trip_keeps_awkward_text(spark, folder):
    # Invented position strings with quotes, commas, tabs, no-break spaces and accents.
    rows = [
        ('COACH "HEAD", VARSITY', "$1.00"),
        ("AIDE\tNIGHT; TUTOR", "$2.00"),
        ("ÉDUCATEUR SPÉCIALISÉ – ÉTÉ", "$3.00"),
        ("TEACHER ", "$4.00"),
        (None, None),
    ]
    keyed = Payroll(raw_frame(spark, rows)).keyed
    path = export_csv(gold(keyed), f"{folder}/gold", order_by="employee_id")
    back = read_published_csv(spark, path, GOLD_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, gold(keyed).collect()), key=str)


def test_landing_maps_each_files_own_header(spark, folder):
    deliveries = os.path.join(folder, "in")
    os.makedirs(deliveries)
    # Invented deliveries: different column orders, quoting, case and a byte-order mark.
    files = {
        "a.csv": ("Employer,Position,Gross", ['NORTH DISTRICT,TEACHER,"$1,000.00"', "NORTH DISTRICT,,"]),
        "b.csv": ('"Gross","Employer","Position"', ['$5.00,SOUTH,"COACH; ""HEAD"""']),
        "c.csv": ("\ufeffPOSITION , gross , EMPLOYER", [" AIDE 183 ,$7.00 ,WEST "]),
    }
    for name, (header, lines) in files.items():
        with open(os.path.join(deliveries, name), "w", encoding="utf-8") as out:
            out.write("\n".join([header, *lines]) + "\n")
    catalogue = spark.createDataFrame(
        [(i + 1, name, header) for i, (name, (header, _)) in enumerate(files.items())],
        "file_id long, file_name string, header string",
    )
    landed = sorted((tuple(r) for r in land_raw_csv(spark, deliveries, catalogue).collect()), key=str)
    assert landed == sorted(
        [
            (1, "NORTH DISTRICT", "TEACHER", "$1,000.00"),
            (1, "NORTH DISTRICT", None, None),
            (2, "SOUTH", 'COACH; "HEAD"', "$5.00"),
            (3, "WEST ", " AIDE 183 ", "$7.00 "),
        ],
        key=str,
    )


def test_fingerprint_follows_the_files(spark, folder):
    from salarium.sources.layers import input_fingerprint

    spark.range(100).repartition(3).write.parquet(f"{folder}/t")
    first = input_fingerprint(spark.read.parquet(f"{folder}/t"), "x")
    assert input_fingerprint(spark.read.parquet(f"{folder}/t"), "x") == first
    assert input_fingerprint(spark.read.parquet(f"{folder}/t"), "y") != first
    spark.range(5).write.mode("append").parquet(f"{folder}/t")
    assert input_fingerprint(spark.read.parquet(f"{folder}/t"), "x") != first


def test_exported_parquet_follows_the_key(spark, folder):
    path = export_parquet(spark.range(50).toDF("employee_id").repartition(4), f"{folder}/ordered")
    parts = (
        scan_parquet(spark, path, ["employee_id"])
        .groupBy(F.col("_metadata.file_name").alias("f"))
        .agg(F.min("employee_id").alias("lo"), F.max("employee_id").alias("hi"), F.count("*").alias("n"))
        .orderBy("f")
        .collect()
    )
    assert sum(p["n"] for p in parts) == 50
    assert all(a["hi"] < b["lo"] for a, b in zip(parts, parts[1:]))


def test_read_back_infers_types_without_schema(spark, folder):
    keyed = Payroll(raw_frame(spark, GOLDEN)).keyed
    path = export_csv(gold(keyed), f"{folder}/gold_inferred", order_by="employee_id")
    back = read_published_csv(spark, path)
    types = dict(back.dtypes)
    assert types["employee_id"] in ("int", "bigint") and types["positions"] == "string"
    assert types["gross_pay"] in ("double", "decimal(8,2)", "decimal(9,2)")
    assert back.count() == len(GOLDEN)


def test_column_figures_count_exactly(spark):
    rows = [(-65, "a"), (-1, "A"), (0, None), (63, "a"), (64, ""), (64, "a "), (None, "a")]
    table = spark.createDataFrame(rows, "id long, label string")
    assert tuple(column_figures(table, "id").first()) == (7, 6, 5)
    assert tuple(column_figures(table, "label").first()) == (7, 6, 4)
    assert tuple(column_figures(table.limit(0), "id").first()) == (0, 0, 0)
