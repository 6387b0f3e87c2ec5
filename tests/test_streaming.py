"""Deliveries land once each, late ones on a later run."""

import os
import tempfile

from salarium.streaming import land_new_deliveries


def _write(folder, name, header, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
        out.write("\n".join([header, *lines]) + "\n")


def test_late_file_lands_on_the_next_run(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, bronze, ckpt = (os.path.join(root, d) for d in ("in", "bronze", "ckpt"))
    os.makedirs(inbox)
    # Invented deliveries from two employers, the second one late and in another column order.
    catalogue = spark.createDataFrame(
        [(1, "early.csv", "Employer,Position,Gross"), (2, "late.csv", "Gross,Position,Employer")],
        "file_id long, file_name string, header string",
    )
    _write(inbox, "early.csv", "Employer,Position,Gross", ['EAST,TEACHER,"$1,000.00"', "EAST,COACH,$50.00"])
    land_new_deliveries(spark, inbox, catalogue, bronze, ckpt).awaitTermination(120)
    assert spark.read.parquet(bronze).count() == 2

    _write(inbox, "late.csv", "Gross,Position,Employer", ["$7.00,AIDE 183,WEST"])
    land_new_deliveries(spark, inbox, catalogue, bronze, ckpt).awaitTermination(120)
    rows = sorted(tuple(r) for r in spark.read.parquet(bronze).collect())
    assert rows == [
        (1, "EAST", "COACH", "$50.00"),
        (1, "EAST", "TEACHER", "$1,000.00"),
        (2, "WEST", "AIDE 183", "$7.00"),
    ]

    land_new_deliveries(spark, inbox, catalogue, bronze, ckpt).awaitTermination(120)
    assert spark.read.parquet(bronze).count() == 3


def test_one_file_per_batch_lands_every_file_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, bronze, ckpt = (os.path.join(root, d) for d in ("in", "bronze", "ckpt"))
    os.makedirs(inbox)
    # Invented deliveries, three files with one line each.
    rows = [(i, f"f{i}.csv", "Employer,Position,Gross") for i in range(1, 4)]
    catalogue = spark.createDataFrame(rows, "file_id long, file_name string, header string")
    for i in range(1, 4):
        _write(inbox, f"f{i}.csv", "Employer,Position,Gross", [f"E{i},TEACHER,${i}.00"])
    query = land_new_deliveries(spark, inbox, catalogue, bronze, ckpt, max_files_per_batch=1)
    query.awaitTermination(120)
    assert sorted(r["file_id"] for r in spark.read.parquet(bronze).collect()) == [1, 2, 3]
    assert query.lastProgress is not None
