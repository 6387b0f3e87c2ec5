"""Small hand-made payroll inputs. All names, roles and amounts are invented."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMA = "Position string, Gross string"

# Twelve employees: repeated stipends, a day-count role, a bare number, a -0
# role, untrimmed text and three-role positions.
GOLDEN = [
    ("COACH", "$1,500.00"),
    ("TEACHER", "$80,000.01"),
    ("ADMIN; DIRECTOR", "$250,000.00"),
    ("  SECRETARY 183 ", " $36,600.00 "),
    ("TEACHER; COACH", "$104,500.50"),
    ("99", "$1,500.00"),
    ("GUIDANCE 197", "$118,200.00"),
    ("SUB-CLAS;INT-AIDE; FOOD-SVC", "$25,000.00"),
    ("TEACHER", "$100,000.00"),
    ("TEACHER-0; SUB-CLAS", "$5,000.00"),
    ("SECRETARY 260", "$65,000.00"),
    ("COACH", "$1,500.00"),
]

GOLDEN_GOLD = [
    (1, "ADMIN; DIRECTOR", None, "250000.00"),
    (2, "GUIDANCE 197", 197, "118200.00"),
    (3, "TEACHER; COACH", None, "104500.50"),
    (4, "TEACHER", None, "100000.00"),
    (5, "TEACHER", None, "80000.01"),
    (6, "SECRETARY 260", 260, "65000.00"),
    (7, "SECRETARY 183", 183, "36600.00"),
    (8, "SUB-CLAS;INT-AIDE; FOOD-SVC", None, "25000.00"),
    (9, "TEACHER-0; SUB-CLAS", None, "5000.00"),
    (10, "99", None, "1500.00"),
    (11, "COACH", None, "1500.00"),
    (12, "COACH", None, "1500.00"),
]


def raw_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, RAW_SCHEMA)
