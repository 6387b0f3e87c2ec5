"""The command-line entry runs a job and writes its result."""

import tempfile

from salarium.__main__ import job_names, main


def test_job_names_cover_the_jobs():
    names = job_names()
    assert "build_layers" in names and "role_frequency" in names
    assert "table" not in names and "payroll" not in names


def test_main_writes_result(spark, data_root):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/result"
    assert main(["role_frequency", f"{data_root}/sf0.001", "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 15 and rows[0]["n"] >= rows[-1]["n"]


def test_every_listed_job_exists():
    from salarium import jobs

    assert all(callable(getattr(jobs, name)) for name in jobs.JOB_NAMES)
