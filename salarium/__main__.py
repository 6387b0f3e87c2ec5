"""Run one job from the command line.

    python -m salarium JOB TABLES_DIR [--out FOLDER] [--rows N]
    spark-submit salarium/__main__.py JOB TABLES_DIR --out FOLDER

Without --out the first rows are printed; with it the result is written as
Parquet to FOLDER (which must not exist yet). The session's
spark.checkpoint.dir must name storage every executor can reach.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def job_names() -> list[str]:
    from salarium import jobs

    return sorted(jobs.JOB_NAMES)


def main(argv: list[str] | None = None) -> int:
    from salarium import jobs

    parser = argparse.ArgumentParser(prog="salarium", description="Run a payroll job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding payroll_raw, source_files, column_docs")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"salarium {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
