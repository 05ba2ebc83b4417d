"""Command-line runner: ``python -m saleshouse JOB BASE_DIR OUTPUT_DIR [--as-of YYYY-MM-DD]``.

Runs one job of ``saleshouse.jobs`` over the tables in BASE_DIR and writes its result as Parquet
to OUTPUT_DIR (which must not exist yet).  ``python -m saleshouse --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from saleshouse import jobs

_HELPERS = {"report_date", "silver_from_tables", "star_from_tables", "sales_feed_source"}


def job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in _HELPERS
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m saleshouse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not (args.base_dir and args.output_dir):
        parser.error("give a job name from --list, a base folder and an output folder")
    spark = SparkSession.builder.appName(f"saleshouse-{args.job}").getOrCreate()
    if args.as_of:
        spark.conf.set(jobs.AS_OF_SETTING, args.as_of)
    getattr(jobs, args.job)(spark, args.base_dir).write.mode("errorifexists").parquet(args.output_dir)


if __name__ == "__main__":
    main()
