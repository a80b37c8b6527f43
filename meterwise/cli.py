"""Command line: run one job, or the nightly pipeline that stages a snapshot and exports from it.

    python -m meterwise job asin_count_by_month --location s3://bucket/snapshot --start 2024-01-01 --end 2024-12-31
    python -m meterwise pipeline --source /data/raw --snapshot /shared/snap --output /shared/exports \\
        --start 2024-01-01 --end 2024-01-31

``job`` shows the first rows of any job's result (``--write PATH`` stores it as Parquet instead).
``pipeline`` stages all twelve tables into ``--snapshot`` and then runs the four exports over
that snapshot only, so every report of the run sees the same data. Without ``--start`` and ``--end``
each report covers its full range up to today.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from meterwise import jobs
from meterwise.session import configure

EXPORTS = ("asin_usage_daily_export", "asin_usage_monthly_export", "billing_entity_ad_daily_export", "org_resource_daily_export")


def _job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "sql_params"
    )


def _kwargs(fn, args) -> dict:
    accepted = inspect.signature(fn).parameters
    values = {"start": args.start, "end": args.end, "output": getattr(args, "output", None), "cutoff": getattr(args, "cutoff", None)}
    return {k: v for k, v in values.items() if v is not None and k in accepted}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meterwise")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="run one job")
    job.add_argument("name", choices=_job_names())
    job.add_argument("--location", required=True, help="folder of Parquet tables (a staged snapshot)")
    job.add_argument("--start")
    job.add_argument("--end")
    job.add_argument("--output", help="export folder, for export jobs")
    job.add_argument("--cutoff", help="previous run time, for the late refresh")
    job.add_argument("--write", help="store the result as Parquet here instead of showing it")
    pipe = sub.add_parser("pipeline", help="stage a snapshot, then run the four exports from it")
    pipe.add_argument("--source", required=True)
    pipe.add_argument("--snapshot", required=True)
    pipe.add_argument("--output", required=True)
    pipe.add_argument("--start")
    pipe.add_argument("--end", help="with --start; without both, every report runs over its full range up to today")
    args = parser.parse_args(argv)
    if args.command == "pipeline" and (args.start is None) != (args.end is None):
        parser.error("--start and --end go together")

    spark = configure(SparkSession.builder.appName(f"meterwise-{args.command}").getOrCreate())
    if args.command == "job":
        fn = getattr(jobs, args.name)
        result = fn(spark, args.location, **_kwargs(fn, args))
        if args.write:
            result.write.mode("overwrite").parquet(args.write)
        else:
            result.show(20, truncate=False)
        return 0
    if args.start is None:
        jobs.reports_to_today(spark, args.source, output=args.output, snapshot=args.snapshot).show(20, truncate=False)
        return 0
    staged = jobs.warehouse_snapshot_stage(spark, args.source, args.snapshot)
    staged.show(truncate=False)
    for name in EXPORTS:
        getattr(jobs, name)(spark, args.snapshot, start=args.start, end=args.end, output=args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
