"""Run one job from the command line.

    python -m opinio <job> <tables_dir> [--out PATH] [--show N]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet.  ``python -m opinio --list`` names every job.

    python -m opinio --upload-leads FILE.csv LEADS_TABLE

appends a lead file to a stored leads table.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from opinio import jobs
from opinio.sources.leads import upload_csv


def available() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m opinio")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--upload-leads", nargs=2, metavar=("CSV", "TABLE"))
    args = parser.parse_args(argv)
    if args.upload_leads:
        table = upload_csv(SparkSession.builder.appName("opinio-upload-leads").getOrCreate(), *args.upload_leads)
        print(f"{table.count()} leads stored")
        return
    registry = available()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir; jobs: {', '.join(sorted(registry))}")
    spark = SparkSession.builder.appName(f"opinio-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
