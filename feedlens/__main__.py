"""Command line: run a job or write a report over a folder of feeds.

    python -m feedlens audit-run --source /data/feeds --out /data/audit
    python -m feedlens report repeat_offenders --source /data/feeds --out /data/reports/repeat_offenders
    python -m feedlens merge --source /data/feeds --state /data/master-state [--bound 2026-01-31T00:00:00]
    python -m feedlens take-text --source /data/landing --state /data/intake --out /data/feeds
    python -m feedlens list

``audit-run`` and ``merge`` read Parquet feeds, or headered text with ``--format csv``. ``take-text``
takes text files as they arrive, sets damaged lines aside and writes the rest as Parquet feeds.
The session is taken from ``SparkSession.builder.getOrCreate()``, so settings given at
submit time (including ``spark.checkpoint.dir``) apply.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from feedlens.plans import catalog, jobs
from feedlens.plans.monthly_master import MonthlyMaster
from feedlens.sources.feeds import read_feeds
from feedlens.streaming.text_intake import TextIntake


def _reports() -> dict:
    out = {}
    for name, fn in inspect.getmembers(catalog, inspect.isfunction):
        if fn.__module__ == catalog.__name__ and not name.startswith("_"):
            # A report has the suffix in its name only where the plain name is an operator's.
            plain = name.removesuffix("_report")
            out[plain if hasattr(catalog, plain) else name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedlens", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("audit-run", help="master build, ghost audit and behaviour profile (resumable)")
    run.add_argument("--source", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    report = sub.add_parser("report", help="compute one named report and write it as Parquet")
    report.add_argument("name")
    report.add_argument("--source", required=True)
    report.add_argument("--out", required=True)
    merge = sub.add_parser("merge", help="merge rows loaded since the last run into the master")
    merge.add_argument("--source", required=True)
    merge.add_argument("--state", required=True)
    merge.add_argument("--bound", default=None, help="ISO time; rows loaded at or before it are taken")
    merge.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    text = sub.add_parser("take-text", help="take in text feeds that have arrived and write them as Parquet feeds")
    text.add_argument("--source", required=True)
    text.add_argument("--state", required=True)
    text.add_argument("--out", required=True)
    sub.add_parser("list", help="list the report names")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(_reports()):
            print(name)
        return
    spark = SparkSession.builder.appName("feedlens").getOrCreate()
    if args.command == "audit-run":
        jobs.audit_run(spark, args.source, args.out, args.format).show(truncate=False)
    elif args.command == "report":
        reports = _reports()
        if args.name not in reports:
            parser.error(f"unknown report {args.name}; see 'list'")
        rows = jobs.write_table(reports[args.name](spark, args.source), args.out)
        print(f"{args.name}: {rows} rows written to {args.out}")
    elif args.command == "merge":
        bound = dt.datetime.fromisoformat(args.bound) if args.bound else None
        version = MonthlyMaster(spark, args.state).merge(read_feeds(spark, args.source, args.format), bound)
        print(f"master version {version} committed under {args.state}")
    elif args.command == "take-text":
        intake = TextIntake(spark, args.source, args.state)
        intake.take()
        for spec, df in intake.feeds().items():
            rows = jobs.write_table(df, f"{args.out}/{spec.table}.parquet")
            print(f"{spec.table}: {rows} rows")
        print(f"{intake.damaged_lines().count()} damaged lines set aside under {args.state}")


if __name__ == "__main__":
    main()
