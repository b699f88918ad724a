"""Run one job from the command line or spark-submit.

    python -m ticketscope JOB FOLDER [--output PATH] [--format parquet|csv] [--show N]

JOB is a function of ticketscope.plans.jobs, FOLDER the folder holding the
desk's Parquet tables. With --output the result is written there (replacing
earlier contents); otherwise --show rows are printed (default 20).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ticketscope.plans import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ticketscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names(), metavar="JOB", help="job name, e.g. team_sla")
    parser.add_argument("folder", help="folder holding support_tickets.parquet, agents.parquet, ...")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ticketscope-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
