"""Run one job from the command line.

    python -m encore <job> <source_root> [--output PATH] [--format parquet|csv] [--show N]
                     [--store-root PATH] [--stage-root PATH]

Without --output the first rows are printed.  ``python -m encore --list`` names every job.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    from encore.jobs import JOBS

    parser = argparse.ArgumentParser(prog="python -m encore", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name; --list shows them")
    parser.add_argument("source_root", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--store-root", help="summary store for load jobs (runs accumulate there)")
    parser.add_argument("--stage-root", help="staging folder for jobs that stage CSV files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.source_root:
        parser.error(f"unknown job {args.job!r} or missing source_root; use --list")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"encore-{args.job}").getOrCreate()
    job = JOBS[args.job]
    accepted = job.__code__.co_varnames[:job.__code__.co_argcount]
    options = {k: v for k, v in (("store_root", args.store_root), ("stage_root", args.stage_root))
               if v is not None and k in accepted}
    result = job(spark, args.source_root, **options)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            from encore.sources.stage import WRITE_OPTIONS
            writer = writer.options(**WRITE_OPTIONS)
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
