"""Run one job from the command line and show its result.

    python -m tripstar list
    python -m tripstar run daily_trip_counts /data/trips --rows 20

``run`` starts (or joins) a Spark session; configure the cluster, the
warehouse folder (``spark.sql.warehouse.dir`` or
``spark.tripstar.warehouse.dir``) and other settings with ``spark-submit``
or ``PYSPARK_SUBMIT_ARGS`` as usual.
"""

from __future__ import annotations

import argparse
import sys

from tripstar.plans import jobs_by_name


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripstar", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job over an input folder")
    run.add_argument("job")
    run.add_argument("input_dir")
    run.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)

    jobs = jobs_by_name()
    if args.command == "list":
        for name, job in sorted(jobs.items()):
            summary = (job.__doc__ or "").strip().split("\n")[0]
            print(f"{name:34s} {summary}")
        return 0

    from pyspark.sql import SparkSession

    spark = (
        SparkSession.builder.appName(f"tripstar {args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    jobs[args.job](spark, args.input_dir).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
