"""Run one job from the command line.

    python -m salescope JOB DATA_DIR [--show N] [--out PATH] [--cores N]
    python -m salescope refresh DATA_DIR --warehouse ROOT [--stop-after STEP]

DATA_DIR holds the source tables as ``<name>.parquet``. The result is shown
(first N rows) or written as Parquet to PATH. ``refresh`` runs the whole
refresh (land, check, stage, publish, export) into the warehouse folder ROOT,
resuming at the first unfinished step. ``python -m salescope --list`` lists
the jobs.
"""

from __future__ import annotations

import argparse
import sys

from salescope.plans import catalog


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="salescope", description="Run a salescope job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the source tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this path instead")
    parser.add_argument("--cores", default="*", help="local cores when no cluster is configured")
    parser.add_argument("--warehouse", help="warehouse folder for the refresh")
    parser.add_argument("--stop-after", help="end the refresh after this step")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join((*catalog.JOB_NAMES, "refresh")))
        return 0
    if not args.job or not args.data_dir:
        parser.error("JOB and DATA_DIR are required")
    from pyspark.sql import SparkSession

    from salescope.session import local_session
    active = SparkSession.getActiveSession()
    spark = active or local_session(cores=args.cores)
    if args.job == "refresh":
        if not args.warehouse:
            parser.error("refresh needs --warehouse")
        from salescope.plans.pipeline import Refresh
        from salescope.sources.warehouse import Warehouse
        df = Refresh(spark, args.data_dir, Warehouse(spark, args.warehouse)).run(stop_after=args.stop_after)
    else:
        df = catalog.job(args.job)(spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
