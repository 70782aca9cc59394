"""Run one job from the command line.

    python -m peoplelake <job> <tables_dir> [--master local[8]] [--show 20] [--output folder]

``tables_dir`` holds the inputs as ``<name>.parquet``. The result is shown,
or written as Parquet to ``--output``. The refresh jobs exit with status 1
when a layer fails its rules, after writing their report.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from peoplelake import jobs
from peoplelake.session import build_session, warehouse_root
from peoplelake.sources.tables import read_extract


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m peoplelake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available_jobs()))
    parser.add_argument("tables_dir")
    parser.add_argument("--master", default=None, help="Spark master; default: as configured")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output", default=None, help="write the result here as Parquet")
    parser.add_argument("--csv", action="store_true", help="refresh jobs: tables_dir holds the extract as CSV files")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.job in ("refresh_view_model", "refresh_star_model"):
        from peoplelake.plans import refresh
        run = getattr(refresh, args.job)
        extract = jobs.load_csv_extract(spark, args.tables_dir) if args.csv else read_extract(spark, args.tables_dir)
        result = run(extract, warehouse_root(spark))
        result.report.orderBy("layer", "table_name").show(100, truncate=False)
        return 0 if result.ok else 1
    df = available_jobs()[args.job](spark, args.tables_dir)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
