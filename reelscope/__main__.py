"""Run one named job from the command line and print its first rows.

    python -m reelscope list
    python -m reelscope browse_first_page /data/reviews_db
    python -m reelscope word_report_job /data/reviews_db --rows 30

The session comes from ``SparkSession.builder.getOrCreate()``, so
``spark-submit`` options (master, checkpoint folder, memory) apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def jobs() -> dict:
    from reelscope.catalog import browse_jobs, model_jobs, site_jobs, stream_jobs, table_jobs, word_jobs

    found = {}
    for module in (browse_jobs, word_jobs, model_jobs, table_jobs, site_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m reelscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables", nargs="?", help="folder holding the review tables")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name, fn in sorted(available.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.tables:
        parser.error("give a job from 'list' and a tables folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"reelscope {args.job}").getOrCreate()
    available[args.job](spark, args.tables).show(args.rows, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
