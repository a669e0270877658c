"""Run one job over a folder of tables from the command line.

    python -m scholarlake <job> <tables folder> [--out <folder>] [--show N]

``<job>`` is any function name of ``scholarlake.entrypoints`` (for example
``funder_portfolio``, ``nightly_portfolio_run``, ``check_orphans``). The
result is written as Parquet to ``--out`` when given, else its first rows
are printed. ``python -m scholarlake --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from scholarlake import entrypoints
from scholarlake.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(entrypoints, inspect.isfunction)
                  if fn.__module__ == entrypoints.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="scholarlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list job names")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="run date of dated jobs")
    parser.add_argument("--root", help="folder that keeps a job's versions or progress")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.folder:
        parser.error("give a job name from --list and a folder of tables")
    job = getattr(entrypoints, args.job)
    options = {k: v for k, v in (("as_of", args.as_of), ("root", args.root)) if v is not None}
    if unknown := options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = build_session()
    result = job(spark, args.folder, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
