"""Run one job over a folder of tables from the command line.

    python -m surplus_analytics list
    python -m surplus_analytics <job> <data_dir> [--set NAME=VALUE ...] [--output FOLDER] [--show N]

``--set`` gives the job's own parameters, such as as_of=today or city=Ashford. The job's result is shown (first N rows) or written as Parquet to FOLDER, which must not
exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import loading, maintenance, quality, reporting, workflows
from .session import build_session
from .streaming import jobs as streaming_jobs

MODULES = (reporting, quality, maintenance, loading, workflows, streaming_jobs)


def available_jobs() -> dict[str, object]:
    """Every public job of (spark, data_dir) and optional parameters in the job modules, by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            names = [n for n, p in inspect.signature(fn).parameters.items() if p.default is p.empty]
            if names == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m surplus_analytics", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:40} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; try 'list'")
    params = dict(item.partition("=")[::2] for item in args.set)
    if unknown := params.keys() - list(inspect.signature(jobs[args.job]).parameters)[2:]:
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.data_dir, **params)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
