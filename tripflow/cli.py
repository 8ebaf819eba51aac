"""Run a trip job from the command line and write its result.

    spark-submit --py-files tripflow.zip tripflow/cli.py <job> --tables <folder> [--out <path>]
    python -m tripflow <job> --tables <folder> [--out <path>] [--format parquet|csv|json]

``--set name=value`` passes a job's own settings, such as ``url`` of a database or ``model_path``.
``--tables`` is the folder holding one ``<table>.parquet`` per trip table.  Without
``--out`` the first rows of the result are printed.  ``--list`` shows the jobs.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripflow.plans import exports, history, messages, models, releases, scores, search, streams, trip_tables
from tripflow.session import build_session

PLAN_MODULES = [trip_tables, messages, scores, search, models, exports, streams, history]


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job function of the plan modules: public functions of (spark, tables_dir) and optional settings."""
    jobs = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "tables_dir"] and rest_optional:
                jobs[name] = fn
    return jobs


def job_settings(job: Callable, given: list[str]) -> dict[str, object]:
    """``name=value`` pairs as the job's optional arguments; numbers where the default is one."""
    known = dict(list(inspect.signature(job).parameters.items())[2:])
    settings = {}
    for pair in given:
        name, _, value = pair.partition("=")
        if name not in known:
            raise ValueError(f"{job.__name__} has no setting {name!r}; it has: {', '.join(known) or 'none'}")
        default = known[name].default
        settings[name] = type(default)(value) if isinstance(default, (int, float)) else value
    return settings


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripflow", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--tables")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing --tables")
    try:
        settings = job_settings(jobs[args.job], args.set)
    except ValueError as wrong:
        parser.error(str(wrong))
    spark = build_session(f"tripflow-{args.job}")
    result = jobs[args.job](spark, args.tables, **settings)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
