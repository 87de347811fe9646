"""Run one job over a folder of tables: ``python -m landfall JOB FOLDER``.

The result is written as Parquet with ``--out`` (the usual way on a cluster)
or its first rows are printed with ``--show``.  ``--list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from landfall.plans import (
    control_jobs,
    generator_jobs,
    landing_jobs,
    ledger_jobs,
    listener_jobs,
    people_jobs,
    record_jobs,
    table_jobs,
    topic_jobs,
)

MODULES = (
    landing_jobs,
    listener_jobs,
    record_jobs,
    control_jobs,
    table_jobs,
    topic_jobs,
    ledger_jobs,
    people_jobs,
    generator_jobs,
)
HELPERS = {"control_table", "topic_table", "topic_stream", "landed_accounts", "person_records", "ledger_entries",
           "distinct_topic_messages", "people_volume"}


def jobs() -> dict:
    """Every job: a public function of (spark, folder) in the plans modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in HELPERS:
                continue
            signature = inspect.signature(fn)
            params = list(signature.parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            returns_table = signature.return_annotation in ("DataFrame", DataFrame)
            if [p.name for p in params[:2]] == ["spark", "folder"] and len(required) == 2 and returns_table:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m landfall", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding topic_messages.parquet and the other tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = SparkSession.builder.appName(f"landfall {args.job}").getOrCreate()
    result = registry[args.job](spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
