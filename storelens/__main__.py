"""Run one job from the command line.

    python -m storelens <job> <data_dir> [--output PATH] [--show N]
    python -m storelens --list

Jobs that export files write to ``--output`` themselves (or, without it, to a
fresh folder below ``spark.checkpoint.dir``); for the other jobs ``--output``
writes the result as Parquet. An existing output folder is replaced only
with ``--replace``. Without ``--output`` the
first ``--show`` rows are printed. The session comes from the usual
``spark-submit`` / ``spark-defaults.conf`` settings.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession

from storelens.plans import catalog_reports, core, estimates, ingest, insights, learning, streams
from storelens.sources.files import write_mode

_MODULES = (core, catalog_reports, insights, ingest, streams, estimates, learning)


def jobs() -> dict[str, Callable]:
    """Every job taking ``(spark, data_dir)``, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "data_dir"] \
                    and not name.endswith("_table"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m storelens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--output", help="output folder")
    parser.add_argument("--replace", action="store_true", help="replace an existing --output folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"give a job ({', '.join(sorted(available))}) and a data folder")
    spark = SparkSession.builder.appName(f"storelens-{args.job}").getOrCreate()
    job = available[args.job]
    writes_itself = "output" in inspect.signature(job).parameters or "folder" in inspect.signature(job).parameters
    if args.output and writes_itself:
        key = "output" if "output" in inspect.signature(job).parameters else "folder"
        extra = {"replace": args.replace} if "replace" in inspect.signature(job).parameters else {}
        result = job(spark, args.data_dir, **{key: args.output}, **extra)
        print(f"{args.job}: written to {args.output}")
    else:
        result = job(spark, args.data_dir)
        if args.output:
            result.write.mode(write_mode(args.replace)).parquet(args.output)
            print(f"{args.job}: written to {args.output}")
    if not args.output:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
