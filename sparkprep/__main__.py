"""Run a ready-made job from the command line.

    python -m sparkprep list
    python -m sparkprep run enrich_purchases /data/store --output /data/out/enriched --format parquet
    python -m sparkprep run price_box_stats /data/store            # prints the result

The session comes from ``spark-submit`` or the environment (master, memory,
``spark.checkpoint.dir``); nothing here overrides it.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sparkprep.queries import catalog, cleansing, distributions, enrichment, exploration, loading, profiling, purchases, rates

MODULES = (enrichment, cleansing, exploration, profiling, distributions, catalog, purchases, rates, loading)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public ``(spark, folder)`` job of ``sparkprep.queries``, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            returns = fn.__annotations__.get("return")
            if list(inspect.signature(fn).parameters) == ["spark", "folder"] and returns in ("DataFrame", DataFrame):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sparkprep")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job over a folder of <table>.parquet files")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--output", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--rows", type=int, default=20, help="rows to print when there is no --output")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see `python -m sparkprep list`", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"sparkprep-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.folder)
    if args.output:
        if args.format == "csv":
            from sparkprep.sinks.csv import write_csv

            write_csv(result, args.output)
        else:
            result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
