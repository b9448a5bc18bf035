"""Run one job from the command line and write its result as Parquet.

    python -m fleetpulse list
    python -m fleetpulse <job> <data_dir> <output_dir> [--param name=value ...]

``data_dir`` holds the tables as ``<table>.parquet``. Parameters are passed to
the job as keyword arguments (numbers are converted when they look like one).
The session is taken from the environment (``spark-submit`` settings); jobs
that keep tables or checkpoints put them under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession

from fleetpulse.plans import activity, alarms, layers, messages, monitoring, streams

_MODULES = (messages, activity, layers, alarms, monitoring, streams)


def jobs() -> dict[str, Callable]:
    """Every public job: a plan function whose first two parameters are (spark, data_dir)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    parser.add_argument("--mode", default="errorifexists", help="write mode for the output")
    args = parser.parse_args(argv)
    table = jobs()
    if args.job == "list":
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table or not args.data_dir or not args.output_dir:
        parser.error("give a known job, a data folder and an output folder (see 'list')")
    kwargs = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"fleetpulse-{args.job}").getOrCreate()
    df = table[args.job](spark, args.data_dir, **{k: _value(v) for k, v in kwargs.items()})
    df.write.mode(args.mode).parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
