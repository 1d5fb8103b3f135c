"""Command line: run one job over a folder of stored tables and save its result.

    python -m tablelens <job> <data_dir> <output_dir> [--format parquet|csv] [--master URL]

``spark.checkpoint.dir`` must name a folder shared by all executors (set it in the cluster's
defaults or pass ``--conf spark.checkpoint.dir=...``).
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablelens.plans import ingest, jobs, report
from tablelens.session import RECOMMENDED_CONF
from tablelens.streaming import catalogue_stream, rating_stream

_MODULES = [jobs, ingest, report, catalogue_stream, rating_stream]
def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job taking (spark, data_dir), by name."""
    out = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if (not callable(fn) or name.startswith("_")
                    or getattr(fn, "__module__", None) != module.__name__):
                continue
            try:
                params = list(inspect.signature(fn).parameters.values())
            except (TypeError, ValueError):
                continue
            if ([p.name for p in params[:2]] == ["spark", "data_dir"]
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    all_jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="tablelens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(all_jobs))
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    args = parser.parse_args(argv)
    existing = SparkSession.getActiveSession()
    builder = SparkSession.builder.appName(f"tablelens-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    for item in args.conf:
        key, value = item.split("=", 1)
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = all_jobs[args.job](spark, args.data_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.output_dir)
    if existing is None:
        spark.stop()
