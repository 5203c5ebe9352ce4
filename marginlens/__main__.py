"""Run one query from the command line.

    python -m marginlens margin_waterfall /data/finance --show 20
    python -m marginlens customer_profitability /data/finance --out /warehouse/customer_pnl --format parquet
    python -m marginlens overview_kpis /data/finance --start 2025-01-01 --categories "Deli Tubs,Flat Lids"
"""

from __future__ import annotations

import argparse
import inspect
import sys
from dataclasses import fields

from pyspark.sql import SparkSession

from marginlens import queries
from marginlens.plans.scenario import Levers
from marginlens.session import build_session


def available() -> list[str]:
    """Names of the query functions taking (spark, root, ...)."""
    names = []
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        signature = inspect.signature(fn)
        returns_frame = "DataFrame" in str(signature.return_annotation)
        if list(signature.parameters)[:2] == ["spark", "root"] and returns_frame:
            names.append(name)
    return sorted(names)


def _split(value: str | None) -> list[str] | None:
    return [v for v in value.split(",")] if value else None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marginlens", description="Run a marginlens query.")
    parser.add_argument("query", choices=available())
    parser.add_argument("root", help="folder holding <table>.parquet for the raw tables")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--start", help="report filter: first transaction date (inclusive)")
    parser.add_argument("--end", help="report filter: last transaction date (inclusive)")
    parser.add_argument("--categories", help="report filter: comma-separated product categories")
    parser.add_argument("--segments", help="report filter: comma-separated customer segments")
    parser.add_argument("--regions", help="report filter: comma-separated sales regions")
    levers = [f.name for f in fields(Levers)]
    for name in levers:
        parser.add_argument(f"--{name.replace('_', '-')}", type=float, help="scenario lever, in percent")
    args = parser.parse_args(argv)

    owns_session = SparkSession.getActiveSession() is None
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    fn = getattr(queries, args.query)
    accepted = inspect.signature(fn).parameters
    kwargs = {}
    for key, value in (
        ("start_date", args.start), ("end_date", args.end), ("categories", _split(args.categories)),
        ("segments", _split(args.segments)), ("regions", _split(args.regions)),
        *((name, getattr(args, name)) for name in levers),
    ):
        if value is not None:
            if key not in accepted and ("lever_pcts" if key in levers else "kw") not in accepted:
                parser.error(f"{args.query} takes no {key} parameter")
            kwargs[key] = value
    result = fn(spark, args.root, **kwargs)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.out)
    else:
        result.show(args.show, truncate=False)
    if owns_session:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
