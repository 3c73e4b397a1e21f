"""Command line: run one analysis or job over a folder of marketplace tables.

    python -m bazaar list
    python -m bazaar monthly_revenue /data/marketplace [--show 50] [--write /out/monthly_revenue]

Analyses print their first rows or write their full result as Parquet; jobs (reports, ingest,
streams) write their own tables and print their summary.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from bazaar.plans import queries, reports
from bazaar.streaming import jobs as streams


def _runnables() -> dict:
    found = {}
    for module in (queries, reports, streams):
        for name, fn in inspect.getmembers(module, callable):
            params = list(inspect.signature(fn).parameters) if inspect.isfunction(fn) else []
            if params[:2] == ["spark", "location"] and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="bazaar", description=__doc__.splitlines()[0])
    parser.add_argument("name", help="analysis or job name, or 'list'")
    parser.add_argument("location", nargs="?", help="folder holding the marketplace tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--write", help="write the full result as Parquet to this path")
    args = parser.parse_args(argv)
    runnables = _runnables()
    if args.name == "list":
        print("\n".join(sorted(runnables)))
        return
    if args.name not in runnables or not args.location:
        parser.error(f"unknown name {args.name!r} or missing location; try 'list'")
    spark = SparkSession.builder.appName(f"bazaar-{args.name}").getOrCreate()
    result = runnables[args.name](spark, args.location)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
