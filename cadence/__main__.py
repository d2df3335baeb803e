"""Run one job from the command line.

    python -m cadence trends_evolution /data/music --show 20
    python -m cadence recommend_by_mean_taste /data/music --output /data/gold/recommendations

Jobs are the public functions of ``cadence.plans`` that take (spark, tables_dir).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cadence.plans import api, catalogue, library, marts, taste, transactions

MODULES = (catalogue, library, marts, api, taste, transactions)


def jobs() -> dict:
    """Public plan functions returning a DataFrame whose parameters after the first two all
    have defaults."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if fn.__annotations__.get("return") != "DataFrame":
                continue
            params = list(inspect.signature(fn).parameters.values())
            if len(params) >= 2 and [p.name for p in params[:2]] == ["spark", "tables_dir"]:
                if all(p.default is not inspect.Parameter.empty for p in params[2:]):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job, then write, show or count its result."""
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m cadence", description="Run one cadence job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result as Parquet here (replacing it)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    parser.add_argument("--shuffle-partitions", type=int)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from cadence.session import build_session

    existing = SparkSession.getActiveSession()
    spark = build_session(args.master, app_name=f"cadence-{args.job}", shuffle_partitions=args.shuffle_partitions)
    result = available[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(result.count())
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
