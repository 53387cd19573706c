"""Command line: run one job over a store and write or show its result.

    python -m stockwright list
    python -m stockwright run low_stock_report /data/store --as-of "2026-01-01 00:00:00"
    spark-submit --py-files stockwright.zip stockwright/cli.py run post_usage /data/store \
        --out /data/out/post_usage

Jobs are the public functions of ``plans.read_path``, ``plans.operations``,
``plans.runs`` and the streaming modules that take ``(spark, store_dir)``.
Keyword parameters are passed with ``--param name=value``.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def jobs() -> dict:
    from stockwright.plans import operations, read_path, runs
    from stockwright.streaming import change_gate, stock_monitor, usage_ingest
    found = {}
    for mod in (read_path, operations, runs, usage_ingest, change_gate, stock_monitor):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "store_dir"]:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="stockwright")
    sub = ap.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("store_dir")
    run.add_argument("--as-of", dest="as_of")
    run.add_argument("--out", help="write the result here as Parquet instead of showing it")
    run.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    run.add_argument("--show", type=int, default=20, help="rows to show without --out")
    args = ap.parse_args(argv)
    registry = jobs()
    if args.cmd == "list":
        for name in sorted(registry):
            print(name)
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'list'", file=sys.stderr)
        return 2
    fn = registry[args.job]
    kwargs = dict(p.split("=", 1) for p in args.param)
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    for k, v in list(kwargs.items()):
        if v.lstrip("-").isdigit():
            kwargs[k] = int(v)
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"stockwright-{args.job}").getOrCreate()
    df = fn(spark, args.store_dir, **kwargs)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
