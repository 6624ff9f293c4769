"""Run one job over a folder of tables and write its result as Parquet.

    python -m orderflow <job> <tables_folder> <output_folder> [--master local[8]]
    python -m orderflow --list

Jobs are the functions of ``orderflow.plans`` that take ``(spark, folder)``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from orderflow.plans import feeds, jobs, reports


def available_jobs() -> dict:
    found = {}
    for module in (reports, feeds, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderflow", description="Run an order analytics job on Spark.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder with one Parquet file or folder per table")
    parser.add_argument("output", nargs="?", help="folder to write the result to (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(found)))
        return
    if args.job not in found or not args.tables or not args.output:
        parser.error("give a job from --list, a tables folder and an output folder")
    builder = SparkSession.builder.appName(f"orderflow-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    found[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
