"""Run one triage job from the command line (or spark-submit).

    python -m triagebox gate_summary /data/triage/in --param config_id='"q_quartile"' --show 20
    python -m triagebox readiness_triage /data/triage/in --out /data/triage/run-1
    python -m triagebox ready_issues /data/triage/in --result /data/triage/ready --format csv

``--param NAME=VALUE`` takes JSON values (numbers, lists such as ``[50,100]``, quoted
strings). The session comes from ``SparkSession.builder.getOrCreate()``, so spark-submit and
spark-defaults settings (including ``spark.checkpoint.dir``) apply.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import SparkSession

from triagebox.errors import TriageError
from triagebox.plans import catalog
from triagebox.sources.files import import_issue_export, write_table


def _parse_params(items: list[str]) -> dict:
    params = {}
    for item in items:
        name, _, text = item.partition("=")
        try:
            params[name] = json.loads(text)
        except json.JSONDecodeError:
            params[name] = text
    return params


def import_export(argv: list[str]) -> int:
    """Convert a tracker's CSV export to the table the jobs read. Files with over-long records are left out and reported."""
    parser = argparse.ArgumentParser(prog="triagebox import_export", description=import_export.__doc__)
    parser.add_argument("csv", help="CSV file or folder of CSV files, without a header")
    parser.add_argument("tables_dir", help="folder to hold the input tables")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("triagebox-import").getOrCreate()
    try:
        _, files = import_issue_export(spark, args.csv, args.tables_dir)
        refused = [row["file"] for row in files.where("refused").orderBy("file").collect()]
        for file in refused:
            print(f"refused, has records of more than ten fields: {file}", file=sys.stderr)
    except TriageError as exc:
        print(f"import refused: {exc}", file=sys.stderr)
        return 2
    return 1 if refused else 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["import_export"]:
        return import_export(argv[1:])
    jobs = catalog.jobs()
    parser = argparse.ArgumentParser(prog="triagebox", description="Run one issue-triage job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", help="folder holding the input tables")
    parser.add_argument("--out", help="folder for the files the job writes (jobs that write files)")
    parser.add_argument("--result", help="also save the job's result table here")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--param", action="append", default=[], help="NAME=JSON_VALUE job parameter")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    job = jobs[args.job]
    params = _parse_params(args.param)
    if args.out:
        if "out_dir" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} writes no files; use --result to save its result")
        params["out_dir"] = args.out
    spark = SparkSession.builder.appName(f"triagebox-{args.job}").getOrCreate()
    try:
        result = job(spark, args.tables_dir, **params)
        if args.result and not write_table(result, args.result, fmt=args.format):
            print(f"{args.result} already holds a completed result; kept as it is", file=sys.stderr)
        if args.show:
            result.show(args.show, truncate=80)
    except TriageError as exc:
        print(f"{args.job} refused: {exc}", file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
