"""Command line for the daily encounter jobs (run with spark-submit or python -m).

    python -m clinicflow daily     --tables DIR --targets DIR [--date yyyyMMdd]
    python -m clinicflow backfill  --tables DIR --targets DIR
    python -m clinicflow resume    --tables DIR --targets DIR
    python -m clinicflow reprocess --tables DIR --targets DIR --date yyyyMMdd
    python -m clinicflow publish   --tables DIR --targets DIR [--format json] [--mode append]

Instead of ``--tables``, ``--landing DIR`` names a folder of delivered CSV files.
``--format mongodb`` publishes to a document store; ``--option KEY=VALUE`` passes its
connection settings and may be repeated.

``--tables`` holds the landing tables (``landing_files``, ``encounter_rows``
and the initial ``ingest_marker``); ``--targets`` is where the archive, the
reports and the progress marker live.  The session comes from
``SparkSession.builder.getOrCreate()``, so cluster settings are the caller's.
Each command prints the rows it wrote per target and batch date.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from clinicflow.plans.jobs import folder_pipeline, pipeline_for
from clinicflow.sinks.targets import DOCUMENT_FORMATS, FILE_FORMATS

COMMANDS = ("daily", "backfill", "resume", "reprocess", "publish")


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="clinicflow", description="Daily patient-encounter jobs on Spark.")
    parser.add_argument("command", choices=COMMANDS)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder of the landing tables")
    source.add_argument("--landing", help="folder of delivered CSV files")
    parser.add_argument("--targets", required=True, help="folder of the archive, reports and marker")
    parser.add_argument("--date", help="batch date, yyyyMMdd")
    parser.add_argument("--format", default="parquet", choices=FILE_FORMATS + DOCUMENT_FORMATS)
    parser.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", help="setting of the target format")
    parser.add_argument("--mode", default="replace", choices=("replace", "append"))
    args = parser.parse_args(argv)
    if args.command == "reprocess" and not args.date:
        parser.error("reprocess needs --date")
    if any("=" not in option for option in args.option):
        parser.error("--option needs KEY=VALUE")
    return args


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one command and return its summary of rows written."""
    settings = {"fmt": args.format, "mode": args.mode, "options": dict(option.split("=", 1) for option in args.option)}
    if args.landing:
        pipeline = folder_pipeline(spark, args.landing, args.targets, **settings, batch_date=args.date)
    else:
        pipeline = pipeline_for(spark, args.tables, args.targets, **settings)
    if args.command == "daily":
        return pipeline.daily_run(args.date)
    if args.command == "backfill":
        return pipeline.backfill()
    if args.command == "resume":
        return pipeline.resume()
    if args.command == "reprocess":
        return pipeline.reprocess(args.date)
    return pipeline.publish_all()


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"clinicflow-{args.command}").getOrCreate()
    summary = run(spark, args)
    summary.orderBy("output", "batch_date").show(1000, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
