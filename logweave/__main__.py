"""``python -m logweave``: the visitor and minute traffic reports of a folder of landed log files."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from logweave.plans.traffic_reports import run_traffic_reports


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logweave", description=__doc__)
    parser.add_argument("--inputs", default="inputs", help="folder with the *.out files, on any file system that Spark can reach")
    parser.add_argument("--outputs", default="outputs", help="folder below which the visitor report is written, named by the time of the run")
    parser.add_argument("--table", default="page_view_counts", help="table that page views per minute are appended to; a path if it holds a slash")
    parser.add_argument("--schema", help="JSON file with the columns of that table, on any file system")
    parser.add_argument("--format", default="parquet", help="file format of that table")
    given = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("logweave traffic reports").getOrCreate()
    run_traffic_reports(spark, given.inputs, given.outputs, given.table, given.schema, fmt=given.format)


if __name__ == "__main__":
    main()
