"""Both traffic reports from one pass over a folder of landed log files.

Run it with ``python -m logweave --inputs FOLDER`` or through ``spark-submit``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.timefmt import minute_seconds, utc_label
from logweave.operators import parse, reports
from logweave.schema import MINUTE_REPORT_SCHEMA
from logweave.session import prepare, work_path
from logweave.sources import sinks, tables

NO_REPORT_COLUMNS = {"id": "string", "window_start": "string", "window_end": "string", "total_bytes": "bigint",
                     "max_bytes": "bigint", "min_bytes": "bigint"}


def visits_by_minute(lines: DataFrame) -> DataFrame:
    """``id, minute, page_views, total_bytes, max_bytes, min_bytes``: one row per visitor and minute.

    A line that breaks a record rule fails the job, except for a bad date-time:
    its event counts in minute null."""
    events = parse.fail_on_invalid(parse.typed_or_rejected(lines, ["file_name"]), F.col("file_name"), allowed=("time",))
    return events.groupBy("id", minute_seconds("event_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("page_views"), F.sum("file_size_bytes").alias("total_bytes"),
        F.max("file_size_bytes").alias("max_bytes"), F.min("file_size_bytes").alias("min_bytes"))


def run_traffic_reports(spark: SparkSession, inputs: str = "inputs", outputs: str = "outputs", table: str = "page_view_counts",
                        schema_file: str | None = None, pattern: str = "*.out", fmt: str = "parquet") -> DataFrame:
    """Writes the visitor report as text below ``outputs`` and appends the minute report to ``table``.

    Every ``pattern`` file directly in ``inputs`` is read and parsed once.  An
    invalid line fails the run before anything is written.  A line whose only fault
    is its date-time fails it after the visitor report, which does not use times.
    ``table`` is a catalog name, or a folder path when it holds a ``/``; its rows
    are fitted to the schema in ``schema_file``.  Returns the rows of both reports,
    told apart by ``report``."""
    prepare(spark)
    work = work_path(spark, "traffic_reports")
    visits_by_minute(tables.read_landed_text(spark, inputs, pattern)).write.parquet(work)
    visits = spark.read.parquet(work)

    visitors = reports.merge_visitor_totals(visits)
    sinks.write_text_report(visitors, outputs)

    if not visits.where("minute IS NULL").isEmpty():
        raise ValueError("a log record has an invalid date-time; no page views were appended")
    minutes = visits.groupBy("minute").agg(F.sum("page_views").cast("bigint").alias("page_views")).select(
        utc_label("minute").alias("window_start"), utc_label(F.col("minute") + F.lit(60)).alias("window_end"), "page_views")
    schema = sinks.load_schema(spark, schema_file) if schema_file else MINUTE_REPORT_SCHEMA
    sinks.append_to_table(sinks.conform_to_schema(minutes, schema), table, fmt)

    def labelled(report: DataFrame, name: str) -> DataFrame:
        missing = {n: F.lit(None).cast(t) for n, t in NO_REPORT_COLUMNS.items() if n not in report.columns}
        return report.withColumns(missing).select(F.lit(name).alias("report"), "id", "window_start", "window_end", "page_views",
                                                  "total_bytes", "max_bytes", "min_bytes")

    return labelled(visitors, "visitor").unionByName(labelled(minutes, "minute"))
