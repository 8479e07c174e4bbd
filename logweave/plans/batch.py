"""End-to-end batch jobs over the landed access log.

Each ``name(spark, data_dir)`` function returns the job's result as a lazy
DataFrame over the tables in ``data_dir``; the ``run_*`` functions add the
job's reads and writes (landed ``*.out`` files, text reports, tables).

Two families of input:

* **strict** jobs (the per-minute and per-visitor reports) fail the whole
  run when any line breaks a record rule, and so append or write nothing;
* **lenient** jobs read the typed event table, where invalid lines are
  skipped (and quarantined by :func:`logweave.plans.event_store.load_log`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import automation, parse, related, reports, sessions
from logweave.operators.eventlog import append_event_log, event_lines
from logweave.schema import EVENT_COLUMNS, MINUTE_REPORT_SCHEMA
from logweave.session import prepare
from logweave.sources import sinks, tables
from logweave.functions.timefmt import utc_date


# ---------------------------------------------------------------- inputs


def strict_events(lines: DataFrame, check_time: bool = True, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Typed events of ``lines``; the job fails on the first invalid line.

    With ``check_time=False`` the ``time`` rule is not enforced (for jobs that
    never read the event time)."""
    labelled = parse.with_reason(lines, "line", check_time=check_time)
    label = F.col(keep[0]) if keep else F.col("line")
    return parse.typed_fields(parse.fail_on_invalid(labelled, label), keep)


def events(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Typed events of the valid lines of ``log_lines``; invalid lines are skipped."""
    prepare(spark)
    return parse.valid_events(tables.log_lines(spark, data_dir), keep=keep)


# ---------------------------------------------------------- the two reports


def minute_report_from_lines(lines: DataFrame) -> DataFrame:
    """Page views per UTC minute; fails on any invalid line."""
    return reports.minute_report(strict_events(lines))


def visitor_report_from_lines(lines: DataFrame) -> DataFrame:
    """Per-visitor page views and byte statistics; fails on any invalid line
    except a bad date-time, which this report never reads."""
    ev = strict_events(lines, check_time=False)
    return reports.visitor_totals(reports.require_sizes(ev))


def traffic_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per one-minute event-time window over every log line (the flagship report)."""
    prepare(spark)
    return minute_report_from_lines(tables.log_lines(spark, data_dir))


def traffic_by_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and total, largest and smallest response size per visitor id."""
    prepare(spark)
    return visitor_report_from_lines(tables.log_lines(spark, data_dir))


def run_traffic_by_minute(spark: SparkSession, input_folder: str, table: str, schema_file: str | None = None,
                          pattern: str = "*.out", fmt: str = "parquet") -> DataFrame:
    """Read every ``pattern`` file in ``input_folder``, count page views per minute,
    conform the rows to the schema in ``schema_file`` and append them to ``table``
    (created when missing).  Any invalid line fails the run before anything is
    appended; a rerun appends the same rows again."""
    prepare(spark)
    lines = tables.read_landed_text(spark, input_folder, pattern)
    report = reports.minute_report(strict_events(lines, keep=("file_name",)))
    target = sinks.load_schema(spark, schema_file) if schema_file else MINUTE_REPORT_SCHEMA
    out = sinks.conform_to_schema(report, target)
    sinks.append_to_table(out, table, fmt)
    return out


def run_traffic_by_visitor(spark: SparkSession, input_folder: str, output_root: str, pattern: str = "*.out",
                           run_ms: int | None = None) -> str:
    """Read every ``pattern`` file in ``input_folder`` and write the per-visitor report as
    dict-style text lines to ``<output_root>/<run start in epoch ms>``.  Returns that folder."""
    prepare(spark)
    lines = tables.read_landed_text(spark, input_folder, pattern)
    ev = strict_events(lines, check_time=False, keep=("file_name",))
    return sinks.write_text_report(reports.visitor_totals(reports.require_sizes(ev)), output_root, run_ms)


# ------------------------------------------------------ validation and load


def validate_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with the first record rule it breaks (null when valid)."""
    prepare(spark)
    return parse.label_lines(tables.log_lines(spark, data_dir))


def run_validate_log_lines(spark: SparkSession, lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Label every line and write the invalid ones (``line_id, file_name, line_no, line,
    reason``) to a quarantine table, replacing an earlier run's.  Returns the labels."""
    prepare(spark)
    labelled = parse.with_reason(lines)
    labelled.filter(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "line", "reason"
    ).write.mode("overwrite").parquet(quarantine_path)
    return labelled.select("line_id", "file_name", "line_no", "reason")


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed event table of every line; any invalid line fails the job."""
    prepare(spark)
    return strict_events(tables.log_lines(spark, data_dir))


def load_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events of the valid lines; invalid lines are left out (see :func:`logweave.plans.event_store.load_log`)."""
    return events(spark, data_dir).select(*EVENT_COLUMNS)


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid lines with their reason."""
    prepare(spark)
    return parse.split_valid(tables.log_lines(spark, data_dir))[1].select(
        "line_id", "file_name", "line_no", "line", "reason"
    )


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table with repeated writes of the same line text removed (first copy kept).

    Lines are reduced to (text, smallest line_id) by a partial aggregation
    before anything is parsed, so each distinct text is parsed once.  The
    grouping shuffle already spreads the parse over the cluster, so the scan
    is not spread first."""
    prepare(spark)
    lines = tables.log_lines(spark, data_dir, spread_rows=False)
    firsts = lines.groupBy("line").agg(F.min("line_id").alias("line_id"))
    return parse.valid_events(firsts).select(*EVENT_COLUMNS)


def write_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed event serialised back to one landed-form JSON line."""
    prepare(spark)
    return event_lines(strict_events(tables.log_lines(spark, data_dir)))


def run_write_event_log(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Append every parsed event, as a landed-form JSON line, to text files in ``folder``."""
    append_event_log(write_event_log(spark, data_dir), folder)


# ----------------------------------------------------------------- reports


def page_views_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.page_views_by_page(events(spark, data_dir))


def traffic_by_window(spark: SparkSession, data_dir: str, width_seconds: int = 3600) -> DataFrame:
    if 86400 % int(width_seconds):
        raise ValueError("width_seconds must divide 86400")
    return reports.window_counts(events(spark, data_dir), int(width_seconds), with_bytes=True)


def traffic_by_status_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.traffic_by_status_hour(events(spark, data_dir))


def traffic_by_age_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.traffic_by_attribute(events(spark, data_dir), "age_bracket")


def traffic_by_marketing_opt_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.traffic_by_attribute(events(spark, data_dir), "opted_into_marketing", with_bytes=False)


def distinct_visitors_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_visitors_by_minute(events(spark, data_dir))


def daily_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_active_visitors(events(spark, data_dir))


def visitor_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.visitor_first_last_seen(events(spark, data_dir))


def traffic_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.traffic_by_host(events(spark, data_dir, keep=("line_id", "file_name")))


def top_visitors_by_views(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.top_visitors_by_views(events(spark, data_dir), k)


def top_pages_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_pages_by_day(events(spark, data_dir))


def dense_minute_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dense_minute_traffic(events(spark, data_dir))


def cumulative_views_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cumulative_views_by_day(events(spark, data_dir))


def sliding_window_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sliding_window_page_views(events(spark, data_dir), 300, 60)


def minute_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.minute_traffic_anomalies(events(spark, data_dir))


def burst_visitors(spark: SparkSession, data_dir: str, threshold: int = 20) -> DataFrame:
    return reports.burst_visitors(events(spark, data_dir), threshold)


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.traffic_rollup(events(spark, data_dir))


def error_rate_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.error_rate_by_page(events(spark, data_dir))


def response_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.response_size_histogram(events(spark, data_dir))


def unknown_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unknown_visitors(events(spark, data_dir), tables.visitor_pool(spark, data_dir))


def retention_by_first_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.retention_by_first_day(events(spark, data_dir))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.sessionize(reports.with_page(events(spark, data_dir)), tie="line_id")


def sessions_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.sessions_by_day(visitor_sessions(spark, data_dir))


def page_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.page_transitions(reports.with_page(events(spark, data_dir)), tie="line_id")


FUNNEL_PAGES = ("/", "/catalog/index.html", "/cart/index.html", "/checkout/done.html")


def page_funnel(spark: SparkSession, data_dir: str, pages: Sequence[str] = FUNNEL_PAGES) -> DataFrame:
    """How many sessions get through a series of pages, and where they drop out."""
    return sessions.funnel(reports.with_page(events(spark, data_dir)), pages)


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each page, the five pages most often viewed in the same sessions."""
    return related.related_pages(sessions.session_pages(reports.with_page(events(spark, data_dir))))


def detect_automated_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's browsing behaviour, and whether it is a crawler, a probe or a feed reader."""
    return automation.automated_visitors(automation.browsing_behaviour(reports.with_page(events(spark, data_dir))))


def visitor_report_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-visitor report split by UTC day of event time, over valid events:
    one row per (day, id) with page views and total, largest and smallest size,
    ready to load into a day-partitioned warehouse table."""
    ev = events(spark, data_dir)
    return ev.groupBy(utc_date("event_time").alias("day"), "id").agg(
        F.count(F.lit(1)).alias("page_views"),
        F.sum("file_size_bytes").alias("total_bytes"),
        F.max("file_size_bytes").alias("max_bytes"),
        F.min("file_size_bytes").alias("min_bytes"),
    )
