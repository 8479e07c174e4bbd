"""Data-quality reports on landed log files and the IP range table, and location reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.records import coordinates_defaulted_expr
from logweave.functions.web import slice_start_of
from logweave.operators import geo, parse, reports
from logweave.plans.batch import events
from logweave.session import prepare
from logweave.sources import tables


def _text_key(col: str = "line"):
    # 256-bit digest of the exact text: compares lines byte for byte while
    # shuffling 32 bytes instead of lines that may be kilobytes long.
    return F.unhex(F.sha2(F.col(col), 256))


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per file in the log or the notices: lines, invalid and repeated lines,
    event-time span of valid lines, first arrival and number of notices."""
    prepare(spark)
    labelled = parse.with_reason(tables.log_lines(spark, data_dir))
    typed = labelled.select(
        "file_name", "reason", _text_key().alias("_k"),
        F.when(F.col("reason").isNull(), parse.field_exprs()[-1]).alias("event_time"),
    )
    per_file = typed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("reason").alias("invalid_lines"),
        F.countDistinct("_k").alias("_distinct"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    ).withColumn("repeated_lines", F.col("lines") - F.col("_distinct"))
    notices = tables.landing_files(spark, data_dir).groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("notices")
    )
    return per_file.join(notices, "file_name", "full_outer").select(
        "file_name",
        F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("invalid_lines", F.lit(0)).alias("invalid_lines"),
        F.coalesce("repeated_lines", F.lit(0)).alias("repeated_lines"),
        "first_event", "last_event", "arrived_at",
        F.coalesce("notices", F.lit(0)).alias("notices"),
    )


def duplicate_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts occurring in two or more rows: copies, first line_id, distinct files."""
    lines = tables.log_lines(spark, data_dir, spread_rows=False)
    return (
        lines.groupBy("line")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id"),
             F.countDistinct("file_name").alias("files"))
        .filter(F.col("copies") >= 2)
    )


def late_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file with a time slice in its name: events, events before the slice start,
    and the largest lateness in whole seconds."""
    ev = events(spark, data_dir, keep=("line_id", "file_name"))
    slice_start = slice_start_of("file_name")
    late_us = F.unix_micros(slice_start) - F.unix_micros("event_time")
    keyed = ev.select("file_name", late_us.alias("_late_us")).filter(F.col("_late_us").isNotNull())
    return keyed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_late_us") > 0, 1)).alias("late_lines"),
        F.max(F.when(F.col("_late_us") > 0, F.floor(F.col("_late_us") / F.lit(1_000_000)))).cast("bigint").alias("max_late_seconds"),
    )


def event_ts_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose epoch-millisecond stamp is null or differs from the written time by over a second."""
    ev = events(spark, data_dir)
    us = F.unix_micros("event_time")
    event_ms = ((us - F.pmod(us, F.lit(1000))) / F.lit(1000)).cast("bigint")
    diff = F.try_subtract(F.col("event_ts"), event_ms)  # null where the stamp is too far off for a difference
    return ev.select("line_id", "id", "event_time", "event_ts", diff.alias("diff_ms")).filter(
        F.col("diff_ms").isNull() | ~F.col("diff_ms").between(-1000, 1000)
    )


def coordinate_defaults_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: valid events, events whose coordinates were defaulted, and their share."""
    prepare(spark)
    ev = parse.valid_events(
        tables.log_lines(spark, data_dir), keep=("line_id", "file_name", coordinates_defaulted_expr().alias("_def"))
    )
    return ev.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("_def"), 1)).alias("defaulted")
    ).withColumn("share", F.col("defaulted") / F.col("lines"))


def visitor_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids whose events disagree on address, browser, age bracket, consent or location.

    Two-level aggregation: events collapse to (id, variant) counts first
    (null equals null in grouping), then to one row per id."""
    ev = events(spark, data_dir)
    variants = ev.groupBy("id", "ip", "user_agent", "age_bracket", "opted_into_marketing", "lat", "lng").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        variants.groupBy("id")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_n").alias("page_views"), F.max("_n").alias("_top"))
        .filter(F.col("variants") >= 2)
        .select("id", "variants", F.col("page_views").cast("bigint").alias("page_views"),
                (F.col("_top") / F.col("page_views")).alias("top_share"))
    )


def ip_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted, out-of-bounds and overlapping IP ranges."""
    return geo.range_problems(tables.ip_ranges(spark, data_dir))


def geolocate_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor with the location of the IP range containing its address."""
    pool = tables.visitor_pool(spark, data_dir).select("visitor_no", "ip")
    return geo.locate(pool, tables.ip_ranges(spark, data_dir))


def geolocate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid event with the location of the IP range containing its address.

    The events meet the /16-blocked range table directly: broadcast when its
    row count is bounded (no shuffle of events at all), otherwise an
    equi-join on the block whose skew adaptive execution splits."""
    ev = events(spark, data_dir).select("line_id", "ip")
    return geo.locate(ev, tables.ip_ranges(spark, data_dir))


def traffic_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and distinct visitors per (country, city) of the containing range.

    Events reduce to (address, visitor) counts before the range join."""
    ev = events(spark, data_dir)
    pairs = ev.groupBy("ip", "id").agg(F.count(F.lit(1)).alias("_n"))
    located = geo.locate(pairs, tables.ip_ranges(spark, data_dir), columns=("country_code", "city"))
    return located.groupBy("country_code", "city").agg(
        F.sum("_n").cast("bigint").alias("page_views"), F.countDistinct("id").alias("visitors")
    )


def file_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per noticed file: its host, time-slice start, first arrival, number of notices, and
    the whole seconds from slice start to first arrival (null when the name has no slice).

    Shows which edge servers upload late, which decides how long reports of
    a minute stay open to late files."""
    notices = tables.landing_files(spark, data_dir)
    per = notices.groupBy("file_name").agg(
        F.min("host").alias("host"), F.min("arrived_at").alias("first_arrival"), F.count(F.lit(1)).alias("notices")
    )
    start = slice_start_of("file_name")
    delay = F.unix_seconds("first_arrival") - F.unix_seconds(start)
    return per.select("file_name", "host", start.alias("slice_start"), "first_arrival", "notices",
                      delay.alias("delay_seconds"))


def host_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes in which an edge server's server errors rise far above its previous hour."""
    return reports.host_error_bursts(events(spark, data_dir, keep=("line_id", "file_name")))
