"""Aggregations over the typed event table.

Every report here is a ``groupBy`` whose aggregates (count, sum, min, max,
distinct counts) are split into a map-side partial and a final step by
Catalyst, so a visitor or page holding a large share of all events costs one
partial row per input partition, not one shuffled row per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.timefmt import (
    minute_seconds,
    seconds_to_timestamp,
    utc_date,
    utc_date_from_seconds,
    utc_hour_of_day,
    utc_label,
    window_start_seconds,
)
from logweave.functions.web import host_of, page_of
from logweave.session import stored


def visitor_totals(events: DataFrame) -> DataFrame:
    """Per visitor id: ``page_views`` and total, largest and smallest ``file_size_bytes``."""
    return events.groupBy("id").agg(
        F.count(F.lit(1)).alias("page_views"),
        F.sum("file_size_bytes").alias("total_bytes"),
        F.max("file_size_bytes").alias("max_bytes"),
        F.min("file_size_bytes").alias("min_bytes"),
    )


def merge_visitor_totals(rows: DataFrame) -> DataFrame:
    """Combines rows of :func:`visitor_totals` over different events into one row per visitor."""
    return rows.groupBy("id").agg(
        F.sum("page_views").cast("bigint").alias("page_views"), F.sum("total_bytes").cast("bigint").alias("total_bytes"),
        F.max("max_bytes").alias("max_bytes"), F.min("min_bytes").alias("min_bytes"),
    )


def require_sizes(events: DataFrame) -> DataFrame:
    """Fail the job when an event has no ``file_size_bytes`` (sums must stay exact)."""
    return events.withColumn(
        "file_size_bytes",
        F.coalesce(F.col("file_size_bytes"), F.raise_error(F.lit("file_size_bytes is null")).cast("bigint")),
    )


def window_counts(events: DataFrame, width_seconds: int = 60, with_bytes: bool = False) -> DataFrame:
    """Page views (and optionally bytes) per tumbling event-time window.

    Windows are ``[start, start + width)`` aligned to the epoch; only windows
    holding events give rows.  Labels are UTC text without offset.
    """
    aggs = [F.count(F.lit(1)).alias("page_views")]
    if with_bytes:
        aggs.append(F.sum("file_size_bytes").alias("total_bytes"))
    counted = events.groupBy(window_start_seconds("event_time", width_seconds).alias("_ws")).agg(*aggs)
    return counted.select(
        utc_label("_ws").alias("window_start"),
        utc_label(F.col("_ws") + F.lit(int(width_seconds))).alias("window_end"),
        *[a for a in ("page_views", "total_bytes") if a in counted.columns],
    )


def minute_report(events: DataFrame) -> DataFrame:
    """``window_start, window_end, page_views`` for every busy UTC minute."""
    return window_counts(events, 60)


def with_page(events: DataFrame) -> DataFrame:
    return events.withColumn("page", page_of("http_request"))


def page_views_by_page(events: DataFrame) -> DataFrame:
    return with_page(events).groupBy("page").agg(
        F.count(F.lit(1)).alias("page_views"),
        F.countDistinct("id").alias("visitors"),
        F.sum("file_size_bytes").alias("total_bytes"),
    )


def traffic_by_status_hour(events: DataFrame) -> DataFrame:
    return events.groupBy(
        seconds_to_timestamp(window_start_seconds("event_time", 3600)).alias("hour_start"), "http_response"
    ).agg(F.count(F.lit(1)).alias("requests"), F.sum("file_size_bytes").alias("total_bytes"))


def traffic_by_attribute(events: DataFrame, column: str, with_bytes: bool = True) -> DataFrame:
    """Page views, distinct visitors (and bytes) per value of ``column``; null is its own group."""
    aggs = [F.count(F.lit(1)).alias("page_views"), F.countDistinct("id").alias("visitors")]
    if with_bytes:
        aggs.append(F.sum("file_size_bytes").alias("total_bytes"))
    return events.groupBy(column).agg(*aggs)


def distinct_visitors_by_minute(events: DataFrame) -> DataFrame:
    return events.groupBy(minute_seconds("event_time").alias("_ws")).agg(
        F.countDistinct("id").alias("visitors"), F.count(F.lit(1)).alias("page_views")
    ).select(utc_label("_ws").alias("window_start"), "visitors", "page_views")


def daily_active_visitors(events: DataFrame) -> DataFrame:
    """Visitors, page views and first-time visitors per UTC day.

    Events collapse to (visitor, day) counts; a window per visitor over those
    few rows finds each visitor's first day, so the events are read once."""
    per = events.groupBy("id", utc_date("event_time").alias("day")).agg(F.count(F.lit(1)).alias("_n"))
    first = F.min("day").over(Window.partitionBy("id"))
    return per.withColumn("_first", first).groupBy("day").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.sum("_n").cast("bigint").alias("page_views"),
        F.count(F.when(F.col("day") == F.col("_first"), 1)).alias("new_visitors"),
    )


def visitor_first_last_seen(events: DataFrame) -> DataFrame:
    return events.groupBy("id").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.countDistinct(utc_date("event_time")).alias("active_days"),
        F.count(F.lit(1)).alias("page_views"),
    )


def traffic_by_host(events: DataFrame) -> DataFrame:
    return events.groupBy(
        host_of("file_name").alias("host"),
        seconds_to_timestamp(window_start_seconds("event_time", 3600)).alias("hour_start"),
    ).agg(F.count(F.lit(1)).alias("page_views"), F.sum("file_size_bytes").alias("total_bytes"))


def top_visitors_by_views(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ids with most page views; ties by id (binary order).  The ordering
    runs as a distributed take-ordered, so only ``k`` rows per partition move."""
    totals = events.groupBy("id").agg(
        F.count(F.lit(1)).alias("page_views"), F.sum("file_size_bytes").alias("total_bytes")
    )
    top = totals.orderBy(F.col("page_views").desc(), F.col("id").asc()).limit(int(k))
    w = Window.orderBy(F.col("page_views").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "id", "page_views", "total_bytes")


def top_pages_by_day(events: DataFrame, k: int = 5) -> DataFrame:
    per = with_page(events).groupBy(utc_date("event_time").alias("day"), "page").agg(
        F.count(F.lit(1)).alias("page_views")
    )
    w = Window.partitionBy("day").orderBy(F.col("page_views").desc(), F.col("page").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= int(k))
        .select("day", "rank", "page", "page_views")
    )


def minute_counts(events: DataFrame) -> DataFrame:
    """``_ws`` (epoch second of the minute) and ``page_views`` for busy minutes."""
    return events.groupBy(minute_seconds("event_time").alias("_ws")).agg(F.count(F.lit(1)).alias("page_views"))


def dense_minute_counts(events: DataFrame) -> DataFrame:
    """Every minute from the first to the last busy one, with 0 for empty minutes.

    The span is generated with ``sequence`` per *day* of the span (one row per
    day, exploded on the executors), so no single task builds the whole range.
    """
    # Several steps use the counts, each with filters of its own.  Written out first, they cost one read of the events.
    counts = stored(minute_counts(events), "minute_counts")
    bounds = counts.agg(F.min("_ws").alias("lo"), F.max("_ws").alias("hi"))
    days = bounds.select(
        "lo", "hi",
        F.explode(F.sequence(F.col("lo") - F.pmod("lo", F.lit(86400)), F.col("hi"), F.lit(86400))).alias("_day"),
    )
    minutes = days.select(
        F.explode(
            F.sequence(F.greatest("_day", "lo"), F.least(F.col("_day") + F.lit(86400 - 60), F.col("hi")), F.lit(60))
        ).alias("_ws")
    )
    return minutes.join(counts, "_ws", "left").select("_ws", F.coalesce("page_views", F.lit(0)).cast("bigint").alias("page_views"))


def dense_minute_traffic(events: DataFrame) -> DataFrame:
    return dense_minute_counts(events).select(
        utc_label("_ws").alias("window_start"),
        utc_label(F.col("_ws") + F.lit(60)).alias("window_end"),
        "page_views",
    )


def cumulative_views_by_day(events: DataFrame) -> DataFrame:
    counts = minute_counts(events).withColumn("_day", utc_date_from_seconds("_ws"))
    w = Window.partitionBy("_day").orderBy("_ws").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select(
        utc_label("_ws").alias("window_start"), "page_views", F.sum("page_views").over(w).alias("day_total")
    )


def sliding_window_page_views(events: DataFrame, width_seconds: int = 300, slide_seconds: int = 60) -> DataFrame:
    """Page views and distinct visitors per sliding window.

    Events are first reduced to one row per (slide, visitor) with its count, and
    each row adds to the ``width/slide`` windows that contain it.  A visitor
    counts in those windows that do not hold its previous slide, so tasks keep
    two sums per window and no visitor ids.
    """
    slide, steps = int(slide_seconds), int(width_seconds) // int(slide_seconds)
    per = events.groupBy(window_start_seconds("event_time", slide).alias("_s"), "id").agg(F.count(F.lit(1)).alias("_n"))
    before = F.lag("_s").over(Window.partitionBy("id").orderBy("_s"))
    fanned = per.withColumn("_before", before).select(
        "id", "_n", "_before", F.explode(F.sequence(F.col("_s") - F.lit((steps - 1) * slide), F.col("_s"), F.lit(slide))).alias("_ws")
    )
    first = F.col("id").isNotNull() & (F.col("_before").isNull() | (F.col("_before") < F.col("_ws")))
    return fanned.groupBy("_ws").agg(
        F.sum("_n").alias("page_views"), F.count(F.when(first, 1)).alias("visitors")
    ).select(
        utc_label("_ws").alias("window_start"),
        utc_label(F.col("_ws") + F.lit(int(width_seconds))).alias("window_end"),
        F.col("page_views").cast("bigint").alias("page_views"),
        "visitors",
    )


def minute_traffic_anomalies(events: DataFrame, lookback: int = 60, min_points: int = 30, z_limit: float = 3.0) -> DataFrame:
    """Minutes whose page views lie more than ``z_limit`` population standard
    deviations above the mean of the previous ``lookback`` minutes of the dense series.

    The series is windowed per UTC day, not as one global partition: the last
    ``lookback`` minutes of each day are copied into the next day's partition
    as context rows, so every minute sees its full look-back while days run
    in parallel.
    """
    span = 60 * int(lookback)
    dense = dense_minute_counts(events).withColumn("_part", utc_date_from_seconds("_ws")).withColumn("_ctx", F.lit(False))
    carried = (
        dense.filter(F.pmod("_ws", F.lit(86400)) >= 86400 - span)
        .withColumn("_part", F.date_add("_part", 1))
        .withColumn("_ctx", F.lit(True))
    )
    # Range frame over the epoch second: the look-back minutes strictly before this one.
    w = Window.partitionBy("_part").orderBy("_ws").rangeBetween(-span, -60)
    stats = dense.unionByName(carried).select(
        "_ws", "_ctx", "page_views",
        F.count(F.lit(1)).over(w).alias("_k"),
        F.avg("page_views").over(w).alias("mean"),
        F.stddev_pop("page_views").over(w).alias("sd"),
    )
    return (
        stats.filter(~F.col("_ctx") & (F.col("_k") >= int(min_points)) & (F.col("sd") > 0))
        .withColumn("z", (F.col("page_views") - F.col("mean")) / F.col("sd"))
        .filter(F.col("z") > float(z_limit))
        .select(utc_label("_ws").alias("window_start"), "page_views", "mean", "sd", "z")
    )


def burst_visitors(events: DataFrame, threshold: int = 20) -> DataFrame:
    return (
        events.groupBy("id", minute_seconds("event_time").alias("_ws"))
        .agg(F.count(F.lit(1)).alias("page_views"))
        .filter(F.col("page_views") > int(threshold))
        .select("id", utc_label("_ws").alias("window_start"), "page_views")
    )


def traffic_rollup(events: DataFrame) -> DataFrame:
    """Hour, day and grand-total rows in one ``ROLLUP`` aggregation."""
    keyed = events.select(
        utc_date("event_time").alias("day"), utc_hour_of_day("event_time").alias("hour"), "id", "file_size_bytes"
    )
    return keyed.rollup("day", "hour").agg(
        F.count(F.lit(1)).alias("page_views"),
        F.countDistinct("id").alias("visitors"),
        F.sum("file_size_bytes").alias("total_bytes"),
    ).filter(~(F.col("day").isNull() & F.col("hour").isNotNull()))


def error_rate_by_page(events: DataFrame) -> DataFrame:
    status = F.col("http_response")
    return with_page(events).groupBy("page").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(status.between(400, 499), 1)).alias("client_errors"),
        F.count(F.when(status.between(500, 599), 1)).alias("server_errors"),
    ).withColumn("error_rate", (F.col("client_errors") + F.col("server_errors")) / F.col("requests"))


def response_size_histogram(events: DataFrame) -> DataFrame:
    size = F.col("file_size_bytes")
    # floor(log2(size)) exactly: the bit length of the integer minus one.
    bits = F.length(F.bin(size))
    bucket = F.when(size >= 1, bits - 1).when(size == 0, F.lit(-1)).when(size < 0, F.lit(-2)).cast("int")
    return events.groupBy("http_response", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("requests"), F.min("file_size_bytes").alias("min_bytes"), F.max("file_size_bytes").alias("max_bytes")
    )


def unknown_visitors(events: DataFrame, pool: DataFrame) -> DataFrame:
    """Traffic of ids missing from the visitor pool.  Events are aggregated per
    id first, so the anti-join sees one row per id, not one per event."""
    per = events.groupBy("id").agg(
        F.count(F.lit(1)).alias("page_views"), F.min("event_time").alias("first_seen"), F.countDistinct("ip").alias("ips")
    )
    known = pool.select("id").where(F.col("id").isNotNull()).distinct()
    return per.join(known, "id", "left_anti")


def retention_by_first_day(events: DataFrame) -> DataFrame:
    """Cohorts by first active UTC day and how many of each return on each later day.

    One chain: distinct (visitor, day) pairs; a window per visitor (at most
    one row per active day) gives its cohort; counts per (cohort, offset)
    are small, and each cohort's offsets up to the last active day are
    filled from a per-cohort map, with zeros for days nobody returned."""
    active = events.select("id", utc_date("event_time").alias("day")).distinct()
    cohorts = active.withColumn("cohort_day", F.min("day").over(Window.partitionBy("id")))
    returns = cohorts.groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_offset")).agg(
        F.count(F.lit(1)).alias("active")
    )
    # Cohort-by-offset counts: at most (days x days) rows, so one window over all is small.
    last = F.max(F.date_add("cohort_day", F.col("day_offset"))).over(Window.partitionBy())
    per_cohort = returns.withColumn("_last", last).groupBy("cohort_day").agg(
        F.first("_last").alias("_last"),
        F.map_from_entries(F.collect_list(F.struct("day_offset", "active"))).alias("_m"),
    )
    grid = per_cohort.select(
        "cohort_day", "_m", F.explode(F.sequence(F.lit(0), F.datediff("_last", "cohort_day"))).alias("day_offset")
    )
    return grid.select(
        "cohort_day", F.col("day_offset").cast("int").alias("day_offset"),
        F.coalesce(F.element_at("_m", F.col("day_offset")), F.lit(0)).cast("bigint").alias("active"),
        F.element_at("_m", F.lit(0)).cast("bigint").alias("cohort_size"),
    )


def host_error_bursts(events: DataFrame, lookback: int = 60, min_points: int = 30, min_errors: int = 5,
                      z_limit: float = 3.0) -> DataFrame:
    """Minutes in which an edge server's server errors (5xx) rise far above its own previous hour.

    A minute is a burst when it has at least ``min_errors`` server errors, more
    than the mean of the previous ``lookback`` minutes plus ``z_limit`` population
    standard deviations, and at least ``min_points`` minutes of history.  Minutes
    without requests count as zeros but are never built: sums over the busy ones
    give the same mean and deviation.  So an event with a wrong date costs one
    row.  Minutes are ordered per host and day; the end of each day is carried
    into the next."""
    status, span = F.col("http_response"), 60 * int(lookback)
    counts = events.groupBy(host_of("file_name").alias("host"), minute_seconds("event_time").alias("_ws")).agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(status.between(500, 599), 1)).alias("server_errors")
    )
    # The sums keep both uses of the counts alike, so that the events are read once.
    starts = counts.groupBy("host").agg(F.min("_ws").alias("_lo"), F.sum("requests"), F.sum("server_errors")).select("host", "_lo")
    day = F.floor(F.col("_ws") / 86400)
    here = counts.select("*", day.alias("_day"), F.lit(False).alias("_carried"))
    carried = here.where(F.pmod("_ws", F.lit(86400)) >= 86400 - span).withColumn("_day", F.col("_day") + 1).withColumn("_carried", F.lit(True))
    w = Window.partitionBy("host", "_day").orderBy("_ws").rangeBetween(-span, -60)
    errors = F.col("server_errors")
    past = here.unionByName(carried).select(
        "*", F.coalesce(F.sum("server_errors").over(w), F.lit(0)).alias("_sum"),
        F.coalesce(F.sum(errors * errors).over(w), F.lit(0)).alias("_squares"),
    ).where(~F.col("_carried") & (errors >= int(min_errors))).join(starts, "host")
    minutes = F.least(F.lit(int(lookback)), F.floor((F.col("_ws") - F.col("_lo")) / 60))
    total = F.col("_sum")
    return past.withColumn("_k", minutes).where(F.col("_k") >= max(int(min_points), 1)).select(
        "host", utc_label("_ws").alias("window_start"), "requests", "server_errors", (total / F.col("_k")).alias("mean"),
        (F.sqrt(F.col("_k") * F.col("_squares") - total * total) / F.col("_k")).alias("sd"),
    ).where(errors > F.col("mean") + F.lit(float(z_limit)) * F.col("sd"))
