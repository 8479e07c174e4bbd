"""Stream jobs over the visit-message topic, run to completion over a folder of messages.

Each function streams the ``visit_messages`` table of ``data_dir`` through
the corresponding job with ``availableNow``, writing checkpoint and output
below a fresh folder under the session's ``spark.checkpoint.dir``, and
returns the job's output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.timefmt import minute_seconds, seconds_to_timestamp, utc_label
from logweave.plans.batch import events as log_events
from logweave.schema import EVENT_SCHEMA, MESSAGE_SCHEMA
from logweave.session import prepare, work_path
from logweave.sources import tables
from logweave.streaming import messages as msg
from logweave.streaming import replay
from logweave.streaming.generate import event_stream, write_events_until


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return tables.table_stream(spark, data_dir, "visit_messages", MESSAGE_SCHEMA)


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = work_path(spark, name)
    return f"{root}/checkpoint", f"{root}/out"


def stream_archive_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    ck, out = _dirs(spark, "archive")
    msg.archive_raw(_messages(spark, data_dir), ck, out)
    return spark.read.parquet(out).select("partition", "offset", "msg_key", "payload", "publish_ts", "publish_date")


def stream_ingest_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    ck, out = _dirs(spark, "ingest_visits")
    msg.ingest_visits(_messages(spark, data_dir), ck, f"{out}/events", f"{out}/quarantine")
    schema = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                           T.StructField("publish_ts", T.TimestampType())] + EVENT_SCHEMA.fields[1:])
    return msg.read_batches(spark, f"{out}/events", schema).select(*schema.fieldNames())


def stream_traffic_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    ck, out = _dirs(spark, "minute_counts")
    msg.minute_counts(_messages(spark, data_dir), ck, out)
    return msg.read_latest(spark, out, ["_ws"]).select(
        utc_label("_ws").alias("window_start"), utc_label(F.col("_ws") + F.lit(60)).alias("window_end"), "page_views"
    )


def stream_traffic_by_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    ck, out = _dirs(spark, "visitor_totals")
    msg.visitor_totals(_messages(spark, data_dir), ck, out)
    return msg.read_latest(spark, out, ["id"]).select("id", "page_views", "total_bytes", "max_bytes", "min_bytes")


def stream_minute_counts_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    ck, out = _dirs(spark, "watermarked_minutes")
    msg.watermarked_minute_counts(_messages(spark, data_dir), ck, out)
    # With a schema given, a stream that closed no minute yet reads as an empty table.
    return spark.read.schema("window_start string, window_end string, page_views bigint").parquet(out)


def stream_late_messages(spark: SparkSession, data_dir: str, threshold_seconds: int = 300) -> DataFrame:
    ck, out = _dirs(spark, "late_messages")
    msg.late_messages(_messages(spark, data_dir), ck, out, threshold_seconds)
    schema = "partition int, offset bigint, id string, event_time timestamp, publish_ts timestamp, lag_seconds double"
    return msg.read_batches(spark, out, T._parse_datatype_string(schema))


def stream_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ck, out = _dirs(spark, "quarantine_counts")
    msg.quarantine_counts(_messages(spark, data_dir), ck, out)
    return spark.read.parquet(out).select(seconds_to_timestamp("_h").alias("hour_start"), "reason", "bad_messages")


def approx_publish_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    ck, out = _dirs(spark, "publish_lag")
    msg.publish_lag_quantiles(_messages(spark, data_dir), ck, out)
    return spark.read.parquet(out).select(
        seconds_to_timestamp("_h").alias("hour_start"), "messages",
        F.col("_q").getItem(0).alias("p50"), F.col("_q").getItem(1).alias("p99"),
    )


def stream_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    ck, out = _dirs(spark, "visitor_sessions")
    msg.visitor_sessions(_messages(spark, data_dir), ck, out)
    w = Window.partitionBy("id").orderBy("session_start")
    return spark.read.parquet(out).select(
        "id", F.row_number().over(w).alias("session_no"), "session_start", "session_end", "page_views", "pages"
    )


def stream_partition_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offset range, distinct offsets, offsets never seen, redelivered copies.

    Copies collapse per (partition, offset) first, so the per-partition step
    reads one row per offset."""
    m = tables.visit_messages(spark, data_dir)
    per_offset = m.groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("_copies"))
    return per_offset.groupBy("partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"), F.sum(F.col("_copies") - 1).cast("bigint").alias("redelivered"),
    ).select(
        "partition", "first_offset", "last_offset", "messages",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing"), "redelivered",
    )


def minute_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes where page views of the valid landed lines and of the distinct valid
    messages differ (a missing side counts 0)."""
    prepare(spark)
    files = log_events(spark, data_dir).groupBy(minute_seconds("event_time").alias("_ws")).agg(
        F.count(F.lit(1)).alias("file_views")
    )
    stream = msg.valid_events(tables.visit_messages(spark, data_dir)).groupBy(
        minute_seconds("event_time").alias("_ws")
    ).agg(F.count(F.lit(1)).alias("stream_views"))
    both = files.join(stream, "_ws", "full_outer").select(
        "_ws", F.coalesce("file_views", F.lit(0)).alias("file_views"),
        F.coalesce("stream_views", F.lit(0)).alias("stream_views"),
    )
    return both.filter(F.col("file_views") != F.col("stream_views")).select(
        utc_label("_ws").alias("window_start"), "file_views", "stream_views",
        (F.col("file_views") - F.col("stream_views")).alias("difference"),
    )


def generate_event_stream(spark: SparkSession, data_dir: str, num_events: int = 10000, rows_per_second: int = 5000,
                          seed: str | int = 0, base_time: str = "2026-03-02T00:00:00Z", max_lag_seconds: int = 0) -> DataFrame:
    """Stream ``num_events`` synthetic events at ``rows_per_second`` from the visitor pool into a Parquet folder
    and return what was written.  For an endless stream, see :func:`logweave.streaming.generate.event_stream`."""
    prepare(spark)
    ck, out = _dirs(spark, "event_stream")
    stream = event_stream(spark, tables.visitor_pool(spark, data_dir), num_events=num_events, seed=seed,
                          base_time=base_time, max_lag_seconds=max_lag_seconds, rows_per_batch=rows_per_second)
    write_events_until(stream, num_events, rows_per_second, ck, out=out)
    return spark.read.schema("event_no bigint, msg_key string, line string").parquet(out)


def replay_log_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, key, value``: the valid log lines as messages, published to a folder in place of a topic."""
    prepare(spark)
    folder = work_path(spark, "topic")
    replay.publish(replay.line_messages(tables.log_lines(spark, data_dir)), replay.to_folder(folder), slice_seconds=86400)
    rows = spark.read.schema("line_id bigint, msg_key string, payload string").option("recursiveFileLookup", "true").parquet(folder)
    return rows.select("line_id", F.col("msg_key").alias("key"), F.col("payload").alias("value"))
