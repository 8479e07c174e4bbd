"""Structured Streaming jobs over the visit-message topic.

A message is identified by ``(partition, offset)``; consumer restarts
deliver runs of messages again as identical rows.  The dedupe state keeps every
(partition, offset) that was read, so a partition that is read far behind the
others loses nothing.  For long-lived topics, use the RocksDB state store, which
keeps that state on disk.
Payloads are checked with the same record rules as landed log lines.

Every job takes a streaming DataFrame with the message columns (from
:func:`message_stream` for a folder of Parquet files, or
:func:`from_kafka_records` for a Kafka source), a checkpoint folder and an
output folder.  Runs resume from the checkpoint: a restart neither loses
nor repeats messages.  Sinks are written so that replaying a micro-batch
after a failure rewrites, never duplicates, its output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.timefmt import minute_seconds, utc_date, utc_label, window_start_seconds
from logweave.operators import parse
from logweave.operators.reports import with_page
from logweave.schema import MESSAGE_SCHEMA
from logweave.session import path_exists

# ------------------------------------------------------------------ sources


def message_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Visit messages as a stream of the Parquet files matching ``pattern`` in ``folder``."""
    reader = spark.readStream.format("parquet").schema(MESSAGE_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map a Kafka source's columns to the message columns."""
    return records.select(
        F.col("partition").cast("int"), F.col("offset").cast("bigint"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("publish_ts"),
    )


# ----------------------------------------------------------------- operators


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Each (partition, offset) once, however late it comes.  Works on batch and streaming frames."""
    return messages.dropDuplicates(["partition", "offset"])


def labelled_messages(messages: DataFrame) -> DataFrame:
    """Messages with ``reason`` (first broken record rule of the payload; null payload: ``object``)."""
    return parse.with_reason(messages, "payload")


def typed_messages(labelled: DataFrame) -> DataFrame:
    """Valid messages with the payload's fields typed as in the event table."""
    return parse.typed_fields(labelled.filter(F.col("reason").isNull()), ["partition", "offset", "publish_ts"])


def valid_events(messages: DataFrame) -> DataFrame:
    return typed_messages(labelled_messages(distinct_messages(messages)))


# -------------------------------------------------------------------- running


def run_stream(stream: DataFrame, checkpoint: str, output_mode: str,
               write_batch: Callable[[DataFrame, int], None] | None = None, sink_path: str | None = None,
               partition_by: tuple[str, ...] = (), available_now: bool = True):
    """Start ``stream`` with its checkpoint and either a per-batch writer or a Parquet sink.

    With ``available_now`` the query processes everything available and
    stops; otherwise it keeps running and the caller owns the handle."""
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if write_batch is not None:
        w = w.foreachBatch(write_batch)
    else:
        w = w.format("parquet").option("path", sink_path)
        if partition_by:
            w = w.partitionBy(*partition_by)
    q = w.trigger(availableNow=True).start() if available_now else w.start()
    if available_now:
        q.awaitTermination()
    return q


def overwrite_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer for complete-mode results: each batch replaces the table."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def batch_keyed_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer for appends: each batch lands in its own ``batch_id=N`` folder,
    overwritten if the batch is replayed after a failure."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={epoch_id}")
    return write


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Read a table written in update mode by :func:`batch_keyed_writer`: for each key,
    the row of the latest batch that changed it (the current aggregate)."""
    rows = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank", "batch_id")


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by :func:`batch_keyed_writer` (empty frame when nothing was written)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch_id")


# ----------------------------------------------------------------------- jobs


def archive_raw(messages: DataFrame, checkpoint: str, out: str) -> None:
    """Every delivered message once, payload as delivered, partitioned by UTC publish date."""
    rows = distinct_messages(messages).withColumn("publish_date", utc_date("publish_ts"))
    run_stream(rows, checkpoint, "append", sink_path=out, partition_by=("publish_date",))


def ingest_visits(messages: DataFrame, checkpoint: str, events_out: str, quarantine_out: str) -> None:
    """Typed events of distinct valid messages to ``events_out``; invalid ones, with reason,
    to ``quarantine_out``.  One pass: each micro-batch is split into both tables."""
    labelled = labelled_messages(distinct_messages(messages))

    def write(batch: DataFrame, epoch_id: int) -> None:
        good = typed_messages(batch)
        bad = batch.filter(F.col("reason").isNotNull()).select(
            "partition", "offset", "msg_key", "payload", "publish_ts", "reason"
        )
        good.write.mode("overwrite").parquet(f"{events_out}/batch_id={epoch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine_out}/batch_id={epoch_id}")

    run_stream(labelled, checkpoint, "append", write_batch=write)


def minute_counts(messages: DataFrame, checkpoint: str, out: str) -> None:
    """Page views per event-time minute of distinct valid messages, kept current in ``out``.

    No watermark on event time: late messages still count in the minute they
    name.  The state holds one counter per minute.  Update mode: each
    micro-batch writes only the minutes it changed (read with :func:`read_latest`)."""
    ev = valid_events(messages)
    counts = ev.groupBy(minute_seconds("event_time").alias("_ws")).agg(F.count(F.lit(1)).alias("page_views"))
    run_stream(counts, checkpoint, "update", write_batch=batch_keyed_writer(out))


def visitor_totals(messages: DataFrame, checkpoint: str, out: str) -> None:
    """Per payload id: page views and response-size statistics of distinct valid messages.

    Update mode: each micro-batch writes only the visitors it changed, so the
    cost of a batch follows its messages, not the number of visitors ever
    seen (read with :func:`read_latest`)."""
    ev = valid_events(messages)
    totals = ev.groupBy("id").agg(
        F.count(F.lit(1)).alias("page_views"), F.sum("file_size_bytes").alias("total_bytes"),
        F.max("file_size_bytes").alias("max_bytes"), F.min("file_size_bytes").alias("min_bytes"),
    )
    run_stream(totals, checkpoint, "update", write_batch=batch_keyed_writer(out))


def watermarked_minute_counts(messages: DataFrame, checkpoint: str, out: str, delay: str = "10 minutes",
                              max_ahead: str = "1 hour") -> None:
    """Each minute's page views emitted once, when the event-time watermark (latest
    event time minus ``delay``) passes the minute's end; messages older than the
    watermark are dropped.  Redelivered copies carry the same event time, so
    they are dropped within the same event-time watermark.

    An event dated more than ``max_ahead`` after its own publish time comes from
    a wrong clock.  It is left out, as it would close every minute before it."""
    ev = (
        typed_messages(labelled_messages(messages))
        .where(F.col("event_time") <= F.col("publish_ts") + F.expr(f"interval {max_ahead}"))
        .withWatermark("event_time", delay)
        .dropDuplicatesWithinWatermark(["partition", "offset"])
    )
    counts = ev.groupBy(F.window("event_time", "1 minute")).agg(F.count(F.lit(1)).alias("page_views")).select(
        utc_label(F.unix_seconds(F.col("window.start"))).alias("window_start"),
        utc_label(F.unix_seconds(F.col("window.end"))).alias("window_end"),
        "page_views",
    )
    run_stream(counts, checkpoint, "append", sink_path=out)


def late_messages(messages: DataFrame, checkpoint: str, out: str, threshold_seconds: int = 300) -> None:
    """Distinct valid messages published more than ``threshold_seconds`` after their event."""
    ev = valid_events(messages)
    lag = (F.unix_micros("publish_ts") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    rows = ev.select("partition", "offset", "id", "event_time", "publish_ts", lag.alias("lag_seconds")).filter(
        F.col("lag_seconds") > float(threshold_seconds)
    )
    run_stream(rows, checkpoint, "append", write_batch=batch_keyed_writer(out))


def quarantine_counts(messages: DataFrame, checkpoint: str, out: str) -> None:
    """Invalid distinct messages per UTC publish hour and reason."""
    labelled = labelled_messages(distinct_messages(messages)).filter(F.col("reason").isNotNull())
    counts = labelled.groupBy(window_start_seconds("publish_ts", 3600).alias("_h"), "reason").agg(
        F.count(F.lit(1)).alias("bad_messages")
    )
    run_stream(counts, checkpoint, "complete", write_batch=overwrite_writer(out))


def publish_lag_quantiles(messages: DataFrame, checkpoint: str, out: str) -> None:
    """Per UTC hour of event time: distinct valid messages and approximate median and
    99th percentile of publish lag in seconds (rank error about 0.1%)."""
    ev = valid_events(messages)
    lag = (F.unix_micros("publish_ts") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    out_rows = ev.groupBy(window_start_seconds("event_time", 3600).alias("_h")).agg(
        F.count(F.lit(1)).alias("messages"), F.percentile_approx(lag, [0.5, 0.99], 1000).alias("_q")
    )
    run_stream(out_rows, checkpoint, "complete", write_batch=overwrite_writer(out))


def visitor_sessions(messages: DataFrame, checkpoint: str, out: str, gap_seconds: int = 1800) -> None:
    """Sessions per payload id with a ``gap_seconds`` inactivity gap, kept in state.

    A session window merges events closer than its gap; adding one
    microsecond makes a gap of exactly ``gap_seconds`` continue the session.
    The state is never evicted, so late messages still merge sessions."""
    ev = with_page(valid_events(messages))
    gap = f"{int(gap_seconds)} seconds 1 microsecond"
    sessions = ev.groupBy("id", F.session_window("event_time", gap).alias("_s")).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("page_views"), F.size(F.collect_set("page")).alias("pages"),
    ).select("id", "session_start", "session_end", "page_views", F.col("pages").cast("bigint"))
    run_stream(sessions, checkpoint, "complete", write_batch=overwrite_writer(out))
