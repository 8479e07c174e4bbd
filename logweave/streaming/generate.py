"""The synthetic event log as a paced, optionally endless stream.

Event numbers come from Spark's rate source (``value`` 0, 1, 2, ... becomes
``event_no`` 1, 2, 3, ...); its offsets live in the query checkpoint, so a
restart resumes at the next event number.  Each number is turned into the
same line the batch generator gives, through a stream-static join with the
indexed visitor pool.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.synthetic import _indexed_pool, events_for_numbers
from logweave.session import cut_lineage


def event_stream(spark: SparkSession, pool: DataFrame, rows_per_second: int = 100, num_events: int | None = None,
                 seed: str | int = 0, base_time: str | _dt.datetime = "2026-03-02T00:00:00Z",
                 max_lag_seconds: int = 0, rows_per_batch: int | None = None) -> DataFrame:
    """A streaming frame ``event_no, msg_key, line``, paced at ``rows_per_second``.

    With ``rows_per_batch`` the deterministic ``rate-micro-batch`` source is
    used instead (a fixed number of rows per micro-batch, for tests and
    catch-up).  ``num_events`` (None = endless) stops numbering at that count."""
    # Materialised so the streaming plan sees a plain table (and the index is fixed once).
    indexed = cut_lineage(_indexed_pool(pool))
    size = indexed.count()
    if size == 0:
        raise ValueError("the visitor pool is empty")
    if rows_per_batch:
        src = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", int(rows_per_batch)).load()
    else:
        src = spark.readStream.format("rate").option("rowsPerSecond", int(rows_per_second)).load()
    numbers = src.select((F.col("value") + 1).alias("event_no"))
    if num_events is not None:
        numbers = numbers.filter(F.col("event_no") <= int(num_events))
    return events_for_numbers(numbers, indexed, size, seed, base_time, max_lag_seconds)


def write_event_stream(stream: DataFrame, checkpoint: str, out: str | None = None, fmt: str = "parquet", available_now: bool = False,
                       options: Mapping[str, str] | None = None, every: str = "1 second"):
    """Write the stream to any sink; the checkpoint makes a restart go on with the next event number.

    With a folder ``out`` the rows are written as files, each event number exactly
    once.  Without it they go to a message topic as ``key`` and ``value``; ``fmt`` is
    then ``kafka`` or another message sink, and ``options`` name the topic.  A
    micro-batch starts ``every`` second.  With ``available_now`` the query handles what
    its source offers now and stops; otherwise it runs until stopped."""
    rows = stream if out else stream.select(F.col("msg_key").alias("key"), F.col("line").alias("value"))
    w = rows.writeStream.format(fmt).options(**(options or {})).option("checkpointLocation", checkpoint)
    w = w.option("path", out) if out else w
    q = w.trigger(availableNow=True).start() if available_now else w.trigger(processingTime=every).start()
    if available_now:
        q.awaitTermination()
    return q


def write_events_until(stream: DataFrame, num_events: int, rows_per_second: int, checkpoint: str, **sink) -> None:
    """Run :func:`write_event_stream` at ``rows_per_second`` and stop it once ``num_events`` events are out.

    ``stream`` must give ``rows_per_second`` rows a micro-batch (``rows_per_batch``)."""
    query = write_event_stream(stream, checkpoint, **sink)
    batches = -(-num_events // rows_per_second)
    while not query.awaitTermination(0.2):  # raises the query's error if it failed
        done = query.lastProgress
        if done and done["batchId"] + 1 >= batches:
            query.stop()
