"""Publishes landed log lines to the visit-message topic, so that stream jobs can be rebuilt or tried on real traffic.

Messages of one visitor keep their order.  The history is published one time
slice after another, and within a slice each visitor's messages come from one
task, in order.  Different visitors are published side by side, and a visitor
with a large share of all traffic costs a task no more than one slice of it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.timefmt import window_start_seconds
from logweave.operators import parse
from logweave.session import work_path


def line_messages(lines: DataFrame) -> DataFrame:
    """``line_id, key, value, event_time``: a message for each valid line, with its visitor id and its unchanged text."""
    valid = parse.with_reason(lines).where("reason IS NULL")
    return parse.typed_fields(valid, ["line_id", "line"]).select("line_id", F.col("id").alias("key"), F.col("line").alias("value"), "event_time")


def publish(messages: DataFrame, write: Callable[[DataFrame, int], None], partitions: int = 64, slice_seconds: int = 3600) -> None:
    """Hands ``write`` one slice of the messages at a time, oldest first, with the slice's first second.

    A slice has the columns ``partition, offset, line_id, key, value, event_time``.  It
    is partitioned by ``partition``, which depends on the key alone, and in order of
    ``offset`` within it.  Writing the same messages again gives the same slices."""
    spark, work = messages.sparkSession, work_path(messages.sparkSession, "replay")
    start = window_start_seconds("event_time", slice_seconds)
    messages.withColumn("slice", start).write.partitionBy("slice").parquet(work)  # lines are parsed once, not once a slice
    stored = spark.read.schema("line_id bigint, key string, value string, event_time timestamp, slice bigint").parquet(work)
    partition = F.pmod(F.xxhash64("key"), F.lit(int(partitions))).cast("int").alias("partition")
    place = F.row_number().over(Window.partitionBy("partition").orderBy("event_time", "line_id"))
    before, sizes = dict.fromkeys(range(partitions), 0), {}
    for first, number, size in stored.groupBy("slice", partition).count().collect():
        sizes.setdefault(first, {})[number] = size
    for first in sorted(sizes):
        rows = stored.where(F.col("slice") == first).select(partition, "line_id", "key", "value", "event_time")
        offset = F.element_at(F.create_map(*[F.lit(x) for p in before.items() for x in p]), F.col("partition")) + place - 1
        # This is the order of the offsets, and the one that numbering them leaves behind, so nothing is sorted again.
        write(rows.withColumn("offset", offset.cast("bigint")).sortWithinPartitions("partition", "event_time", "line_id"), first)
        for number, size in sizes[first].items():
            before[number] += size


def to_topic(options: Mapping[str, str], fmt: str = "kafka") -> Callable[[DataFrame, int], None]:
    """Writer for a message topic: ``options`` name its servers and the topic.  The topic gives out offsets of its own."""
    return lambda rows, _: rows.select("key", "value").write.format(fmt).options(**options).mode("append").save()


def to_folder(folder: str) -> Callable[[DataFrame, int], None]:
    """Writer for a folder that :func:`logweave.streaming.messages.message_stream` reads as a topic.
    A slice that is written again replaces itself."""
    return lambda rows, first: rows.select(
        "partition", "offset", F.col("key").alias("msg_key"), F.col("value").alias("payload"),
        F.current_timestamp().alias("publish_ts"), "line_id").write.mode("overwrite").parquet(f"{folder.rstrip('/')}/slice={first}")
