"""Log lines published as messages, and the synthetic stream's pace and sinks."""

import datetime as dt
import random
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logweave.operators.reports import visitor_totals
from logweave.plans import batch, streams
from logweave.session import prepare
from logweave.streaming import generate, replay
from logweave.streaming import messages as msg
from records import dumps, lines_df, record


@pytest.mark.parametrize("slice_seconds", [60, 86400])
def test_each_visitors_messages_keep_their_order(spark, scratch_dir, slice_seconds):
    prepare(spark)
    pick = random.Random(1)
    stamp = lambda: (dt.datetime(2024, 12, 10) + dt.timedelta(seconds=pick.choice([0, 5, 59, 60, 3600, 90000]))).isoformat() + ".0Z"
    texts = [dumps(record(id=pick.choice(["a", "b", 'c "é"', None]), event_datetime=stamp())) for _ in range(120)]
    texts += ["{cut", dumps(record(event_datetime="never"))]
    lines = lines_df(spark, texts)
    replay.publish(replay.line_messages(lines), replay.to_folder(f"{scratch_dir}/topic"), partitions=3, slice_seconds=slice_seconds)
    rows = spark.read.parquet(f"{scratch_dir}/topic").drop("slice")
    assert rows.count() == rows.select("partition", "offset").distinct().count() == 120
    assert {r.line_id: r.payload for r in rows.collect()} == dict(enumerate(texts[:120], 1))
    published = defaultdict(list)
    for r in rows.orderBy("partition", "offset").collect():
        published[r.msg_key, r.partition].append(r.line_id)
    assert len(published) == 4  # one partition for each key
    due = defaultdict(list)
    for e in batch.strict_events(lines.where("line_id <= 120")).orderBy("event_time", "line_id").collect():
        due[e.id].append(e.line_id)
    assert {key: lines for (key, _), lines in published.items()} == due


def test_stream_jobs_read_the_published_log(spark, scratch_dir, data_root):
    data_dir = f"{data_root}/sf0.001"
    prepare(spark)
    lines = spark.read.parquet(f"{data_dir}/log_lines.parquet")
    replay.publish(replay.line_messages(lines), replay.to_folder(f"{scratch_dir}/topic"), slice_seconds=86400)
    stream = msg.message_stream(spark, f"{scratch_dir}/topic/*")
    msg.visitor_totals(stream, f"{scratch_dir}/ck", f"{scratch_dir}/out")
    got = msg.read_latest(spark, f"{scratch_dir}/out", ["id"]).select("id", "page_views", "total_bytes", "max_bytes", "min_bytes")
    due = visitor_totals(batch.events(spark, data_dir))
    assert got.exceptAll(due).isEmpty() and due.exceptAll(got).isEmpty()


def test_generated_stream_keeps_its_pace(spark, data_root):
    start = time.time()
    rows = streams.generate_event_stream(spark, f"{data_root}/sf0.001", num_events=250, rows_per_second=50, seed=1)
    assert rows.agg(F.count("*"), F.min("event_no"), F.max("event_no"), F.count_distinct("event_no")).first()[:] == (250, 1, 250, 250)
    assert time.time() - start > 4


def test_generated_stream_feeds_a_message_sink(spark, data_root, scratch_dir):
    pool = spark.read.parquet(f"{data_root}/sf0.001/visitor_pool.parquet")
    stream = generate.event_stream(spark, pool, num_events=40, rows_per_batch=20)
    generate.write_events_until(stream, 40, 20, f"{scratch_dir}/ck", fmt="memory", options={"queryName": "made_up_topic"})
    rows = spark.table("made_up_topic")
    assert rows.columns == ["key", "value"] and rows.count() == 40
