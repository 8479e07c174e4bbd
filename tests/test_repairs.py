"""Inputs that jobs must survive: lagging partitions, wrong clocks, late days, large pools, odd ranges."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from logweave.operators import geo, reports, stats, synthetic
from logweave.streaming import messages as msg
from records import record

MESSAGE = "partition int, offset bigint, msg_key string, payload string, publish_ts timestamp"


def message(partition, offset, published, event_time=None):
    """A made-up valid visit message."""
    event = record()
    event["event_datetime"] = (event_time or published).strftime("%Y-%m-%dT%H:%M:%S.000Z")
    return partition, offset, event["id"], json.dumps(event), published


def land(spark, folder, *batches):
    """A topic whose batches arrive as one file each, in order."""
    for number, rows in enumerate(batches):
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(f"{folder}/topic-{number}")
    return spark.readStream.schema(MESSAGE).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def test_partition_far_behind_loses_nothing(spark, scratch_dir):
    noon = dt.datetime(2026, 3, 2, 12)
    first = [message(0, n, noon + dt.timedelta(minutes=n)) for n in range(3)]
    behind = [message(1, n, noon - dt.timedelta(hours=6)) for n in range(2)]
    stream = land(spark, f"{scratch_dir}/in", first, [*behind, first[2], behind[0]])
    msg.archive_raw(stream, f"{scratch_dir}/ck", f"{scratch_dir}/out")
    got = sorted((r.partition, r.offset) for r in spark.read.parquet(f"{scratch_dir}/out").collect())
    assert got == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]


def test_event_from_the_far_future_does_not_close_minutes(spark, scratch_dir):
    noon = dt.datetime(2026, 3, 2, 12)
    wrong_clock = message(0, 0, noon, dt.datetime(2099, 1, 1))
    later = [message(0, n, noon + dt.timedelta(minutes=30 * n)) for n in range(1, 4)]
    stream = land(spark, f"{scratch_dir}/in", [wrong_clock], later[:1], later[1:2], later[2:])
    msg.watermarked_minute_counts(stream, f"{scratch_dir}/ck", f"{scratch_dir}/out")
    assert spark.read.parquet(f"{scratch_dir}/out").count() >= 2


def test_large_pool_gives_every_event_once(spark):
    pool = spark.range(100_000).select(
        F.col("id").alias("visitor_no"), F.lit("10.0.0.1").alias("ip"), F.col("id").cast("string").alias("id"),
        F.lit(1.0).alias("lat"), F.lit(1.0).alias("lng"), F.lit("agent").alias("user_agent"),
        F.lit("55+").alias("age_bracket"), F.lit(True).alias("opted_into_marketing"))

    def digest(partitions):
        events = synthetic.generate_event_log(spark, pool.repartition(partitions), 300_000)
        return events.agg(F.count("*"), F.count_distinct("event_no"), F.bit_xor(F.xxhash64("event_no", "line"))).first()

    first = digest(3)
    assert first[0] == first[1] == 300_000
    assert digest(7) == first


def test_event_of_the_year_one_costs_the_burst_report_one_row(spark):
    events = spark.sql("SELECT 'edge/a' AS file_name, 500 AS http_response, timestamp'0001-01-02 00:00:00Z' AS event_time"
                       " UNION ALL SELECT 'edge/a', 500, timestamp'2026-03-02 10:00:00Z' FROM range(9)")
    got = [(r.window_start, r.server_errors, r["mean"]) for r in reports.host_error_bursts(events).collect()]
    assert got == [("2026-03-02T10:00:00", 9, 0.0)]


def test_out_of_bounds_range_counts_as_the_other_range(spark):
    ranges = spark.createDataFrame([(1, -5, 100), (2, 50, 60), (3, 200, 300)], "range_id bigint, ip_lo bigint, ip_hi bigint")
    got = {tuple(r) for r in geo.range_problems(ranges).collect()}
    assert got == {(1, "bounds", None), (2, "overlap", 1)}


def test_pagerank_of_no_edges_is_empty(spark):
    edges = spark.createDataFrame([], "from_page string, to_page string, transitions bigint")
    assert stats.pagerank(edges).collect() == []


def test_pagerank_that_does_not_settle_is_an_error(spark):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 1), ("c", "a", 2), ("c", "b", 1)],
                                  "from_page string, to_page string, transitions bigint")
    with pytest.raises(RuntimeError):
        stats.pagerank(edges, steps_per_round=2, max_rounds=1)
