"""Physical-plan properties: one parse per line, no Python in the loop, pruned scans."""

import re

import pytest
from pyspark.sql import functions as F

from logweave.operators import reports, sessions
from logweave.plans import batch
from logweave.streaming import replay


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_strict_report_parses_each_line_once(spark, data_root):
    plan = _plan(batch.traffic_by_minute(spark, f"{data_root}/sf0.001"))
    assert plan.count("parseJson") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_event_reports_parse_once_and_prune(spark, data_root):
    df = batch.page_views_by_page(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert plan.count("parseJson") == 1
    assert "line_no" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_visitor_report_has_partial_aggregation(spark, data_root):
    plan = _plan(batch.traffic_by_visitor(spark, f"{data_root}/sf0.001"))
    assert "partial_count" in plan and "partial_sum" in plan


def test_minute_series_reads_the_log_once(spark, data_root):
    for report in (batch.minute_traffic_anomalies, batch.dense_minute_traffic):
        assert _plan(report(spark, f"{data_root}/sf0.001")).count("parseJson") <= 1


def test_session_pages_read_the_events_once(spark, data_root):
    pages = sessions.session_pages(reports.with_page(batch.events(spark, f"{data_root}/sf0.001"))).where("page IS NOT NULL")
    pages = pages.select("id", "session_no", "page").distinct()
    assert pages.collect()
    ran = _plan(pages).split("Initial Plan")[0]
    assert ran.count("parseJson") == 1


def test_sliding_windows_keep_sums_and_no_visitors(spark):
    views = [("a", 0), ("a", 60), ("a", 61), ("a", 420), ("b", 60), (None, 60)]
    events = spark.createDataFrame(views, "id string, at long").select("id", F.timestamp_seconds("at").alias("event_time"))
    found = reports.sliding_window_page_views(events, 180, 60)
    assert not re.search(r"keys=\[_ws#\d+L?, id#", _plan(found))
    assert [tuple(r)[2:] for r in found.orderBy("window_start").collect()] == [(1, 1), (5, 2), (5, 2), (4, 2), (1, 1), (1, 1), (1, 1)]


def test_replay_sorts_each_slice_once(spark):
    views = spark.createDataFrame([(1, "a", "x", 0), (2, "b", "y", 5), (3, "a", "z", 9)], "line_id long, key string, value string, at long")
    messages = views.select("line_id", "key", "value", F.timestamp_seconds("at").alias("event_time"))
    plans = []
    replay.publish(messages, lambda rows, first: plans.append(_plan(rows)), partitions=2)
    assert [len(re.findall(r"\bSort \[", p)) for p in plans] == [1]
