"""Synthetic visitor pools and event logs, and visitor ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import synthetic
from logweave.session import prepare
from logweave.sources import tables


def generate_visitors(spark: SparkSession, data_dir: str, num_users: int = 50, seed: str | int = 0,
                      block: str = "10.0.0.0/8") -> DataFrame:
    """A repeatable visitor pool located through the IP range table."""
    return synthetic.generate_visitors(spark, tables.ip_ranges(spark, data_dir), num_users, seed, block)


def assign_visitor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """``visitor_no, new_id``: each pool visitor's id derived from (ip, lat, lng)."""
    pool = tables.visitor_pool(spark, data_dir)
    return pool.select("visitor_no", synthetic.visitor_id("ip", "lat", "lng").alias("new_id"))


def generate_event_log(spark: SparkSession, data_dir: str, num_events: int = 10000, seed: str | int = 0,
                       base_time: str = "2026-03-02T00:00:00Z", max_lag_seconds: int = 0) -> DataFrame:
    """``event_no, line``: a repeatable synthetic log drawn from the visitor pool."""
    prepare(spark)
    return synthetic.generate_event_log(spark, tables.visitor_pool(spark, data_dir), num_events, seed,
                                        base_time, max_lag_seconds)


def write_generated_log(lines: DataFrame, folder: str) -> None:
    """Append generated lines as text files (readable by the per-minute and per-visitor jobs
    with ``pattern="*.txt"``)."""
    lines.select("line").write.mode("append").text(folder)
