"""Window starts, UTC labels and dates against Python's datetime, for random instants."""

import datetime as dt
import random

from pyspark.sql import functions as F

from logweave.functions import timefmt

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def test_windows_and_labels_match_python(spark):
    rng = random.Random(7)
    # Random instants from 1950 to 2090, microsecond precision, plus window edges.
    micros = [rng.randrange(-630_000_000, 3_780_000_000) * 1_000_000 + rng.randrange(1_000_000) for _ in range(400)]
    micros += [0, -1, 59_999_999, 60_000_000, -60_000_000, -60_000_001, 86_400_000_000 - 1]
    df = spark.createDataFrame([(m,) for m in micros], "us bigint").select("us", F.timestamp_micros("us").alias("t"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = df.select(
            "us",
            timefmt.minute_seconds("t").alias("m"),
            timefmt.window_start_seconds("t", 3600).alias("h"),
            timefmt.utc_label(timefmt.minute_seconds("t")).alias("label"),
            timefmt.utc_date("t").alias("day"),
            timefmt.utc_hour_of_day("t").alias("hour"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for r in rows:
        t = EPOCH + dt.timedelta(microseconds=r.us)
        minute = t.replace(second=0, microsecond=0)
        assert r.m == int((minute - EPOCH).total_seconds())
        assert r.h == int((t.replace(minute=0, second=0, microsecond=0) - EPOCH).total_seconds())
        assert r.label == minute.strftime("%Y-%m-%dT%H:%M:%S")
        assert r.day == t.date() and r.hour == t.hour
