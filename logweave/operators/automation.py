"""Telling automated visitors from people by how they browse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.timefmt import window_start_seconds

CHUNK_SECONDS = 60


def browsing_behaviour(events: DataFrame) -> DataFrame:
    """One row per visitor id: how many pages it views, how evenly, and the pauses between its views.

    ``page_views, pages, main_page, main_share``: distinct pages, the most viewed
    one and its share.  ``active_seconds, longest_pause, pauses``: time from first
    to last view, the longest pause, and the 10th, 50th and 90th percentile of all
    pauses in seconds (approximate).  Copies of a view at the same instant count
    once.  Pauses are taken inside one-minute chunks and between them, so a busy
    visitor's events need not meet in one task."""
    views = events.where("id IS NOT NULL").select("id", "page", F.unix_micros("event_time").alias("t"),
                                                  window_start_seconds("event_time", CHUNK_SECONDS).alias("chunk"))
    views = views.groupBy("id", "chunk", "t", "page").agg(F.count(F.lit(1)).alias("copies")).drop("copies")
    by_page = views.groupBy("id", "page").agg(F.count(F.lit(1)).alias("n"))
    breadth = by_page.groupBy("id").agg(
        F.sum("n").alias("page_views"), F.count("page").alias("pages"), F.max_by("page", F.struct("n", "page")).alias("main_page"),
        (F.max("n") / F.sum("n")).alias("main_share"))

    before = F.lag("t").over(Window.partitionBy("id", "chunk").orderBy("t"))
    inside = views.select("id", "chunk", "t", (F.col("t") - before).alias("pause"))
    chunks = inside.groupBy("id", "chunk").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    between = chunks.select("id", (F.col("first") - F.lag("last").over(Window.partitionBy("id").orderBy("chunk"))).alias("pause"), "first", "last")
    pauses = inside.select("id", "pause", F.col("t").alias("first"), F.col("t").alias("last")).where("pause > 0").unionByName(between)
    seconds = F.col("pause") / 1e6
    rhythm = pauses.groupBy("id").agg(
        ((F.max("last") - F.min("first")) / 1e6).alias("active_seconds"), F.max(seconds).alias("longest_pause"),
        F.percentile_approx(seconds, [0.1, 0.5, 0.9], 1000).alias("pauses"))
    return breadth.join(rhythm, "id")


def automated_visitors(behaviour: DataFrame, min_views: int = 20, narrow_views: int = 50, narrow_share: float = 0.9,
                       regular_spread: float = 1.25, rest_seconds: int = 2 * 3600, awake_seconds: int = 2 * 86400,
                       fast_pause: float = 5.0, fast_pages: int = 40) -> DataFrame:
    """``behaviour`` plus ``signs``, ``automated`` and ``kind``.

    The signs of a machine are:

    * ``regular``: 80 % of at least ``min_views`` pauses differ by no more than a factor of ``regular_spread``;
    * ``narrow``: at least ``narrow_share`` of ``narrow_views`` or more views go to one page;
    * ``sleepless``: no pause as long as ``rest_seconds`` in at least ``awake_seconds``;
    * ``fast``: at least ``fast_pages`` different pages, most of them new, half of them within ``fast_pause`` seconds.

    One sign is enough.  ``kind`` is ``crawler`` for a visitor of many pages, ``feed
    reader`` if its main page is a feed, otherwise ``probe``; null for people."""
    low, middle, high = (F.col("pauses")[i] for i in range(3))
    views = F.col("page_views")
    signs = {
        "regular": (views > min_views) & (high <= low * regular_spread),
        "narrow": (views >= narrow_views) & (F.col("main_share") >= narrow_share),
        "sleepless": (views > min_views) & (F.col("active_seconds") >= awake_seconds) & (F.col("longest_pause") < rest_seconds),
        "fast": (F.col("pages") >= fast_pages) & (F.col("pages") * 2 > views) & (middle <= fast_pause),
    }
    found = F.filter(F.array(*[F.when(sign, F.lit(name)) for name, sign in signs.items()]), lambda s: s.isNotNull())
    kind = (F.when(F.size("signs") == 0, None)
            .when(F.col("main_page").rlike("(?i)(feed|rss|atom)[^/]*$") & (F.col("main_share") >= 0.5), "feed reader")
            .when(F.col("main_share") >= 0.5, "probe").otherwise("crawler"))
    return behaviour.withColumn("signs", found).withColumn("automated", F.size("signs") > 0).withColumn("kind", kind)
