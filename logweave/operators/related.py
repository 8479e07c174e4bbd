"""Pages that are viewed in the same sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import stored

LONG_SESSION = 256  # pages from which a session forms no pairs of its own


def related_pages(visits: DataFrame, top: int = 5, long_session: int = LONG_SESSION) -> DataFrame:
    """``page, rank, related_page, common_sessions, score``: for each page, the ``top`` others most often seen with it.

    ``visits`` has one row or more for each ``id, session_no, page``.  ``score`` is
    the number of sessions that hold both pages over the number that hold either.
    Equal scores are ranked by name.  The result is exact.

    Sessions with at most ``long_session`` pages are paired up page by page.  Longer
    ones, such as a crawler's, are not.  Their pages fall into groups that occur in
    the same long sessions.  Towards a given page, all members of a group share as
    many long sessions, so the best score that one can reach falls with the number
    of its sessions.  Beyond the pairs from short sessions, only the first
    ``top + 1`` members of a group by that number can be among a page's best."""
    visit = F.struct("id", "session_no").alias("visit")
    views = stored(visits.where("page IS NOT NULL").select(visit, "page").distinct(), "page_sessions")
    sizes = views.groupBy("visit").agg(F.count(F.lit(1)).alias("size"))
    totals = views.groupBy("page").agg(F.count(F.lit(1)).alias("n"))

    short = views.join(sizes.where(F.col("size") <= long_session).select("visit"), "visit")
    pairs = short.alias("a").join(short.alias("b"), "visit").where("a.page < b.page").groupBy(
        F.col("a.page").alias("page"), F.col("b.page").alias("related_page")).agg(F.count(F.lit(1)).alias("common"))
    pairs = pairs.select(F.expr("inline(array(struct(page, related_page, common), struct(related_page AS page, page AS related_page, common)))"))

    long = views.join(sizes.where(F.col("size") > long_session).select("visit"), "visit")
    members = stored(long.groupBy("page").agg(F.array_sort(F.collect_list("visit")).alias("group")), "page_groups")
    groups = members.select("group").distinct().select("group", F.explode("group").alias("visit"))
    shared = groups.alias("a").join(groups.alias("b"), "visit").groupBy(
        F.col("a.group").alias("group"), F.col("b.group").alias("other")).agg(F.count(F.lit(1)).alias("long_common"))
    order = F.row_number().over(Window.partitionBy("group").orderBy("n", "page"))
    best = members.join(totals, "page").withColumn("order", order).where(F.col("order") <= top + 1)
    best = best.select(F.col("group").alias("other"), F.col("page").alias("related_page"))
    through_groups = members.join(shared, "group").join(best, "other").where("page <> related_page").select(
        "page", "related_page", "long_common")

    group_of = lambda page, group: members.select(F.col("page").alias(page), F.col("group").alias(group))
    complete = (pairs.join(group_of("page", "group"), "page", "left").join(group_of("related_page", "other"), "related_page", "left")
                .join(shared, ["group", "other"], "left")
                .select("page", "related_page", (F.col("common") + F.coalesce("long_common", F.lit(0))).alias("common")))
    # A pair found both ways has its full count on the first; the other is smaller.
    found = complete.unionByName(through_groups.withColumnRenamed("long_common", "common")).groupBy("page", "related_page").agg(
        F.max("common").alias("common_sessions"))
    scored = found.join(totals, "page").join(totals.select(F.col("page").alias("related_page"), F.col("n").alias("m")), "related_page")
    scored = scored.withColumn("score", F.col("common_sessions") / (F.col("n") + F.col("m") - F.col("common_sessions")))
    rank = F.row_number().over(Window.partitionBy("page").orderBy(F.desc("score"), "related_page"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select("page", "rank", "related_page", "common_sessions", "score")
