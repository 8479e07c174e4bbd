"""Exact and approximate distribution statistics, heavy hitters and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import cut_lineage

LINKS_PER_TASK = 1_000_000  # page links that one task joins in a rank step


def nearest_rank_percentiles(df: DataFrame, key: str, value: str, percents: tuple[int, ...] = (50, 90, 99)) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per ``key``: the value at 1-based
    position ``ceil(p * n / 100)`` of the sorted values.

    Values are first counted per (key, value), so a key holding most rows
    contributes one row per distinct value, and the running count runs over
    those distinct values only."""
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key).orderBy(value)
    ranked = counts.select(
        key, value, "_n",
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("_n").over(Window.partitionBy(key)).alias("_total"),
    )
    aggs = [F.first("_total").alias("requests")]
    for p in percents:
        rank = F.ceil(F.lit(p) * F.col("_total") / F.lit(100))
        aggs.append(F.min(F.when(F.col("_cum") >= rank, F.col(value))).alias(f"p{p}"))
    return ranked.groupBy(key).agg(*aggs).withColumn("requests", F.col("requests").cast("bigint"))


def approx_percentiles(df: DataFrame, key: str, value: str, quantiles: tuple[float, ...], names: tuple[str, ...],
                       accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per ``key`` with a mergeable sketch (rank error about
    ``1/accuracy``); every returned value occurs in the data."""
    q = F.percentile_approx(value, list(quantiles), accuracy)
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias("_count"), q.alias("_q"))
    return out.select(key, "_count", *[F.col("_q").getItem(i).alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their counts and share.

    Keys are counted with map-side combining, so the shuffle carries one row
    per key and partition.  The total is a single number added up from those
    counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("page_views"))
    share = F.col("page_views") / counts.agg(F.sum("page_views")).scalar()
    return counts.select(key, "page_views", share.alias("share")).filter(F.col("share") >= F.lit(min_share))


def pagerank(edges: DataFrame, src: str = "from_page", dst: str = "to_page", weight: str = "transitions",
             damping: float = 0.85, tol: float = 1e-10, steps_per_round: int = 8, max_rounds: int = 1000) -> DataFrame:
    """Weighted PageRank to convergence: ``node, rank``.  No edges give no rows.

    Solves ``r(b) = (1-d)/N + d * (sum_a r(a) w(a,b)/out(a) + sum_{dangling a} r(a)/N)``.
    The teleport and dangling terms add the same amount to every node, so
    ``r`` is proportional to ``x = 1 + d P^T x`` (``P`` the row-normalised edge
    weights) and equals ``x / sum(x)``.  A step is one join of the values with
    the edges and one aggregation per target, with the constant added as a
    number.  A round runs ``steps_per_round`` steps and writes the values to the
    checkpoint folder.  It ends when the last step changed no rank by ``tol`` or
    more, and raises ``RuntimeError`` if ``max_rounds`` rounds don't get there.
    """
    e = cut_lineage(edges.select(F.col(src).cast("string").alias("_a"), F.col(dst).cast("string").alias("_b"),
                                 F.col(weight).cast("double").alias("_w")))
    # Numbered pages: joins on a number need no rule for pages without a name.
    names = cut_lineage(e.select(F.col("_a").alias("node")).union(e.select("_b")).distinct()
                        .withColumn("_id", F.monotonically_increasing_id()))
    if names.isEmpty():
        return names.select("node", F.lit(0.0).alias("rank"))
    out = e.groupBy("_a").agg(F.sum("_w").alias("_out"))
    source = names.select(F.col("node").alias("_sn"), F.col("_id").alias("_s"))
    target = names.select(F.col("node").alias("_tn"), F.col("_id").alias("_t"))
    links = cut_lineage(
        e.join(out.withColumnRenamed("_a", "_oa"), F.col("_a").eqNullSafe(F.col("_oa")))
        .join(source, F.col("_a").eqNullSafe(F.col("_sn"))).join(target, F.col("_b").eqNullSafe(F.col("_tn")))
        .select("_s", "_t", (F.lit(damping) * F.col("_w") / F.col("_out")).alias("_p")))

    # As few partitions as the links need: a graph that fits one task then runs a whole round without a shuffle.
    tasks = 1 + links.count() // LINKS_PER_TASK
    links = links.coalesce(tasks)
    constant = names.select("_id", F.lit(1.0).alias("_x")).coalesce(tasks)

    def step(x: DataFrame) -> DataFrame:
        given = links.join(x.withColumnRenamed("_id", "_s"), "_s").select(F.col("_t").alias("_id"), (F.col("_x") * F.col("_p")).alias("_x"))
        return given.unionByName(constant).coalesce(tasks).groupBy("_id").agg(F.sum("_x").alias("_x"))

    x = constant
    for _ in range(max_rounds):
        for _ in range(steps_per_round - 1):
            x = step(x)
        before = cut_lineage(x).coalesce(tasks)
        x = cut_lineage(step(before)).coalesce(tasks)
        total, earlier = x.agg(F.sum("_x")).first()[0], before.agg(F.sum("_x")).first()[0]
        change = x.join(before.withColumnRenamed("_x", "_y"), "_id").agg(
            F.max(F.abs(F.col("_x") / total - F.col("_y") / earlier))).first()[0]
        if change < tol:
            return x.join(names, "_id").select("node", (F.col("_x") / total).alias("rank"))
    raise RuntimeError(f"ranks still change by {change} after {max_rounds * steps_per_round} steps")
