"""Shards of near-equal bytes from sampled splitters.

Records are ordered by a hash of their text, so equal texts are neighbours
and normally share a shard.  A sample that favours large records gives the
quantiles of that order; they cut it into ranges of similar bytes.  A range
that still holds too much is subdivided: copies of one text that fill a range
by themselves by record id, all other texts by their place in the order.
Inside each piece a running sum gives every record its exact place in the whole
order, and the place decides its shard.  So only the texts at the borders of
two shards, and texts larger than a range, lie in more than one shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.columns import quoted
from logweave.session import cut_lineage

SAMPLES_PER_RANGE = 64  # splitters are quantiles of about this many sampled keys per range


def weighted_splitters(rows: DataFrame, key: str, size: str, ranges: int) -> list[int]:
    """At most ``ranges - 1`` ascending splitters of a bigint ``key``, with similar ``size`` between them.

    Each row enters the sample with a chance proportional to its size, so the
    sample's plain quantiles are the size-weighted quantiles of the table.  The
    draw is a hash of the key and size, which makes it repeatable.
    """
    total = rows.agg(F.sum(size)).first()[0] or 0
    if not total or ranges < 2:
        return []
    share = F.col(size) * F.lit(float(ranges * SAMPLES_PER_RANGE) / total)
    draw = F.pmod(F.xxhash64(key, size, F.lit("draw")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.where(draw < share).select(key)
    steps = [i / ranges for i in range(1, ranges)]
    found = sample.agg(F.percentile_approx(key, F.array(*map(F.lit, steps)), F.lit(10 * ranges))).first()[0]
    return sorted(set(found or []))


def range_number(key: Column, splitters: list) -> Column:
    """How many of the ascending splitters (values or literal columns) are at or below the key, by binary search."""
    if not splitters:
        return F.lit(0)
    middle = len(splitters) // 2
    above = range_number(key, splitters[middle + 1:]) + (middle + 1)
    return F.when(key >= splitters[middle], above).otherwise(range_number(key, splitters[:middle]))


def shard_by_bytes(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text",
                   ranges: int | None = None) -> DataFrame:
    """One row per document: ``key, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty.
    Shards 0 to ``shards - 1`` differ in bytes by about one record, and their
    slots count from 0 without gaps.  Repeated rows are records of their own,
    null keys are allowed, other columns are ignored, and an empty table gives
    no rows.  ``ranges`` (default: the session's shuffle partitions) sets how
    finely the order is cut, so a task holds about that fraction of the rows.
    """
    spark = docs.sparkSession
    ranges = ranges or max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    body = F.coalesce(quoted(text), F.lit(""))
    rows = cut_lineage(docs.select(
        quoted(key).alias("id"),
        (F.octet_length(body) + 1).cast("bigint").alias("size"),
        F.crc32(body.cast("binary")).alias("crc"),
        F.xxhash64(body).alias("place"),
    ))
    splitters = weighted_splitters(rows, "place", "size", ranges)
    dealt = rows.withColumn("range", range_number(F.col("place"), splitters))

    # Texts whose copies hold more than a range's share; there are at most as many as ranges.
    share = (rows.agg(F.sum("size")).first()[0] or 0) / ranges
    large = dealt.groupBy("range", "place").agg(F.sum("size").alias("held")).where(F.col("held") > share)
    large = large.groupBy("range").agg(F.array_sort(F.collect_list("place")).alias("large"))
    before = F.size(F.filter("large", lambda p: p < F.col("place")))
    alone = F.array_contains("large", F.col("place"))
    parted = dealt.join(F.broadcast(large), "range", "left").withColumns({
        "alone": F.coalesce(alone, F.lit(False)), "part": F.coalesce(2 * before + alone.cast("int"), F.lit(0))}).drop("large")

    # Overfull parts are cut into pieces of about one range's share.
    held = parted.groupBy("range", "part").agg(
        F.sum("size").alias("held"), F.min("place").cast("double").alias("low"), F.max("place").cast("double").alias("high"))
    cuts = held.where(F.col("held") > 2 * share).withColumn("cuts", F.ceil(F.col("held") / F.lit(max(share, 1.0))).cast("int")).drop("held")
    along = (F.col("place").cast("double") - F.col("low")) / F.greatest(F.col("high") - F.col("low"), F.lit(1.0))
    cut = (F.when(F.col("cuts").isNull(), 0).when(F.col("alone"), F.pmod(F.xxhash64("id", "size"), F.col("cuts")))
           .otherwise(F.least(F.floor(along * F.col("cuts")), F.col("cuts") - 1)))
    # Parts of a range and their cuts in one number, in the order of the texts.
    pieces = parted.join(F.broadcast(cuts), ["range", "part"], "left").withColumn("cut", F.struct("part", cut.cast("int").alias("cut")))

    # Where each piece starts in the whole order: at most a few rows per range, so one window may hold them.
    starts = pieces.groupBy("range", "cut").agg(F.sum("size").alias("held"))
    before = Window.orderBy("range", "cut").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("range", "cut", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start"),
                           F.sum("held").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy("range", "cut").orderBy("place", "id", "size")
    running = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    placed = pieces.withColumn("running", running).join(F.broadcast(starts), ["range", "cut"])
    placed = cut_lineage(placed.select(
        "id", "size", "crc", "place", "range", "cut",
        F.floor((F.col("start") + F.col("running")) * shards / F.col("total")).cast("int").alias("shard")))

    counts = placed.groupBy("shard", "range", "cut").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("range", "cut").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "range", "cut", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    turn = F.row_number().over(Window.partitionBy("range", "cut", "shard").orderBy("place", "id", "size")) - 1
    return (placed.withColumn("turn", turn).join(F.broadcast(counts), ["shard", "range", "cut"])
            .select(F.col("id").alias(key), "size", F.col("crc").alias("text_crc32"), "shard",
                    (F.col("first") + F.col("turn")).cast("bigint").alias("slot")))
