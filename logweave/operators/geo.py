"""Locate IPv4 addresses in a table of non-overlapping address ranges.

Spark has no range join, so the range table is cut into /16 blocks: a range
gets one row per block it touches, each address falls in exactly one block,
and the join is an equi-join on the block plus ``ip_lo <= n <= ip_hi``.
The blocked range table is broadcast only when a row count proves it small;
otherwise both sides shuffle on the block.

Before joining, callers reduce their events to distinct addresses (or to
(address, visitor) pairs), so a visitor that holds a large share of the log
costs one lookup, not one shuffled row per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.web import ipv4_number

BLOCK_BITS = 16
# Largest blocked range table that is broadcast to every executor (rows).
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The count stops after ``max_rows + 1`` rows, so checking a large table is cheap."""
    if df.limit(int(max_rows) + 1).count() <= int(max_rows):
        return F.broadcast(df)
    return df


def blocked_ranges(ranges: DataFrame) -> DataFrame:
    """One row per (range, /16 block it touches).  Inverted or out-of-bounds ranges are dropped."""
    valid = ranges.filter(
        (F.col("ip_lo") <= F.col("ip_hi")) & (F.col("ip_lo") >= 0) & (F.col("ip_hi") <= 4294967295)
    )
    return valid.withColumn(
        "_block", F.explode(F.sequence(F.shiftright("ip_lo", BLOCK_BITS), F.shiftright("ip_hi", BLOCK_BITS)))
    )


def locate(addresses: DataFrame, ranges: DataFrame, ip: str = "ip",
           columns: tuple[str, ...] = ("range_id", "lat", "lng", "country_code", "city")) -> DataFrame:
    """Left range join: every row of ``addresses`` with ``columns`` of the range that
    contains its ``ip`` (null when none does, or the text is not a dotted IPv4 address)."""
    blocks = blocked_ranges(ranges).select("_block", "ip_lo", "ip_hi", *columns)
    blocks = broadcast_if_bounded(blocks)
    keyed = addresses.withColumn("_ipnum", ipv4_number(ip)).withColumn("_block", F.shiftright("_ipnum", BLOCK_BITS))
    cond = (
        (keyed["_block"] == blocks["_block"])
        & (keyed["_ipnum"] >= blocks["ip_lo"])
        & (keyed["_ipnum"] <= blocks["ip_hi"])
    )
    joined = keyed.join(blocks, cond, "left")
    return joined.select(*[keyed[c] for c in addresses.columns], *[blocks[c] for c in columns])


def range_problems(ranges: DataFrame) -> DataFrame:
    """Ranges that are inverted, out of bounds, or overlap another range.

    Overlap is found by a sweep in address order: a range overlaps an earlier
    one when its ``ip_lo`` is at most the largest ``ip_hi`` before it, and a
    later one when its ``ip_hi`` reaches the next range's ``ip_lo``.  The sweep
    runs per /8 block of ``ip_lo`` in parallel, with the running maximum and
    the next start carried across blocks through a 256-row summary.  Only
    ranges found overlapping are then paired (per /16 block) to name the
    smallest other range, so a clean table never forms pairs.
    Returns ``range_id, problem, other_range_id``.
    """
    basic = ranges.select(
        "range_id", "ip_lo", "ip_hi",
        F.when(F.col("ip_lo") > F.col("ip_hi"), "inverted")
        .when((F.col("ip_lo") < 0) | (F.col("ip_hi") > 4294967295), "bounds")
        .alias("problem"),
    )
    # Ranges out of bounds still count as the other range, with the part that lies within the address space.
    sane = basic.filter(F.coalesce(F.col("problem"), F.lit("")) != "inverted").select(
        "range_id", F.greatest("ip_lo", F.lit(0)).alias("ip_lo"), F.least("ip_hi", F.lit(4294967295)).alias("ip_hi"),
        F.col("problem").isNull().alias("_inside"),
    ).filter(F.col("ip_lo") <= F.col("ip_hi")).withColumn("_b8", F.shiftright("ip_lo", 24))
    per_block = sane.groupBy("_b8").agg(F.max("ip_hi").alias("_bmax"), F.min("ip_lo").alias("_bmin"))
    wb = Window.orderBy("_b8")
    carry = per_block.select(
        "_b8",
        F.max("_bmax").over(wb.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_max"),
        F.lead("_bmin").over(wb).alias("_next_block_min"),
    )
    w = Window.partitionBy("_b8").orderBy("ip_lo", "range_id")
    swept = sane.join(F.broadcast(carry), "_b8").select(
        "range_id", "ip_lo", "ip_hi", "_inside",
        F.greatest(
            F.max("ip_hi").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.col("_carry_max")
        ).alias("_prev_max"),
        F.coalesce(F.lead("ip_lo").over(w), F.col("_next_block_min")).alias("_next_lo"),
    )
    hit = swept.filter(
        (F.col("ip_lo") <= F.col("_prev_max")) | (F.col("ip_hi") >= F.col("_next_lo"))
    ).select("range_id", "ip_lo", "ip_hi", "_inside")
    blocks = hit.withColumn(
        "_block", F.explode(F.sequence(F.shiftright("ip_lo", BLOCK_BITS), F.shiftright("ip_hi", BLOCK_BITS)))
    )
    a = blocks.alias("a")
    b = blocks.alias("b")
    pairs = a.join(
        b,
        F.col("a._inside")
        & (F.col("a._block") == F.col("b._block"))
        & (F.col("a.range_id") != F.col("b.range_id"))
        & (F.col("a.ip_lo") <= F.col("b.ip_hi"))
        & (F.col("b.ip_lo") <= F.col("a.ip_hi")),
    ).groupBy(F.col("a.range_id").alias("range_id")).agg(F.min("b.range_id").alias("other_range_id"))
    flagged = basic.filter(F.col("problem").isNotNull()).select(
        "range_id", "problem", F.lit(None).cast("bigint").alias("other_range_id")
    )
    return flagged.unionByName(pairs.select("range_id", F.lit("overlap").alias("problem"), "other_range_id"))
