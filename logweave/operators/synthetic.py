"""Repeatable synthetic visitors and access-log lines for load tests.

Every random choice is ``draw(seed, field, row)``: 60 bits of the MD5 of
``"<seed>:<field>:<row>"``.  It depends only on the row number, never on
partitioning or task order, so the same parameters give the same rows on
any cluster size, and generation runs fully parallel from ``spark.range``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.timefmt import utc_label
from logweave.operators.eventlog import record_json
from logweave.operators.geo import locate
from logweave.session import cut_lineage

# Page names the generator requests, each served as "<name>.html".
PAGES = (
    "home", "archea", "archaea", "bacteria", "eucharya", "protozoa", "amoebozoa", "chromista",
    "cryptista", "plantae", "coniferophyta", "fungi", "blastocladiomycota", "animalia", "acanthocephala",
)

# Age brackets, chosen uniformly.
AGE_BRACKETS = ("18-25", "26-40", "41-55", "55+")

# Browser families, chosen uniformly; the version numbers are drawn per visitor.
BROWSER_TEMPLATES = (
    "Mozilla/5.0 (Windows NT 10.0; Win64; x64; rv:%d.0) Gecko/20100101 Firefox/%d.0",
    "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/%d.0.0.0 Safari/537.36 r%d",
    "Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15_7) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/%d.0 Safari/605.1.%d",
    "Mozilla/5.0 (Windows NT 6.1; Trident/7.0; rv:11.0) like Gecko MSIE %d.%d",
    "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/%d.0.0.0 Safari/537.36 OPR/%d.0.0.0",
)


def draw(seed: str | int, field: str, row: Column | str) -> Column:
    """A repeatable 60-bit non-negative integer for (seed, field, row)."""
    r = F.col(row) if isinstance(row, str) else row
    key = F.concat(F.lit(f"{seed}:{field}:"), r.cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("bigint")


def pick(values: tuple[str, ...], d: Column) -> Column:
    """Uniform choice from ``values`` by a draw."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(d, F.lit(len(values))) + 1).cast("int"))


def visitor_id(ip: Column | str, lat: Column | str, lng: Column | str) -> Column:
    """Text id of a visitor: a signed 64-bit hash of (ip, lat, lng), null coordinates as empty text.

    Equal triples give equal ids on every run and cluster (a fixed-seed
    xxHash64 of the three texts); distinct triples differ except for hash
    collisions."""
    def text(c: Column | str) -> Column:
        col = F.col(c) if isinstance(c, str) else c
        return F.coalesce(col.cast("string"), F.lit(""))

    return F.xxhash64(text(ip), text(lat), text(lng)).cast("string")


def parse_cidr(block: str) -> tuple[int, int]:
    """``(first address, size)`` of an IPv4 CIDR block such as ``10.0.0.0/8``."""
    addr, bits = block.split("/")
    a, b, c, d = (int(p) for p in addr.split("."))
    size = 1 << (32 - int(bits))
    base = ((a << 24) | (b << 16) | (c << 8) | d) & ~(size - 1) & 0xFFFFFFFF
    return base, size


def number_to_ipv4(n: Column) -> Column:
    return F.concat_ws(
        ".", *[F.pmod(F.shiftright(n, s), F.lit(256)).cast("string") for s in (24, 16, 8, 0)]
    )


def generate_visitors(spark: SparkSession, ranges: DataFrame, num_users: int = 50, seed: str | int = 0,
                      block: str = "10.0.0.0/8") -> DataFrame:
    """Visitor pool ``visitor_no 0..num_users-1`` with address, location, id and attributes.

    Locations come from the range containing the drawn address (null when
    none does, or the range has none)."""
    base, size = parse_cidr(block)
    no = F.col("id")
    raw = spark.range(int(num_users)).select(
        no.alias("visitor_no"),
        number_to_ipv4(F.lit(base) + F.pmod(draw(seed, "ip", no), F.lit(size))).alias("ip"),
        F.pmod(draw(seed, "browser", no), F.lit(len(BROWSER_TEMPLATES))).alias("_family"),
        (F.pmod(draw(seed, "version", no), F.lit(60)) + 60).alias("_v1"),
        F.pmod(draw(seed, "build", no), F.lit(200)).alias("_v2"),
        pick(AGE_BRACKETS, draw(seed, "age", no)).alias("age_bracket"),
        (F.pmod(draw(seed, "opt_in", no), F.lit(2)) == 1).alias("opted_into_marketing"),
    )
    agent = F.element_at(F.array(*[F.format_string(t, F.col("_v1"), F.col("_v2")) for t in BROWSER_TEMPLATES]),
                         (F.col("_family") + 1).cast("int"))
    located = locate(raw.withColumn("user_agent", agent), ranges, columns=("lat", "lng"))
    return located.select(
        "visitor_no", "ip", visitor_id("ip", "lat", "lng").alias("id"), "lat", "lng",
        "user_agent", "age_bracket", "opted_into_marketing",
    )


def _indexed_pool(pool: DataFrame) -> DataFrame:
    """The pool with a dense 0-based ``_idx`` in ``visitor_no`` order.

    Rows are range-partitioned and sorted, and each partition is counted.  The
    sorted rows are written out first: range boundaries come from a sample, so
    planning the same sort twice could number the rows differently."""
    cols = ["ip", "id", "lat", "lng", "user_agent", "age_bracket", "opted_into_marketing"]
    ordered = pool.select("visitor_no", *cols).repartitionByRange("visitor_no").sortWithinPartitions("visitor_no")
    tagged = cut_lineage(
        ordered.withColumn("_part", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id()))
    starts = tagged.groupBy("_part").agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n"))
    offsets = starts.select(
        "_part", "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, ["_before"])
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_mono") - F.col("_first") + F.col("_before")).alias("_idx"), *cols
    )


def event_datetime_text(ms: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.mmm+00:00`` for epoch milliseconds (UTC, zone-independent)."""
    secs = ((ms - F.pmod(ms, F.lit(1000))) / F.lit(1000)).cast("bigint")
    return F.concat(utc_label(secs), F.lit("."), F.lpad(F.pmod(ms, F.lit(1000)).cast("string"), 3, "0"), F.lit("+00:00"))


def to_epoch_ms(base_time: str | _dt.datetime) -> int:
    if isinstance(base_time, str):
        base_time = _dt.datetime.fromisoformat(base_time.replace("Z", "+00:00"))
    if base_time.tzinfo is None:
        base_time = base_time.replace(tzinfo=_dt.timezone.utc)
    return int(base_time.timestamp() * 1000)


def events_for_numbers(numbers: DataFrame, pool: DataFrame, pool_size: int, seed: str | int,
                       base_time: str | _dt.datetime, max_lag_seconds: int = 0) -> DataFrame:
    """Synthetic events for the ``event_no`` column of ``numbers``, with visitors
    drawn uniformly with replacement from ``pool`` (already indexed).  Works on
    batch and streaming frames alike.  Returns ``event_no, msg_key, line``."""
    base_ms = to_epoch_ms(base_time)
    n = F.col("event_no")
    ms = F.lit(base_ms) + F.pmod(draw(seed, "lag", n), F.lit(int(max_lag_seconds) * 1000 + 1))
    reqs = numbers.select(
        "event_no",
        F.pmod(draw(seed, "visitor", n), F.lit(int(pool_size))).alias("_idx"),
        F.concat(F.lit("GET "), pick(PAGES, draw(seed, "page", n)), F.lit(".html HTTP/1.0")).alias("http_request"),
        (F.lit(100) + F.pmod(draw(seed, "size", n), F.lit(400))).alias("file_size_bytes"),
        ms.alias("event_ts"),
    )
    joined = reqs.join(pool, "_idx")
    line = record_json({
        "http_response": F.lit(200).cast("bigint"),
        "event_datetime": event_datetime_text(F.col("event_ts")),
    })
    return joined.select("event_no", F.col("id").alias("msg_key"), line.alias("line"))


def generate_event_log(spark: SparkSession, pool: DataFrame, num_events: int = 10000, seed: str | int = 0,
                       base_time: str | _dt.datetime = "2026-03-02T00:00:00Z", max_lag_seconds: int = 0) -> DataFrame:
    """``event_no, line`` for event numbers ``1..num_events``: landed-form JSON lines
    whose visitor fields are copied from a uniformly drawn pool row."""
    indexed = _indexed_pool(pool)
    size = indexed.count()
    if size == 0:
        raise ValueError("the visitor pool is empty")
    numbers = spark.range(1, int(num_events) + 1).withColumnRenamed("id", "event_no")
    return events_for_numbers(numbers, indexed, size, seed, base_time, max_lag_seconds).select("event_no", "line")
