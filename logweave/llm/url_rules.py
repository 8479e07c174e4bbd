"""Allow and block rules for web addresses, joined to the addresses by a sorted sweep.

A host is turned round (``www.example.org`` becomes ``org.example.www.``), so
a rule for a host and its subdomains covers one interval of the sorted hosts.
Rules and addresses are dealt to ranges of that order and sorted.  A sweep then
walks each range once with a stack of the host intervals it is inside of, and
takes the longest rule on the stack whose path begins the address's path.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.columns import quoted
from logweave.llm.sharding import SAMPLES_PER_RANGE, range_number

AFTER_DOT = "/"  # the character after "." in code order: "org.example/" ends the interval of "org.example."


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://`` or for null."""
    url = F.coalesce(url, F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def turned(host: Column) -> Column:
    """The host's labels in reverse order, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in order of turned host, a host's rules before its addresses; yields the addresses with their rule."""
    stack: list[tuple[str, dict[str, tuple[str, str]], list[int]]] = []
    for frame in frames:
        found = []
        for host, path, rule, verdict in zip(frame["turned"], frame["path"], frame["rule"], frame["verdict"]):
            while stack and not host.startswith(stack[-1][0]):
                stack.pop()
            if rule is not None:
                if not stack or stack[-1][0] != host:
                    stack.append((host, {}, []))
                _, paths, lengths = stack[-1]
                # The same rule given twice with both verdicts blocks.
                if path not in paths or verdict == "block":
                    paths[path] = (rule, verdict)
                if len(path) not in lengths:
                    lengths.append(len(path))
                    lengths.sort(reverse=True)
                found.append((None, None))
                continue
            best = (None, None)
            for _, paths, lengths in reversed(stack):
                for n in lengths:
                    hit = paths.get(path[:n]) if n <= len(path) else None
                    if hit:
                        if best[0] is None or len(hit[0]) > len(best[0]):
                            best = hit
                        break
            found.append(best)
        out = frame[["id", "host", "path"]].copy()
        out["rule"], out["verdict"] = [f[0] for f in found], [f[1] for f in found]
        yield out[frame["rule"].isnull()]


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               otherwise: str = "allow", ranges: int | None = None) -> DataFrame:
    """One row per page: ``key, host, path, rule, verdict``.

    ``rules`` has ``host, path, verdict`` (allow or block).  A rule fits its
    host and all subdomains if the address's path starts with the rule's.  Of
    several, the longest ``host + path`` wins, and of equally long ones that of
    the more specific host.  Without a rule, ``rule`` is null and the verdict
    is ``otherwise``.  Null addresses have an empty host and path, repeated
    rows are judged one by one, and an empty rule table gives every page the
    default.  Rules with a null host, path or verdict are ignored.
    """
    spark = pages.sparkSession
    ranges = ranges or max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    host, path = host_and_path(quoted(url))
    asked = (pages.select(quoted(key).alias("id"), host.alias("host"), path.alias("path"))
             .withColumn("turned", turned(F.col("host"))).withColumn("salt", F.xxhash64("id", "path")))

    # Splitters are quantiles of a sample whose size depends on the number of ranges, not of pages.
    total = asked.count()
    share = min(1.0, ranges * SAMPLES_PER_RANGE / max(total, 1))
    keys = [(r[0], r[1]) for r in asked.select("turned", "salt").where(
        F.pmod("salt", F.lit(1 << 30)) <= share * (1 << 30)).sort("turned", "salt").collect()]
    cuts = [keys[i * len(keys) // ranges] for i in range(1, ranges)] if keys else []
    points = [F.struct(F.lit(h).alias("turned"), F.lit(s).cast("bigint").alias("salt")) for h, s in cuts]

    def place(turned_host: Column, salt: Column) -> Column:
        return range_number(F.struct(turned_host.alias("turned"), salt.alias("salt")), points)

    # A rule goes to every range that its interval of hosts touches.
    least = F.lit(-(1 << 63)).cast("bigint")
    given = (rules.where(F.col("host").isNotNull() & F.col("path").isNotNull() & F.col("verdict").isNotNull())
             .select("host", "path", "verdict", turned(F.lower("host")).alias("turned"))
             .withColumn("end", F.concat(F.expr("substring(turned, 1, length(turned) - 1)"), F.lit(AFTER_DOT)))
             .withColumn("range", F.explode(F.sequence(place(F.col("turned"), least), place(F.col("end"), least))))
             .select(F.lit(None).cast(asked.schema["id"].dataType).alias("id"), "host", "path", "turned",
                     F.concat("host", "path").alias("rule"), "verdict", "range"))
    text = F.lit(None).cast("string")
    both = given.unionByName(asked.withColumns({
        "rule": text, "verdict": text, "range": place(F.col("turned"), F.col("salt"))}).drop("salt"))
    dealt = both.repartitionById(ranges, F.col("range")).sortWithinPartitions("turned", F.col("rule").isNull())
    schema = f"id {asked.schema['id'].dataType.simpleString()}, host string, path string, rule string, verdict string"
    judged = dealt.drop("range").mapInPandas(_sweep, schema)
    return judged.select(F.col("id").alias(key), "host", "path", "rule",
                         F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
