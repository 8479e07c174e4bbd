"""Serialise typed events back to landed-form JSON lines.

The output passes the record rules and parses back to the same 12 values:
a null coordinate is written as ``""`` (numbers otherwise), every other null
as JSON null, and text is escaped by Spark's JSON writer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.schema import RECORD_KEYS


def _coordinate(name: str) -> Column:
    # A number, or "" when unknown: a variant holds either kind in one column.
    return F.coalesce(F.col(name).cast("variant"), F.lit("").cast("variant")).alias(name)


def record_json(cols: dict[str, Column] | None = None) -> Column:
    """One JSON object with exactly the 12 record keys, from same-named columns."""
    cols = cols or {}
    fields = [
        cols.get(k, _coordinate(k) if k in ("lat", "lng") else F.col(k)).alias(k) for k in RECORD_KEYS
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def event_lines(events: DataFrame, key: str = "line_id") -> DataFrame:
    """``key, line``: each event as one JSON line in the landed form."""
    return events.select(key, record_json().alias("line"))


def append_event_log(lines: DataFrame, folder: str) -> None:
    """Append the ``line`` column as text files to ``folder``."""
    lines.select("line").write.mode("append").text(folder)
