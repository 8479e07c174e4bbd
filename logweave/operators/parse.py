"""Validate JSON log records and turn them into the typed event table.

The text of every record is parsed exactly once.  The parse sits behind a
one-row ``inline`` generator: Catalyst pushes filters through projections by
copying their expressions, which would repeat the parse for every filter
that mentions a field; it does not push filters that read a generator's
output through the generator, so the parse stays single.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.records import PARSED, field_exprs, parse_record_expr, reason_expr


def with_parsed(df: DataFrame, text: str = "line") -> DataFrame:
    """Add the parsed record (``map<string, variant>``, null when not an object) of column ``text``."""
    return df.select("*", F.inline(F.array(F.struct(parse_record_expr(text).alias(PARSED)))))


def with_reason(df: DataFrame, text: str = "line", check_time: bool = True) -> DataFrame:
    """Add ``reason``: the first record rule the text breaks, or null when it is valid."""
    return with_parsed(df, text).withColumn("reason", reason_expr(text, check_time))


def fail_on_invalid(df: DataFrame, label: Column, allowed: Sequence[str] = ()) -> DataFrame:
    """Keep every row, but fail the job on the first row whose ``reason`` is set
    (and not in ``allowed``).  The check is a filter, so it cannot be pruned
    away even when no output column reads the reason."""
    bad = F.col("reason").isNotNull()
    if allowed:
        bad = bad & ~F.col("reason").isin(list(allowed))
    message = F.concat(F.lit("invalid log record ("), F.col("reason"), F.lit("): "), label.cast("string"))
    return df.filter(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))


def typed_fields(df: DataFrame, keep: Sequence[str | Column]) -> DataFrame:
    """Project ``keep`` plus the 12 typed record fields and ``event_time``."""
    return df.select(*keep, *field_exprs())


def label_lines(lines: DataFrame, text: str = "line") -> DataFrame:
    """Every line with its rule verdict: ``line_id, file_name, line_no, reason``."""
    return with_reason(lines, text).select("line_id", "file_name", "line_no", "reason")


def split_valid(lines: DataFrame, text: str = "line", keep: Sequence[str] = ("line_id",)) -> tuple[DataFrame, DataFrame]:
    """Lenient parse: ``(events, rejects)``.

    ``events`` holds the typed events of valid lines; ``rejects`` holds the
    input columns of invalid lines plus ``reason``.  Neither fails.
    """
    labelled = with_reason(lines, text)
    events = typed_fields(labelled.filter(F.col("reason").isNull()), keep)
    rejects = labelled.filter(F.col("reason").isNotNull()).drop(PARSED)
    return events, rejects


def valid_events(lines: DataFrame, text: str = "line", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Typed events of the valid lines only; invalid lines are skipped."""
    return split_valid(lines, text, keep)[0]


def typed_or_rejected(lines: DataFrame, keep: Sequence[str], text: str = "line") -> DataFrame:
    """One row per line: ``keep``, the typed fields, ``reason``, and the text of invalid lines.

    Fields are null where a line breaks a rule other than ``time``."""
    reason = F.col("reason")
    readable = with_reason(lines, text).withColumn(PARSED, F.when(reason.isNull() | (reason == "time"), F.col(PARSED)))
    return typed_fields(readable, [*keep, "reason", F.when(reason.isNotNull(), F.col(text)).alias(text)])
