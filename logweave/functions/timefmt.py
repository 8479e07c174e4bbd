"""Event-time arithmetic that never depends on the session time zone.

Windows are computed on epoch microseconds with floor division, so they are
aligned to 1970-01-01T00:00:00Z, half-open, and correct before 1970.  Labels
are built from integer parts, because formatting a timestamp follows the
session zone and shifts inside daylight-saving gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start_seconds(ts: Column | str, width_seconds: int) -> Column:
    """Epoch second at which the ``width_seconds`` window holding ``ts`` starts (bigint)."""
    width_us = int(width_seconds) * 1_000_000
    us = F.unix_micros(_col(ts))
    return ((us - F.pmod(us, F.lit(width_us))) / F.lit(width_us)).cast("bigint") * F.lit(int(width_seconds))


def minute_seconds(ts: Column | str) -> Column:
    """Epoch second of the UTC minute holding ``ts``."""
    return window_start_seconds(ts, 60)


def utc_date_from_seconds(secs: Column | str) -> Column:
    """UTC calendar date of an epoch second."""
    s = _col(secs)
    days = ((s - F.pmod(s, F.lit(86400))) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return utc_date_from_seconds(F.unix_seconds(_col(ts)))


def utc_hour_of_day(ts: Column | str) -> Column:
    """UTC hour 0..23 of a timestamp."""
    s = F.unix_seconds(_col(ts))
    return (F.pmod(s, F.lit(86400)) / F.lit(3600)).cast("int")


def utc_label(secs: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` text (UTC, no offset) for an epoch second."""
    s = _col(secs)
    tod = F.pmod(s, F.lit(86400))
    return F.format_string(
        "%sT%02d:%02d:%02d",
        utc_date_from_seconds(s).cast("string"),
        (tod / 3600).cast("int"),
        (F.pmod(tod, F.lit(3600)) / 60).cast("int"),
        F.pmod(tod, F.lit(60)).cast("int"),
    )


def seconds_to_timestamp(secs: Column | str) -> Column:
    """The instant at an epoch second."""
    return F.timestamp_seconds(_col(secs))
