"""Expressions on request text, file names and addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def page_of(http_request: Column | str) -> Column:
    """The requested page: the text between the first and last space of the
    request line, cut before the first ``?``, with ``/`` prefixed when missing.

    Case and non-ASCII letters are kept.  A request line with a single space
    has an empty target, which becomes ``/``; one with no space, or null,
    gives null.
    """
    r = _col(http_request)
    first = F.instr(r, " ")
    last = F.length(r) - F.instr(F.reverse(r), " ") + 1
    middle = F.substring(r, first + 1, F.greatest(last - first - 1, F.lit(0)))
    target = F.substring_index(middle, "?", 1)
    page = F.when(target.startswith("/"), target).otherwise(F.concat(F.lit("/"), target))
    return F.when(first > 0, page)


def host_of(file_name: Column | str) -> Column:
    """The edge server that wrote a log file: the part of its name before the first ``/``."""
    return F.substring_index(_col(file_name), "/", 1)


def slice_start_of(file_name: Column | str) -> Column:
    """Start of a file's time slice, the UTC minute ``YYYYMMDDTHHMM`` after ``access-``
    in its name, as a timestamp; null when the name has none."""
    digits = F.regexp_extract(_col(file_name), r"access-([0-9]{8}T[0-9]{4})", 1)
    text = F.concat(
        F.substring(digits, 1, 4), F.lit("-"), F.substring(digits, 5, 2), F.lit("-"),
        F.substring(digits, 7, 2), F.lit("T"), F.substring(digits, 10, 2), F.lit(":"),
        F.substring(digits, 12, 2), F.lit(":00Z"),
    )
    return F.when(digits != "", text.try_cast("timestamp"))


_OCTET = "[0-9]{1,3}"


def ipv4_number(ip: Column | str) -> Column:
    """``a*16777216 + b*65536 + c*256 + d`` for dotted text ``a.b.c.d`` with parts 0..255, else null."""
    c = _col(ip)
    parts = F.split(c, r"\.")
    octets = [parts.getItem(i).cast("bigint") for i in range(4)]
    ok = c.rlike(rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$")
    for o in octets:
        ok = ok & (o <= 255)
    num = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(ok, num)
