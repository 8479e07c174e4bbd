"""Column expressions: record rules and typed fields, time windows and labels, pages and addresses."""

from logweave.functions.records import (
    PARSED,
    coordinates_defaulted_expr,
    field_exprs,
    parse_record_expr,
    reason_expr,
)
from logweave.functions.timefmt import (
    minute_seconds,
    seconds_to_timestamp,
    utc_date,
    utc_date_from_seconds,
    utc_hour_of_day,
    utc_label,
    window_start_seconds,
)
from logweave.functions.web import host_of, ipv4_number, page_of, slice_start_of

__all__ = [
    "PARSED",
    "coordinates_defaulted_expr",
    "field_exprs",
    "host_of",
    "ipv4_number",
    "minute_seconds",
    "page_of",
    "parse_record_expr",
    "reason_expr",
    "seconds_to_timestamp",
    "slice_start_of",
    "utc_date",
    "utc_date_from_seconds",
    "utc_hour_of_day",
    "utc_label",
    "window_start_seconds",
]
