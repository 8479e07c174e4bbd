"""Fixed schemas of the log record, the event table and the reports."""

from __future__ import annotations

from pyspark.sql import types as T

# The 12 keys every log record carries, in the order the event table lists them.
RECORD_KEYS = (
    "ip",
    "id",
    "lat",
    "lng",
    "user_agent",
    "age_bracket",
    "opted_into_marketing",
    "http_request",
    "http_response",
    "file_size_bytes",
    "event_datetime",
    "event_ts",
)

# Names of the validation rules, in the order they are checked.
REASONS = ("object", "keys", "type", "size", "time")

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("age_bracket", T.StringType()),
        T.StructField("opted_into_marketing", T.BooleanType()),
        T.StructField("http_request", T.StringType()),
        T.StructField("http_response", T.LongType()),
        T.StructField("file_size_bytes", T.LongType()),
        T.StructField("event_datetime", T.StringType()),
        T.StructField("event_ts", T.LongType()),
    ]
)

EVENT_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType())]
    + list(RECORD_SCHEMA.fields)
    + [T.StructField("event_time", T.TimestampType())]
)

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

LANDING_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("encoding", T.StringType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("publish_ts", T.TimestampType()),
    ]
)

VISITOR_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("page_views", T.LongType()),
        T.StructField("total_bytes", T.LongType()),
        T.StructField("max_bytes", T.LongType()),
        T.StructField("min_bytes", T.LongType()),
    ]
)

MINUTE_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.StringType()),
        T.StructField("window_end", T.StringType()),
        T.StructField("page_views", T.LongType()),
    ]
)
