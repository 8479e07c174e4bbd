"""Reference SQL (DuckDB) stating what the jobs return, used to test them.

Each constant is one DuckDB query over the tables registered as views under
their own names (``log_lines``, ``landing_files``, ``visit_messages``,
``visitor_pool``, ``ip_ranges``).  They re-derive the record rules from the
JSON text independently of the Spark code: DuckDB keeps repeated keys in
order, so the last value of a key is taken explicitly.  Times are handled
as epoch microseconds and rendered as naive UTC timestamps, so no result
depends on a session time zone.
"""

from __future__ import annotations

_KEYS = ("ip", "id", "lat", "lng", "user_agent", "age_bracket", "opted_into_marketing", "http_request",
         "http_response", "file_size_bytes", "event_datetime", "event_ts")
_SORTED = "[" + ", ".join(f"'{k}'" for k in sorted(_KEYS)) + "]"
_TEXT = ("ip", "id", "user_agent", "age_bracket", "http_request", "event_datetime")
_TIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}(Z|[+-][0-9]{2}:?[0-9]{2})"


def _record_ctes(source: str, text: str, carry: str, p: str = "") -> str:
    """CTEs ``<p>_rec`` (every row of ``source`` with ``reason``) and the typed columns."""
    last = ",\n    ".join(
        f"CASE WHEN _obj THEN _v[len(_k) + 1 - list_position(list_reverse(_k), '{k}')] END AS j_{k}" for k in _KEYS
    )
    t = {k: f"json_type(j_{k})" for k in _KEYS}
    types = " AND ".join(
        [f"coalesce({t[k]}, 'NULL') IN ('VARCHAR', 'NULL')" for k in _TEXT]
        + [f"coalesce({t['opted_into_marketing']}, 'NULL') IN ('BOOLEAN', 'NULL')"]
        + [f"(coalesce({t[k]}, 'NULL') = 'NULL' OR ({t[k]} IN ('BIGINT', 'UBIGINT') AND TRY_CAST(j_{k}::VARCHAR AS BIGINT) IS NOT NULL))"
           for k in ("http_response", "event_ts")]
        + [f"(coalesce({t[k]}, 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') OR ({t[k]} = 'VARCHAR' AND json_extract_string(j_{k}, '$') = '')"
           f" OR ({t[k]} = 'BOOLEAN' AND j_{k}::VARCHAR = 'false'))" for k in ("lat", "lng")]
    )
    dt = "json_extract_string(j_event_datetime, '$')"
    num = {k: f"(CASE WHEN {t[k]} IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j_{k}::VARCHAR AS DOUBLE) WHEN {t[k]} = 'BOOLEAN' THEN 0.0 END)"
           for k in ("lat", "lng")}
    missing = f"(coalesce({num['lat']}, 0) = 0 OR coalesce({num['lng']}, 0) = 0)"
    return f"""{p}_j AS (
  SELECT {carry}, {text} AS _text,
    coalesce(CASE WHEN json_valid({text}) THEN json_type({text}::JSON) = 'OBJECT' END, false) AS _obj
  FROM {source}
), {p}_kv AS (
  SELECT *, CASE WHEN _obj THEN json_keys(_text) END AS _k, CASE WHEN _obj THEN json_extract(_text, '$.*') END AS _v FROM {p}_j
), {p}_f AS (
  SELECT *,
    {last}
  FROM {p}_kv
), {p}_rec AS (
  SELECT *,
    CASE
      WHEN NOT _obj OR list_has_any(list_transform(_v, lambda x: x::VARCHAR), ['NaN', '-NaN', 'Infinity', '-Infinity']) THEN 'object'
      WHEN list_sort(list_distinct(_k)) <> {_SORTED} THEN 'keys'
      WHEN NOT ({types}) THEN 'type'
      WHEN coalesce({t['file_size_bytes']}, 'NULL') NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(j_file_size_bytes::VARCHAR AS BIGINT) IS NULL THEN 'size'
      WHEN NOT (coalesce(regexp_full_match({dt}, '{_TIME_RE}'), false) AND TRY_CAST({dt} AS TIMESTAMPTZ) IS NOT NULL) THEN 'time'
    END AS reason,
    {missing} AS defaulted,
    json_extract_string(j_ip, '$') AS ip, json_extract_string(j_id, '$') AS id,
    CASE WHEN {missing} THEN -1.0 ELSE {num['lat']} END AS lat,
    CASE WHEN {missing} THEN -1.0 ELSE {num['lng']} END AS lng,
    json_extract_string(j_user_agent, '$') AS user_agent, json_extract_string(j_age_bracket, '$') AS age_bracket,
    CASE {t['opted_into_marketing']} WHEN 'BOOLEAN' THEN j_opted_into_marketing::VARCHAR = 'true' END AS opted_into_marketing,
    json_extract_string(j_http_request, '$') AS http_request,
    TRY_CAST(j_http_response::VARCHAR AS BIGINT) AS http_response,
    TRY_CAST(j_file_size_bytes::VARCHAR AS BIGINT) AS file_size_bytes,
    {dt} AS event_datetime,
    TRY_CAST(j_event_ts::VARCHAR AS BIGINT) AS event_ts,
    epoch_us(TRY_CAST({dt} AS TIMESTAMPTZ)) AS _us
  FROM {p}_f
)"""


_FIELDS = ("ip, id, lat, lng, user_agent, age_bracket, opted_into_marketing, http_request, http_response, "
           "file_size_bytes, event_datetime, event_ts")

# Valid events of log_lines, with helper columns: _us (event time in epoch µs), page, file_name.
_EVENTS = "WITH " + _record_ctes("log_lines", "line", "line_id, file_name, line_no, line") + f""", ev AS (
  SELECT line_id, file_name, line, defaulted, {_FIELDS}, make_timestamp(_us) AS event_time, _us,
    CASE WHEN instr(http_request, ' ') = 0 THEN NULL ELSE (
      CASE WHEN starts_with(_t, '/') THEN _t ELSE '/' || _t END) END AS page
  FROM (SELECT *, split_part(
          CASE WHEN instr(http_request, ' ') = length(http_request) - instr(reverse(http_request), ' ') + 1 THEN ''
               ELSE regexp_extract(http_request, '(?s)^[^ ]* (.*) [^ ]*$', 1) END, '?', 1) AS _t
        FROM _rec WHERE reason IS NULL)
)"""

# Every log line with its verdict (strict jobs fail when any reason is set).
_ALL_LINES = "WITH " + _record_ctes("log_lines", "line", "line_id, file_name, line_no, line")


def _label(secs: str) -> str:
    return f"strftime(make_timestamp(({secs}) * 1000000), '%Y-%m-%dT%H:%M:%S')"


def _floor(us: str, width_s: int) -> str:
    return f"(({us} - (({us} % {width_s * 1000000}) + {width_s * 1000000}) % {width_s * 1000000}) // 1000000)"


_MIN = _floor("_us", 60)
_HOUR = _floor("_us", 3600)
_DAY = f"CAST(make_timestamp({_floor('_us', 86400)} * 1000000) AS DATE)"

TRAFFIC_BY_MINUTE_SQL = _ALL_LINES + f"""
SELECT {_label('ws')} AS window_start, {_label('ws + 60')} AS window_end, count(*)::BIGINT AS page_views
FROM (SELECT {_MIN} AS ws FROM _rec) GROUP BY ws"""

TRAFFIC_BY_VISITOR_SQL = _ALL_LINES + """
SELECT id, count(*)::BIGINT AS page_views, sum(file_size_bytes)::BIGINT AS total_bytes,
       max(file_size_bytes) AS max_bytes, min(file_size_bytes) AS min_bytes
FROM _rec GROUP BY id"""

VALIDATE_LOG_LINES_SQL = _ALL_LINES + """
SELECT line_id, file_name, line_no, reason FROM _rec"""

EVENT_TABLE_SQL = _EVENTS + f"""
SELECT line_id, {_FIELDS}, event_time FROM ev"""

DEDUPE_EVENTS_SQL = _EVENTS + f"""
SELECT line_id, {_FIELDS}, event_time FROM ev
WHERE line_id IN (SELECT min(line_id) FROM log_lines GROUP BY line)"""

PAGE_VIEWS_BY_PAGE_SQL = _EVENTS + """
SELECT page, count(*)::BIGINT AS page_views, count(DISTINCT id)::BIGINT AS visitors,
       sum(file_size_bytes)::BIGINT AS total_bytes FROM ev GROUP BY page"""

TRAFFIC_BY_WINDOW_SQL = _EVENTS + f"""
SELECT {_label('ws')} AS window_start, {_label('ws + 3600')} AS window_end, count(*)::BIGINT AS page_views,
       sum(file_size_bytes)::BIGINT AS total_bytes FROM (SELECT *, {_HOUR} AS ws FROM ev) GROUP BY ws"""

TRAFFIC_BY_STATUS_HOUR_SQL = _EVENTS + f"""
SELECT make_timestamp(ws * 1000000) AS hour_start, http_response, count(*)::BIGINT AS requests,
       sum(file_size_bytes)::BIGINT AS total_bytes FROM (SELECT *, {_HOUR} AS ws FROM ev) GROUP BY ws, http_response"""

TRAFFIC_BY_AGE_BRACKET_SQL = _EVENTS + """
SELECT age_bracket, count(*)::BIGINT AS page_views, count(DISTINCT id)::BIGINT AS visitors,
       sum(file_size_bytes)::BIGINT AS total_bytes FROM ev GROUP BY age_bracket"""

TRAFFIC_BY_MARKETING_OPT_IN_SQL = _EVENTS + """
SELECT opted_into_marketing, count(*)::BIGINT AS page_views, count(DISTINCT id)::BIGINT AS visitors
FROM ev GROUP BY opted_into_marketing"""

DISTINCT_VISITORS_BY_MINUTE_SQL = _EVENTS + f"""
SELECT {_label('ws')} AS window_start, count(DISTINCT id)::BIGINT AS visitors, count(*)::BIGINT AS page_views
FROM (SELECT *, {_MIN} AS ws FROM ev) GROUP BY ws"""

DAILY_ACTIVE_VISITORS_SQL = _EVENTS + f""", d AS (SELECT *, {_DAY} AS day FROM ev),
firsts AS (SELECT id, min(day) AS day FROM d GROUP BY id)
SELECT day, count(DISTINCT id)::BIGINT AS visitors, count(*)::BIGINT AS page_views,
       (SELECT count(*) FROM firsts f WHERE f.day = d.day)::BIGINT AS new_visitors
FROM d GROUP BY day"""

VISITOR_FIRST_LAST_SEEN_SQL = _EVENTS + f"""
SELECT id, min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(DISTINCT {_DAY})::BIGINT AS active_days, count(*)::BIGINT AS page_views FROM ev GROUP BY id"""

TRAFFIC_BY_HOST_SQL = _EVENTS + f"""
SELECT split_part(file_name, '/', 1) AS host, make_timestamp(ws * 1000000) AS hour_start, count(*)::BIGINT AS page_views,
       sum(file_size_bytes)::BIGINT AS total_bytes FROM (SELECT *, {_HOUR} AS ws FROM ev) GROUP BY 1, 2"""

TOP_VISITORS_BY_VIEWS_SQL = _EVENTS + """
SELECT CAST(row_number() OVER (ORDER BY page_views DESC, id) AS INTEGER) AS rank, id, page_views, total_bytes
FROM (SELECT id, count(*)::BIGINT AS page_views, sum(file_size_bytes)::BIGINT AS total_bytes FROM ev GROUP BY id)
QUALIFY rank <= 10"""

TOP_PAGES_BY_DAY_SQL = _EVENTS + f"""
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY page_views DESC, page) AS INTEGER) AS rank, page, page_views
FROM (SELECT {_DAY} AS day, page, count(*)::BIGINT AS page_views FROM ev GROUP BY 1, 2)
QUALIFY rank <= 5"""

_MINUTES = f""", m AS (SELECT {_MIN} AS ws, count(*)::BIGINT AS n FROM ev GROUP BY 1),
span AS (SELECT unnest(range(min(ws), max(ws) + 60, 60)) AS ws FROM m),
dense AS (SELECT span.ws, coalesce(m.n, 0)::BIGINT AS n FROM span LEFT JOIN m USING (ws))"""

DENSE_MINUTE_TRAFFIC_SQL = _EVENTS + _MINUTES + f"""
SELECT {_label('ws')} AS window_start, {_label('ws + 60')} AS window_end, n AS page_views FROM dense"""

CUMULATIVE_VIEWS_BY_DAY_SQL = _EVENTS + f""", m AS (SELECT {_MIN} AS ws, count(*)::BIGINT AS n FROM ev GROUP BY 1)
SELECT {_label('ws')} AS window_start, n AS page_views,
       sum(n) OVER (PARTITION BY ws // 86400 ORDER BY ws)::BIGINT AS day_total FROM m"""

SLIDING_WINDOW_PAGE_VIEWS_SQL = _EVENTS + f""", x AS (
  SELECT id, unnest(range({_MIN} - 240, {_MIN} + 60, 60)) AS ws FROM ev)
SELECT {_label('ws')} AS window_start, {_label('ws + 300')} AS window_end, count(*)::BIGINT AS page_views,
       count(DISTINCT id)::BIGINT AS visitors FROM x GROUP BY ws"""

MINUTE_TRAFFIC_ANOMALIES_SQL = _EVENTS + _MINUTES + f""", s AS (
  SELECT ws, n, count(*) OVER w AS k, avg(n) OVER w AS mean, stddev_pop(n) OVER w AS sd FROM dense
  WINDOW w AS (ORDER BY ws RANGE BETWEEN 3600 PRECEDING AND 60 PRECEDING))
SELECT {_label('ws')} AS window_start, n AS page_views, mean, sd, (n - mean) / sd AS z
FROM s WHERE k >= 30 AND sd > 0 AND (n - mean) / sd > 3"""

BURST_VISITORS_SQL = _EVENTS + f"""
SELECT id, {_label('ws')} AS window_start, count(*)::BIGINT AS page_views
FROM (SELECT *, {_MIN} AS ws FROM ev) GROUP BY id, ws HAVING count(*) > 20"""

TRAFFIC_ROLLUP_SQL = _EVENTS + f"""
SELECT day, hour, count(*)::BIGINT AS page_views, count(DISTINCT id)::BIGINT AS visitors,
       sum(file_size_bytes)::BIGINT AS total_bytes
FROM (SELECT *, {_DAY} AS day, CAST((_us // 1000000 % 86400 + 86400) % 86400 // 3600 AS INTEGER) AS hour FROM ev)
GROUP BY ROLLUP (day, hour)"""

ERROR_RATE_BY_PAGE_SQL = _EVENTS + """
SELECT page, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE http_response BETWEEN 400 AND 499)::BIGINT AS client_errors,
       count(*) FILTER (WHERE http_response BETWEEN 500 AND 599)::BIGINT AS server_errors,
       (count(*) FILTER (WHERE http_response BETWEEN 400 AND 599))::DOUBLE / count(*) AS error_rate
FROM ev GROUP BY page"""

RESPONSE_SIZE_HISTOGRAM_SQL = _EVENTS + """
SELECT http_response,
       CAST(CASE WHEN file_size_bytes >= 1 THEN floor(log2(file_size_bytes)) WHEN file_size_bytes = 0 THEN -1 ELSE -2 END AS INTEGER) AS bucket,
       count(*)::BIGINT AS requests, min(file_size_bytes) AS min_bytes, max(file_size_bytes) AS max_bytes
FROM ev GROUP BY 1, 2"""

UNKNOWN_VISITORS_SQL = _EVENTS + """
SELECT id, count(*)::BIGINT AS page_views, min(event_time) AS first_seen, count(DISTINCT ip)::BIGINT AS ips
FROM ev WHERE id NOT IN (SELECT id FROM visitor_pool WHERE id IS NOT NULL) GROUP BY id"""

RETENTION_BY_FIRST_DAY_SQL = _EVENTS + f""", a AS (SELECT DISTINCT id, {_DAY} AS day FROM ev),
f AS (SELECT id, min(day) AS cohort_day FROM a GROUP BY id),
sizes AS (SELECT cohort_day, count(*)::BIGINT AS cohort_size FROM f GROUP BY 1),
grid AS (SELECT cohort_day, cohort_size, unnest(range(0, (SELECT max(day) FROM a) - cohort_day + 1)) AS day_offset FROM sizes),
ret AS (SELECT cohort_day, a.day - cohort_day AS day_offset, count(*)::BIGINT AS active FROM a JOIN f USING (id) GROUP BY 1, 2)
SELECT grid.cohort_day, CAST(grid.day_offset AS INTEGER) AS day_offset, coalesce(ret.active, 0)::BIGINT AS active, cohort_size
FROM grid LEFT JOIN ret ON grid.cohort_day = ret.cohort_day AND grid.day_offset = ret.day_offset"""

_SESSIONS = f""", o AS (
  SELECT id, page, _us, line_id, lag(_us) OVER (PARTITION BY id ORDER BY _us, line_id) AS prev_us,
         lag(page) OVER (PARTITION BY id ORDER BY _us, line_id) AS prev_page FROM ev
), s AS (
  SELECT *, sum(CASE WHEN prev_us IS NULL OR _us - prev_us > 1800000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY id ORDER BY _us, line_id ROWS UNBOUNDED PRECEDING) AS session_no FROM o
), sessions AS (
  SELECT id, CAST(session_no AS INTEGER) AS session_no, make_timestamp(min(_us)) AS session_start,
         make_timestamp(max(_us)) AS session_end, count(*)::BIGINT AS page_views, count(DISTINCT page)::BIGINT AS pages
  FROM s GROUP BY id, session_no
)"""

VISITOR_SESSIONS_SQL = _EVENTS + _SESSIONS + """
SELECT * FROM sessions"""

SESSIONS_BY_DAY_SQL = _EVENTS + _SESSIONS + """
SELECT CAST(session_start AS DATE) AS day, count(*)::BIGINT AS sessions,
       avg(epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS mean_seconds, avg(page_views) AS mean_views,
       (count(*) FILTER (WHERE page_views = 1))::DOUBLE / count(*) AS single_view_share
FROM sessions GROUP BY 1"""

PAGE_TRANSITION_COUNTS_SQL = _EVENTS + _SESSIONS + """
SELECT prev_page AS from_page, page AS to_page, count(*)::BIGINT AS transitions
FROM o WHERE prev_us IS NOT NULL AND _us - prev_us <= 1800000000 GROUP BY 1, 2"""

BYTES_PERCENTILES_BY_PAGE_SQL = _EVENTS + """, r AS (
  SELECT page, file_size_bytes AS b, row_number() OVER (PARTITION BY page ORDER BY file_size_bytes) AS pos,
         count(*) OVER (PARTITION BY page) AS n FROM ev)
SELECT page, max(n)::BIGINT AS requests,
       max(b) FILTER (WHERE pos = ceil(50 * n / 100)) AS p50,
       max(b) FILTER (WHERE pos = ceil(90 * n / 100)) AS p90,
       max(b) FILTER (WHERE pos = ceil(99 * n / 100)) AS p99
FROM r GROUP BY page"""

DUPLICATE_LINES_REPORT_SQL = """
SELECT line, count(*)::BIGINT AS copies, min(line_id) AS first_line_id, count(DISTINCT file_name)::BIGINT AS files
FROM log_lines GROUP BY line HAVING count(*) >= 2"""

LATE_LINES_REPORT_SQL = _EVENTS + """, k AS (
  SELECT file_name, epoch_us(strptime(regexp_extract(file_name, 'access-([0-9]{8}T[0-9]{4})', 1) || '+0000', '%Y%m%dT%H%M%z')) - _us AS late
  FROM ev WHERE regexp_matches(file_name, 'access-[0-9]{8}T[0-9]{4}'))
SELECT file_name, count(*)::BIGINT AS lines, count(*) FILTER (WHERE late > 0)::BIGINT AS late_lines,
       max(late // 1000000) FILTER (WHERE late > 0)::BIGINT AS max_late_seconds
FROM k GROUP BY file_name"""

EVENT_TS_MISMATCH_REPORT_SQL = _EVENTS + """
SELECT line_id, id, event_time, event_ts, event_ts - (_us - ((_us % 1000) + 1000) % 1000) // 1000 AS diff_ms
FROM ev WHERE event_ts IS NULL OR abs(event_ts - (_us - ((_us % 1000) + 1000) % 1000) // 1000) > 1000"""

COORDINATE_DEFAULTS_BY_FILE_SQL = _EVENTS + """
SELECT file_name, count(*)::BIGINT AS lines, count(*) FILTER (WHERE defaulted)::BIGINT AS defaulted,
       (count(*) FILTER (WHERE defaulted))::DOUBLE / count(*) AS share FROM ev GROUP BY file_name"""

VISITOR_ATTRIBUTE_CONFLICTS_SQL = _EVENTS + """, v AS (
  SELECT id, ip, user_agent, age_bracket, opted_into_marketing, lat, lng, count(*) AS n FROM ev GROUP BY ALL)
SELECT id, count(*)::BIGINT AS variants, sum(n)::BIGINT AS page_views, max(n)::DOUBLE / sum(n) AS top_share
FROM v GROUP BY id HAVING count(*) >= 2"""

FILE_QUALITY_REPORT_SQL = _ALL_LINES + """, per AS (
  SELECT file_name, count(*)::BIGINT AS lines, count(reason)::BIGINT AS invalid_lines,
         (count(*) - count(DISTINCT line))::BIGINT AS repeated_lines,
         make_timestamp(min(_us) FILTER (WHERE reason IS NULL)) AS first_event,
         make_timestamp(max(_us) FILTER (WHERE reason IS NULL)) AS last_event
  FROM _rec GROUP BY file_name),
n AS (SELECT file_name, min(arrived_at) AT TIME ZONE 'UTC' AS arrived_at, count(*)::BIGINT AS notices
      FROM landing_files GROUP BY 1)
SELECT coalesce(per.file_name, n.file_name) AS file_name, coalesce(lines, 0)::BIGINT AS lines,
       coalesce(invalid_lines, 0)::BIGINT AS invalid_lines, coalesce(repeated_lines, 0)::BIGINT AS repeated_lines,
       first_event, last_event, arrived_at, coalesce(notices, 0)::BIGINT AS notices
FROM per FULL OUTER JOIN n ON per.file_name = n.file_name"""

_IPNUM = """CASE WHEN regexp_full_match({ip}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
  AND split_part({ip}, '.', 1)::BIGINT <= 255 AND split_part({ip}, '.', 2)::BIGINT <= 255
  AND split_part({ip}, '.', 3)::BIGINT <= 255 AND split_part({ip}, '.', 4)::BIGINT <= 255
  THEN split_part({ip}, '.', 1)::BIGINT * 16777216 + split_part({ip}, '.', 2)::BIGINT * 65536
     + split_part({ip}, '.', 3)::BIGINT * 256 + split_part({ip}, '.', 4)::BIGINT END"""

GEOLOCATE_VISITORS_SQL = f"""
SELECT v.visitor_no, v.ip, r.range_id, r.lat, r.lng, r.country_code, r.city
FROM (SELECT visitor_no, ip, {_IPNUM.format(ip='ip')} AS n FROM visitor_pool) v
LEFT JOIN ip_ranges r ON v.n BETWEEN r.ip_lo AND r.ip_hi"""

GEOLOCATE_EVENTS_SQL = _EVENTS + f"""
SELECT e.line_id, e.ip, r.range_id, r.lat, r.lng, r.country_code, r.city
FROM (SELECT line_id, ip, {_IPNUM.format(ip='ip')} AS n FROM ev) e
LEFT JOIN ip_ranges r ON e.n BETWEEN r.ip_lo AND r.ip_hi"""

TRAFFIC_BY_LOCATION_SQL = _EVENTS + f"""
SELECT r.country_code, r.city, count(*)::BIGINT AS page_views, count(DISTINCT e.id)::BIGINT AS visitors
FROM (SELECT id, {_IPNUM.format(ip='ip')} AS n FROM ev) e
LEFT JOIN ip_ranges r ON e.n BETWEEN r.ip_lo AND r.ip_hi GROUP BY 1, 2"""

IP_RANGE_CHECK_SQL = """
WITH b AS (
  SELECT range_id, ip_lo, ip_hi, CASE WHEN ip_lo > ip_hi THEN 'inverted'
    WHEN ip_lo < 0 OR ip_hi > 4294967295 THEN 'bounds' END AS problem FROM ip_ranges)
SELECT range_id, problem, NULL::BIGINT AS other_range_id FROM b WHERE problem IS NOT NULL
UNION ALL
SELECT a.range_id, 'overlap', min(c.range_id) FROM b a JOIN b c
  ON a.range_id <> c.range_id AND a.ip_lo <= c.ip_hi AND c.ip_lo <= a.ip_hi
WHERE a.problem IS NULL AND c.problem IS DISTINCT FROM 'inverted' GROUP BY a.range_id"""

# Visit messages: each (partition, offset) once, payload checked with the record rules.
_MESSAGE_CTES = "_m AS (SELECT DISTINCT ON (partition, \"offset\") * FROM visit_messages), " + _record_ctes(
    "_m", "payload", 'partition, "offset", msg_key, payload, publish_ts', p="m") + """, mv AS (
  SELECT * FROM m_rec WHERE reason IS NULL)"""
_MESSAGES = "WITH " + _MESSAGE_CTES

STREAM_TRAFFIC_BY_MINUTE_SQL = _MESSAGES + f"""
SELECT {_label('ws')} AS window_start, {_label('ws + 60')} AS window_end, count(*)::BIGINT AS page_views
FROM (SELECT {_MIN} AS ws FROM mv) GROUP BY ws"""

STREAM_TRAFFIC_BY_VISITOR_SQL = _MESSAGES + """
SELECT id, count(*)::BIGINT AS page_views, sum(file_size_bytes)::BIGINT AS total_bytes,
       max(file_size_bytes) AS max_bytes, min(file_size_bytes) AS min_bytes FROM mv GROUP BY id"""

STREAM_LATE_MESSAGES_SQL = _MESSAGES + """
SELECT partition, "offset", id, make_timestamp(_us) AS event_time, publish_ts AT TIME ZONE 'UTC' AS publish_ts,
       (epoch_us(publish_ts) - _us) / 1e6 AS lag_seconds
FROM mv WHERE (epoch_us(publish_ts) - _us) / 1e6 > 300"""

STREAM_QUARANTINE_REPORT_SQL = _MESSAGES + """
SELECT make_timestamp((epoch_us(publish_ts) - ((epoch_us(publish_ts) % 3600000000) + 3600000000) % 3600000000)) AS hour_start,
       reason, count(*)::BIGINT AS bad_messages FROM m_rec WHERE reason IS NOT NULL GROUP BY 1, 2"""

STREAM_ARCHIVE_RAW_SQL = """
SELECT DISTINCT ON (partition, "offset") partition, "offset", msg_key, payload, publish_ts AT TIME ZONE 'UTC' AS publish_ts,
       CAST(make_timestamp(epoch_us(publish_ts) - ((epoch_us(publish_ts) % 86400000000) + 86400000000) % 86400000000) AS DATE) AS publish_date
FROM visit_messages"""

STREAM_PARTITION_GAPS_SQL = """
SELECT partition, min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset")::BIGINT AS messages,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS missing,
       (count(*) - count(DISTINCT "offset"))::BIGINT AS redelivered
FROM visit_messages GROUP BY partition"""

MINUTE_COUNT_RECONCILIATION_SQL = _EVENTS + ", " + _MESSAGE_CTES + f""",
f AS (SELECT {_MIN} AS ws, count(*) AS n FROM ev GROUP BY 1),
s AS (SELECT {_MIN} AS ws, count(*) AS n FROM mv GROUP BY 1)
SELECT {_label('coalesce(f.ws, s.ws)')} AS window_start, coalesce(f.n, 0)::BIGINT AS file_views,
       coalesce(s.n, 0)::BIGINT AS stream_views, (coalesce(f.n, 0) - coalesce(s.n, 0))::BIGINT AS difference
FROM f FULL OUTER JOIN s ON f.ws = s.ws
WHERE coalesce(f.n, 0) <> coalesce(s.n, 0)"""

NOTICED_MINUTE_REPORT_SQL = _ALL_LINES + f"""
SELECT {_label('ws')} AS window_start, {_label('ws + 60')} AS window_end, count(*)::BIGINT AS page_views
FROM (SELECT {_MIN} AS ws FROM _rec WHERE file_name IN (SELECT file_name FROM landing_files)) GROUP BY ws"""

NOTICED_VISITOR_REPORT_SQL = _ALL_LINES + """
SELECT id, count(*)::BIGINT AS page_views, sum(file_size_bytes)::BIGINT AS total_bytes,
       max(file_size_bytes) AS max_bytes, min(file_size_bytes) AS min_bytes
FROM _rec WHERE file_name IN (SELECT file_name FROM landing_files) GROUP BY id"""

NOTICED_EVENT_TABLE_SQL = _EVENTS + f"""
SELECT line_id, {_FIELDS}, event_time FROM ev WHERE file_name IN (SELECT file_name FROM landing_files)"""

FILE_ARRIVAL_DELAYS_SQL = """
WITH per AS (
  SELECT file_name, min(host) AS host, min(arrived_at) AS first_arrival, count(*)::BIGINT AS notices
  FROM landing_files GROUP BY file_name),
s AS (
  SELECT *, CASE WHEN regexp_matches(file_name, 'access-[0-9]{8}T[0-9]{4}')
    THEN strptime(regexp_extract(file_name, 'access-([0-9]{8}T[0-9]{4})', 1) || '+0000', '%Y%m%dT%H%M%z') END AS slice
  FROM per)
SELECT file_name, host, make_timestamp(epoch_us(slice)) AS slice_start, first_arrival AT TIME ZONE 'UTC' AS first_arrival, notices,
       (epoch_us(first_arrival) // 1000000 - epoch_us(slice) // 1000000)::BIGINT AS delay_seconds
FROM s"""

HOST_ERROR_BURSTS_SQL = _EVENTS + f""", c AS (
  SELECT split_part(file_name, '/', 1) AS host, {_MIN} AS ws, count(*) AS requests,
         count(*) FILTER (WHERE http_response BETWEEN 500 AND 599) AS server_errors
  FROM ev GROUP BY 1, 2),
span AS (SELECT host, unnest(range(min(ws), max(ws) + 60, 60)) AS ws FROM c GROUP BY host),
dense AS (
  SELECT span.host, span.ws, coalesce(c.requests, 0)::BIGINT AS requests, coalesce(c.server_errors, 0)::BIGINT AS server_errors
  FROM span LEFT JOIN c ON span.host = c.host AND span.ws = c.ws),
s AS (
  SELECT *, count(*) OVER w AS k, avg(server_errors) OVER w AS mean, stddev_pop(server_errors) OVER w AS sd FROM dense
  WINDOW w AS (PARTITION BY host ORDER BY ws RANGE BETWEEN 3600 PRECEDING AND 60 PRECEDING))
SELECT host, {_label('ws')} AS window_start, requests, server_errors, mean, sd
FROM s WHERE k >= 30 AND server_errors >= 5 AND server_errors > mean + 3 * sd"""

VISITOR_REPORT_BY_DAY_SQL = _EVENTS + f"""
SELECT {_DAY} AS day, id, count(*)::BIGINT AS page_views, sum(file_size_bytes)::BIGINT AS total_bytes,
       max(file_size_bytes) AS max_bytes, min(file_size_bytes) AS min_bytes
FROM ev GROUP BY 1, 2"""
