"""Record rules, typed fields, coordinate defaults and event time."""

import json

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from logweave.operators import parse
from logweave.plans import batch
from logweave.session import prepare
from records import dumps, golden_records, lines_df, record


def reasons(spark, texts):
    prepare(spark)
    rows = parse.label_lines(lines_df(spark, texts)).orderBy("line_id").collect()
    return [r.reason for r in rows]


def test_golden_minute_report(spark):
    prepare(spark)
    out = batch.minute_report_from_lines(lines_df(spark, [dumps(r) for r in golden_records()]))
    got = sorted(tuple(r) for r in out.collect())
    assert got == [
        ("2024-12-10T08:08:00", "2024-12-10T08:09:00", 3),
        ("2024-12-10T08:09:00", "2024-12-10T08:10:00", 6),
        ("2024-12-10T08:10:00", "2024-12-10T08:11:00", 1),
    ]


def test_golden_visitor_report(spark):
    prepare(spark)
    out = batch.visitor_report_from_lines(lines_df(spark, [dumps(r) for r in golden_records()]))
    assert sorted(tuple(r) for r in out.collect()) == [
        ("-1856121532364392091", 5, 1616, 417, 219),
        ("-7228083391147584758", 5, 1805, 430, 200),
    ]


def test_minute_report_ignores_session_zone(spark):
    prepare(spark)
    texts = [dumps(record(time="02:30:00.000", event_datetime="2024-03-10T02:30:00.000Z")),
             dumps(record(event_datetime="1969-12-31T23:59:59.999Z"))]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sorted(r.window_start for r in batch.minute_report_from_lines(lines_df(spark, texts)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["1969-12-31T23:59:00", "2024-03-10T02:30:00"]


# The lines below are deliberately broken JSON records, made up for the test.
BROKEN = {
    "": "object",
    "   ": "object",
    '{"ip": "1.2.3.4"': "object",
    "{'ip': '1.2.3.4'}": "object",
    "[1, 2]": "object",
    "NaN": "object",
    "not json at all": "object",
}


@pytest.mark.parametrize("text,expected", list(BROKEN.items()))
def test_not_one_object(spark, text, expected):
    assert reasons(spark, [text]) == [expected]


def test_text_after_object_is_rejected(spark):
    good = dumps(record())
    assert reasons(spark, [good + " x", good + "]", good + " ] x}", good + "}", good + good, good + " ,{}"]) == ["object"] * 6


def test_brace_within_a_text_does_not_end_the_record(spark):
    good = dumps(record(user_agent="a } b"))
    assert reasons(spark, [good, good + " ", good + " x", good + "}"]) == [None, None, "object", "object"]


def test_surrounding_white_space_is_allowed(spark):
    assert reasons(spark, ["  " + dumps(record()) + " \t"]) == [None]


def test_key_rules(spark):
    rec = record()
    missing = dict(rec)
    del missing["lat"]
    extra = dict(rec, referrer="x")
    upper = {("IP" if k == "ip" else k): v for k, v in rec.items()}
    assert reasons(spark, [dumps(missing), dumps(extra), dumps(upper)]) == ["keys"] * 3


def test_repeated_key_last_value_wins(spark):
    prepare(spark)
    text = dumps(record()).replace('"http_response": 200', '"http_response": 0, "http_response": 503')
    assert reasons(spark, [text]) == [None]
    ev = batch.strict_events(lines_df(spark, [text])).collect()[0]
    assert ev.http_response == 503


@pytest.mark.parametrize("field,value", [
    ("ip", 17), ("id", 5), ("user_agent", ["x"]), ("opted_into_marketing", "yes"), ("http_response", 1.5),
    ("event_ts", "1733818176925"), ("lat", "abc"), ("lng", True), ("lat", {"v": 1}),
])
def test_type_rule(spark, field, value):
    assert reasons(spark, [dumps(record(**{field: value}))]) == ["type"]


@pytest.mark.parametrize("value", [None, "12", 1.0, 1.5, True])
def test_size_rule(spark, value):
    assert reasons(spark, [dumps(record(file_size_bytes=value))]) == ["size"]


@pytest.mark.parametrize("text", [
    "2024-12-10T08:09:36+00:00", "2024-12-10T08:09:36.925", "2024-12-10T08:09:36.9251234+00:00",
    "2024-02-30T08:09:36.925Z", "2024-12-10 08:09:36.925Z", "2024-12-10T24:00:00.000Z", None,
])
def test_time_rule(spark, text):
    assert reasons(spark, [dumps(record(event_datetime=text))]) == ["time"]


def test_first_failing_rule_wins(spark):
    rec = record(file_size_bytes=None, event_datetime="bad")
    rec["ip"] = 1
    assert reasons(spark, [dumps(rec)]) == ["type"]


@pytest.mark.parametrize("text,minute", [
    ("2024-12-10T13:39:36.925123+05:30", "2024-12-10T08:09:00"),
    ("2024-12-10T13:39:36.925+0530", "2024-12-10T08:09:00"),
    ("2024-12-10T08:09:36.9Z", "2024-12-10T08:09:00"),
    ("2024-12-10T00:09:36.9-0800", "2024-12-10T08:09:00"),
    ("2024-12-10T08:08:59.999Z", "2024-12-10T08:08:00"),
    ("2024-12-10T08:09:00.000Z", "2024-12-10T08:09:00"),
])
def test_event_time_honours_offset(spark, text, minute):
    prepare(spark)
    rows = batch.minute_report_from_lines(lines_df(spark, [dumps(record(event_datetime=text, event_ts=0))])).collect()
    assert [r.window_start for r in rows] == [minute]


@pytest.mark.parametrize("lat,lng,expected", [
    ("", "", (-1.0, -1.0)), (0, 5.5, (-1.0, -1.0)), (5.5, -0.0, (-1.0, -1.0)), (None, 5.5, (-1.0, -1.0)),
    (False, 5.5, (-1.0, -1.0)), (5.5, "", (-1.0, -1.0)), (-1, -1, (-1.0, -1.0)), (12.5, -3, (12.5, -3.0)),
])
def test_coordinates_default_together(spark, lat, lng, expected):
    prepare(spark)
    ev = batch.strict_events(lines_df(spark, [dumps(record(lat=lat, lng=lng))])).collect()[0]
    assert (ev.lat, ev.lng) == expected


def test_strict_jobs_fail_on_invalid_line(spark):
    prepare(spark)
    # A made-up truncated record among valid ones.
    texts = [dumps(r) for r in golden_records()] + ['{"ip": "1.2']
    with pytest.raises((Py4JJavaError, PySparkException)):
        batch.minute_report_from_lines(lines_df(spark, texts)).collect()
    with pytest.raises((Py4JJavaError, PySparkException)):
        batch.visitor_report_from_lines(lines_df(spark, texts)).collect()


def test_visitor_report_does_not_read_time(spark):
    prepare(spark)
    texts = [dumps(record(event_datetime="no time here"))]
    assert batch.visitor_report_from_lines(lines_df(spark, texts)).count() == 1
    with pytest.raises((Py4JJavaError, PySparkException)):
        batch.minute_report_from_lines(lines_df(spark, texts)).collect()


def test_repeated_and_error_lines_are_page_views(spark):
    prepare(spark)
    text = dumps(record(http_response=500))
    out = batch.visitor_report_from_lines(lines_df(spark, [text, text])).collect()
    assert [(r.page_views, r.total_bytes) for r in out] == [(2, 438)]


def test_null_size_fails_visitor_report(spark):
    prepare(spark)
    with pytest.raises((Py4JJavaError, PySparkException)):
        batch.visitor_report_from_lines(lines_df(spark, [dumps(record(file_size_bytes=None))])).collect()


def test_empty_input_gives_no_rows(spark):
    prepare(spark)
    assert batch.minute_report_from_lines(lines_df(spark, [dumps(record())]).limit(0)).count() == 0


def test_strings_are_decoded_exactly(spark):
    prepare(spark)
    text = json.dumps(record(user_agent="  Gärtner \"quoted\" \\ ", id=" 42 "), ensure_ascii=True)
    ev = batch.strict_events(lines_df(spark, [text])).collect()[0]
    assert ev.user_agent == "  Gärtner \"quoted\" \\ " and ev.id == " 42 "
