"""Sinks, round trips, idempotent loads, restarts, generators and model outputs."""

import glob
import json
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import rows_equal, spark_rows
from logweave.operators import eventlog, parse, stats, synthetic
from logweave.plans import batch, quality, streams
from logweave.plans import synthetic as synthetic_plans
from logweave.session import prepare
from logweave.sources import sinks, tables
from logweave.streaming import messages as msg
from records import dumps, golden_records, lines_df, record


def _landed(scratch, texts, name="access-20241210T0800-x.out"):
    folder = os.path.join(scratch, "landed")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(texts) + "\n")
    return folder


def test_visitor_text_report_format(spark, scratch_dir):
    folder = _landed(scratch_dir, [dumps(r) for r in golden_records()])
    out = batch.run_traffic_by_visitor(spark, folder, os.path.join(scratch_dir, "outputs"), run_ms=1733818200000)
    assert out.endswith("/1733818200000")
    lines = sorted(l.strip() for f in glob.glob(out + "/part-*") for l in open(f, encoding="utf-8") if l.strip())
    assert lines == [
        "{'id': '-1856121532364392091', 'page_views': 5, 'total_bytes': 1616, 'max_bytes': 417, 'min_bytes': 219}",
        "{'id': '-7228083391147584758', 'page_views': 5, 'total_bytes': 1805, 'max_bytes': 430, 'min_bytes': 200}",
    ]


def test_python_repr_quoting(spark):
    df = spark.createDataFrame([("it's",), ('say "hi"',), ("a\\b",), (None,)], "id string")
    got = [r[0] for r in df.select(sinks.python_repr_text(F.col("id"))).collect()]
    assert got == [repr("it's"), repr('say "hi"'), repr("a\\b"), "None"]


def test_minute_job_appends_and_conforms(spark, scratch_dir):
    folder = _landed(scratch_dir, [dumps(r) for r in golden_records()])
    schema_file = os.path.join(scratch_dir, "schema.json")
    with open(schema_file, "w") as fh:
        json.dump([{"name": "window_start", "type": "STRING"}, {"name": "page_views", "type": "INTEGER"},
                   {"name": "loaded_by", "type": "STRING"}], fh)
    table = os.path.join(scratch_dir, "table")
    batch.run_traffic_by_minute(spark, folder, table, schema_file)
    batch.run_traffic_by_minute(spark, folder, table, schema_file)
    rows = sinks.read_target(spark, table)
    assert rows.columns == ["window_start", "page_views", "loaded_by"]
    assert rows.count() == 6 and rows.agg(F.sum("page_views")).first()[0] == 20


def test_minute_job_appends_nothing_on_invalid_line(spark, scratch_dir):
    # The last line is a made-up corrupted record.
    folder = _landed(scratch_dir, [dumps(r) for r in golden_records()] + ["{oops"])
    table = os.path.join(scratch_dir, "table")
    with pytest.raises(Exception):
        batch.run_traffic_by_minute(spark, folder, table)
    assert not glob.glob(os.path.join(table, "*.parquet"))


def test_event_log_round_trip(spark, data_root):
    prepare(spark)
    data_dir = f"{data_root}/sf0.001"
    events = batch.parse_events(spark, data_dir)
    written = batch.write_event_log(spark, data_dir)
    relines = written.select("line_id", F.lit("f").alias("file_name"), F.lit(1).cast("bigint").alias("line_no"), "line")
    assert parse.label_lines(relines).filter("reason IS NOT NULL").count() == 0
    again = batch.strict_events(relines)
    ok, diff = rows_equal(spark_rows(events), spark_rows(again))
    assert ok, diff


def test_event_log_writes_missing_coordinates_as_empty_text(spark):
    df = spark.createDataFrame([(1, None, 2.5)], "line_id bigint, lat double, lng double")
    for k in ("ip", "id", "user_agent", "age_bracket", "http_request", "event_datetime"):
        df = df.withColumn(k, F.lit(None).cast("string"))
    df = df.withColumn("opted_into_marketing", F.lit(None).cast("boolean"))
    for k in ("http_response", "file_size_bytes", "event_ts"):
        df = df.withColumn(k, F.lit(None).cast("bigint"))
    line = json.loads(eventlog.event_lines(df).first().line)
    assert line["lat"] == "" and line["lng"] == 2.5 and line["ip"] is None and len(line) == 12


def test_generated_log_is_valid_and_repeatable(spark, data_root, scratch_dir):
    prepare(spark)
    data_dir = f"{data_root}/sf0.001"
    a = synthetic_plans.generate_event_log(spark, data_dir, num_events=500, seed=3, max_lag_seconds=300)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = synthetic_plans.generate_event_log(spark, data_dir, num_events=500, seed=3, max_lag_seconds=300)
        assert sorted(spark_rows(a)) == sorted(spark_rows(b.repartition(7)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    folder = os.path.join(scratch_dir, "gen")
    synthetic_plans.write_generated_log(a, folder)
    lines = tables.read_landed_text(spark, folder, "*.txt")
    report = batch.visitor_report_from_lines(lines.withColumn("line_id", F.lit(1)))
    assert report.agg(F.sum("page_views")).first()[0] == 500
    pool = {r.id: r for r in tables.visitor_pool(spark, data_dir).collect()}
    for r in a.collect():
        rec = json.loads(r.line)
        v = pool[rec["id"]]
        assert rec["ip"] == v.ip and rec["user_agent"] == v.user_agent and rec["http_response"] == 200
        assert 100 <= rec["file_size_bytes"] <= 499 and rec["lat"] == ("" if v.lat is None else v.lat)
        assert rec["http_request"].startswith("GET ") and rec["http_request"].endswith(".html HTTP/1.0")


def test_event_stream_matches_batch_generator(spark, data_root):
    prepare(spark)
    data_dir = f"{data_root}/sf0.001"
    streamed = streams.generate_event_stream(spark, data_dir, num_events=300, seed=5)
    batch_lines = synthetic_plans.generate_event_log(spark, data_dir, num_events=300, seed=5)
    assert sorted(spark_rows(streamed.select("event_no", "line"))) == sorted(spark_rows(batch_lines))


def test_generated_visitors(spark, data_root):
    pool = synthetic_plans.generate_visitors(spark, f"{data_root}/sf0.01", num_users=200, seed=1, block="10.0.0.0/8")
    rows = pool.collect()
    assert [r.visitor_no for r in sorted(rows, key=lambda r: r.visitor_no)] == list(range(200))
    assert {r.age_bracket for r in rows} <= {"18-25", "26-40", "41-55", "55+"}
    assert all(r.ip.startswith("10.") for r in rows)
    assert any(r.lat is not None for r in rows)
    ids = synthetic.visitor_id(F.col("ip"), F.col("lat"), F.col("lng"))
    assert pool.filter(F.col("id") != ids).count() == 0


def test_visitor_ids_depend_only_on_address_and_location(spark):
    df = spark.createDataFrame([("1.2.3.4", None, 1.0), ("1.2.3.4", 1.0, None), ("1.2.3.4", None, 1.0)],
                               "ip string, lat double, lng double")
    ids = [r[0] for r in df.select(synthetic.visitor_id("ip", "lat", "lng")).collect()]
    assert ids[0] == ids[2] and ids[0] != ids[1] and int(ids[0]) == int(ids[0])


def test_stream_restart_gives_same_result(spark, data_root, scratch_dir):
    prepare(spark)
    src = os.path.join(scratch_dir, "topic")
    os.makedirs(src)
    # The topic arrives in two parts split at a publish time, as a consumer would read it.
    m = tables.visit_messages(spark, f"{data_root}/sf0.001")
    cutoff = m.agg(F.percentile_approx("publish_ts", 0.5)).first()[0]
    first = m.filter(F.col("publish_ts") < F.lit(cutoff))
    second = m.filter(F.col("publish_ts") >= F.lit(cutoff))
    first.coalesce(1).write.parquet(os.path.join(scratch_dir, "p1"))
    second.coalesce(1).write.parquet(os.path.join(scratch_dir, "p2"))
    shutil.copy(glob.glob(os.path.join(scratch_dir, "p1", "*.parquet"))[0], os.path.join(src, "a.parquet"))
    ck, out = os.path.join(scratch_dir, "ck"), os.path.join(scratch_dir, "out")
    msg.visitor_totals(msg.message_stream(spark, src), ck, out)
    shutil.copy(glob.glob(os.path.join(scratch_dir, "p2", "*.parquet"))[0], os.path.join(src, "b.parquet"))
    msg.visitor_totals(msg.message_stream(spark, src), ck, out)
    once = streams.stream_traffic_by_visitor(spark, f"{data_root}/sf0.001")
    latest = msg.read_latest(spark, out, ["id"]).select("id", "page_views", "total_bytes", "max_bytes", "min_bytes")
    assert spark.read.parquet(out).select("batch_id").distinct().count() == 2
    ok, diff = rows_equal(spark_rows(latest), spark_rows(once))
    assert ok, diff


STREAM_JOBS = [
    "approx_publish_lag_quantiles",
    "stream_archive_raw",
    "stream_quarantine_report",
    "stream_traffic_by_minute",
    "stream_traffic_by_visitor",
    "stream_visitor_sessions",
]


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_stream_job_reads_a_topic_of_several_files(spark, data_root, scratch_dir, job):
    one_file = f"{data_root}/sf0.001"
    tables.visit_messages(spark, one_file).repartition(3).write.parquet(f"{scratch_dir}/visit_messages.parquet")
    wanted = spark_rows(getattr(streams, job)(spark, one_file))
    ok, diff = rows_equal(spark_rows(getattr(streams, job)(spark, scratch_dir)), wanted)
    assert wanted and ok, diff


def test_stream_sessions_match_batch_sessions_on_messages(spark, data_root):
    prepare(spark)
    data_dir = f"{data_root}/sf0.01"
    streamed = streams.stream_visitor_sessions(spark, data_dir)
    from logweave.operators import reports, sessions

    ev = msg.valid_events(tables.visit_messages(spark, data_dir))
    tie = F.struct("partition", "offset")
    batch_sessions = sessions.sessionize(reports.with_page(ev.withColumn("_tie", tie)), tie="_tie")
    ok, diff = rows_equal(spark_rows(streamed), spark_rows(batch_sessions))
    assert ok, diff


def test_pagerank_matches_dense_power_iteration(spark):
    # A small made-up page graph with a self-loop, a dangling page and a page with no name.
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "c", 2), ("c", "a", 5), ("c", "c", 1), ("b", "d", 1), (None, "a", 2),
             ("c", None, 1)]
    df = spark.createDataFrame(edges, "from_page string, to_page string, transitions bigint")
    got = {r.node: r.rank for r in stats.pagerank(df).collect()}
    names = sorted({e[0] for e in edges} | {e[1] for e in edges}, key=lambda p: (p is not None, p or ""))
    n = len(names)
    idx = {p: i for i, p in enumerate(names)}
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[idx[a], idx[b]] += c
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        out = w.sum(axis=1)
        flow = np.array([sum(r[a] * w[a, b] / out[a] for a in range(n) if out[a] > 0) for b in range(n)])
        dangling = sum(r[a] for a in range(n) if out[a] == 0)
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    for p in names:
        assert abs(got[p] - r[idx[p]]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_range_check_finds_problems(spark):
    # Made-up ranges: 2 overlaps 1, 3 is inverted, 4 is out of bounds, 5 is clean.
    rows = [(1, 100, 200), (2, 150, 160), (3, 10, 5), (4, -1, 3), (5, 300, 400), (6, 16777216 * 2, 16777216 * 3 + 5),
            (7, 16777216 * 3, 16777216 * 3 + 1)]
    df = spark.createDataFrame(rows, "range_id bigint, ip_lo bigint, ip_hi bigint")
    got = sorted(tuple(r) for r in quality.geo.range_problems(df).collect())
    assert got == [(1, "overlap", 2), (2, "overlap", 1), (3, "inverted", None), (4, "bounds", None),
                   (6, "overlap", 7), (7, "overlap", 6)]


def test_quarantine_and_event_log_writers(spark, scratch_dir, data_root):
    prepare(spark)
    # The second line is a made-up record with a key missing.
    texts = [dumps(record()), dumps({k: v for k, v in record().items() if k != "ip"})]
    qpath = os.path.join(scratch_dir, "quarantine")
    labels = batch.run_validate_log_lines(spark, lines_df(spark, texts), qpath)
    assert [r.reason for r in labels.orderBy("line_id").collect()] == [None, "keys"]
    assert [(r.line_no, r.reason) for r in spark.read.parquet(qpath).collect()] == [(2, "keys")]
    folder = os.path.join(scratch_dir, "eventlog")
    batch.run_write_event_log(spark, f"{data_root}/sf0.001", folder)
    batch.run_write_event_log(spark, f"{data_root}/sf0.001", folder)
    n = tables.log_lines(spark, f"{data_root}/sf0.001").count()
    assert spark.read.text(folder).count() == 2 * n


def test_landed_reader_needs_matching_files_and_keeps_empty_ones(spark, scratch_dir):
    folder = _landed(scratch_dir, [dumps(r) for r in golden_records()])
    open(os.path.join(folder, "access-20241210T0900-empty.out"), "w").close()
    assert tables.read_landed_text(spark, folder).count() == 10
    with pytest.raises(Exception):
        tables.read_landed_text(spark, folder, "*.missing").count()


def test_event_stream_resumes_at_next_event_number(spark, data_root, scratch_dir):
    from logweave.streaming.generate import event_stream, write_event_stream

    prepare(spark)
    pool = tables.visitor_pool(spark, f"{data_root}/sf0.001")
    ck, out = os.path.join(scratch_dir, "ck"), os.path.join(scratch_dir, "out")
    for _ in range(2):
        stream = event_stream(spark, pool, num_events=1000, seed=9, rows_per_batch=120)
        write_event_stream(stream, ck, out, available_now=True)
    numbers = sorted(r.event_no for r in spark.read.parquet(out).select("event_no").collect())
    assert numbers == list(range(1, len(numbers) + 1)) and len(numbers) >= 240


def test_sessions_do_not_depend_on_chunk_size(spark, data_root):
    from logweave.operators import reports, sessions

    ev = reports.with_page(batch.events(spark, f"{data_root}/sf0.01"))
    base_s = spark_rows(sessions.sessionize(ev))
    base_t = spark_rows(sessions.page_transitions(ev))
    for chunk in (1, 86400):
        ok, diff = rows_equal(spark_rows(sessions.sessionize(ev, chunk_seconds=chunk)), base_s)
        assert ok, (chunk, diff)
        ok, diff = rows_equal(spark_rows(sessions.page_transitions(ev, chunk_seconds=chunk)), base_t)
        assert ok, (chunk, diff)


def test_host_error_bursts_on_a_built_log(spark, scratch_dir):
    # A made-up log: one host with 45 quiet minutes (one request each, a 500 every 10th),
    # then a minute with 12 server errors; a second host stays quiet.
    import duckdb

    from compare import duck_rows
    from logweave.plans import reference_sql as R

    texts, files = [], []
    for m in range(46):
        stamp = f"2024-12-10T{8 + m // 60:02d}:{m % 60:02d}:30.000Z"
        count = 12 if m == 45 else 1
        status = 500 if (m == 45 or m % 10 == 0) else 200
        for _ in range(count):
            texts.append(dumps(record(event_datetime=stamp, http_response=status)))
            files.append("edge-a/access-20241210T0800-x.out")
        texts.append(dumps(record(event_datetime=stamp)))
        files.append("edge-b/access-20241210T0800-y.out")
    rows = [(i + 1, f, i + 1, t) for i, (f, t) in enumerate(zip(files, texts))]
    folder = os.path.join(scratch_dir, "tables")
    spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string") \
        .coalesce(1).write.parquet(os.path.join(folder, "log_lines.parquet"))
    got = spark_rows(quality.host_error_bursts(spark, folder))
    assert [(r[0], r[1], r[2], r[3]) for r in got] == [("edge-a", "2024-12-10T08:45:00", 12, 12)]
    con = duckdb.connect()
    con.execute(f"CREATE VIEW log_lines AS SELECT * FROM read_parquet('{folder}/log_lines.parquet')")
    ok, diff = rows_equal(got, duck_rows(con, R.HOST_ERROR_BURSTS_SQL))
    assert ok, diff
