"""Builders for small made-up log records used across the tests."""

import json

VISITOR_A = dict(ip="17.84.224.106", id="-1856121532364392091", lat=37.323, lng=-122.0322,
                 user_agent="Mozilla/5.0 (test agent A)", age_bracket="55+", opted_into_marketing=False)
VISITOR_B = dict(ip="54.72.240.0", id="-7228083391147584758", lat=53.3331, lng=-6.2489,
                 user_agent="Mozilla/5.0 (test agent B)", age_bracket="26-40", opted_into_marketing=True)

# (visitor, page, bytes, time of day, epoch ms) -- ten out-of-order events of two visitors.
GOLDEN = [
    ("A", "protozoa", 219, "08:09:36.925", 1733818176925),
    ("B", "bacteria", 416, "08:09:23.050", 1733818163050),
    ("B", "fungi", 200, "08:08:46.919", 1733818126919),
    ("A", "archea", 298, "08:08:48.907", 1733818128907),
    ("A", "fungi", 322, "08:09:29.041", 1733818169041),
    ("B", "archea", 404, "08:09:16.076", 1733818156076),
    ("B", "coniferophyta", 430, "08:08:44.617", 1733818124617),
    ("A", "blastocladiomycota", 360, "08:09:10.923", 1733818150923),
    ("B", "animalia", 355, "08:10:11.076", 1733818211076),
    ("A", "archaea", 417, "08:09:12.100", 1733818152100),
]


def record(visitor="A", page="protozoa", size=219, time="08:09:36.925", ts=1733818176925, **changes) -> dict:
    base = dict(VISITOR_A if visitor == "A" else VISITOR_B)
    base.update(http_request=f"GET {page}.html HTTP/1.0", http_response=200, file_size_bytes=size,
                event_datetime=f"2024-12-10T{time}+00:00", event_ts=ts)
    base.update(changes)
    return base


def golden_records() -> list[dict]:
    return [record(v, p, b, t, ts) for v, p, b, t, ts in GOLDEN]


def lines_df(spark, texts, file_name="edge-1/access-20241210T0800-abc.out"):
    rows = [(i + 1, file_name, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")


def dumps(rec: dict) -> str:
    return json.dumps(rec)
