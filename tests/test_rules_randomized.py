"""The record rules against a brute-force Python implementation, on random made-up records."""

import datetime as dt
import json
import random
import re

from logweave.operators import parse
from logweave.session import prepare
from records import lines_df, record

KEYS = ["ip", "id", "lat", "lng", "user_agent", "age_bracket", "opted_into_marketing", "http_request",
        "http_response", "file_size_bytes", "event_datetime", "event_ts"]
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}(Z|[+-][0-9]{2}:?[0-9]{2})")


def _reject_constant(name):
    raise ValueError(name)


def expected_reason(text):
    """First broken rule, decided with Python's own JSON parser."""
    pairs = []
    try:
        obj = json.loads(text, parse_constant=_reject_constant, object_pairs_hook=lambda kv: pairs.append(kv) or dict(kv))
    except Exception:
        return "object"
    if not isinstance(obj, dict):
        return "object"
    if set(obj) != set(KEYS):
        return "keys"

    def is_int(v):
        return isinstance(v, int) and not isinstance(v, bool)

    for k in ("ip", "id", "user_agent", "age_bracket", "http_request", "event_datetime"):
        if obj[k] is not None and not isinstance(obj[k], str):
            return "type"
    if obj["opted_into_marketing"] is not None and not isinstance(obj["opted_into_marketing"], bool):
        return "type"
    for k in ("http_response", "event_ts"):
        if obj[k] is not None and not is_int(obj[k]):
            return "type"
    for k in ("lat", "lng"):
        v = obj[k]
        if not (v is None or v == "" and isinstance(v, str) or v is False
                or isinstance(v, (int, float)) and not isinstance(v, bool)):
            return "type"
    if not is_int(obj["file_size_bytes"]):
        return "size"
    t = obj["event_datetime"]
    if t is None or not TIME.fullmatch(t):
        return "time"
    try:
        dt.datetime.strptime(t.replace("Z", "+00:00"), "%Y-%m-%dT%H:%M:%S.%f%z")
    except ValueError:
        return "time"
    return None


def random_line(rng: random.Random) -> str:
    rec = record()
    choice = rng.randrange(14)
    if choice == 0:
        rec[rng.choice(KEYS)] = rng.choice([None, 0, 1.5, "", "x", True, False, [], {}, -0.0, 12])
    elif choice == 1:
        del rec[rng.choice(KEYS)]
    elif choice == 2:
        rec[rng.choice(["extra", "IP", "Id"])] = 1
    elif choice == 3:
        rec["event_datetime"] = rng.choice([
            "2024-12-10T08:09:36.9+05:30", "2024-12-10T08:09:36.123456-0800", "2024-12-10T08:09:36Z",
            "2024-13-10T08:09:36.1Z", "2024-02-29T23:59:59.999Z", "2023-02-29T23:59:59.999Z",
            "2024-12-10T08:09:36.1234567Z", "2024-12-10T8:09:36.1Z", "2024-12-10T08:09:36.1+5:30",
            "2024-12-10T23:60:00.0Z", " 2024-12-10T08:09:36.1Z", "2024-12-10T08:09:36.100+00:00"])
    elif choice == 4:
        rec["lat"], rec["lng"] = rng.choice([("", ""), (0, 0), (None, 3.5), (False, 1), (True, 1), ("1.5", 2), (1e-7, 2)])
    elif choice == 5:
        rec["file_size_bytes"] = rng.choice([None, "10", 10.0, 4000000000, -5, True])
    elif choice == 6:
        rec["http_response"] = rng.choice([None, "200", 200.0, 404, False])
    text = json.dumps(rec, ensure_ascii=rng.random() < 0.5, separators=rng.choice([(",", ":"), (", ", ": ")]))
    if choice == 7:
        text = text[: rng.randrange(len(text))]
    elif choice == 8:
        text = text + rng.choice([" x", "]", "}", " ", "\t", text, ",1", " ] }"])
    elif choice == 9:
        key = rng.choice(KEYS)
        text = text[:-1] + ", " + json.dumps(key) + ": " + json.dumps(rng.choice([1, "a", None, 2.5])) + "}"
    elif choice == 10:
        text = rng.choice(["", "[]", "null", "NaN", "{}", "[" + text + "]", "  " + text + "  "])
    elif choice == 11:
        text = text.replace("200", "NaN", 1)
    return text


def test_rules_match_python_parser(spark):
    # Random records, made up for the test; seeded so failures repeat.
    prepare(spark)
    rng = random.Random(20240601)
    texts = [random_line(rng) for _ in range(400)]
    rows = parse.label_lines(lines_df(spark, texts)).orderBy("line_id").collect()
    mismatches = [(t, r.reason, expected_reason(t)) for t, r in zip(texts, rows) if r.reason != expected_reason(t)]
    assert not mismatches, mismatches[:5]
