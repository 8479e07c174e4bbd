"""Funnels, related pages and automated visitors against direct calculations on made-up events."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from logweave.operators import automation, related, sessions

START = dt.datetime(2026, 3, 2, 22)
SCHEMA = "id string, line_id bigint, event_time timestamp, page string"


def made_up_events(pick, visitors=12, views=40):
    rows = []
    for v in range(visitors):
        t = START
        for _ in range(pick.randint(1, views)):
            t += dt.timedelta(seconds=pick.choice([0, 0, 1, 30, 59, 600, 1800, 1801, 40000]))
            rows.append((str(v) if v else None, len(rows), t, pick.choice("abcdefg") if pick.random() < 0.9 else None))
    pick.shuffle(rows)
    return rows


def sessions_of(rows):
    """The pages of each session, in order."""
    by_visitor = defaultdict(list)
    for visitor, line, t, page in rows:
        by_visitor[visitor].append((t, line, page))
    for views in by_visitor.values():
        views.sort(key=lambda v: v[:2])
        session = [views[0][2]]
        for before, view in zip(views, views[1:]):
            if view[0] - before[0] > dt.timedelta(seconds=1800):
                yield session
                session = []
            session.append(view[2])
        yield session


def taken(session, pages):
    steps = 0
    for page in session:
        steps += steps < len(pages) and page == pages[steps]
    return steps


@pytest.mark.parametrize("chunk_seconds", [1, 60, 86400])
def test_funnel_equals_a_walk_through_each_session(spark, chunk_seconds):
    rows = made_up_events(random.Random(chunk_seconds), visitors=25)
    events = spark.createDataFrame(rows, SCHEMA)
    for pages in (["a", "b", "a", "a"], ["c"], ["unseen", "a"]):
        reached = [taken(s, pages) for s in sessions_of(rows)]
        counts = [sum(r >= k for r in reached) for k in range(1, len(pages) + 1)]
        got = sessions.funnel(events, pages, chunk_seconds=chunk_seconds).orderBy("step").collect()
        assert [tuple(r) for r in got] == [(k + 1, p, n, n / counts[0] if counts[0] else None) for k, (p, n) in enumerate(zip(pages, counts))]
    assert [tuple(r) for r in sessions.funnel(events.limit(0), ["a", "b"]).orderBy("step").collect()] == [(1, "a", 0, None), (2, "b", 0, None)]


def best_partners(visits, top=5):
    """All scores, calculated pair by pair."""
    held = defaultdict(set)
    for visit, page in visits:
        held[page].add(visit)
    out = []
    for page, mine in held.items():
        found = [(-len(mine & theirs) / len(mine | theirs), other, len(mine & theirs)) for other, theirs in held.items() if other != page and mine & theirs]
        out += [(page, rank + 1, other, common, -score) for rank, (score, other, common) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("long_session", [0, 3, 8, 1000])
def test_related_pages_are_exact_whatever_counts_as_a_long_session(spark, long_session):
    pick = random.Random(long_session)
    pages = [f"/{c}{n}" for c in "abÄ" for n in range(14)]
    visits = [((str(v % 7) if v % 7 else None, v), page) for v in range(25) for page in pick.sample(pages, pick.choice([1, 2, 4, 9, 20]))]
    df = spark.createDataFrame([(v[0], v[1], page) for v, page in visits * 2], "id string, session_no int, page string")
    assert sorted(map(tuple, related.related_pages(df, long_session=long_session).collect())) == best_partners(visits)


def test_crawler_session_of_many_pages_forms_few_pairs(spark):
    """100,000 pages in one session would be ten billion pairs."""
    crawl = spark.range(100_000).selectExpr("'crawler' AS id", "1 AS session_no", "concat('/', lpad(id, 6, '0')) AS page")
    person = spark.createDataFrame([("person", 1, "/000007"), ("person", 1, "/099999")], crawl.schema)
    got = related.related_pages(crawl.union(person)).cache()
    assert got.count() == 500_000
    assert [r.related_page for r in got.where("page = '/000007'").orderBy("rank").collect()] == ["/099999", "/000000", "/000001", "/000002", "/000003"]
    assert got.where("page = '/000000' AND score = 1").count() == 5


def test_machines_are_told_from_people(spark):
    pick, rows = random.Random(4), []

    def browse(visitor, pauses, pages):
        t = START
        for pause, page in zip(pauses, pages):
            t += dt.timedelta(seconds=pause)
            rows.append((visitor, len(rows), t, page))

    site = [f"/page{n}.html" for n in range(300)]
    for n in range(30):  # people: bursts of views, and nights without any
        pauses = [pick.choice([2, 8, 20, 45, 90, 200]) if pick.random() < 0.9 else pick.randint(20_000, 50_000) for _ in range(pick.randint(5, 150))]
        browse(f"person {n}", pauses, [pick.choice(site[:40]) for _ in pauses])
    browse("reloads one page", [3, 4, 3, 5, 4] * 4, ["/page1.html"] * 20)
    browse("crawler of a night", [1] * 280, site)
    browse("slow crawler", [pick.expovariate(1 / 600) for _ in range(900)], [pick.choice(site) for _ in range(900)])
    browse("probe", [60 + pick.random() for _ in range(500)], ["/health"] * 500)
    browse("feed reader", [1800 + pick.random() * 20 for _ in range(60)], ["/feed.xml"] * 60)
    events = spark.createDataFrame(rows, SCHEMA)
    found = automation.automated_visitors(automation.browsing_behaviour(events.union(events.where("line_id % 50 = 0")))).collect()
    assert {r.id: r.kind for r in found if r.automated} == {
        "crawler of a night": "crawler", "slow crawler": "crawler", "probe": "probe", "feed reader": "feed reader"}
    views = Counter(r[0] for r in rows)
    assert len(found) == 35 and all(r.page_views == views[r.id] for r in found)
