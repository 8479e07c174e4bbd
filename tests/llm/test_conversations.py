"""Conversation repair against a search over all edits."""

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from logweave.llm import conversations

SPACES = " \t\n\x0b\x0c\r"


def brute_report(turns):
    """The report of one conversation (turn, role, text in order), by Dijkstra's search over audits."""
    blank = duplicate = truncated = 0
    seen, kinds = set(), []
    for _, role, text in turns:
        shown = text.strip(SPACES)
        if not shown:
            blank, kind = blank + 1, "gone"
        elif (role, text) in seen:
            duplicate, kind = duplicate + 1, "gone"
        elif shown[-1] not in ".!?":
            truncated, kind = truncated + 1, "cut"
        else:
            kind = "fine"
        seen.add((role, text))
        kinds.append(kind)
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, letters, kept = heapq.heappop(heap)
        if (at, letters[-1:]) in done:
            continue
        done.add((at, letters[-1:]))
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", letters):
            break
        ways = [(5, "I", at, role, "") for role in ("user", "assistant")]
        if at < len(turns):
            _, role, text = turns[at]
            ways.append((2, "D", at + 1, None, ""))
            if kinds[at] != "gone":
                more = 5 * (kinds[at] == "cut")
                ways += [(more, "K", at + 1, role, text)] + [(more + 1, "R", at + 1, r, text) for r in ("user", "assistant")]
        for price, edit, then, role, text in ways:
            new = letters if role is None else letters + (role[:1] or "?")
            if re.fullmatch("s?(ua)*u?", new):
                heapq.heappush(heap, (cost + price, audit + edit, then, new, kept if role is None else (*kept, f"{role}:{text}")))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [r[:1] for _, r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return gaps, blank, duplicate, truncated, illegal, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest()


def made_up_turns(pick, n):
    texts = ["Yes.", "No", "", " \t", "Why is it so?", "A\nB!", "Well. ", "é.", "ends here", "Long. " * 40]
    roles = ["user", "assistant"] * 6 + ["system", "tool", ""]
    turns, role = [], 0
    for i in range(n):
        role += 1
        name = pick.choice(roles) if pick.random() < 0.2 else ("user", "assistant")[role % 2]
        text = pick.choice(texts) if pick.random() < 0.3 else f"Turn {i} of it."
        turns.append((None if pick.random() < 0.05 else i + pick.randint(0, 1), name, text))
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2].encode()))


@pytest.mark.parametrize("chunk", [3, 4096])
def test_repairs_equal_an_exhaustive_search(spark, monkeypatch, chunk):
    monkeypatch.setattr(conversations, "CHUNK_TURNS", chunk)
    pick = random.Random(5)
    made = {i: made_up_turns(pick, pick.choice([1, 2, 3, 7, 12, 40])) for i in range(60)}
    made[60] = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(50)]
    made[61] = [(i, ("assistant", "user")[i % 2], f"Turn {i}.") for i in range(50)]
    rows = [(i, *t) for i, turns in made.items() for t in turns]
    pick.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("place", F.lit(1))
    got = {r.conv: tuple(r)[1:] for r in conversations.conversation_reports(conversations.repair_conversations(df)).collect()}
    assert got == {i: brute_report(turns) for i, turns in made.items()}


def test_odd_conversations(spark):
    """Null keys, roles and texts count as given or as a space; repeated rows are duplicates; no rows give none."""
    rows = [(None, 0, "user", "Hi."), (None, 1, "assistant", "Ho."), (7, None, None, None), (7, None, None, "x."), (7, 2, "user", "x."), (7, 2, "user", "x.")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv: r for r in conversations.conversation_reports(conversations.repair_conversations(df)).collect()}
    assert (got[None].audit, got[None].cost) == ("KK", 0)
    assert tuple(got[7])[1:] == brute_report([(None, " ", " "), (None, " ", "x."), (2, "user", "x."), (2, "user", "x.")])
    assert conversations.conversation_reports(conversations.repair_conversations(df.limit(0))).count() == 0
