"""Faults in the turns of conversations, and the cheapest edits that mend them.

A repaired conversation is an optional system turn and then pairs of a user and
an assistant turn.  A turn may be kept, given another role, deleted, or
inserted, each at a cost; the cheapest way through the turns is a shortest path
over four states (nothing yet, after system, after user, after assistant).

Long conversations are cut into chunks, and all chunks are searched at once:

1. every chunk goes backwards from a guess of what the rest will cost from each state;
2. chunks whose right neighbour found other costs run again from those.  Costs that
   differ by a constant lead to the same choices, so few passes are needed;
3. with the costs in place, each chunk tells in which state it ends for each state it
   may start in, and the states are chained from chunk to chunk;
4. each chunk follows the cheapest way from its first state.  Where several edits are
   equally cheap, the one whose initial comes first in ASCII is taken.

Null roles and texts are read as one space.  Null turns come first.  Turns of the same
number are taken by role and text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.columns import SPACES, quoted, stored
from logweave.session import cut_lineage

KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 1, 2, 5, 5  # what each edit costs, and an unfinished text that stays
CHUNK_TURNS = 4096
CHUNK_CHARS = 1 << 22
START, SYSTEM, USER, ASSISTANT = range(4)
# Which state a turn of each initial leads to, from each state.
NEXT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
MISSING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # the role that may be inserted or given
ROLES = {USER: "user", ASSISTANT: "assistant"}
FINE, TRUNCATED, GONE = 0, 1, 2  # what is wrong with a text: nothing, no end, or it has to go
NEVER = 1 << 30
# What the functions on chunks return.
JUDGED_TYPE = "struct<initials:string,faults:binary,blank:bigint,duplicate:bigint,truncated:bigint>"
REPAIRED_TYPE = "struct<edits:string,cost:bigint,turns:array<struct<role:string,text:string>>>"

Costs = tuple[int, int, int, int]


def _with_inserts(costs: list[int]) -> Costs:
    for _ in range(3):
        costs = [min(c, INSERT + costs[MISSING[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


END = _with_inserts([0, NEVER, NEVER, 0])  # what is left to pay after the last turn, by state


@lru_cache(maxsize=1 << 16)
def to_pay(initial: str, fault: int, after: Costs) -> Costs:
    """What is left to pay before a turn from each state, given the costs after it."""
    costs = [DELETE + c for c in after]
    if fault != GONE:
        stays = UNFINISHED * fault
        for s in range(4):
            costs[s] = min(costs[s], stays + REROLE + after[MISSING[s]])
            if (initial, s) in NEXT:
                costs[s] = min(costs[s], stays + KEEP + after[NEXT[initial, s]])
    return _with_inserts(costs)


@lru_cache(maxsize=1 << 16)
def next_edit(initial: str, fault: int, after: Costs, state: int) -> tuple[str, int]:
    """The first of the cheapest edits at a turn, and the state it leads to."""
    here, other, stays = to_pay(initial, fault, after), MISSING[state], UNFINISHED * fault
    ways = [("D", state, DELETE + after[state]), ("I", other, INSERT + here[other])]
    if fault != GONE:
        ways.append(("R", other, stays + REROLE + after[other]))
        if (initial, state) in NEXT:
            ways.append(("K", NEXT[initial, state], stays + KEEP + after[NEXT[initial, state]]))
    return min(w[:2] for w in ways if w[2] == here[state])


def costs_before(initials: str, faults: bytes, after: Costs) -> list[Costs]:
    """The costs before each turn of a chunk and after its last one, each less the smallest of the four."""
    found = [after]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        costs = to_pay(initial, fault, found[-1])
        found.append(tuple(c - min(costs) for c in costs))
    return found[::-1]


def cheapest_edits(initials: str, faults: bytes, after: Costs, state: int, last: bool) -> tuple[str, int]:
    """The edits of a chunk that starts in ``state``, and the state it ends in."""
    costs, edits = costs_before(initials, faults, after), []
    for initial, fault, rest in zip(initials, faults, costs[1:]):
        edit = "I"
        while edit == "I":
            edit, state = next_edit(initial, fault, rest, state)
            edits.append(edit)
    while last and state not in (START, ASSISTANT):
        edits.append("I")
        state = MISSING[state]
    return "".join(edits), state


def _initial(role: str) -> str:
    return role[:1] or " "


def _text_fault(text: str) -> str:
    seen = text.rstrip(SPACES)
    return "blank" if not seen else "" if seen[-1] in ".!?" else "truncated"


# ------------------------------------------------------------------- chunks


def _chunks(rows: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """``conv, place, turns, roles, texts``: runs of turns in order, one row each.

    Turns are dealt out by range, so that a long conversation takes several
    tasks, and chunks of one conversation are in order of ``place``."""
    word = lambda name: F.coalesce(quoted(name).cast("string"), F.lit(" "))
    flat = rows.select(quoted(conv).alias("conv"), quoted(turn).cast("bigint").alias("turn"), word(role).alias("role"), word(text).alias("text"))
    # Range borders are kept by the driver, so they hold only the start of a text.
    dealt = flat.repartitionByRange("conv", "turn", "role", F.left("text", F.lit(40))).sortWithinPartitions("conv", "turn", "role", "text")
    kind = flat.schema["conv"].dataType
    out = f"conv {kind.simpleString()}, place bigint, turns array<bigint>, roles array<string>, texts array<string>"
    turns, chars = CHUNK_TURNS, CHUNK_CHARS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv", "place", "turns", "roles", "texts"]
        held, size, done = None, 0, []

        def batch(chunks: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*chunks))
            types = [conv_type, pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string())]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        total = 0
        for b in batches:
            conv_type = b.schema.field("conv").type
            for c, t, r, x, place in zip(*(b.column(n).to_pylist() for n in ("conv", "turn", "role", "text", "place"))):
                if held is None or held[0] != c or len(held[2]) >= turns or size >= chars:
                    if held:
                        done.append(held)
                        total += size
                        if total >= chars or len(done) >= turns:
                            yield batch(done)
                            done, total = [], 0
                    held, size = (c, place, [], [], []), 0
                for column, value in zip(held[2:], (t, r, x)):
                    column.append(value)
                size += len(x)
        if held:
            yield batch([*done, held])

    return dealt.withColumn("place", F.monotonically_increasing_id()).mapInArrow(cut, out)


def _seen_before(chunks: DataFrame) -> DataFrame:
    """``place, known``: digests of the turns that a chunk shares with earlier chunks of its conversation."""
    marks = F.transform(F.arrays_zip("roles", "texts"), lambda t: F.md5(F.concat_ws(":", F.md5(t["roles"]), t["texts"])))
    each = chunks.select("conv", "place", F.explode(F.array_distinct(marks)).alias("mark"))
    first = F.min("place").over(Window.partitionBy("conv", "mark"))
    later = each.withColumn("first", first).where("place > first")
    return later.groupBy("place").agg(F.collect_set("mark").alias("known"))


def _mark(role: str, text: str) -> str:
    return hashlib.md5(f"{hashlib.md5(role.encode()).hexdigest()}:{text}".encode()).hexdigest()


def _judged(roles, texts, known):
    """The initials and faults of a chunk's turns."""
    known, seen, found, faults = set(known or ()), set(), {"blank": 0, "duplicate": 0, "truncated": 0}, bytearray()
    for role, text in zip(roles, texts):
        fault = _text_fault(text)
        if fault != "blank" and ((role, text) in seen or known and _mark(role, text) in known):
            fault = "duplicate"
        seen.add((role, text))
        if fault:
            found[fault] += 1
        faults.append({"": FINE, "truncated": TRUNCATED}.get(fault, GONE))
    return "".join(map(_initial, roles)), bytes(faults), *found.values()


def _costs_at_start(initials, faults, after):
    return list(costs_before(initials, bytes(faults), tuple(after))[0])


def _ends(initials, faults, after):
    """The state a chunk ends in, for each state that it may start in."""
    return [cheapest_edits(initials, bytes(faults), tuple(after), s, False)[1] for s in range(4)]


def _solved(chunks: DataFrame) -> DataFrame:
    """``place, after, state``: for chunks of conversations with several, the costs after each and the state it starts in."""
    order = Window.partitionBy("conv").orderBy("place")
    end = F.array(*map(F.lit, END))
    guess = chunks.select("conv", "place", "initials", "faults", end.alias("after"))
    found = cut_lineage(guess.withColumn("costs", F.udf(_costs_at_start, "array<int>")("initials", "faults", "after")))
    while True:
        right = found.withColumn("right", F.coalesce(F.lead("costs").over(order), end))
        wrong = cut_lineage(right)
        if wrong.where("right <> after").isEmpty():
            break
        again = wrong.where("right <> after").withColumn("costs", F.udf(_costs_at_start, "array<int>")("initials", "faults", "right"))
        found = cut_lineage(wrong.where("right = after").unionByName(again).withColumn("after", F.col("right")).drop("right"))
    ends = found.select("conv", "place", "after", F.udf(_ends, "array<int>")("initials", "faults", "after").alias("ends"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = None, START
        for b in batches:
            states = []
            for c, ends_ in zip(b.column("conv").to_pylist(), b.column("ends").to_pylist()):
                state = START if not states and conv is None or c != conv else state
                states.append(state)
                conv, state = c, ends_[state]
            yield pa.RecordBatch.from_arrays([b.column("place"), b.column("after"), pa.array(states, pa.int32())], ["place", "after", "state"])

    return ends.repartition("conv").sortWithinPartitions("conv", "place").mapInArrow(chain, "place bigint, after array<int>, state int")


def _repaired(initials, faults, roles, texts, after, state, last):
    """The edits of a chunk, their cost, and the turns that they leave."""
    faults, state = bytes(faults), state or START
    edits, _ = cheapest_edits(initials, faults, tuple(after or END), state, last)
    at, cost, turns = 0, 0, []
    for edit in edits:
        if edit == "I":
            state, cost = MISSING[state], cost + INSERT
            turns.append((ROLES[state], ""))
            continue
        if edit == "D":
            cost += DELETE
        else:
            state = NEXT[initials[at], state] if edit == "K" else MISSING[state]
            cost += UNFINISHED * faults[at] + (KEEP if edit == "K" else REROLE)
            turns.append((roles[at] if edit == "K" else ROLES[state], texts[at]))
        at += 1
    return edits, cost, turns


def repair_conversations(rows: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest repair of each conversation, as one row per chunk of its turns.

    ``conv, place, turns, initials, blank, duplicate, truncated, edits, cost,
    repaired``: chunks of one conversation in order of ``place``, with their turn
    numbers, role initials and numbers of faults as found, the initials of the
    edits (Keep, Rerole, Delete, Insert), what they cost, and the role and text of
    the turns that they leave.  A table without rows gives none."""
    chunks = stored(_chunks(rows, conv, turn, role, text), "conversations")
    keys = chunks.select("conv", "place").withColumn("last", F.lead("place").over(Window.partitionBy("conv").orderBy("place")).isNull())
    several = keys.groupBy("conv").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("conv")
    long = chunks.join(several, "conv", "left_semi")
    judged = chunks.join(_seen_before(long), "place", "left").withColumn("found", F.udf(_judged, JUDGED_TYPE)("roles", "texts", "known"))
    judged = stored(judged.select("conv", "place", "turns", "roles", "texts", "found.*"), "conversations")
    solved = _solved(judged.join(several, "conv", "left_semi"))
    done = judged.join(keys.select("place", "last"), "place").join(solved, "place", "left").withColumn(
        "done", F.udf(_repaired, REPAIRED_TYPE)("initials", "faults", "roles", "texts", "after", "state", "last"))
    return done.select("conv", "place", "turns", "initials", "blank", "duplicate", "truncated", "done.edits", "done.cost",
                       F.col("done.turns").alias("repaired"))


def conversation_reports(chunks: DataFrame) -> DataFrame:
    """One row per conversation from the chunks of :func:`repair_conversations`.

    ``conv, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256``: missing turn numbers, faults, neighbours whose roles may not
    follow each other, and the cost, the edits and a digest of the repaired
    ``role:text`` lines.  A digest has to read a conversation in order; its chunks
    pass one at a time."""
    kind = chunks.schema["conv"].dataType.simpleString()
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    flat = chunks.select("*", lines.alias("lines"), (F.size("repaired") > 0).alias("any")).drop("repaired")
    out = f"conv {kind}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
        held, conv_type = None, pa.null()

        def batch(found: list[dict]) -> pa.RecordBatch:
            columns = [pa.array([f["conv"] for f in found], conv_type)]
            columns += [pa.array([f[n] for f in found], pa.int64()) for n in names]
            columns += [pa.array(["".join(f["edits"]) for f in found]), pa.array([f["digest"].hexdigest() for f in found])]
            return pa.RecordBatch.from_arrays(columns, ["conv", *names, "audit", "repaired_sha256"])

        for b in batches:
            conv_type, found = b.schema.field("conv").type, []
            for i in range(b.num_rows):
                row = {n: b.column(n)[i].as_py() for n in b.schema.names}
                if held is None or held["conv"] != row["conv"]:
                    if held:
                        found.append(held)
                    held = {"conv": row["conv"], "edits": [], "digest": hashlib.sha256(), "any": False, "last": None, "role": ""} | dict.fromkeys(names, 0)
                for n in ("blank", "duplicate", "truncated", "cost"):
                    held[n] += row[n]
                for t in row["turns"]:  # in ascending order, after the nulls
                    if t is not None and held["last"] is not None:
                        held["gaps"] += max(t - held["last"] - 1, 0)
                    held["last"] = t
                roles = held["role"] + row["initials"]
                held["illegal"] += sum(roles[j:j + 2] not in ("su", "ua", "au") for j in range(len(roles) - 1))
                held["role"] = roles[-1:]
                held["edits"].append(row["edits"])
                if row["any"]:
                    held["digest"].update((("\n" if held["any"] else "") + row["lines"]).encode())
                    held["any"] = True
            if found:
                yield batch(found)
        if held:
            yield batch([held])

    return flat.repartition("conv").sortWithinPartitions("conv", "place").mapInArrow(report, out)
