"""Removes byte strings that an earlier document holds already.

Matching strings are found by grouping and joining hashes of suffixes' openings,
without sorting any suffix, and only at a cover of the text: positions chosen so that every run of ``length`` bytes has one, at
the same place wherever the run occurs.  (Each run is covered by the suffix
whose first ``GRAM`` bytes have the smallest hash.)  The covered suffixes are
dealt to buckets by their opening bytes and every bucket is grouped on its own,
so memory is bounded by a bucket.  Suffixes that agree for as long as their
runs reach get one rank, and the first document of a rank settles all others
at once.  Only where ranks differ, at the edges of a copied passage, are single
runs compared, and of these only such as agree for some way before or after
their cover place too.

Between the steps, fixed-size bit filters tell the next pass over the texts
which suffixes can matter.  They only save work: a full filter lets everything
through, and the joins behind it decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.columns import quoted, shuffles_dropped, stored, stored_briefly

LENGTH = 50             # bytes that must match
GRAM = 16               # opening bytes of a suffix that pick the cover
PIECE = 1 << 15         # bytes of text handled at once, so that some twenty numbers a byte stay in the processor's cache; below 2**24
FILTER_BITS = 26, 29    # least and most bits of a filter, as powers of two; the most take 64 MB of memory
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)], dtype=np.uint64)


class Cover:
    """The covered suffixes of several texts laid end to end."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, length: int):
        """``ends``: where each text ends in ``data``.  Runs of ``length`` bytes never cross an end."""
        eight = data.astype(np.uint64)
        for step in (1, 2, 4):
            eight = eight[:-step] | eight[step:] << np.uint64(8 * step)
        self.eight, self.length, self.ends = _mixed(eight + np.uint64(1)), length, ends
        grams = _mixed(self.eight[:-8] * np.uint64(FACTOR) + self.eight[8:])
        # Smallest gram of every run: the hash's upper bits, then the place, so that equal grams go by place.
        width, low = length - GRAM + 1, np.uint64((1 << 24) - 1)
        least, span = grams & ~low | np.arange(len(grams), dtype=np.uint64), 1
        while span * 2 <= width:
            least, span = np.minimum(least[:-span], least[span:]), span * 2
        if span < width:
            least = np.minimum(least[:span - width], least[width - span:])
        text = np.repeat(np.arange(len(ends)), np.diff(np.r_[0, ends]))
        runs = np.flatnonzero(text[:len(least)] == text[length - 1:])
        place = (least[runs] & low).astype(np.int64)
        new = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (runs[1:] != runs[:-1] + 1)]) if len(runs) else runs
        self.first = runs[new]                                        # first run with this cover place
        self.last = runs[np.r_[new[1:], len(runs)] - 1] if len(runs) else runs
        self.text, self.opening = text[self.first], grams[place[new]]
        self.place = place[new]

    def ranks(self, at: np.ndarray) -> np.ndarray:
        """Equal for suffixes whose runs all agree: a hash of everything from the first run to the end of the last."""
        first, last = self.first[at], self.last[at]
        shape = (last - first) << 8 | (self.place[at] - first)
        return _mixed(self.hashes(first, last + self.length) ^ _mixed(shape.astype(np.uint64)))

    def sides(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the opening with half a run's other bytes before it, and with as many after it.

        A run that starts at most ``length - GRAM - half`` bytes before its
        cover place holds the second string; any other run holds the first.
        """
        half, place, text = (self.length - GRAM) // 2, self.place[at], self.text[at]
        start = np.maximum(place - half, np.r_[0, self.ends[:-1]][text])
        return self.hashes(start, place + GRAM), self.hashes(place, np.minimum(place + GRAM + half, self.ends[text]))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of ``data[start:end]``."""
        if not hasattr(self, "sums"):
            most = max(2 * PIECE, len(self.eight))
            self.sums = np.r_[np.uint64(0), np.cumsum(self.eight * _powers(FACTOR, most)[:len(self.eight)], dtype=np.uint64)]
            self.back = _powers(INVERSE, most)
        return _mixed((self.sums[end - 7] - self.sums[start]) * self.back[start])


def _pieces(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts laid end to end, about ``PIECE`` bytes at a time: the bytes, text ends, row numbers and offsets in the row.

    A longer text is cut into parts that overlap, so that every run lies in one.
    """
    parts, size = [], 0
    for row, text in enumerate(texts):
        data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.empty(0, np.uint8)
        for start in range(0, max(0, len(data) - length + 1), PIECE - length + 1):
            part = data[start:start + PIECE]
            if size and size + len(part) > 2 * PIECE:
                yield _laid(parts)
                parts, size = [], 0
            parts.append((part, row, start))
            size += len(part)
    if parts:
        yield _laid(parts)


def _laid(parts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, rows, starts = zip(*parts)
    return np.concatenate(data), np.cumsum(list(map(len, data))), np.array(rows), np.array(starts)


def _covered(texts: DataFrame, schema: str, length: int, rows_of: Callable) -> DataFrame:
    """Runs ``rows_of(cover, owners)`` on ``id, version, text, owner`` rows; it gives each new row's cover number, columns and places.

    ``owner`` is a hash of the id; ``owners`` has it for each text of the cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = batch.column(3).to_numpy().view(np.uint64)
            for data, ends, rows, starts in _pieces(batch.column(2), length):
                cover = Cover(data, ends, length)
                number, columns, places = rows_of(cover, owners[rows])
                text = cover.text[number]
                shift = starts[text] - np.r_[0, ends[:-1]][text]
                own = pa.array(rows[text])
                arrays = [batch.column(0).take(own), batch.column(1).take(own)]
                arrays += [pa.array(c.astype(np.uint64).view(np.int64)) for c in columns]
                arrays += [pa.array(p + shift) for p in places]
                yield pa.RecordBatch.from_arrays(arrays, [f.split()[0] for f in schema.split(", ")])

    return texts.mapInArrow(run, schema)


def filter_bits(texts: DataFrame) -> int:
    """Bits for filters over these texts, as a power of two: about one for eight bytes of text, within ``FILTER_BITS``."""
    size = texts.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    return min(max((size // 8).bit_length(), FILTER_BITS[0]), FILTER_BITS[1])


def key_filter(rows: DataFrame, key: str, size: int = FILTER_BITS[0]) -> np.ndarray:
    """A bit for each value of a bigint hash, by its lowest bits: ``2 ** size`` bits whatever the number of rows."""
    word = F.shiftright(key, 6).bitwiseAND((1 << (size - 6)) - 1)
    bit = F.expr(f"shiftleft(1L, cast({key} & 63 as int))")
    found = rows.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << (size - 6), np.uint64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    word = (keys >> np.uint64(6)) & np.uint64(len(bits) - 1)
    return (bits[word] >> (keys & np.uint64(63))) & np.uint64(1) == 1


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``id, version, spans``: byte spans that a smaller id holds too, from ``id, version, text`` (binary) rows.

    A document has up to two rows, and its spans may overlap."""
    spark = texts.sparkSession
    kind = texts.schema["id"].dataType.simpleString()
    texts = (texts.where(F.col("id").isNotNull() & (F.octet_length("text") >= length))
             .select("id", "version", "text", F.xxhash64("id").alias("owner")))

    size = filter_bits(texts)

    # Openings that two documents or more have.
    everywhere = _covered(texts, f"id {kind}, version bigint, opening bigint", length,
                          lambda c, owner: (np.arange(len(c.first)), [c.opening], []))
    shared = (everywhere.groupBy("opening").agg(F.min("id").alias("a"), F.max("id").alias("b"))
              .where("a < b").select("opening"))
    openings = spark.sparkContext.broadcast(key_filter(shared, "opening", size))

    # Their suffixes with ranks.  All but the first document of a rank lose the whole stretch.
    def ranked(c: Cover, owner: np.ndarray):
        at = np.flatnonzero(may_hold(openings.value, c.opening))
        hashed = [c.ranks(at), *c.sides(at)] if len(at) else [c.opening[at]] * 3
        return at, [c.opening[at], *hashed], [c.first[at], c.last[at] + c.length]

    found = _covered(
        texts, f"id {kind}, version bigint, opening bigint, rank bigint, before bigint, after bigint, start bigint, end bigint",
        length, ranked)
    with ExitStack() as working:
        with stored_briefly(found, "suffixes") as suffixes:
            # Wherever a side matters, all suffixes of the rank agree on it.
            firsts = working.enter_context(stored_briefly(suffixes.groupBy("opening", "rank").agg(
                F.min("id").alias("first"), F.max("id").alias("last"), F.min("before").alias("before"),
                F.min("after").alias("after")), "firsts"))
            # The hashed key makes Spark deal both sides anew, so that it can split a rank with very many documents.
            key = F.xxhash64("opening", "rank")
            several = firsts.where("first < last").select(key.alias("key"), "first")
            settled = _joined(suffixes.withColumn("key", key).join(several, "key").where(F.col("id") > F.col("first")), "settled")

        # Where an opening has several ranks, the first documents' runs are compared one by one.
        agreed = (firsts.select("first", F.explode(F.array("before", "after")).alias("side")).groupBy("side")
                  .agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a < b"))
        sides = spark.sparkContext.broadcast(key_filter(agreed, "side", size))
        leaders = spark.sparkContext.broadcast(key_filter(
            firsts.select(F.col("rank").bitwiseXOR(F.xxhash64("first")).alias("leader")), "leader", size))

        def single(c: Cover, owner: np.ndarray):
            at = np.flatnonzero(may_hold(openings.value, c.opening))
            if len(at):
                at = at[may_hold(leaders.value, c.ranks(at) ^ owner[c.text[at]])]
            if len(at):
                before, after = (may_hold(sides.value, side) for side in c.sides(at))
                at, before, after = (x[before | after] for x in (at, before, after))
            n = c.last[at] - c.first[at] + 1
            start = np.repeat(c.first[at] - np.cumsum(n) + n, n) + np.arange(n.sum())
            if len(at):
                near = np.repeat(c.place[at], n) - start <= c.length - GRAM - (c.length - GRAM) // 2
                agree = np.where(near, np.repeat(after, n), np.repeat(before, n))
                start, at = start[agree], np.repeat(at, n)[agree]
            return at, [c.hashes(start, start + c.length) ^ c.opening[at] if len(at) else c.opening[at]], [start]

        runs = working.enter_context(stored_briefly(
            _covered(texts, f"id {kind}, version bigint, run bigint, start bigint", length, single), "runs"))
        first = working.enter_context(stored_briefly(
            runs.groupBy("run").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last"), "shared_runs"))
        held = spark.sparkContext.broadcast(key_filter(first, "run", size))

        @F.arrow_udf("boolean")
        def may_be_shared(run: pa.Array) -> pa.Array:
            return pa.array(may_hold(held.value, run.to_numpy().view(np.uint64)))

        compared = _joined(
            runs.where(may_be_shared("run")).withColumn("key", F.xxhash64("run"))
            .join(first.select(F.xxhash64("run").alias("key"), "first"), "key")
            .where(F.col("id") > F.col("first")).withColumn("end", F.col("start") + length), "compared")
    return settled.unionByName(compared)


def _joined(rows: DataFrame, name: str) -> DataFrame:
    """One row for each document of ``id, version, start, end`` rows: ``id, version, spans``, stored."""
    return stored(rows.groupBy("id", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans")), name)


def merged(start: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap joined."""
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.r_[True, start[1:] > end[:-1]]) if len(start) else order
    return list(zip(start[new].tolist(), end[np.r_[new[1:], len(end)] - 1].tolist())) if len(new) else []


def cut_spans(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """What is left of ``data``, how many bytes went, and in how many unbroken stretches."""
    kept, at, stretches, gone = [], 0, 0, 0
    end = -1
    for a, b in sorted(spans):
        if a > end:
            kept.append(data[at:a])
            stretches += 1
        gone += max(0, b - max(a, end))
        at = end = max(end, b)
    kept.append(data[at:])
    return b"".join(kept), gone, stretches


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per document: ``key, kept`` (binary), ``n_bytes, n_removed, n_spans``.

    A byte goes if it lies in a string of ``length`` bytes that also starts in
    a document with a smaller key.  Texts are taken as UTF-8, null ones as
    empty; ``kept`` may therefore cut a character in two.  Documents with a
    null key keep everything and are no source.  Repeated rows are treated alike.
    """
    texts = docs.select(quoted(key).alias("id"), F.coalesce(quoted(text), F.lit("")).cast("binary").alias("text"))
    texts = texts.select("id", F.xxhash64("text").alias("version"), "text")
    with shuffles_dropped(docs.sparkSession):
        spans = stored(repeated_spans(texts, length).groupBy("id", "version")
                       .agg(F.flatten(F.collect_list("spans")).alias("spans"), F.xxhash64("id", "version").alias("own")), "spans")
        touched = docs.sparkSession.sparkContext.broadcast(key_filter(spans, "own"))

    @F.arrow_udf("boolean")
    def may_have_spans(own: pa.Array) -> pa.Array:
        return pa.array(may_hold(touched.value, own.to_numpy().view(np.uint64)))

    @F.arrow_udf("struct<kept:binary,gone:bigint,stretches:bigint>")
    def cut(data: pa.Array, found: pa.Array) -> pa.Array:
        at, (start, end) = found.offsets.to_numpy(), (found.values.field(n).to_numpy() for n in ("start", "end"))
        done = [cut_spans(d.as_py(), merged(start[a:b], end[a:b])) for d, a, b in zip(data, at, at[1:])]
        return pa.StructArray.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.int64()),
                                           pa.array([d[2] for d in done], pa.int64())], ["kept", "gone", "stretches"])

    # Only texts that may have spans move to them.
    marked = texts.withColumn("maybe", may_have_spans(F.xxhash64("id", "version")))
    size = F.octet_length("text").cast("bigint").alias("n_bytes")
    zero = F.lit(0).cast("bigint")
    whole = marked.where(~F.col("maybe")).select(F.col("id").alias(key), F.col("text").alias("kept"), size,
                                                 zero.alias("n_removed"), zero.alias("n_spans"))
    changed = (marked.where("maybe").join(spans.select("id", "version", "spans"), ["id", "version"], "left")
               .withColumn("cut", cut("text", "spans"))
               .select(F.col("id").alias(key), F.col("cut.kept").alias("kept"), size,
                       F.col("cut.gone").alias("n_removed"), F.col("cut.stretches").alias("n_spans")))
    return whole.unionByName(changed)
