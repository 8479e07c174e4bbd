"""Near duplicates by SimHash, with bit-sliced comparison.

A text's fingerprint has a bit set where more than half of its shingles' hashes
have it.  Fingerprints within a few bits of each other are linked.  Two of them
agree wholly on at least two of five bands of bits if they differ in three bits
or fewer, so only fingerprints with equal bands meet.  There they are compared
in blocks of 64: the block's bits are stored plane by plane, carry-save
counters add up 64 distances at once, and a block is dropped as soon as all its
distances exceed the radius.  Each group returns the links that hold it together,
not its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.columns import fresh, quoted
from logweave.llm.components import connected_components
from logweave.session import cut_lineage

BITS, SEED = 64, 42
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
CELL = 8192          # fingerprints of one group that a task compares with as many others at a time
CHUNK = 1 << 16      # shingles, or pairs of a fingerprint and a block, in memory at once
STEP = 8             # bit planes between two looks at which blocks are still in reach


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of the words' shingles; 0 without words.  Only A-Z is lower-cased."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*[words[i:] for i in range(shingle)]) if len(words) >= shingle else [words]
    hashed = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), SEED) for r in runs), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashed), CHUNK):
        part = hashed[start:start + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return sum(1 << int(i) for i in np.flatnonzero(2 * counts > len(hashed)))


def with_fingerprint(docs: DataFrame, name: str, text: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` plus the fingerprint of each text as a signed bigint."""
    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t or b"", shingle) for t in texts.to_pylist()), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return docs.withColumn(name, fingerprints(quoted(text).cast("binary")))


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """The fingerprints turned by 90 degrees: a row per bit, a word per 64 fingerprints."""
    padded = np.zeros(-(-len(prints) // 64) * 64, "<u8")
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def close_lanes(planes: np.ndarray, query: np.ndarray, block: np.ndarray, lanes: np.ndarray, radius: int) -> np.ndarray:
    """For pairs of a query fingerprint and a block: the block's ``lanes`` within ``radius`` (0 to 3) bits of the query."""
    ones, twos, over = np.zeros_like(lanes), np.zeros_like(lanes), ~lanes
    alive, result = np.arange(len(query)), np.zeros_like(lanes)
    for bit in range(BITS):
        differ = planes[bit, block] ^ np.where((query >> np.uint64(bit)) & np.uint64(1), FULL, np.uint64(0))
        carry = ones & differ
        ones ^= differ
        over |= twos & carry
        twos ^= carry
        if bit % STEP == STEP - 1:
            left = over != FULL
            if not left.all():
                alive, query, block, ones, twos, over = (x[left] for x in (alive, query, block, ones, twos, over))
    # Distances up to 3 are held in (twos, ones); larger ones are in ``over``.
    beyond = {0: ones | twos, 1: twos, 2: ones & twos, 3: np.zeros_like(ones)}[radius]
    result[alive] = ~(over | beyond)
    return result


def join_groups(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union of the groups of linked places; each place points at the smallest of its group."""
    while True:
        while not np.array_equal(parent, higher := parent[parent]):
            parent = higher
        x, y = parent[a], parent[b]
        open_ = x != y
        if not open_.any():
            return parent
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))


def group_links(prints: np.ndarray, group: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (pairs of fingerprints) that connect what lies within ``radius`` bits, inside each run of equal ``group``."""
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    ends = np.repeat(np.r_[starts[1:], len(group)], np.diff(np.r_[starts, len(group)]))
    planes, parent = bit_planes(prints), np.arange(len(prints))
    here = np.arange(len(prints))
    blocks = np.where(ends > here + 1, (ends - 1) // 64 - (here + 1) // 64 + 1, 0)
    done = np.cumsum(blocks)
    at = 0
    while at < len(prints):
        upto = max(at + 1, int(np.searchsorted(done, (done[at - 1] if at else 0) + CHUNK, "right")))
        n = blocks[at:upto]
        row = np.repeat(here[at:upto], n)
        if len(row):
            block = (row + 1) // 64 + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            low, high = np.maximum(row + 1 - block * 64, 0), np.minimum(ends[row] - block * 64, 64)
            lanes = (FULL << low.astype(np.uint64)) & (FULL >> (64 - high).astype(np.uint64))
            near = close_lanes(planes, prints[row], block, lanes, radius)
            hit = np.flatnonzero(near)
            pair, lane = np.nonzero(np.unpackbits(near[hit].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            parent = join_groups(parent, row[hit][pair], block[hit][pair] * 64 + lane)
        at = upto
    tied = np.flatnonzero(parent != here)
    return prints[tied], prints[parent[tied]]


def fingerprint_links(prints: DataFrame, radius: int = 3, bands: int = 5) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints (bigint ``fp``) within ``radius`` bits."""
    if not 0 <= radius <= 3 or bands <= radius:
        raise ValueError("the radius is 0 to 3 bits, with more bands than that")
    edges = [BITS * i // bands for i in range(bands + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen)
             for chosen in combinations(range(bands), bands - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m).cast("bigint"))) for i, m in enumerate(signed)])
    banded = prints.select("fp", F.explode(keys).alias("band"))

    # Bands that more than CELL fingerprints share are dealt to cells, so that any two still meet in one.
    large = (banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CELL)
             .select("band", F.ceil(F.col("n") / CELL).cast("int").alias("parts")))
    dealt = banded.join(large, "band", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    dealt = (dealt.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("fp", F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other")).alias("cell")))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.int64)

        def out(rows: np.ndarray) -> pa.RecordBatch:
            a, b = group_links(rows[0].view(np.uint64), rows[1], radius)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], 1)
            last = np.searchsorted(held[1], held[1][-1]) if len(held[1]) else 0  # the last cell may go on
            if last >= CELL:
                yield out(np.ascontiguousarray(held[:, :last]))
                held = held[:, last:]
        if held.shape[1]:
            yield out(np.ascontiguousarray(held))

    return dealt.repartition("cell").sortWithinPartitions("cell", "fp").mapInArrow(linked, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """One row per document: ``key, fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest key among all documents that can be reached
    over links of at most ``radius`` bits, the document itself included.  Null,
    empty and wordless texts have fingerprint zero and are linked like others.
    Repeated rows come back as often as given.  Null keys count only where a
    whole component has no other.
    """
    rows = cut_lineage(with_fingerprint(docs.select(quoted(key).alias("id"), quoted(text).alias("text")), "fp",
                                        "text", shingle).select("id", "fp"))
    prints = rows.groupBy("fp").agg(F.min("id").alias("first"))
    roots = connected_components(fingerprint_links(prints, radius))
    placed = prints.join(roots, prints["fp"] == roots["node"], "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    ids = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = placed.join(ids, "root").select("fp", "component_id")
    return rows.join(named, "fp").select(F.col("id").alias(key), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                                         "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                         radius: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest key, and of repeated rows one.

    Documents with a null key are kept unless they are near copies of another.
    """
    found = near_duplicates(docs, key, text, shingle, radius)
    firsts = (found.groupBy("component_id").agg(F.min(F.struct(F.col(key).isNull(), F.col(key).alias("id"), "fingerprint")).alias("keep"))
              .select("keep.id", "keep.fingerprint"))
    fp, own, print_ = fresh(docs, "fp", "keep_id", "keep_print")
    kept = with_fingerprint(docs, fp, text, shingle)
    firsts = firsts.select(F.col("id").alias(own), F.conv("fingerprint", 16, -10).cast("bigint").alias(print_))
    return (kept.join(firsts, F.col(fp).eqNullSafe(F.col(print_)) & quoted(key).eqNullSafe(F.col(own)), "left_semi")
            .dropDuplicates([fp, key]).drop(fp))
