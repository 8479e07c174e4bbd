"""Finds benchmark passages in training texts by winnowing.

Every run of ``WINDOW`` words of a benchmark item is stored once, under the
smallest hash of its k-grams.  A text keeps the smallest k-gram hash of each
such run too, so any run the two share has the same kept hash on both sides.
Kept hashes that meet are then extended: the text's words around the hit are
compared with the whole stored run, so every reported hit is exact.

The benchmark is the small side.  It is broadcast in blocks of bounded size,
and the texts are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.columns import fresh, quoted
from logweave.session import cut_lineage

WINDOW, GRAM = 10, 5
BLOCK_BYTES = 32 << 20        # benchmark text in one broadcast block
PAIRS = 1 << 18               # hits extended at once
FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Letters, digits and bytes of non-ASCII characters make up words; A-Z becomes a-z.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of_bytes(text: bytes | None) -> list[bytes]:
    return text.translate(LETTERS).split() if text else []


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of k word numbers; the largest value where a word is unknown (0)."""
    n = len(words) - k + 1
    h, unknown = np.zeros(max(n, 0), np.uint64), np.zeros(max(n, 0), bool)
    for i in range(k if n > 0 else 0):
        part = words[i:i + n]
        h = (h ^ part.astype(np.uint64)) * FACTOR
        h ^= h >> np.uint64(29)
        unknown |= part == 0
    h[unknown] = np.iinfo(np.uint64).max
    return h


@dataclass
class Runs:
    """Distinct benchmark runs of one length, sorted by their kept hash."""

    words: np.ndarray    # a run per row
    kept: np.ndarray     # smallest k-gram hash of the run
    offset: np.ndarray   # where in the run it is
    items: list[tuple[int, ...]]
    gram: int

    @classmethod
    def of(cls, runs: dict[tuple[int, ...], set[int]]) -> Runs:
        words = np.array(list(runs), np.int32)
        gram = min(GRAM, words.shape[1])
        grams = np.stack([gram_hashes(words[:, i:i + gram].reshape(-1), gram)[::gram]
                          for i in range(words.shape[1] - gram + 1)], 1)
        offset = grams.argmin(1)
        kept = grams[np.arange(len(words)), offset]
        order = np.argsort(kept, kind="stable")
        items = [tuple(i) for i in runs.values()]
        return cls(words[order], kept[order], offset[order], [items[i] for i in order], gram)

    def find(self, text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in the text stored runs start, and which."""
        length = self.words.shape[1]
        width = length - self.gram + 1
        n = len(text) - length + 1
        if n <= 0:
            return np.empty(0, int), np.empty(0, int)
        least = np.lib.stride_tricks.sliding_window_view(hashes, width).min(1)
        around = np.lib.stride_tricks.sliding_window_view(np.pad(least, width - 1), width).max(1)
        places = np.flatnonzero((hashes == around) & (hashes != np.iinfo(np.uint64).max))
        first = np.searchsorted(self.kept, hashes[places])
        counts = np.searchsorted(self.kept, hashes[places], "right") - first
        places, first, counts = places[counts > 0], first[counts > 0], counts[counts > 0]
        starts, found = [], []
        done = np.cumsum(counts)
        at = 0
        while at < len(places):
            upto = max(at + 1, int(np.searchsorted(done, (done[at - 1] if at else 0) + PAIRS, "right")))
            c = counts[at:upto]
            run = np.repeat(first[at:upto] - np.cumsum(c) + c, c) + np.arange(c.sum())
            start = np.repeat(places[at:upto], c) - self.offset[run]
            inside = (start >= 0) & (start < n)
            start, run = start[inside], run[inside]
            same = (text[start[:, None] + np.arange(length)] == self.words[run]).all(1)
            starts.append(start[same])
            found.append(run[same])
            at = upto
        return (np.concatenate(starts), np.concatenate(found)) if starts else (np.empty(0, int), np.empty(0, int))


class BenchmarkIndex:
    """The runs of some benchmark items: ``WINDOW`` words each, or a shorter item as a whole."""

    def __init__(self, names: list[str], texts: list[bytes | None]):
        self.names, self.numbers = names, {}
        by_length: dict[int, dict[tuple[int, ...], set[int]]] = {}
        for item, text in enumerate(texts):
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of_bytes(text)]
            length = min(WINDOW, len(words))
            for i in range(len(words) - length + 1 if words else 0):
                by_length.setdefault(length, {}).setdefault(tuple(words[i:i + length]), set()).add(item)
        self.runs = [Runs.of(runs) for runs in by_length.values()]

    def search(self, text: bytes | None) -> tuple[int, np.ndarray, list[str]]:
        """Number of words, the places of hit words, and the items found."""
        split = words_of_bytes(text)
        words = np.fromiter((self.numbers.get(w, 0) for w in split), np.int32, len(split))
        hit, items, hashes = np.zeros(len(words) + 1, np.int64), set(), {}
        for runs in self.runs:
            if runs.gram not in hashes:
                hashes[runs.gram] = gram_hashes(words, runs.gram)
            starts, found = runs.find(words, hashes[runs.gram])
            np.add.at(hit, starts, 1)
            np.add.at(hit, starts + runs.words.shape[1], -1)
            for run in np.unique(found):
                items.update(runs.items[run])
        return len(split), np.flatnonzero(np.cumsum(hit[:-1]) > 0), [self.names[i] for i in items]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                            item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` plus ``n_words``, ``hit_words`` (places of words inside a benchmark run) and ``items`` (sorted item ids).

    Added names get a trailing underscore where ``docs`` has them.  Null, empty
    and wordless texts have no hits, and such items are never found.  Items
    with a null id count as ``null``; items given twice are listed once.  An
    empty benchmark leaves every text without hits.
    """
    spark = docs.sparkSession
    named = benchmark.select(F.coalesce(quoted(item).cast("string"), F.lit("null")).alias("item"),
                             quoted(item_text).cast("binary").alias("text"))
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    n_words, hit_words, items, found = fresh(docs, "n_words", "hit_words", "items", "found")
    empty = {n_words: F.lit(0).cast("bigint"), hit_words: F.array().cast("array<int>"), items: F.array().cast("array<string>")}
    out = docs.withColumns(empty)
    for block in range(blocks):
        part = named.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        shared = spark.sparkContext.broadcast(BenchmarkIndex(part["item"].to_pylist(), part["text"].to_pylist()))

        @F.arrow_udf("struct<n:bigint,hit:array<int>,items:array<string>>")
        def search(texts: pa.Array) -> pa.Array:
            done = [shared.value.search(t) for t in texts.to_pylist()]
            return pa.StructArray.from_arrays([
                pa.array([n for n, _, _ in done], pa.int64()), pa.array([h for _, h, _ in done], pa.list_(pa.int32())),
                pa.array([i for _, _, i in done], pa.list_(pa.string()))], ["n", "hit", "items"])

        out = out.withColumn(found, search(quoted(text).cast("binary")))
        if blocks == 1:
            both = {hit_words: F.col(found)["hit"], items: F.array_sort(F.array_distinct(F.col(found)["items"]))}
        else:
            both = {hit_words: F.array_union(hit_words, F.col(found)["hit"]),
                    items: F.array_sort(F.array_union(items, F.col(found)["items"]))}
        out = out.withColumns({n_words: F.col(found)["n"], **both}).drop(found)
        if blocks > 1:  # so that a task holds one block at a time
            out = cut_lineage(out)
    return out
