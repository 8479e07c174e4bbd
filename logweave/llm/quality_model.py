"""Chance that a text is of good quality, learned from labelled texts.

Each text is reduced to a few statistics: its length, how its characters are made up,
and how its words and lines repeat.  Boosted trees over histograms of these statistics
give the score.  All trees have the same depth and lie in flat arrays, so a batch of
texts goes through all of them with a few numpy operations a level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.columns import fresh, quoted

BINS = 64
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"!?()-")
BEYOND_ASCII = bytes(range(128, 256))
ENDS = (b".", b"!", b"?", b":", b'"')


def statistics(text: str | None) -> list[float]:
    """The numbers that a text is judged by; a null text counts as empty."""
    data = (text or "").encode()
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    size, n_words, n_lines = max(len(data), 1), max(len(words), 1), max(len(lines), 1)
    share = lambda chars: (len(data) - len(data.translate(None, chars))) / size
    return [
        len(data), len(words), len(lines), len(data) / n_words, len(words) / n_lines,
        share(UPPER), share(DIGITS), share(SYMBOLS), share(BEYOND_ASCII), data.count(b"!") / n_words, data.count(b".") / n_words,
        data.count(b",") / n_words, len(set(words)) / n_words, len(set(lines)) / n_lines,
        sum(line.rstrip().endswith(ENDS) for line in lines) / n_lines, max(map(len, words), default=0),
    ]


@dataclass
class Trees:
    """Boosted trees of one depth in flat arrays; row t holds the nodes of tree t, parents before children."""

    edges: np.ndarray  # (statistics, bins - 1): where the bins of each statistic end
    split_on: np.ndarray  # (trees, nodes): the statistic that a node asks for
    split_at: np.ndarray  # (trees, nodes): the last bin that goes left
    leaves: np.ndarray  # (trees, leaves)
    start: float

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, i], "left") for i, e in enumerate(self.edges)], 1).astype(np.uint8)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of statistics."""
        bins, trees = self.bins(rows), np.arange(len(self.leaves))
        node = np.zeros((len(rows), len(trees)), np.int64)
        while trees.size and node[0, 0] < self.split_on.shape[1]:
            right = np.take_along_axis(bins, self.split_on[trees, node], 1) > self.split_at[trees, node]
            node = 2 * node + 1 + right
        found = self.leaves[trees, node - self.split_on.shape[1]].sum(1) if trees.size else 0
        return 1 / (1 + np.exp(-(self.start + found * np.ones(len(rows)))))


def learn_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
                least: float = 4.0, smooth: float = 1.0) -> Trees:
    """Fits boosted trees to 0/1 labels by logistic loss.  ``least`` bounds the weight of a leaf from below.

    Without rows, or with one label only, there is nothing to split on and every score is close to the labels' share."""
    n, width = rows.shape
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = np.quantile(rows, quantiles, axis=0, method="lower").T if n else np.zeros((width, BINS - 1))
    share = (labels.sum() + 1) / (n + 2)
    inner = 2**depth - 1
    model = Trees(edges, np.zeros((0, inner), np.int64), np.zeros((0, inner), np.int64), np.zeros((0, inner + 1)), float(np.log(share / (1 - share))))
    if not 0 < labels.sum() < n:
        return model
    bins, sums = model.bins(rows), np.full(n, model.start)
    cells = bins + np.arange(width) * BINS
    split_on, split_at, leaves = np.zeros((trees, inner), np.int64), np.full((trees, inner), BINS), np.zeros((trees, inner + 1))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-sums))
        slope, weight, node = labels - chance, chance * (1 - chance), np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            where = ((node - first)[:, None] * (width * BINS) + cells).ravel()
            # Sums of slope and weight for every node, statistic and bin, and from them those left of each border.
            g, h = (np.bincount(where, np.repeat(x, width), count * width * BINS).reshape(count, width, BINS).cumsum(2) for x in (slope, weight))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g**2 / (all_h + smooth)
            gain = np.where((h >= least) & (all_h - h >= least), gain, 0).reshape(count, -1)
            best = gain.argmax(1)
            useful = gain[np.arange(count), best] > 1e-9
            split_on[t, first:first + count] = np.where(useful, best // BINS, 0)
            split_at[t, first:first + count] = np.where(useful, best % BINS, BINS)
            node = 2 * node + 1 + (bins[np.arange(n), split_on[t, node]] > split_at[t, node])
        g, h = (np.bincount(node - inner, x, inner + 1) for x in (slope, weight))
        leaves[t] = rate * g / (h + smooth)
        sums += leaves[t, node - inner]
    return Trees(edges, split_on, split_at, leaves, model.start)


def learn_quality(docs: DataFrame, labels: DataFrame, key: str, label: str, text: str = "text", max_rows: int = 50_000) -> Trees:
    """Trees fitted to the texts of at most ``max_rows`` labelled documents, picked by a hash of ``key``.

    ``labels`` holds ``key`` and ``label`` (0 or 1); null labels are left out.  Only the
    statistics of the picked texts reach Spark's driver."""
    seen = labels.select(quoted(key).alias("key"), quoted(label).cast("double").alias("label")).dropna().distinct()
    picked = seen.orderBy(F.xxhash64("key"), "key", "label").limit(max_rows)

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

    texts = docs.select(quoted(key).alias("key"), quoted(text).alias("text"))
    rows = texts.join(F.broadcast(picked), "key").select(measured("text").alias("found"), "label").toArrow()
    found = np.array(rows.column("found").to_pylist(), np.float64).reshape(len(rows), len(statistics("")))
    order = np.lexsort((*found.T, rows.column("label").to_numpy()))  # the same trees, whatever order the rows come in
    return learn_trees(found[order], rows.column("label").to_numpy()[order])


def score_quality(docs: DataFrame, model: Trees, text: str = "text") -> DataFrame:
    """``docs`` plus ``score``: the chance of a good label, from 0 to 1, for empty and null texts too."""
    score, = fresh(docs, "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        rows = np.array([statistics(t) for t in texts.to_pylist()], np.float64).reshape(len(texts), -1)
        return pa.array(shared.value.score(rows) if len(rows) else [], pa.float64())

    return docs.withColumn(score, scored(quoted(text)))
