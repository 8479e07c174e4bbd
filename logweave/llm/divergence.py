"""How far the sources of a language differ in the words they use.

Each source of a language, and the language as a whole, gives every common term a
share per billion, smoothed by two occurrences a term.  Two sources differ at a term
by ``f = (p - q)^2 / (p + q)``, rounded down.  All of it is whole numbers.

Most sources hold most terms equally often, mostly never.  So the terms are put in an
order in which equal counts stand together, and each source keeps its counts as runs.
Two sources are compared run by run: where both stay the same, ``f`` is worked out
once and counts as often as the run is long.  Terms are dealt into blocks that bound
a task's memory, and the sums of the blocks are added.

Null texts, languages and sources are read as empty ones.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.columns import quoted, stored

SCALE = 1_000_000_000
HELD_TERMS = 400_000  # different terms counted in a task before they are handed on
BLOCK_ROWS = 400_000  # counts compared in one task
# Small letters for A-Z, and a space for every other ASCII character that is no letter.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents with it, by language and source."""
    times, docs = defaultdict(Counter), defaultdict(Counter)

    def batch() -> pa.RecordBatch:
        keys = [(*group, term, n, docs[group][term]) for group, terms in times.items() for term, n in terms.items()]
        columns = [pa.array(c, t) for c, t in zip(zip(*keys), [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()])]
        columns[2] = columns[2].cast(pa.string())
        return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

    for b in batches:
        for lang, source, text in zip(*(b.column(i).to_pylist() for i in range(3))):
            words = text.encode().translate(LETTERS).split()
            if words:
                times[lang, source].update(words)
                docs[lang, source].update(set(words))
        if sum(map(len, times.values())) > HELD_TERMS:
            yield batch()
            times.clear(), docs.clear()
    if times:
        yield batch()


def common_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """``lang, source, term, n, lang_n``: occurrences of the terms that at least ``min_documents`` documents of a language hold."""
    counts = docs.mapInArrow(_counted, "lang string, source string, term string, n bigint, docs bigint")
    term = Window.partitionBy("lang", "term")
    each = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    each = each.select("lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"), F.sum("docs").over(term).alias("docs"))
    return each.where(F.col("docs") >= min_documents).drop("docs")


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share per billion, plus one."""
    wide = "decimal(30,0)"
    return F.lit(1) + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (n + 2).cast("decimal(20,0)"), (total + 2 * terms).cast(wide))


def runs(counts: np.ndarray, total: int, terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal counts starts, and its share per billion."""
    starts = np.flatnonzero(np.r_[True, counts[1:] != counts[:-1]][:len(counts)])
    values, which = np.unique(counts[starts], return_inverse=True)
    shares = np.array([1 + SCALE * (int(v) + 2) // (total + 2 * terms) for v in values], np.int64)
    return starts, shares[which]


def difference(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], terms: int) -> int:
    """The sum of ``f`` over all terms of two columns of runs."""
    starts = np.union1d(a[0], b[0])
    p, q = (x[1][np.searchsorted(x[0], starts, "right") - 1] for x in (a, b))
    return int(((p - q) ** 2 // (p + q) * np.diff(np.r_[starts, terms])).sum())


def _compared(block: pa.Table) -> pa.Table:
    """The difference of each two sources over the terms of one block."""
    lang, source = block.column("lang")[0].as_py(), block.column("source").to_numpy()
    names, group = np.unique(source.astype(object), return_inverse=True)
    has_term = block.column("term").is_valid().to_numpy()
    place = block.column("term").combine_chunks().dictionary_encode()
    size, place = len(place.dictionary), place.indices.fill_null(0).to_numpy()
    n, total, terms = (block.column(c).to_numpy() for c in ("n", "total", "terms"))
    heads = np.flatnonzero(~has_term)
    totals = dict(zip(group[heads].tolist(), zip(total[heads].tolist(), terms[heads].tolist())))
    by_group = np.argsort(group, kind="stable")
    by_group = np.split(by_group, np.flatnonzero(np.diff(group[by_group])) + 1)

    def column(rows: np.ndarray) -> np.ndarray:
        out, rows = np.zeros(size, np.int64), rows[has_term[rows]]
        out[place[rows]] = n[rows]
        return out

    # The sources with most terms have most runs, so equal counts of theirs go together first.
    order = np.arange(size)
    for rows in sorted(by_group, key=len)[-8:]:
        order = order[np.argsort(column(rows)[order], kind="stable")]
    columns = [runs(column(rows)[order], *totals[g]) if size else None for g, rows in enumerate(by_group)]
    pairs = [(a, b) for a in range(len(names)) for b in range(a)]
    found = [difference(columns[a], columns[b], size) if size else 0 for a, b in pairs]
    sides = [pa.array([names[p[i]] for p in pairs], pa.string()) for i in (0, 1)]
    return pa.table([pa.array([lang] * len(pairs), pa.string()), *sides, pa.array(found, pa.int64())], ["lang", "a", "b", "value"])


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                      min_documents: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source of a language apart.

    Rows of part ``pair`` give its difference from every other source of the language,
    largest first, and those of part ``term`` the ``top`` terms that it uses more than the
    language does.  Equal values are ranked by item.  A language with one source has no
    pairs; one without common terms has pairs with value 0.  A table without rows gives none."""
    word = lambda name: F.coalesce(quoted(name).cast("string"), F.lit(""))
    docs = docs.select(word(lang).alias("lang"), word(source).alias("source"), word(text).alias("text"))
    counts = stored(common_terms(docs, min_documents), "terms")
    langs = counts.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    groups = docs.select("lang", "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    groups = stored(groups.join(langs, "lang", "left").fillna(0), "sources")

    blocks = counts.count() // BLOCK_ROWS + 1
    heads = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), F.lit(0).cast("bigint").alias("n"), "total", "terms",
                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    rows = counts.select("lang", "source", "term", "n", F.lit(0).cast("bigint").alias("total"), F.lit(0).cast("bigint").alias("terms"),
                         F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block"))
    pairs = heads.unionByName(rows).groupBy("lang", "block").applyInArrow(_compared, "lang string, a string, b string, value bigint")
    pairs = pairs.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "value", F.expr("inline(array(struct(a as source, b as item), struct(b as source, a as item)))"))

    p, q = share(F.col("n"), F.col("total"), F.col("terms")), share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    terms = counts.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    terms = terms.withColumn("value", F.expr("(p - q) * (p - q) div (p + q)"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank")]
    return pairs.select(*columns("pair")).unionByName(terms.select(*columns("term")).where(F.col("rank") <= top))
