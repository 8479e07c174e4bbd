"""Quality rules from text statistics and from how often lines recur across documents.

A line that many different documents of one host share is page furniture, not
content.  Lines are normalised and hashed, the distinct documents that hold
each are counted per host, lines above the limit are removed, and a document
that loses most of its text that way is rejected.

Copies of one text must not make its lines look like furniture, so a family of
copies counts once.  Each document has a sketch, the smallest hashes of the word
pairs of its lines, and another of its rare lines alone.  Copies agree in nearly
all of the first.  So do pages that consist mostly of the same furniture, but
these have nothing in common in the second.  For each frequent line, documents
that are no copies of each other are picked until they exceed the limit.  This
goes on in small groups whose picks are then merged, so no line is too frequent
for one task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.columns import fresh, quoted, words_of
from logweave.session import cut_lineage

WINDOW = 8  # words in a window for the repetition count
SYMBOLS = "#*$%&|<>"
SKETCH = 64       # hashes in a document's sketch
LINE_SKETCH = 8   # hashes that a line adds to it at least; long lines add one more every so many word pairs
LINE_STEP = 16
SKETCHES = "array<struct<whole:array<int>,own:array<int>>>"
GROUP = 256       # documents of a line that are compared in one go


@dataclass(frozen=True)
class Limits:
    """When a document or line fails."""

    min_words: int = 20
    max_repeat_percent: int = 30
    line_documents: int = 20          # different documents of a host that may share a line
    copy_share: float = 0.85          # share of their word pairs that copies of a text have in common
    own_share: float = 0.05           # share of its characters from which a document's rare lines count as text of its own
    own_copy_share: float = 0.3       # share of the word pairs of their rare lines that copies have in common
    max_lost_share: float = 0.5       # share of its characters a document may lose with removed lines


def _normal(line: Column) -> Column:
    """Lower case, numbers as zero, no white space around: the form in which lines are compared."""
    return F.trim(F.regexp_replace(F.lower(line), "[0-9]+", "0"))


def _doubled(hashes: Column, span: int) -> Column:
    """Hashes of ``2 * span`` words in a row from those of ``span``; the last ones lack words."""
    return _once(hashes, lambda h: F.zip_with(
        h, F.slice(h, span + 1, F.greatest(F.size(h), F.lit(1))), lambda a, b: F.xxhash64(a, b)))


def window_hashes(words: Column, width: int) -> Column:
    """A hash of every ``width`` (a power of two) words in a row."""
    hashes, span = F.transform(words, lambda w: F.xxhash64(w)), 1
    while span < width:
        hashes, span = _doubled(hashes, span), 2 * span
    return _once(hashes, lambda h: F.slice(h, 1, F.greatest(F.size(h) - (width - 1), F.lit(0))))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more."""
    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["h"] == b["h"], F.lit(False))

    def starts(marked: Column) -> Column:
        found = F.filter(marked, lambda x, i: same(F.get(marked, i + 1), x) | same(F.get(marked, i - 1), x))
        return F.array_sort(F.transform(found, lambda x: x["i"]))

    def covered(s: Column) -> Column:
        steps = F.transform(s, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    marked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _once(_once(marked, starts), covered)


def with_text_statistics(docs: DataFrame, text: str, names: list[str], windows: str) -> DataFrame:
    """Add word count, word characters, symbols, repeated lines and repeated words, and the window hashes."""
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat = names
    body, words, lines = fresh(docs.select("*", *[F.lit(0).alias(n) for n in [*names, windows]]),
                               "body", "words", "lines")
    out = docs.withColumn(body, F.coalesce(quoted(text), F.lit("")))
    out = out.withColumn(words, words_of(F.col(body)))
    out = out.withColumn(lines, F.filter(F.split(F.col(body), "\n"), lambda x: F.rlike(x, F.lit(r"[^ \t-\r]"))))
    out = out.withColumns({
        n_words: F.size(words).cast("bigint"),
        word_chars: F.length(F.array_join(words, "")).cast("bigint"),
        n_symbols: F.regexp_count(F.col(body), F.lit(f"[{SYMBOLS}]")).cast("bigint"),
        n_dup_lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint"),
        windows: window_hashes(F.col(words), WINDOW),
    })
    repeats = F.when(F.size(F.array_distinct(windows)) < F.size(windows), _repeated_words(F.col(windows)))
    return out.withColumn(n_repeat, F.coalesce(repeats, F.lit(0)).cast("bigint")).drop(body, words, lines)


def _line_sketch(line: Column) -> Column:
    """The smallest hashes of the line's word pairs; of a single word, its own."""
    pairs = F.transform(window_hashes(words_of(line), 2), lambda h: F.shiftright(h, 32).cast("int"))
    some = _once(F.array_distinct(pairs), lambda p: F.slice(F.sort_array(p), 1, F.lit(LINE_SKETCH) + F.floor(F.size(p) / LINE_STEP).cast("int")))
    return _once(some, lambda p: F.when(F.size(p) > 0, p).otherwise(F.array(F.shiftright(F.xxhash64(line), 32).cast("int"))))


def _smallest(sketches: Column) -> Column:
    return F.slice(F.sort_array(F.array_distinct(F.flatten(sketches))), 1, SKETCH)


def _different(sketches: Column, limits: Limits) -> Column:
    """Sketches of documents that are no copies of each other, at most one more than a line may have."""
    def common(a: Column, b: Column, share: float, of: Callable[..., Column]) -> Column:
        return F.size(F.array_intersect(a, b)) >= share * of(F.size(a), F.size(b), F.lit(1))

    def copies(a: Column, b: Column) -> Column:
        neither = (F.size(a["own"]) == 0) & (F.size(b["own"]) == 0)
        alike = neither | common(a["own"], b["own"], limits.own_copy_share, lambda x, y, one: F.greatest(F.least(x, y), one))
        return common(a["whole"], b["whole"], limits.copy_share, F.greatest) & alike

    def add(picked: Column, new: Column) -> Column:
        done = (F.size(picked) > limits.line_documents) | F.exists(picked, lambda old: copies(old, new))
        return F.when(done, picked).otherwise(F.concat(picked, F.array(new)))

    return F.aggregate(F.sort_array(sketches), F.array().cast(SKETCHES), add)


def shared_lines(pieces: DataFrame, limits: Limits) -> DataFrame:
    """``host, line`` of the lines that more than ``line_documents`` different documents of the host hold."""
    frequent = cut_lineage(pieces.groupBy("host", "line").agg(F.sum("first").alias("n"))
                           .where(F.col("n") > limits.line_documents))
    most = frequent.agg(F.max("n")).first()[0] or 0
    rare = F.col("n").isNull()
    own = F.sum(F.when(rare, F.col("chars")).otherwise(0)) >= limits.own_share * F.sum("chars")
    held = (pieces.join(frequent, ["host", "line"], "left").groupBy("host", "text_key", "check_key")
            .agg(F.collect_set(F.when(~rare, F.struct("line", "n"))).alias("lines"), F.collect_set("sketch").alias("whole"),
                 F.collect_set(F.when(rare, F.col("sketch"))).alias("rare"), own.alias("own")).where(F.size("lines") > 0))
    sketch = F.struct(_smallest(F.col("whole")).alias("whole"),
                      F.when(F.col("own"), _smallest(F.col("rare"))).otherwise(F.array().cast("array<int>")).alias("own"))
    held = held.select("host", F.col("text_key").alias("at"), F.array(sketch).alias("sketches"), F.inline("lines"))
    # Groups get fewer from step to step, until each line has one.
    size = GROUP
    while True:
        groups = F.ceil(F.col("n") / size)
        held = (held.groupBy("host", "line", "n", F.pmod("at", groups).alias("at"))
                .agg(_different(F.flatten(F.collect_list("sketches")), limits).alias("sketches")))
        if size >= most:
            return held.where(F.size("sketches") > limits.line_documents).select("host", "line")
        held = held.withColumn("at", F.xxhash64("at"))
        size *= max(2, GROUP // (limits.line_documents + 1))


def quality_verdicts(docs: DataFrame, text: str = "text", host: str = "source",
                     limits: Limits = Limits()) -> DataFrame:
    """All columns of ``docs``, plus the text statistics, the base verdict, ``clean_text`` and ``kept``.

    Added columns: ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words`` (bigint), ``base_failed``, ``clean_text`` (the text without
    shared lines), ``n_lost_chars`` and ``kept``.  If ``docs`` has a column of
    such a name already, the added one gets a trailing underscore.

    A null text counts as empty and fails; it stays null in ``clean_text``.  A
    null host is a host of its own.  Repeated rows get equal verdicts.
    """
    names = fresh(docs, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                  "base_failed", "clean_text", "n_lost_chars", "kept")
    n_words, _, _, _, n_repeat, failed, clean, lost, kept = names
    windows, host_key, text_key, check_key = fresh(
        docs.select("*", *[F.lit(0).alias(n) for n in names]), "windows", "host_key", "text_key", "check_key")
    body = F.coalesce(quoted(text), F.lit(""))
    keys = {host_key: F.coalesce(quoted(host).cast("string"), F.lit("\x00")),
            text_key: F.xxhash64(body), check_key: F.xxhash64(body, F.lit("check"))}

    # A verdict depends on host and text alone, so equal texts of a host are judged once.
    lines = F.array_sort(F.transform(
        F.filter(F.transform(F.split("body", "\n"), _normal), lambda x: x != ""),
        lambda x: F.struct(F.xxhash64(x).alias("line"), F.length(x).alias("chars"), _line_sketch(x).alias("sketch"))))
    first = F.transform(F.col("lines"), lambda x, i: F.struct(
        x["line"].alias("line"), x["chars"].alias("chars"),
        F.coalesce(F.get(F.col("lines"), i - 1)["line"] != x["line"], F.lit(True)).cast("int").alias("first"),
        x["sketch"].alias("sketch")))
    judged = ["host", "text_key", "check_key"]
    pieces = (docs.select(*[c.alias(n) for n, c in zip(judged, keys.values())], body.alias("body"))
              .select(*judged, lines.alias("lines"))
              .select(*judged, F.inline(first)))
    pieces = cut_lineage(pieces)
    common = shared_lines(pieces, limits)
    found = (pieces.join(common, ["host", "line"]).groupBy(*judged)
             .agg(F.collect_set("line").alias("shared"), F.sum("chars").alias("chars"), F.sum("first").alias("firsts"))
             # Copies of a text add up here, so the sum is divided by how many copies there are.
             .withColumn("chars", (F.col("chars") * F.size("shared") / F.col("firsts")).cast("bigint")))

    out = docs.withColumns(keys)
    out = with_text_statistics(out, text, names[:5], windows).drop(windows)
    shared, chars = fresh(out, "shared", "chars")
    out = out.withColumn(chars, F.length(body))
    found = found.select(*[F.col(j).alias(k + "_r") for j, k in zip(judged, keys)],
                         F.col("shared").alias(shared), F.col("chars").alias(lost))
    out = out.join(found, [F.col(k) == F.col(k + "_r") for k in keys], "left").drop(*[k + "_r" for k in keys])
    left = F.array_join(F.filter(F.split(quoted(text), "\n"),
                                 lambda x: ~F.array_contains(F.col(shared), F.xxhash64(_normal(x)))), "\n")
    out = out.withColumns({clean: F.when(F.col(shared).isNull(), quoted(text)).otherwise(left),
                           lost: F.coalesce(F.col(lost), F.lit(0))})
    out = out.withColumn(failed, (F.col(n_words) < limits.min_words)
                         | (100 * F.col(n_repeat) > limits.max_repeat_percent * F.col(n_words)))
    return out.withColumn(kept, ~F.col(failed) & (F.col(lost) <= limits.max_lost_share * F.col(chars))
                          ).drop(shared, chars, *keys)
