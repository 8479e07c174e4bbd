"""Language identification with one character language model per language.

Each model is an interpolated Kneser-Ney model of the letters inside words,
with a blank on either side of a word.  Spark counts the letter n-grams over
every labelled document, first as distinct words and then as their n-grams, and
keeps all of them.  The models are tables, and they are applied by joins to the
distinct words of the texts, so their size is not bound by any one machine.

A text gets the language whose model needs the fewest bits per letter.  It is
marked as not trusted when even that model needs more bits than nearly all
labelled texts of its language do.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.columns import fresh, quoted, stored

ORDER = 5                      # letters in the longest n-gram
DISCOUNT = 0.75
TRUSTED_SHARE = 0.995          # share of a language's labelled texts within its limit
COMMON_WORDS = 200_000         # words whose bits every worker holds; all others are joined
SMALL_TABLE = 5_000_000        # bits of n-grams up to which their table is sent whole, so that words need no shuffle
HELD_WORDS = 300_000           # words that a worker counts before it passes them on
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


@dataclass(eq=False)
class LanguageModels:
    """The words of each language's labelled texts with their counts, and the most bits a trusted text needs."""

    languages: list[str]
    words: DataFrame
    limits: dict[str, float] = field(default_factory=dict)


def word_counts(docs: DataFrame, text: Column, lang: Column) -> DataFrame:
    """``lang, word, n``: how often each word occurs in the texts of each language, null among them."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str | None, Counter] = {}

        def counts() -> Iterator[pa.RecordBatch]:
            for name, words in seen.items():
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(words), pa.string()), pa.array(words, pa.string()),
                                                  pa.array(words.values(), pa.int64())], ["lang", "word", "n"])
            seen.clear()

        for batch in batches:
            for name, body in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                seen.setdefault(name, Counter()).update(WORD.findall(body.lower()))
                if sum(map(len, seen.values())) > HELD_WORDS:
                    yield from counts()
        yield from counts()

    return (docs.select(lang.cast("string").alias("lang"), text.alias("text")).where(F.col("text").isNotNull())
            .mapInArrow(counted, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n")))


def _grams(word: Column) -> Column:
    """The n-gram that ends at each letter and at the closing blank, filled up where the word starts later."""
    padded = F.concat(F.lit("\0" * (ORDER - 2) + " "), word, F.lit(" "))
    return F.transform(F.sequence(F.lit(1), F.length(word) + 1), lambda at: F.substr(padded, at, F.lit(ORDER)))


def gram_bits(words: DataFrame, languages: list[str]) -> DataFrame:
    """``gram`` and a column of bits per language (``b0``, ``b1``, ...) for each n-gram of ``words``.

    Words without a language count for no model; they only ask for their n-grams' bits.
    """
    each = range(len(languages))
    level = words.select("lang", "n", F.explode(_grams(F.col("word"))).alias("gram")).groupBy("gram").agg(*[
        F.sum(F.when(F.col("lang") == name, F.col("n")).otherwise(0)).cast("double").alias(f"n{i}") for i, name in enumerate(languages)])
    levels = [stored(level, "grams")]
    while len(levels) < ORDER:  # how many different letters (or word starts) come before the shorter n-gram
        shorter = levels[-1].groupBy(F.substring("gram", 2, ORDER).alias("gram"))
        levels.append(stored(shorter.agg(*[F.sum((F.col(f"n{i}") > 0).cast("double")).alias(f"n{i}") for i in each]), "grams"))
    letters = levels[-1].agg(*[F.sum((F.col(f"n{i}") > 0).cast("int")) for i in each]).first()
    known = None
    for order, level in enumerate(reversed(levels), 1):
        if known is None:
            level = level.withColumns({f"p{i}": F.lit(1 / ((letters[i] or 0) + 1)) for i in each})
        else:
            level = level.join(known.withColumnRenamed("gram", "end"), F.substring("gram", 2, ORDER) == F.col("end"))
        same = Window.partitionBy(F.substring("gram", 1, order - 1))
        level = level.withColumns({f"t{i}": F.sum(f"n{i}").over(same) for i in each} | {
            f"d{i}": F.sum(F.least(F.col(f"n{i}"), F.lit(DISCOUNT))).over(same) for i in each})
        known = level.select("gram", *[F.when(F.col(f"t{i}") > 0, (
            F.greatest(F.col(f"n{i}") - DISCOUNT, F.lit(0.0)) + F.col(f"d{i}") * F.col(f"p{i}")) / F.col(f"t{i}")
        ).otherwise(F.col(f"p{i}")).alias(f"p{i}") for i in each])
    return known.select("gram", *[(-F.log2(f"p{i}")).alias(f"b{i}") for i in each])


def word_bits(words: DataFrame, languages: list[str]) -> DataFrame:
    """``word, n, bits``: each word's count and its bits in every language."""
    each = range(len(languages))
    distinct = words.groupBy("word").agg(F.sum("n").alias("n"))
    grams = stored(gram_bits(words, languages), "grams")
    if grams.count() * len(languages) <= SMALL_TABLE:
        grams = F.broadcast(grams)
    return (distinct.select("word", "n", F.explode(_grams(F.col("word"))).alias("gram")).join(grams, "gram")
            .groupBy("word", "n").agg(*[F.sum(f"b{i}").alias(f"b{i}") for i in each])
            .select("word", "n", F.array(*[f"b{i}" for i in each]).alias("bits")))


@dataclass(eq=False)
class CommonWords:
    """Bits of the most frequent words: a row for each, with its letters and closing blank in the last column."""

    words: pa.Array
    table: np.ndarray


@lru_cache(maxsize=1)
def places_of(common: CommonWords) -> dict[str, int]:
    """Each word's row, which a worker keeps from task to task."""
    return {w: i for i, w in enumerate(common.words.to_pylist())}


def _scored(docs: DataFrame, words: DataFrame, languages: list[str], text: str, names: list[str]) -> DataFrame:
    """``docs`` plus the columns ``names``: language, score and bits.  ``words`` holds all words of the texts."""
    if not languages:
        return docs.withColumns({names[0]: F.lit("und"), names[1]: F.lit(0.0), names[2]: F.lit(None).cast("double")})
    bits = stored(word_bits(words, languages), "words")
    best = bits.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow().combine_chunks()
    known = best["word"].combine_chunks() if len(best) else pa.array([], pa.string())
    table = np.array(best["bits"].to_pylist(), float).reshape(len(best), len(languages))
    table = np.column_stack([table, np.array([len(w) + 1.0 for w in known.to_pylist()])])
    shared = docs.sparkSession.sparkContext.broadcast(CommonWords(known, table))

    @F.arrow_udf("struct<sums:array<double>,letters:double,others:array<string>>")
    def summed(texts: pa.Array) -> pa.Array:
        place, rows = places_of(shared.value), shared.value.table
        out = []
        for body in texts.to_pylist():
            found = WORD.findall(body.lower())
            at = [place.get(w, -1) for w in found]
            others = [w for w, i in zip(found, at) if i < 0] if -1 in at else []
            sums = rows[[i for i in at if i >= 0] if others else at].sum(0) if len(others) < len(at) else np.zeros(rows.shape[1])
            out.append({"sums": sums[:-1].tolist(), "letters": sums[-1] + sum(len(w) + 1 for w in others), "others": others})
        return pa.array(out, pa.struct([("sums", pa.list_(pa.float64())), ("letters", pa.float64()), ("others", pa.list_(pa.string()))]))

    # A score depends on the text alone, so equal texts share theirs.
    body, keys = F.coalesce(quoted(text), F.lit("")), fresh(docs, "text_key", "check_key")
    key_of = dict(zip(keys, (F.xxhash64(body), F.xxhash64(body, F.lit("check")))))
    right = [k + "_r" for k in keys]
    parts = docs.select(*[c.alias(k) for k, c in zip(right, key_of.values())], summed(body).alias("part"))
    parts = stored(parts.select(*right, "part.*"), "texts").dropDuplicates(right)
    each = range(len(languages))
    rest = (parts.select(*right, F.explode("others").alias("word")).groupBy(*right, "word").agg(F.count(F.lit(1)).alias("times"))
            .join(bits.select("word", "bits"), "word").groupBy(*right)
            .agg(F.array(*[F.sum(F.col("bits")[i] * F.col("times")) for i in each]).alias("rest")))
    total = F.when(F.col("rest").isNull(), F.col("sums")).otherwise(F.zip_with("sums", "rest", lambda a, b: a + b))
    mean = parts.join(rest, right, "left").where(F.col("letters") > 0).select(
        *right, F.transform(total, lambda x: x / F.col("letters")).alias("mean")).withColumn("low", F.array_min("mean"))
    lang, score, low = fresh(docs.select("*", *[F.lit(0).alias(k) for k in keys]), "lang_found", "score_found", "low_found")
    found = mean.select(
        *right, F.element_at(F.array(*map(F.lit, languages)), F.array_position("mean", F.col("low")).cast("int")).alias(lang),
        (1 / F.aggregate("mean", F.lit(0.0), lambda a, b: a + F.pow(F.lit(2.0), F.col("low") - b))).alias(score), F.col("low").alias(low))
    out = docs.withColumns(key_of).join(found, [F.col(k) == F.col(r) for k, r in zip(keys, right)], "left")
    return out.withColumns({names[0]: F.coalesce(lang, F.lit("und")), names[1]: F.coalesce(score, F.lit(0.0)), names[2]: F.col(low)}
                           ).drop(*keys, *right, lang, score, low)


def _limits(scored: DataFrame, lang: Column, names: list[str]) -> dict[str, float]:
    """The bits within which nearly all rightly recognised texts of each language stay."""
    right = scored.where((lang == F.col(names[0])) & F.col(names[2]).isNotNull())
    return dict(right.groupBy(F.col(names[0])).agg(F.percentile_approx(names[2], TRUSTED_SHARE)).collect())


def _trusted(limits: dict[str, float], names: list[str]) -> Column:
    """Whether the bits are within the limit; never so for a language that no labelled text was recognised as."""
    within = F.lit(False)
    for name, limit in limits.items():
        within = within | ((F.col(names[0]) == name) & (F.col(names[2]) <= limit))
    return F.coalesce(within, F.lit(False))


def _learned(words: DataFrame) -> list[str]:
    return sorted(r[0] for r in words.where(F.col("lang").isNotNull()).select("lang").distinct().collect())


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModels:
    """Models of all languages in ``lang``, and their limits for rejection, from every labelled document.

    Without labelled documents that have letters there are no models, and every text is ``und``.
    """
    labelled = docs.where(quoted(lang).isNotNull()).select(quoted(text).alias("text"), quoted(lang).cast("string").alias("lang"))
    words = stored(word_counts(labelled, F.col("text"), F.col("lang")), "counts")
    models = LanguageModels(_learned(words), words)
    names = ["lang_pred", "score", "bits"]
    models.limits = _limits(_scored(labelled, words, models.languages, "text", names), F.col("lang"), names)
    return models


def score_languages(docs: DataFrame, models: LanguageModels, text: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred, score, bits, trusted`` (with a trailing underscore where the name is taken).

    ``lang_pred`` is the language with the fewest bits per letter, ``score``
    its share of the likelihoods per letter (0 to 1), and ``trusted`` whether
    ``bits`` is within the language's limit.  A null text, or one without
    letters, gets ``und``, 0, null and false.  Equal bits go to the language
    that comes first by name.
    """
    names = fresh(docs, "lang_pred", "score", "bits", "trusted")
    words = stored(models.words.unionByName(word_counts(docs, quoted(text), F.lit(None))), "counts")
    return _scored(docs, words, models.languages, text, names).withColumn(names[3], _trusted(models.limits, names))


def learn_and_score(docs: DataFrame, learn: str, text: str = "text", lang: str = "lang") -> DataFrame:
    """As :func:`score_languages`, with models of those ``docs`` where ``learn`` is true; each text is scored once.

    The text itself is left out.
    """
    names = fresh(docs, "lang_pred", "score", "bits", "trusted")
    label = F.when(quoted(learn), quoted(lang).cast("string"))
    words = stored(word_counts(docs, quoted(text), label), "counts")
    scored = stored(_scored(docs, words, _learned(words), text, names).drop(text), "scored")
    return scored.withColumn(names[3], _trusted(_limits(scored, label, names), names))
