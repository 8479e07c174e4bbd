"""Turns a table of raw web documents into tokenised training text.

The stages run one after another.  Each is written as Parquet and read again,
so a failed run loses one stage at most and every stage sees exactly what the
one before it kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import byte_pairs, decontamination, line_frequency, pseudonyms, simhash
from logweave.llm.queries import pseudonym_key, table
from logweave.session import work_path


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with another text, and ``n_chars`` to match where there is one."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules, and lines that many documents of a host share."""
    names = docs.columns
    judged = line_frequency.quality_verdicts(docs)
    clean, kept = _added(judged, names, "clean_text", "kept")
    return _with_text(judged.where(F.col(kept)), F.col(clean)).select(*names)


def _added(judged: DataFrame, names: list[str], *wanted: str) -> list[str]:
    """The columns that an operator added under these names, or under them with underscores."""
    own = [c for c in judged.columns if c not in names]
    return [next(c for c in own if c.rstrip("_") == w) for w in wanted]


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group whose SimHash fingerprints link up."""
    return simhash.drop_near_duplicates(docs).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    found = decontamination.find_benchmark_passages(docs, table(spark, sf_dir, "benchmark"))
    hits, = _added(found, docs.columns, "hit_words")
    return found.where(F.size(hits) == 0).select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives personal values in the texts pseudonyms of the same format."""
    found = pseudonyms.pseudonymise(docs, pseudonym_key(spark))
    return _with_text(found, F.col("text")).select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their ``ids``, ``n_tokens``, and whether the tokens decode to the text again (``round_trip``)."""
    vocabulary = byte_pairs.read_vocabulary()
    coded = byte_pairs.encode(docs.select(F.struct(*docs.columns).alias("doc"), "text"), vocabulary)
    back = byte_pairs.decode(coded, vocabulary, text="decoded")
    added = {"ids": F.col("ids"), "n_tokens": F.size("ids").cast("bigint"),
             "round_trip": F.col("decoded") == F.coalesce("text", F.lit(""))}
    return back.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c not in added],
                       *[c.alias(n) for n, c in added.items()])


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's ``documents`` and returns the last one's table."""
    docs = table(spark, sf_dir, "documents")
    folder = work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
