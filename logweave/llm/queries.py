"""The training-text operators applied to whole tables of a folder.

Each function takes a session and the folder that holds the Parquet tables
``documents``, ``pages``, ``benchmark`` and ``labels``, and returns one row per document or
page.  The operators themselves, with their own outputs and parameters, are in
the modules next to this one.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import (
    byte_pairs, char_models, decontamination, divergence, line_frequency, main_text, pseudonyms, quality_model,
    repeated_spans, sharding, simhash, url_rules,
)

PSEUDONYM_KEY = "spark.logweave.pseudonymKey"  # session setting with the secret key of the pseudonyms
# Host, path and verdict of the crawl's address rules.
CRAWL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pseudonym_key(spark: SparkSession) -> str:
    """The session's secret key.  A session without one gets a random key of its own.

    Its pseudonyms cannot be reversed later, nor linked with those of other sessions."""
    if not spark.conf.get(PSEUDONYM_KEY, None):
        spark.conf.set(PSEUDONYM_KEY, secrets.token_hex(32))
    return spark.conf.get(PSEUDONYM_KEY)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, text, n_pseudonyms``: documents with personal values replaced by pseudonyms of the same format."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page_id, host, path, rule, verdict``: which pages the crawl rules let in."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, data_dir, "pages"), rules)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document, whether it passes the base rules, and whether it is kept."""
    found = line_frequency.quality_verdicts(table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        "kept", "n_lost_chars")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, fingerprint, component_id``: groups of near-equal documents."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def _held_out(key: Column, folds: int, fold: int) -> Column:
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(folds)) == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, bits, trusted``: models learn from two thirds, all documents are scored."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", _held_out(F.col("doc_id"), 3, 1))
    scored = char_models.learn_and_score(docs.withColumn("learn", ~F.col("held_out")), "learn")
    return scored.drop("learn", "lang")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``."""
    placed = sharding.shard_by_bytes(table(spark, data_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words lie in benchmark passages and of which items."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many bytes earlier documents hold already, and a digest of the rest."""
    found = repeated_spans.remove_repeats(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its number of tokens and digests of the tokens and of the text they decode to."""
    vocabulary = byte_pairs.read_vocabulary()
    docs = byte_pairs.encode(table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary).drop("text")
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return byte_pairs.decode(docs, vocabulary).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of each page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted``: quality of every document, learned from three quarters of the labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", _held_out(F.col("doc_id"), 4, 2))
    labels = table(spark, data_dir, "labels").where(~_held_out(F.col("doc_id"), 4, 2))
    scored = quality_model.score_quality(docs, quality_model.learn_quality(docs, labels, "doc_id", "quality"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """``lang, source, part, item, value, rank``: how much each source's words differ from other sources and its language."""
    return divergence.source_divergence(table(spark, data_dir, "documents"))
