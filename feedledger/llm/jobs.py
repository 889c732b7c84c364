"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.llm import benchmark_leaks as leaks
from feedledger.llm import language_id, language_model, mixing, near_duplicates, page_text, personal_data, quality_rules, ranked_search, span_hashes
from feedledger.llm.tables import fold, read


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(read(spark, sf_dir, "documents"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from four fifths of them."""
    documents = read(spark, sf_dir, "documents").select(
        "doc_id",
        "text",
        (fold(F.col("doc_id"), 5) == 1).alias("held_out"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(16)) == 0).alias("tuned"),
    )
    return language_model.score_documents(documents)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    documents = read(spark, sf_dir, "documents").select("doc_id", "text", "lang", (fold(F.col("doc_id"), 4) == 2).alias("held_out"))
    return language_id.identify(documents, language_id.learn(documents.where("not held_out")), "doc_id", "held_out")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document, before and after an edit."""
    return span_hashes.fingerprint_documents(read(spark, sf_dir, "documents"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal_data.find_personal_data(read(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The benchmark items that each document holds."""
    return leaks.find_leaks(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.main_text(read(spark, sf_dir, "pages"))


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often to take every document for a mixture with tempered sources, languages and topics."""
    documents = read(spark, sf_dir, "documents")
    columns = ["doc_id", "source", "lang", "topic", "n_tokens", "expected", "copies"]
    return mixing.sample(documents.select("doc_id", "text", "lang", "source")).select(*columns)


def best_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return ranked_search.search(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of every document and whether to keep it, given how its host does."""
    return quality_rules.judge(read(spark, sf_dir, "documents"))
