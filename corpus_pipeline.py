"""Turns raw documents into a training corpus: one stage after the other, each written before the next.

Every stage takes (spark, docs, folder of tables) and returns what it keeps of ``docs``, with the same
columns; the last adds how often to take each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.llm import benchmark_leaks, language_id, mixing, near_duplicates, personal_data
from feedledger.llm.tables import bound_batches, read, stored, whole_rows

#: What it takes to overrule a document's language: the prediction's score, and characters of text.
SURE, JUDGED_CHARS = 1 - 1e-6, 200


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows of some ids. The ids are written first, so that few are broadcast."""
    dropped = stored(ids.select("doc_id").distinct(), "dropped-ids")
    return docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, fill in languages that are missing and correct wrong ones.

    A missing language stays so if the text is ambiguous or no document has a language to learn from.
    A given one yields only to a prediction that is sure, for a text of ``JUDGED_CHARS`` at least.
    """
    bound_batches(spark)
    worded = docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(worded.select("text", "lang", whole_rows(worded)), language_id.learn(docs), "lang", "row")
    clear = (F.col("lang_pred") != language_id.UNDETERMINED) & ~F.col("ambiguous")
    wrong = clear & (F.col("score") >= SURE) & (F.length("row.text") >= JUDGED_CHARS)
    lang = F.when(F.col("lang").isNull() & clear | wrong, F.col("lang_pred")).otherwise(F.col("lang"))
    return found.select(*(lang.alias(c) if c == "lang" else F.col("row").getField(c).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each class, once. Rows without an id stay."""
    classes = near_duplicates.near_duplicate_classes(docs)
    kept = _without(docs, classes.where("doc_id != class_id"))
    repeated = stored(kept.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    same = kept["doc_id"] == repeated["doc_id"]
    return kept.join(repeated, same, "left_anti").union(kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item. Items of a few words, which any text may have by chance, don't count."""
    return _without(docs, benchmark_leaks.find_leaks(docs, read(spark, sf_dir, "benchmark"), benchmark_leaks.ANSWER_WORDS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Say how often to take each document for the target mixture; each is taken once at least."""
    return mixing.sample(docs, keep_all=True)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data masking", mask_personal_data),
    ("mixing to target weights", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
