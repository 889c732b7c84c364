"""Reading corpus tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.session import new_work_dir


# Rows that a Python worker gets at once. Texts can be long, so this is well below Spark's default.
BATCH_ROWS = 2000


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's rows per Arrow batch to ``BATCH_ROWS``, which bounds the workers' memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the session's shared one and read it back.

    Later steps no longer depend on the executors that computed it, and Spark knows its size
    when it chooses how to join it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` parts a document falls in, by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def whole_rows(df: DataFrame) -> Column:
    """All columns of ``df`` in one, ``row``, so that no added column can clash with theirs."""
    return F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row")
