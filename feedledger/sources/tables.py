"""Reading the feed's Parquet tables from a folder, one file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedledger import spec
from feedledger.sources.storage import FileSystem

FEED_FILES = "feed_files"
FEED_RECORDS = "feed_records"
SAMPLE_HISTORY = "sample_history"
WATCH_COUNTIES = "watch_counties"
WATCH_PATHOGENS = "watch_pathogens"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def feed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED_FILES)


def feed_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED_RECORDS)


def sample_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history table with its fixed schema; empty where nothing has been stored yet."""
    path = table_path(folder, SAMPLE_HISTORY)
    if not FileSystem(spark, path).exists(path):
        return spark.createDataFrame([], spec.HISTORY_SCHEMA)
    df = read_table(spark, folder, SAMPLE_HISTORY)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in spec.HISTORY_SCHEMA])


def watch_counties(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WATCH_COUNTIES)


def watch_pathogens(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WATCH_PATHOGENS)
