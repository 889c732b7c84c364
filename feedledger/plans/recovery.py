"""Recovering rejected samples whose only fault is their format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedledger import spec
from feedledger.functions import csv_text, parsing
from feedledger.operators import records
from feedledger.plans import ingest
from feedledger.sources.history import HistoryStore

RECOVERED, KNOWN, LOST = "recovered", "known", "lost"


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def mend_date(text: Column) -> Column:
    """White space around a date goes, and month/day/year becomes year-month-day."""
    return F.regexp_replace(_trimmed(text), r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", "$3-$1-$2")


def mend_value(text: Column) -> Column:
    """White space around a number goes, and so do commas before groups of three digits of its whole part."""
    grouped = r"^[+-]?[0-9]+(?:,[0-9]{3})+(?:[.eE][^,]*)?\z"
    return F.when(_trimmed(text).rlike(grouped), F.replace(_trimmed(text), F.lit(","), F.lit(""))).otherwise(_trimmed(text))


def mend_update_time(text: Column) -> Column:
    """White space around a time goes, and a time without a fraction of a second gets one of zero."""
    return F.regexp_replace(_trimmed(text), r"^([^.]*:[0-9]{2})\z", "$1.0")


_MEND = {spec.DATE: mend_date, spec.VALUE: mend_value, spec.UPDATED: mend_update_time}


def mended_headers(files: DataFrame) -> DataFrame:
    """The files, with the usual name for a concentration column that has its other name."""
    usual = dict(map(reversed, spec.FEED_HEADERS))[spec.VALUE]
    lacks = ~F.array_contains(csv_text.header_names(F.col("header")), usual)
    renamed = F.replace(F.col("header"), F.lit(spec.OTHER_VALUE_HEADER), F.lit(usual))
    return files.withColumn("header", F.when(lacks, renamed).otherwise(F.col("header")))


def read_again(files: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rejected records (file_id, record_no, record) as samples once mended, with ``usable`` if all checks pass.

    An update time in the hour that the spring clock change skips is taken as standard time.
    """
    again = records.classify_records(mended_headers(files), rejected.select("file_id", "record_no", "record"), _MEND)
    skipped = (F.col("reject_reason") == spec.REJECT_UPDATE_TIME) & F.col("local_time").isNotNull()
    standard = parsing.instant_at_offset(F.col("local_time"), F.lit(parsing.PACIFIC_STANDARD_MINUTES))
    usable = (F.col("reject_reason").isNull() | skipped) & ~F.isnan(spec.VALUE)
    again = again.withColumn("usable", F.coalesce(usable, F.lit(False))).withColumn(spec.UPDATED, F.coalesce(spec.UPDATED, standard))
    return again.select(*records.sample_columns(), "usable")


def repair_quarantine(
    store: HistoryStore, files: DataFrame, feed_records: DataFrame, read: ingest.ReadRecords | None = None
) -> DataFrame:
    """Add what can be recovered of all rejected records to the history; one row per rejected record.

    ``outcome`` is ``recovered`` for a sample that was added, ``known`` if the history or an earlier
    recovered record has its key, and ``lost`` if a check still fails or the value is NaN; lost records have
    no sample columns and stay in quarantine. The samples are published as one batch. A second
    run finds them in the history and adds none. ``read`` has the files' records, if they were read before.
    """
    work = store.staging_dir("repair")
    spark = store.spark
    rejects = read.rejects if read else records.quarantine_rejects(records.classify_records(files, feed_records))
    rejects.write.parquet(f"{work}/rejected")
    rejected = spark.read.parquet(f"{work}/rejected")
    again = read_again(files, rejected).join(files.select("file_id", "landed_at"), "file_id")
    usable = again.where("usable")
    # Only the keys in question are looked up in the history.
    stored = store.read().select(*spec.KEY).join(usable.select(*spec.KEY).distinct(), spec.KEY, "left_semi").withColumn("stored", F.lit(True))
    first = F.row_number().over(Window.partitionBy(*spec.KEY).orderBy("landed_at", "file_id", "record_no")) == 1
    outcome = F.when(first & F.col("stored").isNull(), RECOVERED).otherwise(KNOWN)
    judged = usable.join(stored, spec.KEY, "left").withColumn("outcome", outcome)
    judged = judged.select("file_id", "record_no", "outcome", *spec.HISTORY_COLUMNS)
    out = rejected.drop("record").join(judged, ["file_id", "record_no"], "left").withColumn("outcome", F.coalesce("outcome", F.lit(LOST)))
    out.select("file_id", "record_no", "reject_reason", "outcome", *spec.HISTORY_COLUMNS).write.parquet(f"{work}/outcomes")
    outcomes = spark.read.parquet(f"{work}/outcomes")
    recovered = outcomes.where(F.col("outcome") == RECOVERED)
    if not recovered.isEmpty():
        store.append(recovered, f"repair-{len(store.batch_names())}")
    return outcomes
