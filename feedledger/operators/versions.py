"""Every value that the publisher stated for a sample, and when it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedledger import spec
from feedledger.session import join_small


def _snapshots(files: DataFrame, firsts: DataFrame) -> DataFrame:
    """Each feed's files with valid rows in the order of their polls, numbered: feed_id, file_id, polled_at, place.

    Of files with equal poll times only the last landed counts, so redeliveries change nothing.
    """
    with_rows = join_small(files, firsts.select("file_id").distinct(), "file_id", "left_semi")
    same_poll = Window.partitionBy("feed_id", spec.POLL).orderBy(F.desc("landed_at"), F.desc("file_id"))
    last = with_rows.withColumn("_n", F.row_number().over(same_poll)).where("_n = 1")
    place = F.row_number().over(Window.partitionBy("feed_id").orderBy(spec.POLL)).alias("place")
    return last.select("feed_id", "file_id", F.col(spec.POLL).alias("polled_at"), place)


def sample_versions(files: DataFrame, firsts: DataFrame) -> DataFrame:
    """One row per feed, sample and longest run of snapshots that state the same concentration for it.

    ``firsts`` has each file's first row per key. A version holds from the poll of its first snapshot
    (``valid_from``) to that of the snapshot after it (``valid_to``), which revised the value or lacks
    the sample (``ended_by``). The versions that hold at the time of a poll are that poll's snapshot.
    """
    snapshots = _snapshots(files, firsts)
    stated = join_small(firsts.select("file_id", *spec.KEY, spec.VALUE), snapshots, "file_id")
    sample = ["feed_id", *spec.KEY]
    order = Window.partitionBy(*sample).orderBy("place")
    goes_on = (F.lag("place").over(order) == F.col("place") - 1) & F.lag(spec.VALUE).over(order).eqNullSafe(F.col(spec.VALUE))
    begun = stated.select("*", F.lead("place").over(order).alias("next_place"), F.when(goes_on, 0).otherwise(1).alias("begins"))
    numbered = begun.withColumn("version", F.sum("begins").over(order))
    versions = numbered.groupBy(*sample, "version").agg(
        F.min_by(spec.VALUE, "place").alias(spec.VALUE),
        F.min("polled_at").alias("valid_from"),
        F.count(F.lit(1)).alias("n_files"),
        F.max("place").alias("last"),
        F.max_by("next_place", "place").alias("next_place"),
    )
    after = snapshots.select("feed_id", (F.col("place") - 1).alias("last"), F.col("polled_at").alias("valid_to"))
    revised = F.when(F.col("next_place") == F.col("last") + 1, "revised").otherwise("withdrawn")
    return join_small(versions, after, ["feed_id", "last"], "left").select(
        *sample, spec.VALUE, "valid_from", "valid_to", "n_files", F.when(F.col("valid_to").isNotNull(), revised).alias("ended_by")
    )
