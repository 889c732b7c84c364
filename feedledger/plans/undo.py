"""Taking a bad snapshot file back out of the history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger import spec
from feedledger.operators import audit
from feedledger.plans import ingest
from feedledger.sources.history import HistoryStore


def equal_files(files: DataFrame, feed_records: DataFrame, file_id: int) -> list[int]:
    """A file and all files with the same header and records."""
    copies = audit.duplicate_files(files, feed_records)
    own = copies.where(F.col("file_id") == file_id).first()
    original = own["original_file_id"] if own else file_id
    return sorted({file_id, original, *(r["file_id"] for r in copies.where(F.col("original_file_id") == original).collect())})


def undo_load(
    store: HistoryStore, files: DataFrame, feed_records: DataFrame, file_id: int, read: ingest.ReadRecords | None = None
) -> DataFrame:
    """Make the history what it would be had a file and its copies never landed; the samples that changed.

    All other files are loaded anew into a history of their own, because they may now supply what the
    bad file did, or fail on it. The result then replaces the store's history in one step. Until then,
    and if the undo stops midway, readers see the old one. The bad files keep a row in the counts with
    status ``undone``, so no later load or backfill takes them in again. ``read`` has the files' records,
    if they were read before.
    """
    bad = equal_files(files, feed_records, file_id)
    before = store.read()
    others = HistoryStore(store.spark, store.staging_dir("undo"), base=store.base)
    ingest.backfill_snapshots(others, files.where(~F.col("file_id").isin(bad)), feed_records, read)
    after = others.read()
    zero = F.lit(0).cast("long")
    undone = store.spark.createDataFrame([(k,) for k in bad], "file_id long").select(
        F.lit(None).cast("long").alias("load_order"), "file_id", F.lit(spec.STATUS_UNDONE).alias("status"),
        *(zero.alias(c) for c in ("total", "errors", "skipped", "inserted", "rejected")),
    )
    names = {*store.batch_names(), *others.batch_names(), *map(str, bad)}
    store.replace(after, others.read_counts().unionByName(undone), others.read_rejects(), names)
    return changed_samples(before, store.read())


def changed_samples(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys whose stored row differs between two histories, with value and poll time in both."""
    rest = (spec.VALUE, spec.UPDATED, spec.POLL)
    old = before.select(*spec.KEY, F.struct(*rest).alias("old"))
    new = after.select(*spec.KEY, F.struct(*rest).alias("new"))
    both = old.join(new, spec.KEY, "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    return both.select(
        *spec.KEY,
        F.when(F.col("new").isNull(), "removed").otherwise("replaced").alias("effect"),
        F.col(f"old.{spec.VALUE}").alias("old_value"),
        F.col(f"new.{spec.VALUE}").alias("new_value"),
        F.col(f"old.{spec.POLL}").alias("old_poll_timestamp"),
        F.col(f"new.{spec.POLL}").alias("new_poll_timestamp"),
    )
