"""Loading landed snapshots into the history, first write wins.

A load of one file validates its records, quarantines the rejects, keeps the first valid row
per key (``record_no`` order), drops keys already stored, and appends the rest as one batch.
The rows to insert are written to staging first; their count and NaN check are read back
from the staged files, so counts never depend on a plan re-run after the append. A batch with
a NaN concentration on a new key fails as a whole and stores nothing, as a ``NOT NULL``
history must. Rejects, counts and rows are published together by one rename.

Counting queries (``ingest_counts``, ``blocking_rows``) take every file alone against the
stored history in one set-based pass, without loading anything.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feedledger import spec
from feedledger.operators import audit, dedup, records
from feedledger.session import BROADCAST_MAX_ROWS, join_small, materialize_small, with_landing_order
from feedledger.sources.history import QUARANTINE_SCHEMA, HistoryStore, as_history, kind_dir


# A backfill writes a file's rows in so many parts at most, or in more if it has over ``PART_ROWS`` records for each.
BATCH_PARTS = 4
PART_ROWS = 2_000_000


class ReadRecords(NamedTuple):
    """Landed records once read: valid ones as samples, the others with their text and reason."""

    samples: DataFrame
    rejects: DataFrame


def read_records(files: DataFrame, feed_records: DataFrame, path: str) -> ReadRecords:
    """Read all records of ``files`` once and keep the outcome in ``path``, a new folder.

    Samples and rejects lie in one table: a folder for each would have every task sort its records.
    """
    classified = records.classify_records(files, feed_records)
    rejected = F.col("reject_reason").isNotNull()
    classified.select(
        *records.sample_columns(), F.when(rejected, F.col("record")).alias("record"), "reject_reason"
    ).write.parquet(path)
    kept = files.sparkSession.read.parquet(path)
    return ReadRecords(kept.where(~rejected).drop("record", "reject_reason"), kept.where(rejected).select(*QUARANTINE_SCHEMA.names))


def _counts_frame(spark: SparkSession, row: dict) -> DataFrame:
    return spark.createDataFrame([Row(**{f.name: row[f.name] for f in spec.COUNTS_SCHEMA})], spec.COUNTS_SCHEMA)


def load_file(
    store: HistoryStore,
    files: DataFrame,
    feed_records: DataFrame,
    file_id: int,
    load_order: int,
    batch: str | None = None,
) -> dict:
    """Load one landed file into ``store``; returns its counts row as a dict.

    Reading the file's header decides how its records bind. A file whose header lacks a
    required column (or repeats one) is a ``header_error``: all its records go to quarantine
    and nothing is stored. A file that is loaded already inserts nothing and skips all its valid
    rows. A file that failed is judged again against the current history. A file that hasn't landed
    is an error, and leaves no trace that could block its load later.
    """
    spark = store.spark
    batch = batch or str(file_id)
    retried = False
    if store.has_batch(batch):
        recorded = store.read_counts().filter(F.col("file_id") == file_id).first()
        if recorded is not None and recorded["status"] != spec.STATUS_FAILED:
            return recorded.asDict() | {"inserted": 0, "skipped": recorded["total"]}
        retried = recorded is not None
        batch += ".retried" if retried else ""
    one_file = files.filter(F.col("file_id") == file_id)
    its_records = feed_records.filter(F.col("file_id") == file_id)
    classified = records.classify_records(one_file, its_records)
    layout = records.file_layouts(one_file).select("ok").first()
    if layout is None:
        raise ValueError(f"file {file_id} has not landed")
    header_ok = bool(layout["ok"])

    # One pass over the file's records writes what it adds: samples that aren't stored yet, and rejects.
    staging = store.stage(batch, None)
    split_dir = f"{staging}/_classified"
    n_records = its_records.count()
    if header_ok:
        judged = _keyed(classified)
        if n_records <= BROADCAST_MAX_ROWS:
            # The keys of a small file are sent to the history, which stays where it is.
            judged.write.parquet(f"{split_dir}/judged")
            judged = spark.read.parquet(f"{split_dir}/judged")
            fresh = dedup.new_rows(judged.where("rejected is null").drop("rejected"), store.read(), n_records)
            firsts = dedup.first_per_key(fresh, F.col("record_no"))
            added = firsts.unionByName(judged.where("rejected is not null"), allowMissingColumns=True)
        else:
            added = dedup.first_unstored(judged, store.read(), "rejected")
        added = added.select(*spec.HISTORY_COLUMNS, "rejected.*", F.col("rejected").isNull().alias("valid"))
        added.write.partitionBy("valid").parquet(f"{split_dir}/added")
    else:
        records.quarantine_rejects(classified).write.parquet(f"{split_dir}/added/valid=false")
    rejects_dir = kind_dir(staging, "rejects")
    if store.fs.exists(f"{split_dir}/added/valid=false"):
        store.fs.rename(f"{split_dir}/added/valid=false", rejects_dir)
    else:
        spark.createDataFrame([], QUARANTINE_SCHEMA).write.parquet(rejects_dir)
    rejected = spark.read.schema(QUARANTINE_SCHEMA).parquet(rejects_dir).count()
    counts = {
        "load_order": load_order,
        "file_id": file_id,
        "errors": 0,
        "rejected": rejected,
    }
    if not header_ok:
        counts.update(status=spec.STATUS_HEADER_ERROR, total=0, skipped=0, inserted=0)
        store.fs.delete(split_dir)
        store.publish(staging, batch, _counts_frame(spark, counts))
        return counts

    total = n_records - rejected
    n_new = n_nan = 0
    new_dir = f"{split_dir}/added/valid=true"
    if store.fs.exists(new_dir):
        staged = spark.read.schema(spec.HISTORY_SCHEMA).parquet(new_dir)
        check = staged.agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.isnan(spec.VALUE)).alias("nan")
        ).first()
        n_new, n_nan = int(check["n"]), int(check["nan"])
        _require_storable(store, staged, staging)
    counts.update(total=total, skipped=total - n_new)
    if n_nan > 0:
        counts.update(status=spec.STATUS_FAILED, inserted=0)
    else:
        counts.update(status=spec.STATUS_LOADED, inserted=n_new)
        if n_new:
            store.fs.rename(new_dir, kind_dir(staging, "rows"))
    store.fs.delete(split_dir)
    if retried and n_nan > 0:
        store.discard(staging)
        return counts
    if retried:
        store.fs.delete(rejects_dir)  # the failed load published the same ones
    store.publish(staging, batch, _counts_frame(spark, counts))
    return counts


def _keyed(classified: DataFrame) -> DataFrame:
    """Classified records as samples; a reject has no key, but its place, text and reason in ``rejected``."""
    reject = F.col("reject_reason").isNotNull()
    return classified.select(
        *[F.when(~reject, c).alias(n) for c, n in zip(records.key_expressions(), spec.KEY)],
        spec.VALUE, spec.UPDATED, F.col(spec.POLL).cast("long").alias(spec.POLL), "record_no",
        F.when(reject, F.struct(*QUARANTINE_SCHEMA.names)).alias("rejected"),
    )


def _require_storable(store: HistoryStore, staged: DataFrame, staging: str) -> None:
    """Abort the load, publishing nothing, when staged rows break a history constraint.

    A NaN concentration is not checked here: it fails the load with status ``failed``.
    """
    broken = audit.failed_checks(staged, skip=("nan_concentration",))
    if broken:
        store.discard(staging)
        raise ValueError(f"load aborted, staged rows fail history checks: {', '.join(broken)}")


def first_file(files: DataFrame, last: bool = False) -> tuple[int, int]:
    """The ``(file_id, load_order)`` of the first (or last) landed file."""
    ordered = with_landing_order(files).select("file_id", "load_order")
    row = ordered.orderBy(F.col("load_order").desc() if last else F.col("load_order")).first()
    return int(row["file_id"]), int(row["load_order"])


def ingest_snapshot(
    store: HistoryStore, files: DataFrame, feed_records: DataFrame, file_id: int | None = None
) -> DataFrame:
    """Load one landed file (by default the first in landing order); its counts and status."""
    if file_id is None:
        file_id, load_order = first_file(files)
    else:
        numbered = with_landing_order(files).filter(F.col("file_id") == file_id).first()
        load_order = int(numbered["load_order"])
    counts = load_file(store, files, feed_records, file_id, load_order)
    return _counts_frame(store.spark, counts).drop("load_order")


def landing_sequence(files: DataFrame) -> list[tuple[int, int]]:
    """File ids with their load order, in landing order: the schedule of a sequential backfill.

    One entry per landed file (file metadata, not records) drives the loop; each step is a
    distributed load of one file.
    """
    ordered = with_landing_order(files).select("file_id", "load_order").orderBy("load_order")
    return [(int(r["file_id"]), int(r["load_order"])) for r in ordered.toLocalIterator()]


def backfill_snapshots(
    store: HistoryStore, files: DataFrame, feed_records: DataFrame, read: ReadRecords | None = None
) -> DataFrame:
    """Load every landed file in landing order, each against the history the earlier ones left.

    The outcome of every file is computed set-based, in a few passes over all records rather
    than one load per file (see :func:`plan_backfill`); each file is then published as its own
    batch, in landing order. Files already published in ``store`` are left as they are and the
    rest are computed against the history they left, so a stopped backfill resumes at the first
    unpublished file with the same result. ``read`` has the records of these files, and maybe of
    others, if they were read before. Returns the per-file counts table.
    """
    spark = store.spark
    numbered = with_landing_order(files)
    published = {int(name) for name in store.batch_names() if name.isdigit()}
    pending = numbered.filter(~F.col("file_id").isin(list(published))) if published else numbered
    if pending.limit(1).count() == 0:
        return store.read_counts()
    work = store.staging_dir("backfill")
    plan_backfill(store, pending, feed_records, work, read)
    order = (
        spark.read.parquet(f"{work}/counts").select("file_id", "load_order").orderBy("load_order")
    )
    for row in order.toLocalIterator():
        file_id = int(row["file_id"])
        batch_dir = f"{work}/batches/{file_id}"
        store.fs.mkdirs(batch_dir)
        for kind in ("rows", "rejects", "counts"):
            part = f"{work}/{kind}/batch={file_id}"
            if store.fs.exists(part):
                store.fs.rename(part, kind_dir(batch_dir, kind))
        store.publish(batch_dir, str(file_id))
    store.fs.delete(work)
    return store.read_counts()


def plan_backfill(
    store: HistoryStore, numbered: DataFrame, feed_records: DataFrame, work: str, read: ReadRecords | None = None
) -> None:
    """Compute a sequential backfill of ``numbered`` files set-based, writing its outputs to ``work``.

    Loading files one by one, a file fails exactly when a key that no earlier *loaded* file
    stored has a NaN first row in it. Failures only grow as more files fail, so starting from
    "no file fails" and leaving the failed files out reaches the sequential outcome. The first
    round is one first-per-key aggregate over all records; each later one looks only at keys that
    a failed file was first to have. The number of rounds is the length of the longest failure
    cascade plus one.

    Writes, partitioned by ``file_id``: ``rows`` (samples to insert), ``rejects`` and ``counts``.
    """
    spark = store.spark
    history_keys = store.read().select(*spec.KEY)
    file_ids = numbered.select("file_id")
    its_records = join_small(feed_records, file_ids, "file_id", "left_semi")
    by_file = F.col("file_id").alias("batch")
    if read is None:
        read = read_records(numbered, its_records, f"{work}/_read")
    staged_rejects = join_small(read.rejects, file_ids, "file_id", "left_semi")
    parts = F.greatest(F.lit(BATCH_PARTS), F.ceil(F.count(F.lit(1)) / PART_ROWS)).cast("int")
    parts = materialize_small(its_records.groupBy(by_file).agg(parts.alias("parts")))
    _write_batches(staged_rejects.select("*", by_file), parts, "record_no", f"{work}/rejects")
    valid = join_small(read.samples, numbered.select("file_id", "load_order"), "file_id")
    packed = dedup.packed_order_fits(its_records, numbered.count())
    n_rows = its_records.count()

    failed: list[int] = []
    # The first rows per key are written once a round; the NaN check, the final rows and the counts
    # of failed files all read that copy instead of re-aggregating.
    rounds = [f"{work}/firsts-0"]
    dedup.first_of_files(valid, numbered, packed, n_rows).write.parquet(rounds[0])
    while True:
        firsts = spark.read.parquet(rounds[-1])
        fresh = firsts.join(history_keys, spec.KEY, "left_anti")
        newly = [int(r[0]) for r in fresh.filter(F.isnan(spec.VALUE)).select("file_id").distinct().collect()]
        if not newly:
            break
        failed.extend(newly)
        # Only keys that a failed file was first to have get another first row.
        gone = F.col("file_id").isin(newly)
        others = valid.filter(~F.col("file_id").isin(failed)).join(firsts.filter(gone).select(*spec.KEY), spec.KEY, "left_semi")
        rounds.append(f"{work}/firsts-{len(rounds)}")
        firsts.filter(~gone).unionByName(dedup.first_of_files(others, numbered, packed, n_rows).select(*firsts.columns)).write.parquet(rounds[-1])

    _write_batches(fresh.select(by_file, *spec.HISTORY_COLUMNS), parts, spec.SITE, f"{work}/rows")
    inserted = (
        spark.read.schema("batch string").parquet(f"{work}/rows")
        .groupBy(F.col("batch").cast("long").alias("file_id"))
        .agg(F.count(F.lit(1)).alias("n_new"))
    )

    # Keys a failed file would have added: not stored before it and first loaded (if at all) after it.
    failed_new = None
    if failed:
        failed_keys = valid.filter(F.col("file_id").isin(failed)).select("file_id", "load_order", *spec.KEY).distinct()
        failed_keys = failed_keys.join(history_keys, spec.KEY, "left_anti")
        loaded_first = firsts.select(*spec.KEY, F.col("load_order").alias("loaded_order"))
        failed_new = (
            failed_keys.join(loaded_first, spec.KEY, "left")
            .filter(F.col("loaded_order").isNull() | (F.col("loaded_order") > F.col("load_order")))
            .groupBy("file_id")
            .agg(F.count(F.lit(1)).alias("n_new"))
        )
        inserted = inserted.unionByName(failed_new)

    layout = records.file_layouts(numbered).select("file_id", "ok")
    per_file = (
        valid.groupBy("file_id").agg(F.count(F.lit(1)).alias("total"))
        .join(staged_rejects.groupBy("file_id").agg(F.count(F.lit(1)).alias("rejected")), "file_id", "full_outer")
    )
    status = (
        F.when(~F.col("ok"), F.lit(spec.STATUS_HEADER_ERROR))
        .when(F.col("file_id").isin(failed) if failed else F.lit(False), F.lit(spec.STATUS_FAILED))
        .otherwise(F.lit(spec.STATUS_LOADED))
    )
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    n_new = F.coalesce(F.col("n_new"), F.lit(0)).cast("long")
    counts = (
        numbered.select("file_id", "load_order")
        .join(layout, "file_id", "left")
        .join(per_file, "file_id", "left")
        .join(inserted, "file_id", "left")
        .select(
            "file_id",
            F.col("load_order").cast("long"),
            status.alias("status"),
            total.alias("total"),
            F.lit(0).cast("long").alias("errors"),
            (total - n_new).alias("skipped"),
            F.when(status == spec.STATUS_LOADED, n_new).otherwise(F.lit(0).cast("long")).alias("inserted"),
            F.coalesce(F.col("rejected"), F.lit(0)).cast("long").alias("rejected"),
        )
    )
    counts = counts.select(
        "file_id", *[F.col(f.name).cast(f.dataType) for f in spec.COUNTS_SCHEMA if f.name != "file_id"]
    )
    _write_batches(counts.select("*", by_file), parts, "file_id", f"{work}/counts")
    for path in (f"{work}/_read", *rounds):
        store.fs.delete(path)


def _write_batches(rows: DataFrame, parts: DataFrame, spread: str, path: str) -> None:
    """Write ``rows`` in a folder for each ``batch``, of as many files at most as ``parts`` says."""
    part = F.pmod(F.hash(spread), F.coalesce("parts", F.lit(BATCH_PARTS)))
    spread_out = join_small(rows, parts, "batch", "left").repartition("batch", part)
    spread_out.drop("parts").write.partitionBy("batch").parquet(path)


def quarantined(store: HistoryStore) -> DataFrame:
    """Every record quarantined by the loads published in ``store``."""
    return store.read_rejects()


def ingest_counts(files: DataFrame, feed_records: DataFrame, history: DataFrame) -> DataFrame:
    """Counts of every file's load taken alone against ``history``, in one set-based pass.

    Records are shuffled once by key, grouped by file and key, and marked where the key is stored;
    one aggregate per file then gives all its counts, so the records are read and classified once.
    Rejects have no date, and a number in place of the site that spreads them over the tasks.
    """
    classified = records.classify_records(files, feed_records)
    valid = F.col("reject_reason").isNull()
    spread = F.pmod("record_no", F.lit(1000)).cast("string")
    keyed = classified.select(
        "file_id",
        *[
            F.when(valid, c).otherwise(spread if n == spec.SITE else F.lit(None)).alias(n)
            for c, n in zip(records.key_expressions(), spec.KEY)
        ],
    )
    grouped = dedup.dealt(keyed, spec.KEY, feed_records.count()).groupBy("file_id", *spec.KEY).agg(F.count(F.lit(1)).alias("n"))
    sample = F.col(spec.DATE).isNotNull()
    stored = history.select(*spec.KEY).distinct().withColumn("_stored", F.lit(True))
    per_file = grouped.join(stored, spec.KEY, "left").groupBy("file_id").agg(
        F.sum(F.when(sample, F.col("n"))).alias("total"),
        F.sum(F.when(~sample, F.col("n"))).alias("rejected"),
        F.count_if(sample & F.col("_stored").isNull()).alias("inserted"),
    )
    out = files.select("file_id").join(per_file, "file_id", "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    ins = F.coalesce(F.col("inserted"), F.lit(0)).cast("long")
    return out.select(
        "file_id",
        total.alias("total"),
        F.lit(0).cast("long").alias("errors"),
        (total - ins).alias("skipped"),
        ins.alias("inserted"),
        F.coalesce(F.col("rejected"), F.lit(0)).cast("long").alias("rejected"),
    )


def blocking_rows(files: DataFrame, feed_records: DataFrame, history: DataFrame) -> DataFrame:
    """Rows that make their file's load fail: new keys whose first row has a NaN value."""
    classified = records.classify_records(files, feed_records)
    firsts = dedup.first_in_file(records.stamp_poll_time(classified))
    fresh = dedup.new_rows(firsts.filter(F.isnan(spec.VALUE)), history)
    return fresh.select("file_id", "record_no", *spec.KEY)


def landed_samples(files: DataFrame, feed_records: DataFrame) -> tuple[DataFrame, bool]:
    """All valid samples of all landed files with their file's ``load_order``.

    Also returns whether the packed batch order fits these files (see ``dedup``).
    """
    return _numbered_samples(with_landing_order(files), feed_records)


def _numbered_samples(numbered: DataFrame, feed_records: DataFrame) -> tuple[DataFrame, bool]:
    stamped = records.stamp_poll_time(records.classify_records(numbered, feed_records))
    with_order = join_small(stamped, numbered.select("file_id", "load_order"), "file_id")
    return with_order, dedup.packed_order_fits(feed_records, numbered.count())


def first_per_key_all_files(files: DataFrame, feed_records: DataFrame) -> DataFrame:
    """The first sample per key over every landed file, in landing then record order."""
    numbered = with_landing_order(files)
    samples, packed = _numbered_samples(numbered, feed_records)
    picked = dedup.first_of_files(samples, numbered, packed, feed_records.count())
    return picked.select(
        "file_id", "record_no", *spec.KEY, spec.VALUE, spec.UPDATED, spec.POLL
    )


def history_append(
    store: HistoryStore, files: DataFrame, feed_records: DataFrame
) -> DataFrame:
    """Append the first landed file's new samples to the history as one unit; the history after.

    When any row to append has a null column or a NaN concentration, nothing is appended.
    """
    file_id, _ = first_file(files)
    one_file = files.filter(F.col("file_id") == file_id)
    its_records = feed_records.filter(F.col("file_id") == file_id)
    classified = records.classify_records(one_file, its_records)
    firsts = dedup.first_in_file(records.stamp_poll_time(classified))
    fresh = as_history(dedup.new_rows(firsts, store.read()))
    batch = f"append-{file_id}"
    if not store.has_batch(batch):
        staging = store.stage(batch, fresh)
        staged = store.spark.read.parquet(kind_dir(staging, "rows"))
        bad = staged.filter(
            F.isnan(spec.VALUE) | F.greatest(*[F.col(c).isNull() for c in spec.HISTORY_COLUMNS])
        ).limit(1).count()
        if bad:
            store.discard(staging)
        else:
            store.publish(staging, batch)
    return store.read()


def load_samples(
    store: HistoryStore, samples: DataFrame, order: Column, batch: str, load_order: int | None = None
) -> dict:
    """Load typed samples (the eight history columns) as one batch, first write wins.

    Within the batch the first row per key in ``order`` wins; keys already stored are skipped.
    ``total`` counts the rows, ``inserted`` the new keys and ``skipped`` the rest. A new key
    with a NaN concentration fails the whole batch, which then stores nothing.
    """
    spark = store.spark
    if store.has_batch(batch):
        recorded = store.read_counts().first()
        if recorded is not None:
            return recorded.asDict()
    ordered = samples.select(*spec.HISTORY_COLUMNS, order.alias("_source_order"))
    total = ordered.count()
    firsts = dedup.first_per_key(ordered, F.col("_source_order")).drop("_source_order")
    fresh = dedup.new_rows(firsts, store.read(), total)
    staging = store.stage(batch, None)
    candidate_dir = f"{staging}/candidates"
    as_history(fresh).write.parquet(candidate_dir)
    check = spark.read.parquet(candidate_dir).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.isnan(spec.VALUE)).alias("nan")
    ).first()
    n_new, n_nan = int(check["n"]), int(check["nan"])
    _require_storable(store, spark.read.parquet(candidate_dir), staging)
    counts = {
        "load_order": load_order,
        "file_id": None,
        "total": total,
        "errors": 0,
        "skipped": total - n_new,
        "rejected": 0,
    }
    if n_nan > 0:
        counts.update(status=spec.STATUS_FAILED, inserted=0)
    else:
        counts.update(status=spec.STATUS_LOADED, inserted=n_new)
        store.fs.delete(kind_dir(staging, "rows"))
        store.fs.rename(candidate_dir, kind_dir(staging, "rows"))
    store.publish(staging, batch, _counts_frame(spark, counts))
    return counts
