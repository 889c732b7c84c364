"""Jobs over a folder of feed tables, each a function of ``(spark, folder)``.

The folder holds one Parquet table per name: ``feed_files``, ``feed_records``,
``sample_history``, ``watch_counties`` and ``watch_pathogens``. Jobs that store something keep
their state in a fresh folder under the session's checkpoint directory and start from the
folder's ``sample_history``; the result DataFrame is read back from what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger import spec
from feedledger.operators import audit, dedup, records, repair, report, trends, versions
from feedledger.plans import ingest, recovery, undo
from feedledger.session import new_work_dir
from feedledger.sources import tables
from feedledger.sources.history import HistoryStore, scan_history
from feedledger.streaming import ingest_stream

# Report as it stood after this poll (epoch seconds, 2024-07-02 00:00 UTC).
AS_OF_POLL = 1_719_878_400
# Audit window of recent loads: polled since 2024-09-23 00:00 UTC, published since 2024-09-22 00:00 UTC.
SINCE_POLL = 1_727_049_600
SINCE_UPDATED = 1_726_963_200


def _landed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.feed_files(spark, folder), tables.feed_records(spark, folder)


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    files, recs = _landed(spark, folder)
    return records.classify_records(files, recs)


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return tables.sample_history(spark, folder)


def _watch(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.watch_counties(spark, folder), tables.watch_pathogens(spark, folder)


def _store(spark: SparkSession, folder: str, name: str) -> HistoryStore:
    return HistoryStore(spark, new_work_dir(spark, name), base=_history(spark, folder))


# -- landed files: scanning, binding, typing ----------------------------------------------


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    files, recs = _landed(spark, folder)
    return records.csv_scan(files, recs)


def validate_headers(spark: SparkSession, folder: str) -> DataFrame:
    return records.validate_headers(tables.feed_files(spark, folder))


def bind_columns(spark: SparkSession, folder: str) -> DataFrame:
    return records.bind_columns(_classified(spark, folder))


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    return records.parse_dates(_classified(spark, folder))


def parse_doubles(spark: SparkSession, folder: str) -> DataFrame:
    return records.parse_doubles(_classified(spark, folder))


def parse_local_times(spark: SparkSession, folder: str) -> DataFrame:
    return records.parse_local_times(_classified(spark, folder))


def localize_times(spark: SparkSession, folder: str) -> DataFrame:
    return records.localize_times(_classified(spark, folder))


def drop_invalid(spark: SparkSession, folder: str) -> DataFrame:
    return records.drop_invalid(_classified(spark, folder))


def stamp_poll_time(spark: SparkSession, folder: str) -> DataFrame:
    return records.stamp_poll_time(_classified(spark, folder))


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write every rejected record to a quarantine table and read it back."""
    path = new_work_dir(spark, "quarantine")
    records.quarantine_rejects(_classified(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    files, recs = _landed(spark, folder)
    return records.reject_summary(files, recs, records.classify_records(files, recs))


def file_update_times(spark: SparkSession, folder: str) -> DataFrame:
    files, recs = _landed(spark, folder)
    return records.file_update_times(files, records.classify_records(files, recs))


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    return audit.header_drift(tables.feed_files(spark, folder))


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    return audit.late_files(tables.feed_files(spark, folder))


def duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    files, recs = _landed(spark, folder)
    return audit.duplicate_files(files, recs)


# -- first write wins -----------------------------------------------------------------------


def _dealt_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The valid samples of all landed files, shuffled by key."""
    files, recs = _landed(spark, folder)
    return dedup.dealt(records.stamp_poll_time(records.classify_records(files, recs)), spec.KEY, recs.count())


def _firsts_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.first_in_file(_dealt_samples(spark, folder))


def first_per_key(spark: SparkSession, folder: str) -> DataFrame:
    files, recs = _landed(spark, folder)
    return ingest.first_per_key_all_files(files, recs)


def new_rows(spark: SparkSession, folder: str) -> DataFrame:
    files, recs = _landed(spark, folder)
    return dedup.new_rows(ingest.first_per_key_all_files(files, recs), _history(spark, folder))


def already_stored(spark: SparkSession, folder: str) -> DataFrame:
    stamped = records.stamp_poll_time(_classified(spark, folder))
    return dedup.already_stored(stamped, _history(spark, folder))


def batch_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.batch_duplicates(_dealt_samples(spark, folder))


def blocking_rows(spark: SparkSession, folder: str) -> DataFrame:
    files, recs = _landed(spark, folder)
    return ingest.blocking_rows(files, recs, _history(spark, folder))


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    files, recs = _landed(spark, folder)
    return ingest.ingest_counts(files, recs, _history(spark, folder))


def revised_values(spark: SparkSession, folder: str) -> DataFrame:
    return audit.revised_values(_firsts_per_file(spark, folder), _history(spark, folder))


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Changes between consecutive snapshots. Each file's first rows are written once and compared from there."""
    path = new_work_dir(spark, "first-rows")
    _firsts_per_file(spark, folder).select("file_id", *spec.KEY, spec.VALUE).write.parquet(path)
    return audit.snapshot_diff(tables.feed_files(spark, folder), spark.read.parquet(path))


def sample_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Write every value stated for a sample, with the time that it held, to a table of its own."""
    root = new_work_dir(spark, "sample-versions")
    _firsts_per_file(spark, folder).select("file_id", *spec.KEY, spec.VALUE).write.parquet(f"{root}/firsts")
    versions.sample_versions(tables.feed_files(spark, folder), spark.read.parquet(f"{root}/firsts")).write.parquet(f"{root}/versions")
    return spark.read.parquet(f"{root}/versions")


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    files, recs = _landed(spark, folder)
    history = _history(spark, folder)
    fresh = dedup.new_rows(ingest.first_per_key_all_files(files, recs), history)
    return audit.late_rows(fresh, history)


def merge_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the stored history with what an empty loader would store from the landed files."""
    files, recs = _landed(spark, folder)
    loaded = ingest.first_per_key_all_files(files, recs).filter(~F.isnan(spec.VALUE))
    merged = dedup.merge_histories(_history(spark, folder), loaded)
    path = new_work_dir(spark, "merged-history")
    store = HistoryStore(spark, path)
    store.append(merged, "merged")
    return store.read()


# -- the stored history ---------------------------------------------------------------------


def history_scan(spark: SparkSession, folder: str) -> DataFrame:
    return scan_history(spark, tables.table_path(folder, tables.SAMPLE_HISTORY))


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return audit.check_constraints(_history(spark, folder))


def recent_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audit.recent_rows(_history(spark, folder), SINCE_POLL, SINCE_UPDATED)


def inserts_per_poll(spark: SparkSession, folder: str) -> DataFrame:
    return audit.inserts_per_poll(_history(spark, folder))


def series_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return audit.series_catalog(_history(spark, folder))


def case_variant_series(spark: SparkSession, folder: str) -> DataFrame:
    return audit.case_variant_series(_history(spark, folder))


def unify_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history with one text for each county and pathogen; rows merged away go to a side table."""
    store = HistoryStore(spark, new_work_dir(spark, "unified-history"))
    judged_path = f"{store.root}/_judged"
    repair.unify_variants(_history(spark, folder)).write.parquet(judged_path)
    judged = spark.read.parquet(judged_path)
    judged.where("not kept").drop("kept").write.parquet(f"{store.root}/_merged_away")
    store.append(judged.where("kept"), "unified")
    return store.read()


def reporting_delay(spark: SparkSession, folder: str) -> DataFrame:
    return audit.reporting_delay(_history(spark, folder))


def compact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compact a store that starts from the folder's history; the rows after compaction."""
    store = _store(spark, folder, "compacted-history")
    store.compact()
    return store.read()


def history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks in which a site series has no stored sample although one was expected."""
    return trends.history_gaps(_history(spark, folder))


def county_weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Counties and pathogens week by week, on a scale that makes sites comparable."""
    return trends.county_weekly_trend(_history(spark, folder))


def pathogen_waves(spark: SparkSession, folder: str) -> DataFrame:
    """When each county's level of a pathogen rose above the usual, peaked and fell back."""
    return trends.pathogen_waves(county_weekly_trend(spark, folder))


def county_lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Which counties rise and fall weeks before others."""
    return trends.county_lead_lag(county_weekly_trend(spark, folder))


def level_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected levels of the next four weeks; the mean errors of past forecasts are written beside them."""
    root = new_work_dir(spark, "level-forecast")
    county_weekly_trend(spark, folder).write.parquet(f"{root}/trend")
    trend = spark.read.parquet(f"{root}/trend")
    trends.level_forecast(trend).write.parquet(f"{root}/forecasts")
    forecasts = spark.read.parquet(f"{root}/forecasts")
    trends.forecast_errors(forecasts, trend).write.parquet(f"{root}/errors")
    return forecasts


def week_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """How complete each week's samples are, given how late samples usually come."""
    return trends.week_completeness(_history(spark, folder))


def site_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """New samples far from their site's recent median, before they are stored."""
    return trends.site_outliers(new_rows(spark, folder), _history(spark, folder))


def corrected_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write each sample as last published to a table of its own; the stored history stays."""
    files, recs = _landed(spark, folder)
    landed, _ = ingest.landed_samples(files, recs)
    store = HistoryStore(spark, new_work_dir(spark, "corrected-history"))
    store.append(trends.corrected_history(_history(spark, folder), landed), "corrected")
    return store.read()


def feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Counties, sites and pathogens of each landed file, and what changed since the feed's last one."""
    valid = records.stamp_poll_time(_classified(spark, folder))
    return trends.feed_coverage(tables.feed_files(spark, folder), valid)


# -- loads ----------------------------------------------------------------------------------


def history_append(spark: SparkSession, folder: str) -> DataFrame:
    files, recs = _landed(spark, folder)
    return ingest.history_append(_store(spark, folder, "history-append"), files, recs)


def ingest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    files, recs = _landed(spark, folder)
    return ingest.ingest_snapshot(_store(spark, folder, "ingest-snapshot"), files, recs)


def backfill_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    files, recs = _landed(spark, folder)
    return ingest.backfill_snapshots(_store(spark, folder, "backfill"), files, recs)


def undo_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed file, then take the first and its copies back out; the samples that changed."""
    files, recs = _landed(spark, folder)
    store = _store(spark, folder, "undone-load")
    read = ingest.read_records(files, recs, new_work_dir(spark, "read-records"))
    ingest.backfill_snapshots(store, files, recs, read)
    return undo.undo_load(store, files, recs, ingest.first_file(files)[0], read)


def repair_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed file, then add the rejected samples whose format can be mended; what became of each."""
    files, recs = _landed(spark, folder)
    store = _store(spark, folder, "repaired-quarantine")
    read = ingest.read_records(files, recs, new_work_dir(spark, "read-records"))
    ingest.backfill_snapshots(store, files, recs, read)
    return recovery.repair_quarantine(store, files, recs, read)


def first_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build a new history from the folder's landed files alone; any ``sample_history`` in it isn't read."""
    files, recs = _landed(spark, folder)
    store = HistoryStore(spark, new_work_dir(spark, "first-history"))
    ingest.backfill_snapshots(store, files, recs)
    return store.read()


# -- the report -----------------------------------------------------------------------------


def watch_grid(spark: SparkSession, folder: str) -> DataFrame:
    return report.watch_grid(*_watch(spark, folder))


def watch_filter(spark: SparkSession, folder: str) -> DataFrame:
    return report.watch_filter(_history(spark, folder), *_watch(spark, folder))


def rank_recent(spark: SparkSession, folder: str) -> DataFrame:
    return report.rank_recent(_history(spark, folder))


def latest_n(spark: SparkSession, folder: str) -> DataFrame:
    return report.latest_n(_history(spark, folder), 2)


def pair_previous(spark: SparkSession, folder: str) -> DataFrame:
    return report.pair_previous(_history(spark, folder))


def value_change(spark: SparkSession, folder: str) -> DataFrame:
    return report.value_change(_history(spark, folder))


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    counties, pathogens = _watch(spark, folder)
    history = _history(spark, folder)
    return report.fill_missing(
        report.watch_grid(counties, pathogens),
        report.pair_previous(report.watch_filter(history, counties, pathogens)),
    )


def latest_change(spark: SparkSession, folder: str) -> DataFrame:
    return report.latest_change(_history(spark, folder), *_watch(spark, folder))


def latest_change_as_of(spark: SparkSession, folder: str) -> DataFrame:
    history = _history(spark, folder).filter(F.col(spec.POLL) <= AS_OF_POLL)
    return report.latest_change(history, *_watch(spark, folder))


def latest_change_all_series(spark: SparkSession, folder: str) -> DataFrame:
    return report.latest_change_all_series(_history(spark, folder))


def latest_change_by_site(spark: SparkSession, folder: str) -> DataFrame:
    return report.latest_change_by_site(_history(spark, folder))


def format_lines(spark: SparkSession, folder: str) -> DataFrame:
    return report.format_lines(latest_change(spark, folder))


def digest(spark: SparkSession, folder: str) -> DataFrame:
    return report.digest(format_lines(spark, folder))


def snapshot_to_digest(spark: SparkSession, folder: str) -> DataFrame:
    """The whole run: load the newest landed file, report the watched series, render the digest."""
    files, recs = _landed(spark, folder)
    store = _store(spark, folder, "snapshot-to-digest")
    file_id, load_order = ingest.first_file(files, last=True)
    ingest.load_file(store, files, recs, file_id, load_order)
    counties, pathogens = _watch(spark, folder)
    report_path = f"{store.root}/_report"
    report.latest_change(store.read(), counties, pathogens).write.parquet(report_path)
    stored_report = spark.read.parquet(report_path)
    text = report.digest(report.format_lines(stored_report))
    digest_path = f"{store.root}/_digest"
    text.write.parquet(digest_path)
    return spark.read.parquet(digest_path)


# -- streaming ------------------------------------------------------------------------------


def _streamed(spark: SparkSession, folder: str) -> ingest_stream.StreamingIngest:
    files, recs = _landed(spark, folder)
    counties, pathogens = _watch(spark, folder)
    return ingest_stream.run_with_restart(
        spark, new_work_dir(spark, "ingest-stream"), _history(spark, folder), files, recs, counties, pathogens
    )


def ingest_stream_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every landed file into the history (stopping and restarting once); the final history."""
    return _streamed(spark, folder).history()


def stream_ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The per-file counts the streaming ingest wrote, one row per landed file."""
    return _streamed(spark, folder).counts()


def stream_latest_change(spark: SparkSession, folder: str) -> DataFrame:
    """The report the streaming ingest published after its last micro-batch."""
    return _streamed(spark, folder).latest_report()
