"""Loads, streams and compactions that are stopped, repeated or late lose nothing."""

import datetime as dt
import re

import pytest
from feeds import HEADER, at, landed

from feedledger.operators import report
from feedledger import spec
from feedledger.operators import records, report
from feedledger.plans import ingest, table_jobs
from feedledger.sources.history import HistoryStore

T = "2024-07-01 10:00:00.000"


def _line(day: int, value="5", updated=T) -> str:
    return f"2024-06-{day:02d},North Plant,King,FLUAV,M,{value},{updated}"


def test_a_compaction_stopped_before_its_marker_is_ignored(spark, scratch, monkeypatch):
    files, recs = landed(spark, [(1, HEADER, [_line(1), "bad"], 1, at(1)), (2, HEADER, [_line(2)], 2, at(2))])
    store = HistoryStore(spark, f"{scratch}/history")
    ingest.load_file(store, files, recs, 1, 1)
    with monkeypatch.context() as patch:
        patch.setattr(type(store.fs), "create_marker", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError, match="stopped"):
            store.compact()
    ingest.load_file(store, files, recs, 2, 2)
    store.compact()
    assert store.read().count() == 2
    assert ingest.quarantined(store).count() == 1
    assert ingest.load_file(store, files, recs, 1, 1)["inserted"] == 0
    assert store.read_counts().count() == 2


def test_a_file_that_has_not_landed_is_an_error_and_can_load_later(spark, scratch):
    files, recs = landed(spark, [(1, HEADER, [_line(1)], 1, at(1))])
    store = HistoryStore(spark, f"{scratch}/history")
    with pytest.raises(ValueError, match="has not landed"):
        ingest.load_file(store, files.where("file_id = 9"), recs, 1, 1)
    assert ingest.load_file(store, files, recs, 1, 1)["inserted"] == 1


def test_a_failed_file_loads_once_its_blocking_key_is_stored(spark, scratch):
    files, recs = landed(spark, [(1, HEADER, [_line(1, "NaN"), _line(2)], 1, at(1)), (2, HEADER, [_line(1)], 2, at(2))])
    store = HistoryStore(spark, f"{scratch}/history")
    assert ingest.load_file(store, files, recs, 1, 1)["status"] == spec.STATUS_FAILED
    assert ingest.load_file(store, files, recs, 1, 1)["status"] == spec.STATUS_FAILED
    ingest.load_file(store, files, recs, 2, 2)
    again = ingest.load_file(store, files, recs, 1, 1)
    assert (again["status"], again["inserted"], again["skipped"]) == (spec.STATUS_LOADED, 1, 1)
    assert store.read_counts().count() == 2


def test_a_backfill_without_new_rows(spark, scratch):
    files, recs = landed(spark, [(1, HEADER, [_line(1)], 1, at(1)), (2, HEADER, [_line(1)], 1, at(2)), (3, "Site", ["x"], 1, at(3))])
    store = HistoryStore(spark, f"{scratch}/history")
    ingest.backfill_snapshots(store, files.where("file_id = 1"), recs)
    counts = {r["file_id"]: r for r in ingest.backfill_snapshots(store, files, recs).collect()}
    assert (counts[2]["inserted"], counts[2]["skipped"]) == (0, 1)
    assert counts[3]["status"] == spec.STATUS_HEADER_ERROR


def test_texts_with_a_line_break_at_the_end_are_rejected(spark):
    # Quoted fields may hold line breaks.
    lines = [
        f'"2024-06-01\n",North Plant,King,FLUAV,M,5,{T}', _line(2, '"1.5\n"'), _line(3, '"inf\r\n"'),
        _line(4, updated=f'"{T}\n"'), _line(5, "-inf"), _line(6, "+NaN"),
    ]
    files, recs = landed(spark, [(1, HEADER, lines, 1, at(1))])
    found = records.classify_records(files, recs).orderBy("record_no").collect()
    assert [r["reject_reason"] for r in found] == ["date", "value", "value", "update_time", None, None]
    assert found[4][spec.VALUE] == float("-inf") and found[5][spec.VALUE] != found[5][spec.VALUE]


def test_a_folder_without_history_starts_empty(spark, scratch):
    files, recs = landed(spark, [(1, HEADER, [_line(1), _line(2)], 1, dt.datetime(2024, 7, 1))])
    files.write.parquet(f"{scratch}/feed_files.parquet")
    recs.write.parquet(f"{scratch}/feed_records.parquet")
    assert table_jobs.ingest_snapshot(spark, scratch).first()["inserted"] == 2
    assert table_jobs.history_scan(spark, scratch).count() == 0


def test_long_watch_lists_are_numbered_in_report_order(spark):
    counties = spark.range(1, 250_002).selectExpr("cast(id as int) list_order", "concat('c', id) county")
    pathogens = spark.createDataFrame([(1, "A"), (2, "B")], "list_order int, pcr_pathogen_target string")
    last = report.watch_grid(counties, pathogens).orderBy("report_position", ascending=False).first()
    assert (last["report_position"], last["county"], last["pcr_pathogen_target"]) == (500_002, "c250001", "B")


@pytest.mark.parametrize("job", ["drop_invalid", "first_per_key"])
def test_record_parsing_is_small_enough_to_be_compiled(spark, small_dir, job):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = getattr(table_jobs, job)(spark, small_dir)._jdf.queryExecution()
        code = spark.sparkContext._jvm.PythonSQLUtils.explainString(plan, "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    # The JVM never compiles methods of over 8,000 bytes.
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000
