"""The set-based backfill must equal loading the files one at a time, in landing order."""

import datetime as dt

import pytest

from feeds import HEADER, landed
from feedledger import spec
from feedledger.plans import ingest, table_jobs
from feedledger.sources import tables
from feedledger.sources.history import HistoryStore


def _sequential(store, files, recs):
    for file_id, load_order in ingest.landing_sequence(files):
        ingest.load_file(store, files, recs, file_id, load_order)
    return store


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_set_based_backfill_equals_one_file_at_a_time(spark, data_root, scratch, scale):
    folder = str(data_root / scale)
    files, recs = tables.feed_files(spark, folder), tables.feed_records(spark, folder)
    base = tables.sample_history(spark, folder)
    one_by_one = _sequential(HistoryStore(spark, f"{scratch}/seq", base=base), files, recs)
    set_based = HistoryStore(spark, f"{scratch}/set", base=base)
    counts = ingest.backfill_snapshots(set_based, files, recs)
    assert _rows(counts) == _rows(one_by_one.read_counts())
    assert _rows(set_based.read()) == _rows(one_by_one.read())
    statuses = {r["status"] for r in counts.collect()}
    assert spec.STATUS_HEADER_ERROR in statuses


def test_failure_cascade(spark, scratch):
    t = "2024-07-01 12:00:00.0"
    # Made-up feed: file 1 fails on a NaN for a new key; file 2 meets that key first (NaN again)
    # and fails too; file 3 finally stores it, together with the key only file 1 had.
    snaps = [
        (1, HEADER, [f"2024-06-01,S,King,RSV,N,NaN,{t}", f"2024-06-02,S,King,RSV,N,1,{t}"], 10, dt.datetime(2024, 7, 1)),
        (2, HEADER, [f"2024-06-01,S,King,RSV,N,NaN,{t}", f"2024-06-03,S,King,RSV,N,2,{t}"], 20, dt.datetime(2024, 7, 2)),
        (3, HEADER, [f"2024-06-01,S,King,RSV,N,5,{t}", f"2024-06-02,S,King,RSV,N,9,{t}"], 30, dt.datetime(2024, 7, 3)),
    ]
    files, recs = landed(spark, snaps)
    seq = _sequential(HistoryStore(spark, f"{scratch}/seq"), files, recs)
    set_based = HistoryStore(spark, f"{scratch}/set")
    counts = ingest.backfill_snapshots(set_based, files, recs)
    assert _rows(counts) == _rows(seq.read_counts())
    by_file = {r["file_id"]: (r["status"], r["skipped"], r["inserted"]) for r in counts.collect()}
    assert by_file == {1: ("failed", 0, 0), 2: ("failed", 0, 0), 3: ("loaded", 0, 2)}
    assert _rows(set_based.read()) == _rows(seq.read())


def test_stream_equals_backfill_across_a_restart(spark, small_dir):
    counts = table_jobs.backfill_snapshots(spark, small_dir)
    streamed = table_jobs.stream_ingest_counts(spark, small_dir)
    assert _rows(streamed) == _rows(counts)
    report = table_jobs.stream_latest_change(spark, small_dir)
    history = table_jobs.ingest_stream_history(spark, small_dir)
    from feedledger.operators import report as report_ops

    expected = report_ops.latest_change(history, *table_jobs._watch(spark, small_dir))
    assert _rows(report) == _rows(expected)
