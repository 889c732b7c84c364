"""Loading snapshots into the history: first write wins, counts, failures, replays, report, digest."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feeds import HEADER, landed
from feedledger import spec
from feedledger.operators import dedup, records, report
from feedledger.plans import ingest
from feedledger.sources.history import HistoryStore, kind_dir

T = "2024-07-01 12:00:00.000000"
# Made-up snapshot: a repeated key, a quoted site name, a same-date tie, an empty site name,
# a lower-case county, and five records that must be rejected.
SNAPSHOT_1 = [
    f"2024-06-24,North Plant,King,FLUAV,M,100,{T}",
    f"2024-06-27,North Plant,King,FLUAV,M,80,{T}",
    f"2024-06-27,North Plant,King,FLUAV,M,999,{T}",
    f'2024-06-27,"Bay ""A"", East",Pierce,RSV,N,12345678.5,{T}',
    f"2024-06-27,South Plant,King,sars-cov-2,N1,20,{T}",
    f"2024-06-27,North Plant,King,sars-cov-2,N1,50,{T}",
    f"2024-06-27,,Yakima,RSV,N,7,{T}",
    f"2024-06-27,North Plant,king,FLUBV,NS1,5,{T}",
    f"2024-06-28,North Plant,King,RSV,N,,{T}",
    f"06/28/2024,North Plant,King,RSV,N,1,{T}",
    f"2024-06-28,North Plant,King,RSV,N,1.5d,{T}",
    "2024-06-28,North Plant,King,RSV",
    f"2024-06-28,North Plant,King,RSV,N,1,{T},extra",
]
# Made-up second snapshot: columns reordered plus a Notes column, a revised value, a late row.
HEADER_2 = (
    "County,Site Name,Sample Collection Date,Notes,PCR Pathogen Target,PCR Gene Target,"
    "Date/Time Updated,Normalized Pathogen Concentration (gene copies/person/day)"
)
T2 = "2024-07-08 12:00:00.000000"
SNAPSHOT_2 = [
    f"King,North Plant,2024-06-27,revised,FLUAV,M,{T2},85",
    f"King,North Plant,2024-07-04,,FLUAV,M,{T2},110",
    f"King,North Plant,2024-06-20,late,FLUAV,M,{T2},60",
]


def _feed(spark, with_replay=True):
    snaps = [
        (1, HEADER, SNAPSHOT_1, 1_719_900_000, dt.datetime(2024, 7, 1, 20)),
        (2, HEADER_2, SNAPSHOT_2, 1_720_500_000, dt.datetime(2024, 7, 8, 20)),
    ]
    if with_replay:
        snaps.append((3, HEADER, SNAPSHOT_1, 1_719_900_000, dt.datetime(2024, 7, 9, 20)))
    return landed(spark, snaps)


def _watch(spark):
    counties = spark.createDataFrame([(1, "Pierce"), (2, "King")], "list_order int, county string")
    pathogens = spark.createDataFrame(
        [(1, "FLUAV"), (2, "FLUBV"), (3, "RSV"), (4, "sars-cov-2")], "list_order int, pcr_pathogen_target string"
    )
    return counties, pathogens


def test_two_snapshots_and_a_replay(spark, scratch):
    files, recs = _feed(spark)
    store = HistoryStore(spark, f"{scratch}/history")
    counts = {r["file_id"]: r for r in ingest.backfill_snapshots(store, files, recs).collect()}
    assert [(counts[f]["rejected"], counts[f]["total"], counts[f]["skipped"], counts[f]["inserted"]) for f in (1, 2, 3)] == [
        (5, 8, 1, 7),
        (0, 3, 1, 2),
        (5, 8, 8, 0),
    ]
    assert {r["status"] for r in counts.values()} == {spec.STATUS_LOADED}
    history = store.read()
    assert history.count() == 9
    assert history.groupBy(*spec.KEY).count().filter("count > 1").count() == 0
    stored = history.filter((F.col(spec.DATE) == "2024-06-27") & (F.col(spec.PATHOGEN) == "FLUAV")).first()
    assert stored[spec.VALUE] == 80.0 and stored[spec.POLL] == 1_719_900_000

    counties, pathogens = _watch(spark)
    rows = report.latest_change(history, counties, pathogens).collect()
    by_series = {(r["county"], r["pcr_pathogen_target"]): r for r in rows}
    assert len(rows) == 8
    pierce_rsv = by_series[("Pierce", "RSV")]
    assert (pierce_rsv["latest_value"], pierce_rsv["difference"], pierce_rsv["previous_date"]) == (12345678.5, None, None)
    king_fluav = by_series[("King", "FLUAV")]
    assert (king_fluav["latest_value"], king_fluav["latest_date"], king_fluav["difference"], king_fluav["previous_date"]) == (
        110.0, dt.date(2024, 7, 4), 30.0, dt.date(2024, 6, 27))
    king_sars = by_series[("King", "sars-cov-2")]
    assert (king_sars["latest_value"], king_sars["difference"]) == (50.0, 30.0)
    assert sum(1 for r in rows if not r["has_data"]) == 5

    text = report.digest(report.format_lines(report.latest_change(history, counties, pathogens))).first()[0]
    assert text == "\n".join([
        "Latest readings:",
        "**Pierce County - FLUAV**: no data",
        "**Pierce County - FLUBV**: no data",
        "**Pierce County - RSV**: 12345678.5 (n/a) on 2024-06-27",
        "**Pierce County - sars-cov-2**: no data",
        "**King County - FLUAV**: 110 (30) on 2024-07-04",
        "**King County - FLUBV**: no data",
        "**King County - RSV**: no data",
        "**King County - sars-cov-2**: 50 (30) on 2024-06-27",
    ])


def test_backfill_resumes_after_a_stop(spark, scratch):
    files, recs = _feed(spark)
    store = HistoryStore(spark, f"{scratch}/history")
    # Load only the first file, as if the backfill had stopped after publishing it.
    ingest.load_file(store, files, recs, 1, 1)
    resumed = ingest.backfill_snapshots(store, files, recs)
    assert sorted((r["file_id"], r["inserted"]) for r in resumed.collect()) == [(1, 7), (2, 2), (3, 0)]
    assert store.read().count() == 9


def test_rejects_are_quarantined_with_reasons(spark):
    files, recs = _feed(spark, with_replay=False)
    classified = records.classify_records(files, recs)
    reasons = {r["record_no"]: r["reject_reason"] for r in records.quarantine_rejects(classified).collect()}
    assert reasons == {9: "value", 10: "date", 11: "value", 12: "ragged", 13: "ragged"}
    bound = records.bind_columns(classified).filter("file_id = 1 AND record_no = 7").first()
    assert bound[spec.SITE] == ""
    quoted = records.bind_columns(classified).filter("file_id = 1 AND record_no = 4").first()
    assert quoted[spec.SITE] == 'Bay "A", East'


def test_nan_on_a_new_key_fails_the_whole_file(spark, scratch):
    rows = [f"2024-06-24,North Plant,King,FLUAV,M,100,{T}", f"2024-06-25,North Plant,King,FLUAV,M,NaN,{T}"]
    files, recs = landed(spark, [(7, HEADER, rows, 1, dt.datetime(2024, 7, 1))])
    store = HistoryStore(spark, f"{scratch}/history")
    counts = ingest.load_file(store, files, recs, 7, 1)
    assert counts["status"] == spec.STATUS_FAILED and counts["inserted"] == 0 and counts["total"] == 2
    assert store.read().count() == 0
    blocking = ingest.blocking_rows(files, recs, store.read()).collect()
    assert [(r["file_id"], r["record_no"]) for r in blocking] == [(7, 2)]


def test_nan_on_a_stored_key_is_skipped(spark, scratch):
    rows = [f"2024-06-24,North Plant,King,FLUAV,M,100,{T}"]
    again = [f"2024-06-24,North Plant,King,FLUAV,M,NaN,{T}"]
    files, recs = landed(spark, [(1, HEADER, rows, 1, dt.datetime(2024, 7, 1)), (2, HEADER, again, 2, dt.datetime(2024, 7, 2))])
    store = HistoryStore(spark, f"{scratch}/history")
    ingest.backfill_snapshots(store, files, recs)
    counts = {r["file_id"]: r for r in store.read_counts().collect()}
    assert counts[2]["status"] == spec.STATUS_LOADED and counts[2]["skipped"] == 1
    assert store.read().first()[spec.VALUE] == 100.0


def test_missing_required_header_stores_nothing(spark, scratch):
    header = HEADER.replace("County,", "")
    files, recs = landed(spark, [(5, header, ["2024-06-24,North Plant,FLUAV,M,100," + T], 1, dt.datetime(2024, 7, 1))])
    store = HistoryStore(spark, f"{scratch}/history")
    counts = ingest.load_file(store, files, recs, 5, 1)
    assert counts["status"] == spec.STATUS_HEADER_ERROR
    assert (counts["total"], counts["inserted"], counts["rejected"]) == (0, 0, 1)
    assert store.read().count() == 0
    assert ingest.quarantined(store).first()["reject_reason"] == "header"


def test_header_only_file_counts_zero(spark, scratch):
    files, recs = landed(spark, [(4, "﻿" + HEADER, [], 1, dt.datetime(2024, 7, 1))])
    store = HistoryStore(spark, f"{scratch}/history")
    counts = ingest.load_file(store, files, recs, 4, 1)
    assert (counts["status"], counts["total"], counts["inserted"], counts["rejected"]) == (spec.STATUS_LOADED, 0, 0, 0)


def test_rerunning_a_published_load_stores_nothing_twice(spark, scratch):
    files, recs = _feed(spark, with_replay=False)
    store = HistoryStore(spark, f"{scratch}/history")
    first = ingest.load_file(store, files, recs, 1, 1)
    retry = ingest.load_file(store, files, recs, 1, 1)
    assert first["inserted"] == 7
    assert (retry["inserted"], retry["skipped"]) == (0, first["total"])
    again = ingest.load_file(store, files, recs, 1, 1, batch="second-run")
    assert (again["inserted"], again["skipped"]) == (0, again["total"])
    assert store.read().count() == 7


def test_an_unpublished_staging_write_is_invisible(spark, scratch):
    store = HistoryStore(spark, f"{scratch}/history")
    rows = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "s", "King", "RSV", "N", 1.0, dt.datetime(2024, 1, 2), 5)], spec.HISTORY_SCHEMA
    )
    store.stage("stopped", rows)
    assert store.read().count() == 0
    assert store.append(rows, "stopped") is True
    assert store.read().count() == 1


def test_empty_history_reports_every_pair_without_data(spark):
    counties, pathogens = _watch(spark)
    empty = spark.createDataFrame([], spec.HISTORY_SCHEMA)
    rows = report.latest_change(empty, counties, pathogens).collect()
    assert len(rows) == 8 and not any(r["has_data"] for r in rows)
    text = report.digest(report.format_lines(report.latest_change(empty, counties, pathogens))).first()[0]
    assert text.count("\n") == 8


def test_compaction_keeps_rows_and_replaces_layout_at_once(spark, scratch):
    files, recs = _feed(spark)
    store = HistoryStore(spark, f"{scratch}/history")
    ingest.backfill_snapshots(store, files, recs)
    before = sorted(tuple(r) for r in store.read().collect())
    store.compact()
    store.compact()
    assert sorted(tuple(r) for r in store.read().collect()) == before
    assert store.current_generation() == 2


def test_a_load_breaking_a_constraint_publishes_nothing(spark, scratch):
    store = HistoryStore(spark, f"{scratch}/history")
    row = (dt.date(2024, 1, 1), "s", "King", "RSV", "N", 1.0, dt.datetime(2024, 1, 2), 5)
    twice = spark.createDataFrame([row, row], spec.HISTORY_SCHEMA)
    staging = store.stage("bad", twice)
    with pytest.raises(ValueError, match="duplicate_key"):
        ingest._require_storable(store, spark.read.parquet(kind_dir(staging, "rows")), staging)
    assert store.read().count() == 0 and not store.has_batch("bad")


def test_a_good_file_without_records_still_has_update_times(spark):
    files, recs = landed(spark, [
        (1, HEADER, [f"2024-06-24,North Plant,King,FLUAV,M,100,{T}"], 1, dt.datetime(2024, 7, 1)),
        (2, HEADER, [], 2, dt.datetime(2024, 7, 2)),
    ])
    rows = {r["file_id"]: r for r in records.file_update_times(files, records.classify_records(files, recs)).collect()}
    assert rows[1]["main_text"] == T and rows[1]["n_main"] == 1
    assert rows[2]["main_text"] is None and (rows[2]["n_main"], rows[2]["n_other"]) == (0, 0)


def test_a_load_groups_only_samples_that_are_not_stored(spark, scratch, monkeypatch):
    files, recs = _feed(spark)
    store = HistoryStore(spark, f"{scratch}/history")
    ingest.load_file(store, files, recs, 1, 1)
    grouped, first_per_key = [], dedup.first_per_key
    monkeypatch.setattr(dedup, "first_per_key", lambda rows, *args: grouped.append(rows.count()) or first_per_key(rows, *args))
    assert ingest.load_file(store, files, recs, 2, 2)["inserted"] == 2
    assert ingest.load_file(store, files, recs, 3, 3)["inserted"] == 0
    assert grouped == [2, 0]


def test_large_and_small_files_load_alike(spark, scratch, monkeypatch):
    files, recs = _feed(spark)
    stores = []
    for most in (ingest.BROADCAST_MAX_ROWS, 0):
        monkeypatch.setattr(ingest, "BROADCAST_MAX_ROWS", most)
        stores.append(HistoryStore(spark, f"{scratch}/history-{most}"))
        for k in (1, 2, 3):
            ingest.load_file(stores[-1], files, recs, k, k)
    for read in (HistoryStore.read, HistoryStore.read_counts, HistoryStore.read_rejects):
        small, large = (sorted(map(str, read(s).collect())) for s in stores)
        assert small == large
