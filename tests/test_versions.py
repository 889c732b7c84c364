"""Versions, undone loads and week completeness on made-up samples, against brute force."""

import datetime as dt
from collections import defaultdict
from math import isclose, prod

from feeds import HEADER, at, landed

from feedledger import spec
from feedledger.operators import trends, versions
from feedledger.plans import ingest, table_jobs, undo
from feedledger.sources.history import HistoryStore


def _line(site: str, value, day=1) -> str:
    return f"2024-06-{day:02d},{site},King,FLUAV,M,{value},2024-07-01 10:00:00.000"


def test_versions_hold_until_revised_or_withdrawn(spark):
    values = {1: {"a": 1.0, "b": 5.0}, 2: {"a": 1.0}, 3: {"a": 2.0, "b": 5.0}, 4: {"a": 2.0, "b": 5.0}, 5: {"a": float("nan")}, 6: {"a": float("nan")}}
    files = [(k, 1, k * 10, at(k)) for k in values] + [(9, 1, 30, at(1)), (7, 1, 5, at(9)), (8, 2, 10, at(1))]
    files = spark.createDataFrame(files, "file_id long, feed_id long, poll_timestamp long, landed_at timestamp")
    firsts = [(k, dt.date(2024, 6, 1), s, "King", "RSV", "N", v) for k, each in (values | {9: {"a": 99.0}, 8: {"a": 7.0}}).items() for s, v in each.items()]
    firsts = spark.createDataFrame(firsts, f"file_id long, {spec.DATE} date, site_name string, county string, pcr_pathogen_target string, pcr_gene_target string, {spec.VALUE} double")
    found = {(r.feed_id, r.site_name, str(r[spec.VALUE]), r.valid_from, r.valid_to, r.n_files, r.ended_by) for r in versions.sample_versions(files, firsts).collect()}
    assert found == {
        (1, "a", "1.0", 10, 30, 2, "revised"), (1, "a", "2.0", 30, 50, 2, "revised"), (1, "a", "nan", 50, None, 2, None),
        (1, "b", "5.0", 10, 20, 1, "withdrawn"), (1, "b", "5.0", 30, 50, 2, "withdrawn"), (2, "a", "7.0", 10, None, 1, None),
    }
    assert versions.sample_versions(files, firsts.limit(0)).isEmpty()


def test_versions_give_back_every_snapshot(spark, small_dir):
    found = table_jobs.sample_versions(spark, small_dir).toPandas()
    firsts = table_jobs._firsts_per_file(spark, small_dir).select("file_id", *spec.KEY, spec.VALUE).toPandas()
    files = spark.read.parquet(f"{small_dir}/feed_files.parquet").toPandas().sort_values(["landed_at", "file_id"])
    files = files[files.file_id.isin(firsts.file_id)].drop_duplicates(["feed_id", "poll_timestamp"], keep="last")
    sample = [*spec.KEY, spec.VALUE]
    for f in files.itertuples():
        held = found[(found.feed_id == f.feed_id) & (found.valid_from <= f.poll_timestamp) & ~(found.valid_to <= f.poll_timestamp)]
        stated = firsts[firsts.file_id == f.file_id]
        assert sorted(map(str, held[sample].values.tolist())) == sorted(map(str, stated[sample].values.tolist()))


def test_an_undone_load_leaves_what_other_files_supply(spark, scratch):
    bad = [_line("a", 1000), _line("b", 1000), _line("c", 3)]
    snapshots = [(1, HEADER, bad, 100, at(1)), (2, HEADER, [_line("a", 1), _line("c", 3)], 200, at(2)), (3, HEADER, bad, 300, at(3)), (4, HEADER, [_line("d", 4)], 400, at(4))]
    files, records = landed(spark, snapshots)
    store = HistoryStore(spark, f"{scratch}/history")
    ingest.backfill_snapshots(store, files, records)
    found = {(r.site_name, r.effect, r.old_value, r.new_value, r.old_poll_timestamp, r.new_poll_timestamp) for r in undo.undo_load(store, files, records, 3).collect()}
    assert found == {("a", "replaced", 1000.0, 1.0, 100, 200), ("b", "removed", 1000.0, None, 100, None), ("c", "replaced", 3.0, 3.0, 100, 200)}
    kept = sorted((r.site_name, r[spec.VALUE]) for r in store.read().collect())
    assert kept == [("a", 1.0), ("c", 3.0), ("d", 4.0)]
    ingest.backfill_snapshots(store, files, records)
    assert ingest.load_file(store, files, records, 1, 1)["inserted"] == 0
    assert sorted((r.site_name, r[spec.VALUE]) for r in store.read().collect()) == kept


def test_completeness_follows_counting_by_week(spark, small_dir):
    history = spark.read.parquet(f"{small_dir}/sample_history.parquet")
    rows = defaultdict(list)
    newest = 0
    for r in history.collect():
        week = r[spec.DATE] - dt.timedelta(days=r[spec.DATE].weekday())
        rows[r.county, r.pcr_pathogen_target].append((week, r.poll_timestamp))
        newest = max(newest, r.poll_timestamp)
    whole = lambda week, poll: max(0, (dt.datetime.fromtimestamp(poll, dt.UTC).date() - week).days // 7)
    want = {}
    for series, samples in rows.items():
        delays = [(week, whole(week, poll)) for week, poll in samples]
        growth = {}
        for d in range(1, max(d for _, d in delays) + 1):
            old = [e for week, e in delays if whole(week, newest) >= d]
            before = sum(e <= d - 1 for e in old)
            growth[d] = sum(e <= d for e in old) / before if before else 1.0
        for week in {w for w, _ in delays}:
            n, age = sum(w == week for w, _ in delays), whole(week, newest)
            want[(*series, week)] = (n, age, n * prod(g for d, g in growth.items() if d > age))
    found = trends.week_completeness(history).collect()
    assert len(found) == len(want)
    for r in found:
        n, age, expected = want[r.county, r.pcr_pathogen_target, r.week]
        assert (r.n_samples, r.age_weeks) == (n, age)
        assert isclose(r.expected_samples, expected) and isclose(r.completeness, n / expected)
    assert trends.week_completeness(history.limit(0)).isEmpty()
