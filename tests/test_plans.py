"""Physical plans: pushdown, bounded top-2 ranking, hash aggregation and no Python in the data path."""

import re

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from feedledger import spec
from feedledger.operators import dedup, records
from feedledger.plans import table_jobs
from feedledger.sources.history import HistoryStore


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_change_scans_history_once_with_a_pushed_watch_filter(spark, small_dir):
    plan = _plan(table_jobs.latest_change(spark, small_dir))
    assert plan.count("sample_history.parquet") == 1
    assert "WindowGroupLimit" in plan
    assert re.search(r"PushedFilters: \[[^\n]*In\(county", plan)


def test_first_per_key_is_a_hash_aggregate(spark, small_dir):
    plan = _plan(table_jobs.first_per_key(spark, small_dir))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


@pytest.mark.parametrize(
    "name",
    ["drop_invalid", "first_per_key", "ingest_counts", "snapshot_diff", "latest_change_all_series",
     "latest_change_by_site", "reporting_delay", "duplicate_files", "revised_values", "late_rows"],
)
def test_no_python_evaluation_in_plans(spark, small_dir, name):
    plan = _plan(getattr(table_jobs, name)(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_a_small_batch_does_not_shuffle_the_history(spark, small_dir):
    history = spark.read.parquet(f"{small_dir}/sample_history.parquet")
    rows = history.limit(50).toPandas()
    rows.loc[:19, "site_name"] += " (new)"
    batch = spark.createDataFrame(rows, history.schema)
    probing = dedup.new_rows(batch, history, 50)
    assert "Exchange hashpartitioning" not in _plan(probing)
    assert "Exchange hashpartitioning" in _plan(dedup.new_rows(batch.hint("merge"), history))
    assert sorted(probing.collect()) == sorted(dedup.new_rows(batch, history).collect())
    assert probing.count() == 20


def test_a_store_of_many_batches_is_listed_at_once(spark, scratch, small_dir, monkeypatch):
    store = HistoryStore(spark, f"{scratch}/history")
    history = spark.read.parquet(f"{small_dir}/sample_history.parquet").limit(40).toPandas()
    for k in range(40):
        store.append(spark.createDataFrame(history[k : k + 1]), f"load {k}")
    asked = []
    exists = store.fs.exists
    monkeypatch.setattr(store.fs, "exists", lambda path: asked.append(path) or exists(path))
    assert store.read().count() == 40
    assert not any("batch=" in path for path in asked)
    assert store.batch_names() == sorted(f"load {k}" for k in range(40))


def test_first_per_key_shuffles_no_column_that_its_file_tells(spark, small_dir):
    plan = _plan(table_jobs.first_per_key(spark, small_dir))
    assert "min_by(normalized_pathogen_concentration" in plan
    assert not [c for c in ("file_id", "record_no", "load_order", "poll_timestamp") if f"min_by({c}" in plan]


@pytest.mark.parametrize("name", ["revised_values", "ingest_counts"])
def test_landed_records_are_shuffled_by_key_once(spark, small_dir, name):
    plan = _plan(getattr(table_jobs, name)(spark, small_dir))
    assert "REPARTITION_BY_COL" in plan
    assert not re.search(r"hashpartitioning\(file_id#\d+L?, sample_collection_date", plan)


@pytest.mark.parametrize("name", ["undo_load", "repair_quarantine"])
def test_records_are_read_once_for_a_load_and_what_follows(spark, small_dir, monkeypatch, name):
    mended, classify = [], records.classify_records
    monkeypatch.setattr(records, "classify_records", lambda files, rows, mend=None: mended.append(bool(mend)) or classify(files, rows, mend))
    getattr(table_jobs, name)(spark, small_dir)
    assert mended.count(False) == 1


def test_new_samples_of_a_file_take_one_shuffle_and_no_sort(spark, small_dir):
    history = spark.read.parquet(f"{small_dir}/sample_history.parquet")
    rows = [r.asDict() for r in history.limit(50).collect()]
    new = [r | {"site_name": f"{r['site_name']} (new)"} for r in rows[:20]]
    samples = [r | {"record_no": k, "rejected": None} for k, r in enumerate(new + rows[20:])]
    later = [r | {"record_no": r["record_no"] + 50, "poll_timestamp": 0} for r in samples]
    rejects = [samples[0] | dict.fromkeys(spec.KEY) | {"rejected": text} for text in ("a", "b")]
    schema = StructType([*history.schema.fields, StructField("record_no", LongType()), StructField("rejected", StringType())])
    found = dedup.first_unstored(spark.createDataFrame(later + samples + rejects, schema), history, "rejected")
    plan = _plan(found)
    assert plan.count("Exchange hashpartitioning") == 1 and "Sort" not in plan and "Join" not in plan
    stored = found.where("rejected is null").select(*history.columns).collect()
    assert sorted(map(tuple, stored)) == sorted(tuple(r[c] for c in history.columns) for r in new)
    assert sorted(r.rejected for r in found.where("rejected is not null").collect()) == ["a", "b"]
