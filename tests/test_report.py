"""The report's ranking against brute force, including one series holding most rows."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from feedledger import spec
from feedledger.operators import report
from feedledger.sources import tables


def _brute_force_ranks(history):
    window = Window.partitionBy(*spec.SERIES).orderBy(F.desc(spec.DATE), spec.SITE, spec.GENE)
    return sorted(
        tuple(r) for r in history.select(*spec.KEY, spec.VALUE, F.row_number().over(window).alias("row_num")).collect()
    )


def test_rank_recent_equals_a_series_window(spark, data_root):
    for scale in ("sf0.001", "odd"):
        history = tables.sample_history(spark, str(data_root / scale))
        got = sorted(tuple(r) for r in report.rank_recent(history, partitions=7).collect())
        assert got == _brute_force_ranks(history)


def test_rank_recent_splits_a_dominant_series(spark):
    # Made-up history: one series holds 3,000 of 3,010 rows, over many dates, sites and genes.
    rows = [
        (dt.date(2024, 1, 1) + dt.timedelta(days=i % 300), f"site {i % 7}", "King", "RSV", f"g{i // 2100}", float(i),
         dt.datetime(2024, 6, 1), 1)
        for i in range(3000)
    ]
    rows += [(dt.date(2024, 1, i + 1), "x", "Pierce", "FLUAV", "M", 1.0, dt.datetime(2024, 6, 1), 1) for i in range(10)]
    history = spark.createDataFrame(rows, spec.HISTORY_SCHEMA).dropDuplicates(spec.KEY)
    got = sorted(tuple(r) for r in report.rank_recent(history, partitions=16).collect())
    assert got == _brute_force_ranks(history)


def test_latest_n_keeps_every_series(spark, data_root):
    history = tables.sample_history(spark, str(data_root / "sf0.001"))
    top = report.latest_n(history, 2)
    assert top.select(*spec.SERIES).distinct().count() == history.select(*spec.SERIES).distinct().count()
    assert top.agg(F.max("row_num")).first()[0] == 2
