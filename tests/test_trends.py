"""Small made-up samples with expected rows worked out by hand."""

from datetime import date, datetime, timedelta
from random import Random

import pandas as pd
import pytest

from feedledger import spec
from feedledger.operators import trends
from feedledger.plans import table_jobs

UPDATED = datetime(2024, 7, 1)


def _history(spark, rows):
    """``rows``: (date, site, value) of one county, pathogen and gene."""
    full = [(day, site, "King", "RSV", "N", float(value), UPDATED, 1) for day, site, value in rows]
    return spark.createDataFrame(full, spec.HISTORY_SCHEMA)


def test_gaps_end_at_the_next_sample_or_the_newest_week(spark):
    rows = [(date(2024, 7, 2), "a", 1), (date(2024, 7, 24), "a", 1), (date(2024, 7, 1), "", 1), (date(2024, 7, 7), "", 1)]
    found = {(r.site_name, r.first_missing_week, r.last_missing_week, r.n_weeks, r.last_sample_date, r.next_sample_date)
             for r in trends.history_gaps(_history(spark, rows)).collect()}
    assert found == {
        ("a", date(2024, 7, 8), date(2024, 7, 15), 2, date(2024, 7, 2), date(2024, 7, 24)),
        ("", date(2024, 7, 8), date(2024, 7, 22), 3, date(2024, 7, 7), None),
    }
    assert trends.history_gaps(_history(spark, [])).count() == 0


def test_trend_compares_levels_not_concentrations(spark):
    rows = [(date(2024, 7, 1), "a", 10), (date(2024, 7, 8), "a", 20), (date(2024, 7, 9), "b", 3000), (date(2024, 7, 22), "b", 1000),
            (date(2024, 7, 23), "b", "nan"), (date(2024, 7, 23), "zero", 0)]
    found = sorted((r.week, r.n_samples, r.n_sites, r.median_level, r.change) for r in trends.county_weekly_trend(_history(spark, rows)).collect())
    assert found == [(date(2024, 7, 1), 1, 1, 1.0, None), (date(2024, 7, 8), 2, 2, 2.0, 1.0), (date(2024, 7, 22), 1, 1, 1.0, None)]


def test_outliers_are_judged_by_the_last_28_days(spark):
    stored = _history(spark, [(date(2024, 7, 1), "a", 1), (date(2024, 7, 2), "a", 3), (date(2024, 5, 1), "a", 9999), (date(2024, 7, 1), "z", 0)])
    new = [(date(2024, 7, 3), "a", 12), (date(2024, 7, 4), "a", 11), (date(2024, 7, 3), "z", 1), (date(2024, 9, 1), "a", 5)]
    new = _history(spark, new).selectExpr("*", "7L file_id")
    found = {(r.site_name, r[spec.DATE], r.recent_median, r.n_recent, r.ratio, r.direction) for r in trends.site_outliers(new, stored).collect()}
    # On 4 July the recent values of a are 1, 3 and 12, so 11 is no outlier.
    assert found == {("a", date(2024, 7, 3), 1.0, 2, 12.0, "high"), ("z", date(2024, 7, 3), 0.0, 1, None, "high")}


def test_the_last_published_value_wins(spark):
    stored = _history(spark, [(date(2024, 7, 1), "a", 1), (date(2024, 7, 1), "b", 1)])
    landed = [("a", 2.0, datetime(2024, 7, 2), 1, 1), ("a", 3.0, datetime(2024, 7, 2), 1, 2), ("a", float("nan"), datetime(2024, 7, 3), 2, 1), ("b", 4.0, UPDATED, 1, 3)]
    landed = spark.createDataFrame([(date(2024, 7, 1), s, "King", "RSV", "N", v, u, 5, o, n) for s, v, u, o, n in landed],
                                   ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spec.HISTORY_SCHEMA) + ", load_order long, record_no long")
    found = {(r.site_name, r[spec.VALUE], r[spec.POLL]) for r in trends.corrected_history(stored, landed).collect()}
    assert found == {("a", 2.0, 5), ("b", 1.0, 1)}


def test_coverage_against_the_previous_file_with_rows(spark):
    files = spark.createDataFrame([(k, 1, datetime(2024, 7, k)) for k in (1, 2, 3)], "file_id long, feed_id long, landed_at timestamp")
    valid = [(1, "King", "a", "RSV"), (1, "king ", "A", "RSV"), (3, "King", "b", "RSV"), (3, "Pierce", "", "FLUAV")]
    valid = spark.createDataFrame(valid, "file_id long, county string, site_name string, pcr_pathogen_target string")
    first, empty, last = sorted(trends.feed_coverage(files, valid).collect())
    assert (first.n_counties, first.n_sites, first.n_pathogens, first.previous_file_id, first.gained_sites) == (1, 1, 1, None, [])
    assert (empty.n_sites, empty.previous_file_id, empty.lost_counties, empty.lost_sites) == (0, 1, ["king"], [("king", "a")])
    assert (last.previous_file_id, last.gained_counties, last.lost_counties, last.gained_pathogens) == (1, ["pierce"], [], ["fluav"])
    assert (last.gained_sites, last.lost_sites) == ([("king", "b"), ("pierce", "")], [("king", "a")])


def _trend(spark, levels):
    """``levels``: (county, week number, level, change) of one pathogen."""
    rows = [(county, "RSV", date(2024, 1, 1) + timedelta(weeks=week), level, change) for county, week, level, change in levels]
    return spark.createDataFrame(rows, "county string, pcr_pathogen_target string, week date, median_level double, change double")


def test_waves_are_weeks_on_end_above_the_usual(spark):
    levels = {"a": {0: 2, 1: 3, 5: 3, 6: 1, 7: 2, 8: 2, 9: 0.5, 10: 4, 11: 5, 12: 6}, "b": {0: 2, 1: 2, 6: 2, 7: 2, 8: 3, 9: 1}}
    trend = _trend(spark, [(c, w, float(x), None) for c, each in levels.items() for w, x in each.items()])
    week = lambda n: date(2024, 1, 1) + timedelta(weeks=n)
    found = {(r.county, r.first_week, r.last_week, r.n_weeks, r.peak_week, r.peak_level, r.ongoing) for r in trends.pathogen_waves(trend).collect()}
    assert found == {("a", week(0), week(5), 3, week(1), 3.0, False), ("a", week(10), week(12), 3, week(12), 6.0, True), ("b", week(6), week(8), 3, week(8), 3.0, False)}
    assert trends.pathogen_waves(trend.limit(0)).isEmpty()


def test_a_county_leads_another_by_weeks(spark):
    random = Random(5)
    moves = {c: {w: float(random.randint(-3, 3)) for w in range(30) if random.random() < 0.8} for c in "ab"}
    moves["c"] = {w + 2: 10 * x for w, x in moves["a"].items()}
    moves["flat"] = {w: 0.5 for w in range(3)}
    found = {(r.leader, r.follower, r.lag_weeks): (r.n_weeks, r.correlation)
             for r in trends.county_lead_lag(_trend(spark, [(c, w, 1.0, x) for c, each in moves.items() for w, x in each.items()])).collect()}
    want = {}
    for a, b, lag in ((a, b, lag) for a in moves for b in moves for lag in range(5) if a != b):
        pairs = pd.DataFrame([(x, moves[b][w + lag]) for w, x in moves[a].items() if w + lag in moves[b]], columns=["x", "y"])
        if len(pairs):
            varies = pairs.nunique().min() > 1
            want[a, b, lag] = (len(pairs), pairs.x.rank().corr(pairs.y.rank()) if varies else None)
    assert found.keys() == want.keys()
    assert all(found[k][0] == n and (found[k][1] is r is None or found[k][1] == pytest.approx(r, abs=1e-6)) for k, (n, r) in want.items())
    assert found["a", "c", 2][1] == 1.0


def test_forecasts_follow_the_median_of_the_origin_week(spark):
    inf = float("inf")
    trend = _trend(spark, [("a", 0, 1.0, None), ("a", 51, 9.0, None), ("a", 52, 4.0, None), ("b", 52, 16.0, None), ("c", 52, inf, None), ("a", 53, inf, None), ("a", 54, 0.0, None)])
    forecasts = trends.level_forecast(trend)
    week = lambda n: date(2024, 1, 1) + timedelta(weeks=n)
    found = {(r.county, r.origin_week, r.horizon): (r.target_week, r.forecast_level) for r in forecasts.collect()}
    assert len(found) == 5 * 4
    draw = lambda level, h: pytest.approx(level ** (1 - 0.03 * h))
    assert all(found[c, week(52), h] == (week(52 + h), draw(10.0, h)) for c in "abc" for h in range(1, 5))
    assert found["a", week(53), 1] == (week(54), 1.0) and found["a", week(54), 4] == (week(58), 0.0)
    # Only the forecast for a from week 52 to week 54 has finite levels at both ends.
    assert [tuple(r) for r in trends.forecast_errors(forecasts, trend).collect()] == [("RSV", 2, 1, 1.0, 1.0)]
    assert trends.level_forecast(trend.limit(0)).isEmpty()


def test_forecasts_beat_the_last_level(spark, data_root):
    trend = table_jobs.county_weekly_trend(spark, str(data_root / "sf0.01")).cache()
    errors = trends.forecast_errors(trends.level_forecast(trend), trend).toPandas()
    total = lambda column: (errors[column] * errors.n_forecasts).sum()
    assert errors.n_forecasts.sum() >= 1000 and total("mean_error") < 0.95 * total("mean_error_of_last_level")


@pytest.mark.parametrize("job", ["level_forecast", "history_gaps", "county_weekly_trend", "site_outliers", "corrected_history", "feed_coverage", "pathogen_waves", "county_lead_lag"])
def test_jobs_run_over_the_tables(spark, small_dir, job):
    assert getattr(table_jobs, job)(spark, small_dir).count() > 0
