"""Strict typing of dates, numbers and US/Pacific update times."""

import datetime as dt
import math
import zoneinfo

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedledger.functions import csv_text, parsing, render


def _eval(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"t {dtype}")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_dates_accept_only_year_month_day(spark):
    accepted = ["2024-03-05", "2024-3-5"]
    rejected = ["", "2024", "2024-02-30", "03/05/2024", "2024-03-05 junk", " 2024-03-05", "2024-03-05 "]
    got = _eval(spark, accepted + rejected, parsing.parse_date)
    assert got[:2] == [dt.date(2024, 3, 5)] * 2
    assert got[2:] == [None] * len(rejected)


def test_numbers_accept_exponents_infinity_nan_only(spark):
    accepted = {"0": 0.0, "-1.5": -1.5, ".5": 0.5, "5.": 5.0, "+1e3": 1000.0, "inf": math.inf,
                "-Infinity": -math.inf, "1E-2": 0.01}
    rejected = ["", "ND", "1,000", "1.5d", "0x1p3", " 1", "1 ", "--1", "e5", "."]
    got = _eval(spark, list(accepted) + ["NaN"] + rejected, parsing.parse_double)
    assert got[: len(accepted)] == list(accepted.values())
    assert math.isnan(got[len(accepted)])
    assert got[len(accepted) + 1 :] == [None] * len(rejected)


def test_update_times_need_a_fraction_and_cut_to_microseconds(spark):
    texts = ["2024-07-01 12:00:00.123456789", "2024-07-01 12:00:00.5", "2024-07-01 12:00:00",
             "2024-07-01 24:00:00.0", "2024-07-01T12:00:00.0", "2024-07-01 12:00:00.0Z", "2024-02-30 12:00:00.0"]
    got = _eval(spark, texts, parsing.parse_local_time)
    assert got[0] == dt.datetime(2024, 7, 1, 12, 0, 0, 123456)
    assert got[1] == dt.datetime(2024, 7, 1, 12, 0, 0, 500000)
    assert got[2:] == [None] * 5


FIELD_CASES = {
    "2024-01-15 12:00:00.0": dt.datetime(2024, 1, 15, 20, 0, 0),
    "2024-07-01 12:00:00.0": dt.datetime(2024, 7, 1, 19, 0, 0),
    "2024-03-10 01:59:59.0": dt.datetime(2024, 3, 10, 9, 59, 59),
    "2024-03-10 02:30:00.0": None,
    "2024-03-10 03:00:00.0": dt.datetime(2024, 3, 10, 10, 0, 0),
    "2024-11-03 00:59:59.0": dt.datetime(2024, 11, 3, 7, 59, 59),
    "2024-11-03 01:30:00.0": dt.datetime(2024, 11, 3, 9, 30, 0),
    "2024-11-03 02:00:00.0": dt.datetime(2024, 11, 3, 10, 0, 0),
    "2024-07-01 12:00:00.123456789": dt.datetime(2024, 7, 1, 19, 0, 0, 123456),
    "2024-07-01 12:00:00": None,
}


def test_pacific_field_cases(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = _eval(spark, list(FIELD_CASES), lambda c: F.unix_micros(parsing.pacific_to_utc(c)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    epoch = dt.datetime(1970, 1, 1)
    expected = [None if v is None else int((v - epoch) / dt.timedelta(microseconds=1)) for v in FIELD_CASES.values()]
    assert got == expected


def _zone_database_instant(wall: dt.datetime):
    """Brute force with the IANA zone: later instant when ambiguous, None in the gap."""
    zone = zoneinfo.ZoneInfo("America/Los_Angeles")
    later = wall.replace(tzinfo=zone, fold=1)
    back = later.astimezone(dt.timezone.utc).astimezone(zone).replace(tzinfo=None)
    if back != wall:
        return None
    return later.astimezone(dt.timezone.utc).replace(tzinfo=None)


walls = st.datetimes(min_value=dt.datetime(2008, 1, 1), max_value=dt.datetime(2035, 12, 31))
near_changes = st.builds(
    lambda year, spring, minute: dt.datetime(year, 3 if spring else 11, 1)
    + dt.timedelta(days=(6 - dt.date(year, 3 if spring else 11, 1).weekday()) % 7 + (7 if spring else 0),
                   minutes=minute),
    st.integers(2008, 2035), st.booleans(), st.integers(0, 240),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(walls, near_changes), min_size=1, max_size=40))
def test_pacific_matches_zone_database(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")
    got = [r[0] for r in df.select(parsing.pacific_instant(F.col("t"))).collect()]
    assert got == [_zone_database_instant(v) for v in values]


def test_csv_fields_follow_rfc4180(spark):
    # Made-up records exercising quotes, commas, doubled quotes and a quoted line break.
    records = ['a,,b', ',a', 'a,', '', '"x,y",z', '"say ""hi""",2', '"line\nbreak",1', '"unclosed,1', 'ab"c,1']
    got = _eval(spark, records, csv_text.csv_fields)
    assert got[:7] == [["a", "", "b"], ["", "a"], ["a", ""], [""], ["x,y", "z"], ['say "hi"', "2"], ["line\nbreak", "1"]]
    assert got[7] is None and got[8] is None


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.text(alphabet='ab ,"\n', max_size=6), min_size=1, max_size=5), min_size=1, max_size=20))
def test_csv_fields_round_trip(spark, rows):
    import csv
    import io

    lines = []
    for fields in rows:
        out = io.StringIO()
        csv.writer(out, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
        lines.append(out.getvalue())
    got = _eval(spark, lines, csv_text.csv_fields)
    assert got == rows


@settings(max_examples=20, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.just(0.0),
            st.floats(min_value=1e-4, max_value=1e16, exclude_max=True),
            st.floats(min_value=-1e16, max_value=-1e-4, exclude_min=True),
        ),
        min_size=1,
        max_size=50,
    )
)
def test_plain_numbers_read_back_exactly(spark, values):
    got = _eval(spark, values, render.plain_number, "double")
    for value, text in zip(values, got):
        assert "E" not in text and "e" not in text
        assert float(text) == value
        assert not text.endswith(".0")


def test_plain_number_examples(spark):
    got = _eval(spark, [110.0, 12345678.5, 1e7, -30.5, 0.0], render.plain_number, "double")
    assert got == ["110", "12345678.5", "10000000", "-30.5", "0"]
