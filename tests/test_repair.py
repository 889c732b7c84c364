"""Series that letter case or white space had split are one again."""

import datetime as dt

from feedledger import spec
from feedledger.operators.audit import case_variant_series
from feedledger.operators.repair import unify_variants

DAY, TIME = dt.date(2024, 6, 1), dt.datetime(2024, 6, 5)


def _row(county, pathogen, value, poll, site="North Plant"):
    return (DAY, site, county, pathogen, "M", value, TIME, poll)


def test_variants_take_the_main_text_and_the_first_poll_wins(spark):
    history = spark.createDataFrame(
        [
            _row("King", "FLUAV", 1.0, 20),
            _row("king ", "FLUAV", 2.0, 10),
            _row("King", "FLUAV", 3.0, 20, "South Plant"),
            _row("KING", "FLUAV", 4.0, 20, "South Plant"),
            _row("Pierce", "RSV", 5.0, 20),
            _row("Pierce", "rsv", 6.0, 30, "East Plant"),
        ],
        spec.HISTORY_SCHEMA,
    )
    found = unify_variants(history)
    kept = found.where("kept").select(*spec.HISTORY_COLUMNS)
    columns = (spec.SITE, spec.COUNTY, spec.PATHOGEN, spec.VALUE)
    assert sorted(tuple(r) for r in kept.select(*columns).collect()) == [
        ("East Plant", "Pierce", "RSV", 6.0),
        ("North Plant", "King", "FLUAV", 2.0),
        ("North Plant", "Pierce", "RSV", 5.0),
        ("South Plant", "King", "FLUAV", 3.0),
    ]
    assert sorted(r[0] for r in found.where("not kept").select("stored_county").collect()) == ["KING", "King"]
    assert case_variant_series(kept).isEmpty()
    assert unify_variants(kept).where("kept").select(*spec.HISTORY_COLUMNS).exceptAll(kept).isEmpty()
