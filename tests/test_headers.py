"""Header checks and layout drift on made-up headers."""

import datetime as dt

from feeds import HEADER, landed
from feedledger.operators import audit, records


def test_header_checks(spark):
    quoted_bom = "﻿" + ",".join(f'"{n}"' for n in HEADER.split(","))
    reordered = "Notes," + ",".join(reversed(HEADER.split(",")))
    repeated = HEADER + ",County"
    missing = HEADER.replace(",PCR Gene Target", "")
    files, _ = landed(spark, [
        (1, quoted_bom, [], 1, dt.datetime(2024, 7, 1)),
        (2, reordered, [], 2, dt.datetime(2024, 7, 2)),
        (3, repeated, [], 3, dt.datetime(2024, 7, 3)),
        (4, missing, [], 4, dt.datetime(2024, 7, 4)),
    ])
    got = {r["file_id"]: r for r in records.validate_headers(files).collect()}
    assert (got[1]["has_bom"], got[1]["n_columns"], got[1]["ok"], got[1]["usual_order"]) == (True, 7, True, True)
    assert (got[2]["extra"], got[2]["usual_order"], got[2]["ok"]) == (["Notes"], False, True)
    assert (got[3]["duplicated"], got[3]["ok"]) == (True, False)
    assert (got[4]["missing"], got[4]["ok"]) == (["PCR Gene Target"], False)

    drift = {r["file_id"]: r for r in audit.header_drift(files).collect()}
    assert drift[1]["previous_file_id"] is None and drift[1]["changed"] is None and drift[1]["added"] == []
    assert drift[2]["changed"] is True and drift[2]["added"] == ["Notes"] and drift[2]["removed"] == []
    assert drift[4]["removed"] == ["PCR Gene Target"]
