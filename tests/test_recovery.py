"""Rejected records whose format can be mended, with outcomes worked out by hand."""

from datetime import date, datetime

from feeds import HEADER, at, landed

from feedledger import spec
from feedledger.plans import ingest, recovery
from feedledger.sources.history import HistoryStore

OTHER_HEADER = HEADER.replace("(gene copies/person/day)", "(gc/person/day)")


def _line(day, site, value, updated="2024-07-01 10:00:00.5"):
    return f'{day},{site},King,RSV,N,"{value}",{updated}'


def test_mendable_records_are_added_once(spark, scratch):
    # Made-up records, each with the fault that its site is named for.
    first = [
        _line("2024-07-01", "good", 1),
        _line("07/02/2024", "slashes", 2),
        _line(" 2024-07-03 ", "padded", " 3 "),
        _line("2024-07-04", "grouped", "1,234,567.5"),
        _line("2024-07-04", "badly grouped", "1,2345"),
        _line("2024-02-30", "no such day", 1),
        _line("2024-07-05", "no fraction", 5, "2024-07-01 10:00:00"),
        _line("2024-07-05", "skipped hour", 5, "2024-03-10 02:30:00.0"),
        _line("07/06/2024", "not a number", "nan"),
        _line("07/01/2024", "good", 9),
        "too,short",
    ]
    renamed = [_line("2024-07-02", "slashes", 8), _line("2024-07-07", "renamed", 7)]
    files, records = landed(spark, [(1, HEADER, first, 100, at(1)), (2, OTHER_HEADER, renamed, 200, at(2)), (3, "a,b", ["x,y"], 300, at(3))])
    store = HistoryStore(spark, f"{scratch}/history")
    ingest.backfill_snapshots(store, files, records)
    before = store.read().collect()
    rows = recovery.repair_quarantine(store, files, records).collect()
    assert {(r.file_id, r.record_no): r.outcome for r in rows} == {
        (1, 2): "recovered", (1, 3): "recovered", (1, 4): "recovered", (1, 5): "lost", (1, 6): "lost", (1, 7): "recovered",
        (1, 8): "recovered", (1, 9): "lost", (1, 10): "known", (1, 11): "lost", (2, 1): "known", (2, 2): "recovered", (3, 1): "lost",
    }
    found = {r[spec.SITE]: r for r in rows if r.outcome == "recovered"}
    assert found["slashes"][spec.DATE] == date(2024, 7, 2) and found["slashes"][spec.VALUE] == 2
    assert (found["padded"][spec.DATE], found["padded"][spec.VALUE], found["grouped"][spec.VALUE]) == (date(2024, 7, 3), 3, 1234567.5)
    assert found["no fraction"][spec.UPDATED] == datetime(2024, 7, 1, 17) and found["skipped hour"][spec.UPDATED] == datetime(2024, 3, 10, 10, 30)
    assert (found["renamed"][spec.POLL], {r.reject_reason for r in rows if r.file_id > 1}) == (200, {"header"})
    assert all(r[spec.DATE] is None and r[spec.POLL] is None for r in rows if r.outcome == "lost")
    after = store.read().collect()
    assert len(after) == len(before) + 6 == len({tuple(r[c] for c in spec.KEY) for r in after}) and set(before) <= set(after)
    again = recovery.repair_quarantine(store, files, records)
    assert again.where("outcome = 'recovered'").isEmpty() and store.read().count() == len(after)
