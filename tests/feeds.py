"""Small landed feeds built inside tests: one header line and record lines per file."""

from __future__ import annotations

import datetime as dt

HEADER = (
    "Sample Collection Date,Site Name,County,PCR Pathogen Target,PCR Gene Target,"
    "Normalized Pathogen Concentration (gene copies/person/day),Date/Time Updated"
)


def landed(spark, snapshots):
    """``snapshots`` is a list of (file_id, header, [record lines], poll_timestamp, landed_at)."""
    files = spark.createDataFrame(
        [
            (fid, 1, f"landing/{fid}.csv", header, poll, landed_at)
            for fid, header, _, poll, landed_at in snapshots
        ],
        "file_id long, feed_id long, file_name string, header string, poll_timestamp long, landed_at timestamp",
    )
    records = spark.createDataFrame(
        [(fid, i + 1, line) for fid, _, lines, _, _ in snapshots for i, line in enumerate(lines)],
        "file_id long, record_no long, record string",
    )
    return files, records


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 7, day, hour, 0, 0)
