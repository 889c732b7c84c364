"""The wastewater feed: its published column names, stored columns, key and schema.

A landed snapshot binds its fields by exact header name. The seven names below are the
publisher's CSV headers, in their usual order, followed by the stored column each one fills.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Publisher header names, in the usual order, and the stored column each one binds to.
FEED_HEADERS = [
    ("Sample Collection Date", "sample_collection_date"),
    ("Site Name", "site_name"),
    ("County", "county"),
    ("PCR Pathogen Target", "pcr_pathogen_target"),
    ("PCR Gene Target", "pcr_gene_target"),
    ("Normalized Pathogen Concentration (gene copies/person/day)", "normalized_pathogen_concentration"),
    ("Date/Time Updated", "date_updated"),
]

# Another name under which some snapshots have the concentration.
OTHER_VALUE_HEADER = "Normalized Pathogen Concentration (gc/person/day)"

REQUIRED_HEADERS = [h for h, _ in FEED_HEADERS]
BOUND_COLUMNS = [c for _, c in FEED_HEADERS]

DATE = "sample_collection_date"
SITE = "site_name"
COUNTY = "county"
PATHOGEN = "pcr_pathogen_target"
GENE = "pcr_gene_target"
VALUE = "normalized_pathogen_concentration"
UPDATED = "date_updated"
POLL = "poll_timestamp"

# A stored sample is identified by these five columns, compared exactly.
KEY = [DATE, SITE, COUNTY, PATHOGEN, GENE]
# The report follows one county and pathogen pair.
SERIES = [COUNTY, PATHOGEN]
# Like-for-like series: one site and gene target of a county and pathogen.
SITE_SERIES = [COUNTY, SITE, PATHOGEN, GENE]
TEXT_KEY_PARTS = [SITE, COUNTY, PATHOGEN, GENE]

HISTORY_COLUMNS = KEY + [VALUE, UPDATED, POLL]

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField(DATE, T.DateType(), False),
        T.StructField(SITE, T.StringType(), False),
        T.StructField(COUNTY, T.StringType(), False),
        T.StructField(PATHOGEN, T.StringType(), False),
        T.StructField(GENE, T.StringType(), False),
        T.StructField(VALUE, T.DoubleType(), False),
        T.StructField(UPDATED, T.TimestampType(), False),
        T.StructField(POLL, T.LongType(), False),
    ]
)

# Reject reasons, in the order the checks run.
REJECT_HEADER = "header"
REJECT_RAGGED = "ragged"
REJECT_DATE = "date"
REJECT_VALUE = "value"
REJECT_UPDATE_TIME = "update_time"

# Load outcomes of one landed file.
STATUS_LOADED = "loaded"
STATUS_FAILED = "failed"
STATUS_HEADER_ERROR = "header_error"
# Taken back out of the history; never loaded again.
STATUS_UNDONE = "undone"

DEFAULT_HEADING = "Latest readings:"

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("load_order", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("errors", T.LongType()),
        T.StructField("skipped", T.LongType()),
        T.StructField("inserted", T.LongType()),
        T.StructField("rejected", T.LongType()),
    ]
)
