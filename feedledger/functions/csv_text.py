"""CSV field splitting as built-in column expressions (RFC 4180).

Commas separate fields. A field enclosed in double quotes may hold commas, line breaks and
doubled quotes, each pair standing for one quote; the enclosing quotes are removed. Fields are
otherwise returned as they are: no trimming, and an empty field is the empty string.

Everything here runs in the JVM: a record without quotes is split with ``split``; one with
quotes is checked against the whole-record grammar and split with ``regexp_extract_all``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"

# One field: quoted (doubled quotes inside) or a run of characters without comma or quote.
# Possessive quantifiers keep the Java matcher from backtracking on long fields.
_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
# A record that can be split: fields separated by single commas, and nothing else.
_WHOLE_RECORD = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
# Each field starts at the beginning of the record or right after a separating comma.
_EACH_FIELD = rf"(?:^|(?<=,))({_FIELD})"


def raw_fields(record: Column) -> Column:
    """The record's fields, still quoted as written; null when it cannot be split."""
    plain = F.split(record, ",", -1)
    quoted = F.regexp_extract_all(record, F.lit(_EACH_FIELD), 1)
    return (
        F.when(record.isNull(), F.lit(None))
        .when(F.instr(record, '"') == 0, plain)
        .when(record.rlike(_WHOLE_RECORD), quoted)
    )


def unquote_field(field: Column) -> Column:
    """Unquote one field taken from :func:`raw_fields`."""
    body = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    return F.when(F.startswith(field, F.lit('"')), F.replace(body, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_fields(record: Column) -> Column:
    """The record's field texts in order, unquoted; null when the record cannot be split."""
    return F.transform(raw_fields(record), unquote_field)


def strip_bom(header: Column) -> Column:
    """The header text without one leading byte-order mark."""
    return F.when(F.startswith(header, F.lit(BOM)), F.substring(header, 2, 1 << 30)).otherwise(header)


def has_bom(header: Column) -> Column:
    return F.startswith(header, F.lit(BOM))


def header_names(header: Column) -> Column:
    """The column names of a header line, split and unquoted like a record, after the BOM."""
    return csv_fields(strip_bom(header))
