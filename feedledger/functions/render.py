"""Number rendering for digest lines, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_number(value: Column) -> Column:
    """The shortest decimal text that reads back as the same double, without an exponent.

    Spark prints doubles in their shortest round-trip form but switches to an exponent from
    1e7 up and below 1e-3. Between 1e-4 and 1e16 the decimal cast reproduces the same digits
    without the exponent; trailing zeros and a bare dot are then removed, so 110.0 prints as
    110 and 1e7 as 10000000. Outside that range, and for infinities and NaN, Spark's own text
    is kept.
    """
    magnitude = F.abs(value)
    in_range = (magnitude == 0) | ((magnitude >= 1e-4) & (magnitude < 1e16))
    as_decimal = value.cast("decimal(38,22)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(as_decimal, r"0+$", ""), r"\.$", "")
    shortest = value.cast("string")
    plain_shortest = F.regexp_replace(shortest, r"\.0$", "")
    has_exponent = F.instr(shortest, "E") > 0
    return (
        F.when(value.isNull(), F.lit(None))
        .when(F.isnan(value) | (magnitude == float("inf")), shortest)
        .when(~has_exponent, plain_shortest)
        .when(in_range, trimmed)
        .otherwise(shortest)
    )
