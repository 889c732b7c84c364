"""Strict typing of feed texts, as built-in column expressions.

Spark's own casts are lenient (``try_cast('2024' as date)`` and ``try_cast('1.5d' as double)``
both succeed), so every cast here is guarded by a regular expression for the accepted shape.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, one- or two-digit month and day, hyphens; nothing else.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Optional sign, then digits with an optional fraction or a dot and digits, and an optional
# exponent; or the words inf, infinity and nan in any letter case.
NUMBER_SHAPE = (
    r"^[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|[iI][nN][fF](?:[iI][nN][iI][tT][yY])?|[nN][aA][nN])\z"
)
# YYYY-MM-DD HH:MM:SS, a dot and at least one digit of fraction.
LOCAL_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]+\z"

# US Pacific offsets from UTC, in minutes, under the rules in force since 2007.
PACIFIC_STANDARD_MINUTES = -480
PACIFIC_DAYLIGHT_MINUTES = -420


def parse_date(text: Column) -> Column:
    """A calendar date from ``YYYY-M-D`` text (one or two digits for month and day), else null."""
    return F.when(text.rlike(DATE_SHAPE), text.try_cast("date"))


def parse_double(text: Column) -> Column:
    """The nearest double for an accepted text, NaN for nan, null when rejected."""
    # Of the accepted texts, only a nan with a sign fails the cast.
    return F.when(text.rlike(NUMBER_SHAPE), F.coalesce(text.try_cast("double"), F.lit(float("nan"))))


def local_time_text(text: Column) -> Column:
    """The wall-time text with its fraction cut (not rounded) to six digits; null if malformed."""
    return F.when(
        text.rlike(LOCAL_TIME_SHAPE), F.regexp_replace(text, r"^(.{19}\.[0-9]{1,6})[0-9]*\z", "$1")
    )


def parse_local_time(text: Column) -> Column:
    """A wall-clock ``timestamp_ntz`` from ``YYYY-MM-DD HH:MM:SS.f...``, else null.

    The fraction is a decimal fraction of a second, cut (not rounded) to microseconds; the date
    must exist and the time must be a 24-hour time.
    """
    return local_time_text(text).try_cast("timestamp_ntz")


def _first_sunday_on_or_after(day: Column) -> Column:
    # dayofweek: 1 = Sunday ... 7 = Saturday.
    return F.date_add(day, F.pmod(F.lit(8) - F.dayofweek(day), F.lit(7)))


def pacific_offset_minutes(local: Column) -> Column:
    """UTC offset in minutes of a US/Pacific wall time (``timestamp_ntz``); null inside the gap.

    Daylight time (UTC-7) runs from 02:00 on the second Sunday of March to 02:00 on the first
    Sunday of November; standard time (UTC-8) otherwise. A wall time in the autumn overlap
    (01:00 to 01:59:59.999999) takes the later instant, which is standard time. A wall time
    from 02:00 to 02:59:59.999999 on the March change does not exist.
    """
    day = F.to_date(local)
    hour = F.hour(local)
    year = F.year(local)
    spring = F.date_add(_first_sunday_on_or_after(F.make_date(year, F.lit(3), F.lit(1))), 7)
    autumn = _first_sunday_on_or_after(F.make_date(year, F.lit(11), F.lit(1)))
    in_gap = (day == spring) & (hour == 2)
    after_spring = (day > spring) | ((day == spring) & (hour >= 3))
    before_autumn = (day < autumn) | ((day == autumn) & (hour < 1))
    return (
        F.when(local.isNull() | in_gap, F.lit(None).cast("int"))
        .when(after_spring & before_autumn, F.lit(PACIFIC_DAYLIGHT_MINUTES))
        .otherwise(F.lit(PACIFIC_STANDARD_MINUTES))
    )


def wall_micros(local: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall time, both without zone: no session zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), local)


def instant_at_offset(local: Column, offset_minutes: Column) -> Column:
    """The instant of a wall time (``timestamp_ntz``) at a UTC offset given in minutes."""
    return F.timestamp_micros(wall_micros(local) - offset_minutes.cast("long") * 60_000_000)


def pacific_instant(local: Column) -> Column:
    """The UTC instant of a US/Pacific wall time given as ``timestamp_ntz``; null inside the gap."""
    return instant_at_offset(local, pacific_offset_minutes(local))


def pacific_to_utc(text: Column) -> Column:
    """The UTC instant a US/Pacific wall-time text names; null if malformed or inside the gap."""
    return pacific_instant(parse_local_time(text))


def localize_pacific(df, text_column: str, local: str, instant: str, offset: str):
    """Add the wall time, its UTC offset and its UTC instant for a wall-time text column.

    Each step is its own projection, so every expression is evaluated once per row.
    """
    staged = df.withColumn(local, parse_local_time(F.col(text_column)))
    staged = staged.withColumn(offset, pacific_offset_minutes(F.col(local)))
    return staged.withColumn(instant, instant_at_offset(F.col(local), F.col(offset)))
