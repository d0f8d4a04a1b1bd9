"""UTC calendar buckets for timestamps, independent of the session time zone.

Timestamps are bucketed from their microseconds since the epoch, so a job gives the same
dates whatever ``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions._cols import as_col

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_unix_day(col: str | Column) -> Column:
    """Days since 1970-01-01 of the timestamp's UTC date."""
    return F.floor(F.unix_micros(as_col(col)) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(col: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_unix_day(col))


def utc_hour_start(col: str | Column) -> Column:
    """The first instant of the UTC clock hour holding a timestamp."""
    micros = F.unix_micros(as_col(col))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def utc_week_start(col: str | Column) -> Column:
    """The Monday (UTC) starting the week of a timestamp.  1970-01-01 was a Thursday."""
    day = utc_unix_day(col)
    return F.date_from_unix_date(day - F.pmod(day + F.lit(3), F.lit(7)))


def week_start_of_date(col: str | Column) -> Column:
    """The Monday starting the week of a date."""
    day = F.unix_date(as_col(col))
    return F.date_from_unix_date(day - F.pmod(day + F.lit(3), F.lit(7)))
