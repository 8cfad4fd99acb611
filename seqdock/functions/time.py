"""Calendar expressions evaluated in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(ts) / (SECONDS_PER_DAY * 1_000_000)).cast("int")
    return F.date_from_unix_date(days)


def utc_monday(ts: Column) -> Column:
    """The Monday (UTC) on or before a timestamp."""
    d = utc_date(ts)
    # dayofweek: Sunday = 1 ... Saturday = 7; days since Monday = (dow + 5) % 7
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def hours_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 3.6e9


def minutes_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 6e7
