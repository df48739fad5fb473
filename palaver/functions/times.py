"""Zone-independent calendar parts of timestamp instants (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of an instant, in UTC."""
    return F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_seconds_of_day(ts: Column) -> Column:
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(_DAY_US)) / F.lit(1_000_000)).cast("int")


def short_us_date(d: Column) -> Column:
    """'3/7/24': month/day/two-digit year without leading zeros."""
    return F.format_string("%d/%d/%02d", F.month(d), F.dayofmonth(d), F.pmod(F.year(d), F.lit(100)))


def twelve_hour_time(seconds_of_day: Column) -> Column:
    """'9:05 PM': 12-hour clock with minutes, a space and AM or PM."""
    h = F.floor(seconds_of_day / 3600).cast("int")
    mi = F.floor(F.pmod(seconds_of_day, F.lit(3600)) / 60).cast("int")
    h12 = F.pmod(h + 11, F.lit(12)) + 1
    return F.format_string("%d:%02d %s", h12, mi, F.when(h < 12, F.lit("AM")).otherwise(F.lit("PM")))


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000.0)
