"""UTC calendar parts and durations computed from epoch microseconds.

These do not depend on the session time zone: the date of an instant is
derived arithmetically from its microseconds since the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_day_start(ts: Column | str) -> Column:
    """Timestamp of 00:00 UTC on the day of ``ts``."""
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_DAY)))


def utc_month(ts: Column | str) -> Column:
    """UTC year and month of a timestamp, written 'YYYY-MM'."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in hours, as a double with microsecond precision."""
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(float(MICROS_PER_HOUR))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(float(MICROS_PER_MINUTE))
