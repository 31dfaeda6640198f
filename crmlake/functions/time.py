"""Time arithmetic for hits and reports.

Instants are Spark timestamps (UTC instants). Local wall-clock values follow
the reporting convention of the CRM estate: a timestamp shifted so that, in a
UTC session, it reads as the local time. Calendar days are derived from the
epoch arithmetic directly, so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crmlake.functions._util import as_column

REPORTING_ZONE = "Europe/Amsterdam"
_MICROS_PER_DAY = 86_400_000_000


def hit_timestamp(visit_start_seconds, hit_offset_millis) -> Column:
    """Visit start (epoch seconds) plus the hit's offset in milliseconds.

    Seconds are widened to 64 bits before scaling, so no overflow; NULL if
    either part is NULL.
    """
    seconds = as_column(visit_start_seconds).cast("bigint")
    millis = as_column(hit_offset_millis).cast("bigint")
    return F.timestamp_millis(seconds * F.lit(1000) + millis)


def utc_to_local(ts, zone: str = REPORTING_ZONE) -> Column:
    """Shift a UTC instant to the zone's wall-clock time, daylight saving included."""
    return F.from_utc_timestamp(as_column(ts), zone)


def instant_day(ts) -> Column:
    """Calendar day of a timestamp read in UTC, whatever the session zone."""
    micros = F.unix_micros(as_column(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def local_date(ts, zone: str = REPORTING_ZONE) -> Column:
    """Calendar day of a UTC instant in the given zone."""
    return instant_day(utc_to_local(ts, zone))


def week_start(day) -> Column:
    """Monday of the ISO week holding the date."""
    d = as_column(day)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def month_start(day) -> Column:
    """First day of the calendar month of the date."""
    return F.trunc(as_column(day), "month")


def hours_between(later, earlier) -> Column:
    """Signed distance in hours between two timestamps, as a double."""
    micros = F.unix_micros(as_column(later)) - F.unix_micros(as_column(earlier))
    return micros / F.lit(3_600_000_000.0)
