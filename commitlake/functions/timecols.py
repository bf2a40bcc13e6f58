"""UTC calendar arithmetic that does not depend on the session time zone.

Every bucket is computed from microseconds since the epoch, so a job gives the
same days, hours and months whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_SECOND = 1_000_000
_US_PER_HOUR = 3_600 * _US_PER_SECOND
_US_PER_DAY = 86_400 * _US_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str, offset_minutes: Column | None = None) -> Column:
    """Calendar date of ``ts`` (plus an optional offset in minutes) read as UTC."""
    us = F.unix_micros(_col(ts))
    if offset_minutes is not None:
        us = us + offset_minutes.cast("long") * 60 * _US_PER_SECOND
    return F.date_from_unix_date(F.floor(us / F.lit(_US_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of ``ts``."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: Column | str) -> Column:
    """``ts`` truncated to the start of its UTC hour."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(us / F.lit(_US_PER_HOUR)) * _US_PER_HOUR)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole seconds, truncated toward zero, as bigint."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    secs = diff / F.lit(_US_PER_SECOND)
    return F.when(diff >= 0, F.floor(secs)).otherwise(F.ceil(secs)).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as a double, with microsecond precision."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return diff.cast("double") / F.lit(float(_US_PER_SECOND))
