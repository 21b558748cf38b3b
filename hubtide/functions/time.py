"""UTC calendar helpers that never depend on the session time zone.

Dates and hours are computed from epoch seconds, so a session set to any
zone gets the same day, weekday and hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Accepted text form of an event time: ISO-8601 date and time with an
#: optional fraction and a ``Z`` or ``+HH:MM`` offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text) -> Column:
    """Strict ISO-8601 text to a timestamp; anything else gives NULL."""
    text = _col(text)
    return F.when(
        text.rlike(ISO_INSTANT),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")))


def _seconds(ts) -> Column:
    return F.unix_seconds(_col(ts))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts) -> Column:
    """UTC hour of day, 0-23."""
    return F.floor(F.pmod(_seconds(ts), F.lit(86400)) / F.lit(3600)).cast("int")


def utc_hour_start(ts) -> Column:
    """The timestamp truncated to its UTC hour."""
    secs = _seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def utc_week_start(ts) -> Column:
    """Monday of the UTC week holding the timestamp."""
    day = utc_date(ts)
    return F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)))


def event_day(ts="created_at") -> Column:
    """UTC day of a timestamp as ``YYYY-MM-DD`` text."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")


def event_weekday(ts="created_at") -> Column:
    """Full English name of the UTC weekday, such as ``Monday``."""
    return F.date_format(utc_date(ts), "EEEE")
