"""Days and hours in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR, DAY = 3_600_000_000, 86_400_000_000


def _start(at: str, micros: int) -> Column:
    t = F.unix_micros(at)
    return t - F.pmod(t, F.lit(micros))


def utc_hour(at: str) -> Column:
    """The start of the hour of a timestamp."""
    return F.timestamp_micros(_start(at, HOUR))


def utc_day(at: str) -> Column:
    """The date of a timestamp."""
    return F.date_from_unix_date((_start(at, DAY) / DAY).cast("int"))
