"""Days and instants in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(at: Column) -> Column:
    """The day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(at) / _MICROS_PER_DAY).cast("int"))


def utc_midnight(day: Column) -> Column:
    """The first instant of a day."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86_400)
