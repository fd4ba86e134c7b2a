"""Calendar keys of wall-clock (zone-less) timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(ts) -> Column:
    """Calendar day of a zone-less timestamp; the session zone cannot move it."""
    return F.to_date(_col(ts))


def week_start(ts_or_date) -> Column:
    """Monday of the week of a timestamp or date."""
    return F.date_trunc("week", _col(ts_or_date)).cast("date")


def month_start(ts_or_date) -> Column:
    """First day of the month of a timestamp or date."""
    return F.trunc(F.to_date(_col(ts_or_date)), "month")


def wall_clock(value) -> Column:
    """A zone-less timestamp literal from a ``datetime``, ``date`` or ISO text.

    Python datetimes become zoned timestamps in Spark; going through ISO text
    keeps the wall-clock value whatever the session time zone.
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else str(value)
    return F.lit(text).cast("timestamp_ntz")
