"""Time bucketing in UTC that does not depend on the session time zone.

Spark renders timestamps in the session zone, but ``date_trunc`` and
``to_date`` also compute in it.  These helpers work on epoch microseconds, so a
minute, hour or day is always the UTC one.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MINUTE = 60 * 1_000_000
_HOUR = 60 * _MINUTE
_DAY = 24 * _HOUR


def _floor_micros(ts: Column, unit: int) -> Column:
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit)))


def utc_minute(ts: Column) -> Column:
    """The UTC minute a timestamp falls in, as a timestamp."""
    return _floor_micros(ts, _MINUTE)


def utc_hour(ts: Column) -> Column:
    """The UTC hour a timestamp falls in, as a timestamp."""
    return _floor_micros(ts, _HOUR)


def utc_window_start(ts: Column, minutes: int) -> Column:
    """Start of the tumbling window of ``minutes`` (aligned to the epoch, so to the hour)."""
    return _floor_micros(ts, minutes * _MINUTE)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, as a date."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY)).cast("int"))


def utc_ts(text: str) -> Column:
    """A timestamp literal for ``yyyy-MM-dd HH:mm:ss`` read as UTC."""
    moment = datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    micros = int(moment.timestamp()) * 1_000_000
    return F.timestamp_micros(F.lit(micros))


def millis_between(later: Column, earlier: Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``, truncated toward zero."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return (diff / F.lit(1000)).cast("long")


def exact_millis_between(later: Column, earlier: Column) -> Column:
    """Milliseconds from ``earlier`` to ``later`` as a double, keeping fractions."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000.0)
