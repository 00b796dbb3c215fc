"""Dates and timestamps of landed documents."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelgraph.functions.ids import col

ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# ISO 8601 date-time, 'T' or blank between date and time, optional fraction and zone.
ISO_DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z"
HAS_ZONE = r"(Z|[+-][0-9]{2}:?[0-9]{2})\z"


def checked_date(c: Column | str) -> Column:
    """The date of a ``yyyy-MM-dd`` text that names a real calendar day, else null."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def date_parts(d: Column, prefix: str) -> list[Column]:
    """Year, month and day of a date column, named ``<prefix>_year`` and so on."""
    return [
        F.year(d).alias(f"{prefix}_year"),
        F.month(d).alias(f"{prefix}_month"),
        F.dayofmonth(d).alias(f"{prefix}_day"),
    ]


def local_wall_time(c: Column | str, zone: str) -> Column:
    """ISO 8601 text to wall-clock time in ``zone``, cut to whole seconds.

    An explicit offset or ``Z`` is honoured and no offset means UTC, whatever the
    session time zone is.  Unreadable text gives null.
    """
    c = col(c)
    shaped = F.when(c.rlike(ISO_DATETIME_SHAPE), c)
    with_zone = F.when(shaped.rlike(HAS_ZONE), shaped).otherwise(F.concat(shaped, F.lit("Z")))
    micros = F.unix_micros(F.try_to_timestamp(with_zone))
    utc_wall = F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    return F.date_trunc("second", local).cast("timestamp_ntz")


def stale_cutoff(as_of: _dt.datetime, days: int) -> _dt.datetime:
    """Midnight starting the day ``days`` before ``as_of``."""
    day = (as_of - _dt.timedelta(days=days)).date()
    return _dt.datetime(day.year, day.month, day.day)


def is_stale(stamp: Column | str, as_of: _dt.datetime, days: int) -> Column:
    """Never completed, or completed strictly before the cutoff."""
    stamp = col(stamp)
    cutoff = ts_literal(stale_cutoff(as_of, days))
    return stamp.isNull() | (stamp < cutoff)


def ts_literal(value: _dt.datetime) -> Column:
    """A wall-clock timestamp literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
