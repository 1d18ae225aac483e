"""Date and time expressions that do not depend on the session time zone.

All timestamps in the project are ``TIMESTAMP_NTZ`` (wall-clock time).  Where an
API needs a zoned ``TIMESTAMP`` (watermarks), :func:`ntz_to_instant` and
:func:`instant_to_ntz` convert by reinterpreting the wall clock as UTC, which
keeps day windows on wall-clock midnights whatever the session zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from carebook.functions.text import col_

# Layouts a billing export uses for dates: ISO, and US month/day/year.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
HHMM = r"^([0-9]{1,2}):([0-9]{2})$"

def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_lit(value: dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal built from text, so no time zone is applied."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def parse_strict_date(c: str | Column) -> Column:
    """Text that is exactly ``yyyy-MM-dd`` or ``MM/dd/yyyy`` naming a real day, else null."""
    c = col_(c)
    iso = F.when(c.rlike(ISO_DATE), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))
    us = F.when(c.rlike(US_DATE), F.try_to_timestamp(c, F.lit("MM/dd/yyyy")))
    return F.coalesce(iso, us).cast("date")


def parse_iso_date(c: str | Column) -> Column:
    """Text that is exactly ``yyyy-MM-dd`` naming a real day, else null."""
    c = col_(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_timestamp(c, F.lit("yyyy-MM-dd"))).cast("date")


def month_key(d: str | Column) -> Column:
    """``yyyy-MM`` of a date; null for null."""
    return F.date_format(col_(d), "yyyy-MM")


def at_time(d: str | Column, hhmm: str | Column) -> Column:
    """Date plus an ``HH:MM`` or ``H:MM`` time of day as ``TIMESTAMP_NTZ``.

    Null when either part is null or the time is not a valid clock time.
    """
    t = col_(hhmm)
    h = F.regexp_extract(t, HHMM, 1)
    m = F.regexp_extract(t, HHMM, 2)
    ok = t.rlike(HHMM)
    hi = F.when(ok, h.cast("int"))
    mi = F.when(ok, m.cast("int"))
    valid = ok & (hi <= 23) & (mi <= 59)
    minutes = F.when(valid, hi * 60 + mi)
    return F.timestamp_add("MINUTE", minutes, col_(d).cast("timestamp_ntz"))


def whole_days(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from ``earlier`` to ``later`` for dates (may be negative)."""
    return F.datediff(col_(later), col_(earlier)).cast("int")


def days_between_ts(earlier: str | Column, later: str | Column) -> Column:
    """Whole days between two ``TIMESTAMP_NTZ`` values, truncated toward zero."""
    return F.timestamp_diff("DAY", col_(earlier), col_(later)).cast("int")


def ntz_micros(c: str | Column) -> Column:
    """Microseconds of a wall-clock ``TIMESTAMP_NTZ`` since 1970-01-01 00:00 (no time zone)."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), col_(c))


def ntz_to_instant(c: str | Column) -> Column:
    """Reinterpret a wall-clock ``TIMESTAMP_NTZ`` as a UTC instant (``TIMESTAMP``)."""
    return F.timestamp_micros(ntz_micros(c))


def instant_to_ntz(c: str | Column) -> Column:
    """Inverse of :func:`ntz_to_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_(c)), _epoch_ntz())


def add_fractional_days(d: str | Column, days: str | Column) -> Column:
    """``date + days`` (fractional) truncated to a date, i.e. ``date + floor(days)``."""
    return F.date_add(col_(d), F.floor(col_(days)).cast("int"))
