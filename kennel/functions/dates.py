"""Date helpers: UTC calendar parts of timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(ts)
    days = F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_midnight(day: dt.date) -> Column:
    """The moment a UTC calendar day starts, whatever the session time zone."""
    return F.timestamp_micros(F.lit((day - dt.date(1970, 1, 1)).days * _MICROS_PER_DAY))


def month_start(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "month")


def utc_month_start(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return month_start(utc_date(ts))
