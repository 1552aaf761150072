"""Typed literals for report parameters.

The tables hold zoneless timestamps, so a parameter given as a Python datetime
or an ISO string becomes a ``timestamp_ntz`` literal built from its text; the
session time zone never shifts it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def as_date(value: dt.datetime | dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.datetime.fromisoformat(value).date()


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value: dt.datetime | dt.date | str) -> Column:
    """A ``date`` literal."""
    return F.lit(as_date(value).isoformat()).cast("date")
