"""Calendar attributes used as the fiscal calendar.

The fiscal calendar is the civil calendar: fiscal year and month are the
date's, fiscal weeks start on Monday, and the business day of month counts the
Monday-to-Friday dates from the first of the month through the date.  All of it
is closed-form date arithmetic, so tagging a fact needs no calendar join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d: Column) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(F.to_date(d), "month")


def week_start(d: Column) -> Column:
    """The Monday on or before a date."""
    day = F.to_date(d)
    return F.date_sub(day, F.weekday(day))


def business_day_of_month(d: Column) -> Column:
    """Count of Monday-to-Friday dates from the first of the month through ``d``.

    With ``w`` the weekday of the first (0 = Monday) and ``n`` the days elapsed
    (inclusive), whole weeks give five each and the ``r = n % 7`` leftover days
    starting at weekday ``w`` add the weekdays among ``w .. w + r - 1``.
    """
    day = F.to_date(d)
    first = F.trunc(day, "month")
    n = F.datediff(day, first) + 1
    w = F.weekday(first)
    r = n % 7
    last = w + r - 1
    extra = F.greatest(F.lit(0), F.least(last, F.lit(4)) - w + 1) + \
        F.greatest(F.lit(0), F.least(last, F.lit(11)) - 6)
    return (F.floor(n / 7).cast("int") * 5 + extra).cast("int")


def business_day_of_month_py(day: dt.date) -> int:
    """The same count for a Python date (for report parameters)."""
    return sum(1 for k in range(1, day.day + 1)
               if dt.date(day.year, day.month, k).weekday() < 5)


def same_month(d: Column, ref: dt.date) -> Column:
    day = F.to_date(d)
    return (F.year(day) == ref.year) & (F.month(day) == ref.month)


def month_to_date(d: Column, ref: dt.date) -> Column:
    """Dates in the calendar month of ``ref`` and before it."""
    day = F.to_date(d)
    return same_month(day, ref) & (day < F.lit(ref.isoformat()).cast("date"))
