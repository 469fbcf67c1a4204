"""Reporting dates and period keys.

The reporting date ``as_of`` is always an argument.  Window bounds derived
from it are computed here as Python dates, so they reach Spark as literals:
Catalyst folds them and pushes the comparisons into the Parquet scan.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import col

DEFAULT_AS_OF = dt.date(2026, 12, 15)
DEFAULT_AS_OF_TS = dt.datetime(2026, 12, 15, 12, 0, 0)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def shift_months(day: dt.date, months: int) -> dt.date:
    """Calendar month shift; a day past the target month's end is clamped."""
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, min(day.day, last))


def month_start(day: dt.date) -> dt.date:
    return dt.date(day.year, day.month, 1)


def month_end(day: dt.date) -> dt.date:
    return dt.date(day.year, day.month, calendar.monthrange(day.year, day.month)[1])


def shift_years(day: dt.date, years: int) -> dt.date:
    return shift_months(day, 12 * years)


def year_period_key(day: dt.date) -> int:
    return day.year * 100 + day.month


def cube_period_key(time_period: str | Column) -> Column:
    """Numeric ``yyyyMM`` key of a cube period such as ``2026M3``."""
    tp = col(time_period)
    year = F.regexp_extract(tp, r"^(\d{4})M(\d{1,2})$", 1)
    month = F.regexp_extract(tp, r"^(\d{4})M(\d{1,2})$", 2)
    return (year.try_cast("int") * 100 + month.try_cast("int")).cast("int")


def snap_to_period(day: str | Column, year_period: str | Column) -> Column:
    """Move a document date into its posting month.

    A posting month later than the date's month gives the period's first
    day, an earlier one its last day, and the same month keeps the date.
    Only month numbers are compared, not years.
    """
    d = col(day)
    yp = col(year_period)
    p_year = F.substring(yp, 1, 4).try_cast("int")
    p_month = F.substring(yp, 5, 2).try_cast("int")
    first = F.make_date(p_year, p_month, F.lit(1))
    return (F.when(p_month > F.month(d), first)
            .when(p_month < F.month(d), F.last_day(first))
            .otherwise(d))
