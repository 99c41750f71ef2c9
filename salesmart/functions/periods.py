"""Date windows and period stamps.

A window is an inclusive pair of Python dates, passed to Spark as literals so that a
range on a bare date column reaches the Parquet scan and partition pruning.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DateWindow(NamedTuple):
    start: date
    end: date

    def contains(self, c: Column | str) -> Column:
        col = F.col(c) if isinstance(c, str) else c
        return col.between(F.lit(self.start), F.lit(self.end))

    def months(self) -> list[tuple[int, int]]:
        """Calendar (year, month) pairs the window touches, in order."""
        out = []
        y, m = self.start.year, self.start.month
        while (y, m) <= (self.end.year, self.end.month):
            out.append((y, m))
            y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        return out


class DateSet(NamedTuple):
    """Single dates, for work on days that may lie far apart."""

    dates: tuple[date, ...]

    def contains(self, c: Column | str) -> Column:
        return (F.col(c) if isinstance(c, str) else c).isin(list(self.dates))

    def months(self) -> list[tuple[int, int]]:
        """Calendar (year, month) pairs that hold one of the dates, in order."""
        return sorted({(d.year, d.month) for d in self.dates})


def month_to_date(as_of: date) -> DateWindow:
    """First day of the month of ``as_of - 1 day`` through ``as_of - 1 day``.

    A run on the 1st therefore covers the whole previous month.
    """
    end = as_of - timedelta(days=1)
    return DateWindow(end.replace(day=1), end)


def whole_month(year: int, month: int) -> DateWindow:
    last = calendar.monthrange(year, month)[1]
    return DateWindow(date(year, month, 1), date(year, month, last))


def whole_months(first: date, last: date) -> DateWindow:
    """From the first day of ``first``'s month to the last day of ``last``'s month."""
    return DateWindow(first.replace(day=1), whole_month(last.year, last.month).end)


def default_loaded_at(win: DateWindow) -> datetime:
    """Logical load time of a run over ``win``: midnight after its last day."""
    if win.end >= date(9999, 12, 31):
        return datetime.combine(win.end, time(0))
    return datetime.combine(win.end + timedelta(days=1), time(0))


def stamp_period(df: DataFrame, date_col: str = "delivery_date") -> DataFrame:
    """Adds ``month``, ``year`` and a label such as ``Mar-24``."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "month": F.month(d),
            "year": F.year(d),
            "sales_month": F.date_format(d, "MMM-yy"),
        }
    )
