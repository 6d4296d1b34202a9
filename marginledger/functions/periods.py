"""Reporting periods: a name with an inclusive interval of months and one of ISO weeks.

Rows without a month lie in no bounded period. Weekly figures have no month, so each period also says which weeks it
covers; where a period is bounded by months inside a year, weekly figures are not narrowed to it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginledger.functions.calendar import year_month

FOREVER = 999999


@dataclass(frozen=True)
class Period:
    name: str
    months: tuple[int, int] | None = None
    weeks: tuple[int, int] | None = None

    def has_month(self) -> Column:
        """Whether a row's (jaar, maand) lies in the period; never NULL."""
        return _within(year_month(F.col("jaar"), F.col("maand")), self.months)

    def has_week(self) -> Column:
        """Whether a row's (jaar, week) lies in the period; never NULL."""
        return _within(year_month(F.col("jaar"), F.col("week")), self.weeks)


def _within(number: Column, bounds: tuple[int, int] | None) -> Column:
    return F.lit(True) if bounds is None else F.coalesce(number.between(*bounds), F.lit(False))


def all_time() -> Period:
    return Period("all")


def year(number: int, name: str | None = None) -> Period:
    whole = (number * 100, number * 100 + 99)
    return Period(name or f"year_{number}", whole, whole)


def year_to_date(as_of: dt.date) -> Period:
    return year(as_of.year, "ytd")


def last_twelve_months(as_of: dt.date) -> Period:
    """From the month after the same month of the year before, without an end; weeks from the same ISO week."""
    following = (as_of.year - 1) * 12 + as_of.month
    first_week = (as_of.year - 1) * 100 + as_of.isocalendar().week
    return Period("ltm", (following // 12 * 100 + following % 12 + 1, FOREVER), (first_week, FOREVER))


def months(first: int, last: int) -> Period:
    """Months `first` to `last`, each as YYYYMM."""
    return Period(f"range_{first // 100}_{first % 100:02}_{last // 100}_{last % 100:02}", (first, last))


def since(first: int) -> Period:
    """Everything from a month (YYYYMM) on; weekly figures from that year on."""
    return Period(f"since_{first // 100}_{first % 100:02}", (first, FOREVER), (first // 100 * 100, FOREVER))


def names_of(periods: list[Period]) -> Column:
    """Array of the names of the periods that a row's month lies in."""
    return F.array_compact(F.array(*[F.when(p.has_month(), F.lit(p.name)) for p in periods]))
