"""Calendar columns and series labels.

``jaar`` is the calendar year and ``week`` the ISO week number next to it (2024-12-30 is jaar 2024, week 1),
which is what Spark's ``year`` and ``weekofyear`` give.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(datum: Column) -> list[Column]:
    return [
        F.year(datum).alias("jaar"),
        F.quarter(datum).alias("kwartaal"),
        F.month(datum).alias("maand"),
        F.weekofyear(datum).alias("week"),
    ]


def _two_digits(c: Column) -> Column:
    return F.lpad(F.coalesce(c, F.lit(0)).cast("string"), 2, "0")


def month_label(jaar: Column, maand: Column) -> Column:
    """'YYYY-MM'; a NULL month prints 00, a NULL year gives NULL."""
    return F.when(jaar.isNotNull(), F.concat(jaar.cast("string"), F.lit("-"), _two_digits(maand)))


def week_label(jaar: Column, week: Column) -> Column:
    """'YYYY-Www'; NULL when the year is NULL."""
    return F.when(jaar.isNotNull(), F.concat(jaar.cast("string"), F.lit("-W"), _two_digits(week)))


def year_label(jaar: Column) -> Column:
    return jaar.cast("string")


def year_month(jaar: Column, maand: Column) -> Column:
    """``jaar*100 + maand``, NULL when either is NULL."""
    return jaar * 100 + maand
