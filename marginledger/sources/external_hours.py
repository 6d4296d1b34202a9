"""Externally delivered weekly hours per segment: validation and the duplicate rule of the load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginledger.functions.text import strip_whitespace

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


class DuplicateWeekError(ValueError):
    """Two valid rows share (jaar, week, segment); the load is refused as a whole."""


def _parsed(uren_extern: DataFrame) -> DataFrame:
    jaar, week, uren = (strip_whitespace(F.col(c)) for c in ("jaar", "week", "uren"))
    segment = F.lower(strip_whitespace(F.col("segment")))
    return uren_extern.select(
        F.when(jaar.rlike(_INTEGER), jaar.try_cast("int")).alias("jaar"),
        F.when(week.rlike(_INTEGER), week.try_cast("int")).alias("week"),
        segment.alias("segment"),
        F.when(uren.rlike(_DECIMAL), uren.try_cast("double")).alias("uren"),
    )


def _valid() -> F.Column:
    return (
        F.col("jaar").between(2000, 2100)
        & F.col("week").between(1, 53)
        & F.col("segment").isNotNull()
        & (F.col("segment") != "")
        & F.col("uren").isNotNull()
    )


def validated_hours(uren_extern: DataFrame) -> DataFrame:
    """Rows with integer year (2000..2100) and week (1..53), a '.'-decimal hour count and a non-empty segment;
    the segment trimmed and lower-cased. Anything else, NULLs included, is dropped."""
    parsed = _parsed(uren_extern)
    return parsed.where(F.coalesce(_valid(), F.lit(False)))


def dropped_rows(uren_extern: DataFrame) -> DataFrame:
    parsed = _parsed(uren_extern)
    return parsed.where(~F.coalesce(_valid(), F.lit(False)))


def duplicate_weeks(valid: DataFrame) -> DataFrame:
    return valid.groupBy("jaar", "week", "segment").count().where(F.col("count") > 1)


def checked_hours(uren_extern: DataFrame) -> DataFrame:
    """The validated rows, after checking that no (jaar, week, segment) repeats; raises otherwise."""
    valid = validated_hours(uren_extern)
    repeated = duplicate_weeks(valid).limit(5).collect()
    if repeated:
        keys = ", ".join(f"({r['jaar']}, {r['week']}, {r['segment']})" for r in repeated)
        raise DuplicateWeekError(f"external hours repeat a week and segment: {keys}")
    return valid
