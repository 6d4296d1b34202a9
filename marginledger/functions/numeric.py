"""Guarded arithmetic: ANSI mode is on, so every division is guarded and every rounding is explicit."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginledger.schemas import AMOUNT


def ratio(num: Column, den: Column, factor: int = 1) -> Column:
    """``factor * num / den`` of two amounts, rounded once, half away from zero, to cents; NULL when den is 0 or NULL.

    A plain division would round to the decimals of its own type first. Here the quotient in cents is found as a whole
    number, by taking the remainder off before dividing.
    """
    twice = 2 * F.abs(den)
    raised = F.abs(num) * (200 * factor) + F.abs(den)
    cents = ((raised - raised % twice) / twice).cast("decimal(36,0)")
    return F.when(den != 0, F.when((num < 0) != (den < 0), -cents).otherwise(cents) / 100)


def money(c: Column) -> Column:
    """A summed amount as DECIMAL(28,4): small enough that a division keeps 10 decimals before rounding."""
    return c.cast("decimal(28,4)")


def to_double(c: Column) -> Column:
    return c.cast("double")


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def exact_sum(amount: Column) -> Column:
    """The sum of a DECIMAL(18,4) column as DECIMAL(28,4), NULL where all values are.

    Whole units and fractions are added up apart, both as 64-bit integers: several times faster than sums of long decimals, and as
    exact. A total beyond 9.2e18 fails instead of wrapping around.
    """
    whole = amount.cast("long")
    fraction = (amount - whole.cast("decimal(18,4)")).cast("decimal(8,4)")
    return (F.sum(whole).cast("decimal(23,4)") + F.sum(fraction)).cast("decimal(28,4)")


def total(rows: DataFrame, column: str) -> Column:
    """The sum of a column, by :func:`exact_sum` where it holds single amounts."""
    return exact_sum(F.col(column)) if rows.schema[column].dataType == AMOUNT else F.sum(column)


#: Ends the name of the column that holds an amount's fraction.
FRACTION = "_fraction"


def split_amount(amount: Column, name: str) -> list[Column]:
    """An amount with up to four decimals as two 64-bit integers: whole units as ``name``, ten-thousandths beside it.

    They add up, and travel between steps, in a fraction of the time and memory of long decimals, and stay exact. A total beyond
    9.2e18 fails instead of wrapping around.
    """
    whole = amount.cast("long")
    return [whole.alias(name), ((amount - whole.cast("decimal(23,4)")) * 10000).cast("long").alias(name + FRACTION)]


def split_names(names: list[str]) -> list[str]:
    return [n + end for n in names for end in ("", FRACTION)]


def whole_amount(name: str) -> Column:
    """The amount that :func:`split_amount` has split, as DECIMAL(28,4)."""
    return (F.col(name).cast("decimal(23,4)") + F.col(name + FRACTION).cast("decimal(20,0)") * F.lit(Decimal("0.0001"))).cast("decimal(28,4)")


def split_sum(rows: DataFrame, name: str) -> list[Column]:
    """The sum of an amount column, split like :func:`split_amount`."""
    amount, single = F.col(name), rows.schema[name].dataType == AMOUNT
    whole = amount.cast("long")
    fraction = (amount - whole.cast("decimal(18,4)" if single else "decimal(23,4)")).cast("decimal(8,4)")
    return [F.sum(whole).alias(name), F.round(F.sum(fraction).cast("double") * 10000).cast("long").alias(name + FRACTION)]


#: Whole units up to which an amount in ten-thousandths is exact as a double. Dividing it by 10,000 then gives the double nearest to
#: the amount, as casting the long decimal does, only faster.
EXACT_UNITS = 900_000_000_000


def _ten_thousandths(name: str) -> Column:
    return F.col(name) * 10000 + F.col(name + FRACTION)


def split_to_double(name: str) -> Column:
    """A split amount as the double nearest to it."""
    return F.when(F.abs(name) < EXACT_UNITS, _ten_thousandths(name).cast("double") / 10000.0).otherwise(whole_amount(name).cast("double"))


def split_ratio(num: str, den: str) -> Column:
    """:func:`ratio` of two split amounts as a double."""
    n, d = _ten_thousandths(num), _ten_thousandths(den)
    raised, twice = F.abs(n) * 200 + F.abs(d), 2 * F.abs(d)
    cents = F.round((raised - raised % twice) / twice).cast("long")
    short = F.when(d != 0, F.when((n < 0) != (d < 0), -cents).otherwise(cents) / 100.0)
    return F.when((F.abs(num) < EXACT_UNITS) & (F.abs(den) < EXACT_UNITS), short).otherwise(ratio(whole_amount(num), whole_amount(den)).cast("double"))
