"""The daily cost ledger: tagged lines joined to current contract and person versions, summed per day.

Plan, chosen for very large fact tables with one pooled contract holding a large share of the lines:

1. Tagged lines are summed per (contract, day) first. Sums are linear, so summing before the join and letting
   every matching version take a copy gives exactly the per-line fan-out of joining first. The partial
   aggregate runs map-side, so the hot contract collapses to one row per day and task before any shuffle.
2. Lines without a contract never join: they carry a spread stand-in key, so they keep NULL attributes
   without forming one hot NULL-key partition.
3. The reduced facts meet the current contract versions, then the current person versions (left joins; adaptive
   execution broadcasts a side only when its measured size is below the threshold, else sort-merges and splits
   skewed partitions).
4. A final sum per ledger key; calendar columns are derived from the day after grouping.

Sums are pairs of integers (see :func:`~marginledger.functions.numeric.split_amount`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginledger.functions.calendar import calendar_columns
from marginledger.functions.keys import spread_null_key
from marginledger.functions.numeric import money, ratio, split_names, split_sum, whole_amount
from marginledger.schemas import DAILY_ATTRIBUTES, DAILY_COLUMNS, DAILY_MEASURES

CONTRACT_ATTRIBUTES = [
    "werkgeverreferentieid",
    "vestigingseenheidreferentieid",
    "werknemerskengetal",
    "werkgeverscategorie",
    "persoonreferentieid",
]


def sum_per_contract_day(facts: DataFrame) -> DataFrame:
    """Split sums of the measures."""
    return facts.groupBy("contractreferentieid", "datum").agg(*[c for m in DAILY_MEASURES for c in split_sum(facts, m)])


def with_whole_amounts(split: DataFrame) -> DataFrame:
    """Rows with their split measures as DECIMAL."""
    others = [c for c in split.columns if c not in split_names(DAILY_MEASURES)]
    return split.select(*others, *[whole_amount(m).alias(m) for m in DAILY_MEASURES])


def attach_versions(contract_days: DataFrame, contracts: DataFrame, persons: DataFrame) -> DataFrame:
    """Left-join (contract, day) sums to every current contract version, then to every current person version.

    Rows without a contract or person join on a spread stand-in key (see :func:`spread_null_key`), so they keep
    NULL attributes without forming one hot partition, and the facts are computed once for all rows.
    """
    c = contracts.select(F.col("contractreferentieid").alias("_c_id"), *CONTRACT_ATTRIBUTES)
    p = persons.select(F.col("referentieid").alias("_p_id"), "voornaam", "familienaam")
    facts = contract_days.withColumn("_c_key", spread_null_key(F.col("contractreferentieid"), F.col("datum")))
    joined = facts.join(c, facts["_c_key"] == c["_c_id"], "left").drop("_c_id", "_c_key")
    joined = joined.withColumn("_p_key", spread_null_key(F.col("persoonreferentieid"), F.col("datum")))
    return joined.join(p, joined["_p_key"] == p["_p_id"], "left").drop("_p_id", "_p_key")


def finish_daily(sums: DataFrame) -> DataFrame:
    """Derived cost, margin and guarded ratios over summed measures, in contract order.

    Measures stay DECIMAL while derived and become doubles at the edge.
    """
    kost = (
        F.col("loonkost") - F.col("werkuitkering") - F.col("bvvrijstellingen") + F.col("rszwerkgeversbijdragen")
        - F.col("rszverminderingen") + F.col("provisies")
    )
    marge = F.col("omzet") - F.col("kost")
    out = sums.select(
        *DAILY_ATTRIBUTES,
        *calendar_columns(F.col("datum")),
        "datum",
        *DAILY_MEASURES,
        kost.alias("kost"),
    ).withColumn("marge", marge)
    out = out.withColumn("margeperuur", ratio(money(F.col("marge")), money(F.col("verloonde_uren")))).withColumn(
        "margeprocent", ratio(money(F.col("marge")), money(F.col("omzet")), factor=100)
    )
    return out.select(*[F.col(c).cast("double").alias(c) if c in DAILY_MEASURES + ["kost", "marge", "margeperuur", "margeprocent"] else F.col(c) for c in DAILY_COLUMNS])


def daily_cost_ledger(facts: DataFrame, contracts: DataFrame, persons: DataFrame) -> DataFrame:
    """Daily cost ledger from tagged fact lines and the current contract and person versions."""
    return as_reported(exact_daily(sum_per_contract_day(facts), contracts, persons))


def exact_daily(contract_days: DataFrame, contracts: DataFrame, persons: DataFrame) -> DataFrame:
    """Keys and split measures of the daily ledger, for further sums, from the sums per contract and day, which don't depend on
    versions."""
    enriched = attach_versions(contract_days, contracts, persons)
    return enriched.groupBy(*DAILY_ATTRIBUTES, "datum").agg(*[F.sum(c).alias(c) for c in split_names(DAILY_MEASURES)])


def as_reported(daily: DataFrame) -> DataFrame:
    """An exact daily ledger with all its columns, measures as doubles."""
    return finish_daily(with_whole_amounts(daily))


def restrict_dates(facts: DataFrame, date_from: dt.date | None, date_to: dt.date | None) -> DataFrame:
    """Inclusive date bounds on the lines (before grouping); pushed down to every scan by Catalyst."""
    if date_from is not None:
        facts = facts.where(F.col("datum") >= F.lit(date_from))
    if date_to is not None:
        facts = facts.where(F.col("datum") <= F.lit(date_to))
    return facts


LEDGER_ORDER = ["persoonreferentieid", "werknemerskengetal", "datum"]


def ordered_ledger(daily: DataFrame, limit: int | None = None) -> DataFrame:
    """Sorted by worker, category and day, NULLs first, with an optional row limit."""
    out = daily.orderBy(*[F.col(c).asc_nulls_first() for c in LEDGER_ORDER])
    return out.limit(limit) if limit is not None else out
