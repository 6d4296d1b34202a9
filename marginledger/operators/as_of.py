"""The daily ledger under the contract version in force on the day of work.

Lines are first summed per contract and day, so that a contract with a large share of all lines sends one row per day and
task. Days and version starts of a contract are then put in one order, and each day takes the last version before it. This
window holds as many rows as there are days and starts, whatever the number of lines; no day meets more than one version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginledger.operators.ledger import CONTRACT_ATTRIBUTES, finish_daily, sum_per_contract_day, with_whole_amounts
from marginledger.schemas import DAILY_MEASURES

#: The least values win among versions that start on one day and were modified at the same time.
TIE_ORDER = ["persoonreferentieid", "werkgeverreferentieid", "vestigingseenheidreferentieid", "werknemerskengetal", "werkgeverscategorie"]


def version_starts(contracten: DataFrame) -> DataFrame:
    """One version per contract and start: the latest modified one, an unknown time of change being the earliest."""
    changed = F.col("lastmodified")
    order = F.struct(changed.isNull().alias("_unknown"), (-F.unix_micros(changed)).alias("_before"), *TIE_ORDER)
    dated = contracten.where(F.col("contractreferentieid").isNotNull() & F.col("aanvangsdatum").isNotNull())
    return dated.groupBy("contractreferentieid", F.col("aanvangsdatum").alias("datum")).agg(F.min(order).alias("_version"))


def as_of_versions(contract_days: DataFrame, contracten: DataFrame) -> DataFrame:
    """Each contract day once, with the attributes of the version in force; NULL where there is none."""
    days = contract_days.withColumn("_day", F.lit(True)).unionByName(version_starts(contracten), allowMissingColumns=True)
    until_now = Window.partitionBy("contractreferentieid").orderBy(F.asc_nulls_first("datum"), F.asc_nulls_first("_day"))
    found = days.withColumn("_version", F.last("_version", ignorenulls=True).over(until_now.rowsBetween(Window.unboundedPreceding, 0)))
    return found.where("_day").select(*contract_days.columns, *[F.col(f"_version.{a}").alias(a) for a in CONTRACT_ATTRIBUTES])


def as_of_daily_ledger(facts: DataFrame, contracten: DataFrame) -> DataFrame:
    """Daily measures, cost and margin per attributes as valid on the day; every fact line counts exactly once."""
    days = as_of_versions(with_whole_amounts(sum_per_contract_day(facts)), contracten)
    sums = days.groupBy(*CONTRACT_ATTRIBUTES, "datum").agg(*[F.sum(m).alias(m) for m in DAILY_MEASURES])
    unnamed = sums.withColumns({c: F.lit(None).cast("string") for c in ("voornaam", "familienaam")})
    return finish_daily(unnamed).select(*CONTRACT_ATTRIBUTES, "datum", *DAILY_MEASURES, "kost", "marge")
