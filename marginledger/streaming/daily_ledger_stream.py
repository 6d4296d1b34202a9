"""The daily cost ledger maintained incrementally from append-only streams of payroll, billed and hours lines.

What is kept are sums per contract and day (and per hour code, for hours). They meet the current contract and person versions
and the hour types only when the ledger is read, so a version that changes later moves all lines of its contract, as in a
full rebuild.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginledger.operators import facts, ledger, versions
from marginledger.schemas import DAILY_MEASURES
from marginledger.sources.tables import SourceTables
from marginledger.streaming.running_totals import RunningTotals, state_folder, table_stream

HOUR_KEY = ("code", "werknemerskengetal")


def contract_day_totals(spark: SparkSession, root: str) -> RunningTotals:
    return RunningTotals(spark, root, ("contractreferentieid", "datum", *HOUR_KEY), tuple(DAILY_MEASURES))


def tagged_lines(loonregels: DataFrame, facturen: DataFrame, arbeidstijd: DataFrame) -> DataFrame:
    """Every line with the measure that it feeds. Hours keep their code, as it isn't known yet which of them will count."""
    hours = arbeidstijd.select("*", F.col("aantal").alias("uren"))
    coded = facts.hour_lines(hours, *HOUR_KEY)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [coded, facts.payroll_lines(loonregels), facts.billed_lines(facturen)])


def fact_lines(totals: DataFrame, arbeidstijdtypes: DataFrame) -> DataFrame:
    """Contract days with the hours that the hour types make count now. Hours without a code never count."""
    coded = totals.where("code IS NOT NULL").withColumnRenamed("verloonde_uren", "aantal")
    others = totals.where("code IS NULL").withColumn("verloonde_uren", F.lit(0).cast("decimal(18,4)"))
    return others.select(*facts.FACT_COLUMNS).unionByName(facts.hour_lines(facts.paid_hours_by_validity(coded, arbeidstijdtypes)))


def exact_ledger(totals: RunningTotals, tables: SourceTables) -> DataFrame:
    """The exact daily ledger over all lines taken in, under the versions as they are now."""
    days = ledger.sum_per_contract_day(fact_lines(totals.read(), tables.arbeidstijdtypes))
    return ledger.exact_daily(days, versions.contract_versions(tables.contracten), versions.person_versions(tables.personen))


def read_ledger(totals: RunningTotals, tables: SourceTables) -> DataFrame:
    """The daily ledger over all lines taken in, measures as doubles."""
    return ledger.as_reported(exact_ledger(totals, tables))


def line_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    return tagged_lines(*[table_stream(spark, base_dir, name) for name in ("loonregels", "facturen", "arbeidstijd")])


def streaming_daily_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take in the lines that arrived since the last call; return the maintained ledger."""
    totals = contract_day_totals(spark, state_folder(spark, "contract-days", base_dir))
    return read_ledger(totals.take_in(line_streams(spark, base_dir)), SourceTables(spark, base_dir))
