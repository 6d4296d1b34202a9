"""Worked days followed while hours, billed and to-bill lines stream in: days that nobody bills, and spells of work."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marginledger.operators import facts, versions, worked_days
from marginledger.sources.tables import SourceTables
from marginledger.streaming.running_totals import RunningTotals, state_folder, table_stream
from marginledger.streaming.weekly_ledger_stream import worker_day_revenue

#: The day on which the list of unbilled days is made.
AS_OF = dt.date(2026, 12, 15)


def days_worked(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Take in the hours that have arrived; hours per worker and day under the contracts and hour types as they are now."""
    tables = SourceTables(spark, base_dir)
    totals = RunningTotals(spark, root, ("contractreferentieid", "datum", "code", "werknemerskengetal"), ("aantal",))
    hours = totals.take_in(table_stream(spark, base_dir, "arbeidstijd")).read()
    return worked_days.worked_days(facts.paid_hours_by_validity(hours, tables.arbeidstijdtypes), versions.contract_versions(tables.contracten))


def unbilled_worker_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days with paid hours that are neither billed nor marked as to bill after 30 days. A late bill takes its day off."""
    root = state_folder(spark, "unbilled-days", base_dir)
    return worked_days.unbilled_days(days_worked(spark, base_dir, f"{root}/hours"), worker_day_revenue(spark, base_dir, f"{root}/revenue").read(), AS_OF)


def work_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each worker's uninterrupted periods of work, with at most 14 days from one worked day to the next."""
    return worked_days.work_spells(days_worked(spark, base_dir, state_folder(spark, "work-spells", base_dir)))
