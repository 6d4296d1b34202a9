"""The weekly live ledger kept current from append-only streams of payroll, hours, billed and to-bill lines.

Two tables of running totals are kept: sums per contract and day, and revenue per worker and day. A worker-day's customer and
revenue can change when later lines arrive; the weekly ledger is therefore derived anew from these totals, not from raw lines,
and published as a new version through the :class:`~marginledger.plans.jobs.LedgerStore`: readers see the previous ledger or
the new one, never a half-applied batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginledger.operators import revenue
from marginledger.plans.jobs import default_store
from marginledger.schemas import LIVE_COLUMNS
from marginledger.sources.tables import SourceTables
from marginledger.streaming import daily_ledger_stream
from marginledger.streaming.running_totals import RunningTotals, state_folder, table_stream


def worker_day_revenue(spark: SparkSession, base_dir: str, root: str) -> RunningTotals:
    """Revenue per worker and day, with the billed and to-bill lines that have arrived taken in."""
    totals = RunningTotals(spark, root, ("persoonreferentieid", "datum"), revenue.REVENUE_SUMS, revenue.REVENUE_CUSTOMERS)
    return totals.take_in(revenue.revenue_lines(*[table_stream(spark, base_dir, name) for name in ("facturen", "te_factureren")]))


def streaming_weekly_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take in the lines that arrived since the last call, publish the stored live ledger anew, and return it."""
    root, tables = state_folder(spark, "weekly-totals", base_dir), SourceTables(spark, base_dir)
    days = daily_ledger_stream.contract_day_totals(spark, f"{root}/contract-days").take_in(daily_ledger_stream.line_streams(spark, base_dir))
    billed = worker_day_revenue(spark, base_dir, f"{root}/revenue")
    build = lambda: revenue.weekly_live_ledger(daily_ledger_stream.exact_ledger(days, tables), billed.read(), tables.klant)
    return default_store(spark, base_dir).replace("live", build, columns=LIVE_COLUMNS)
