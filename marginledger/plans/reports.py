"""Ready-made reports over a data folder: each function takes ``(spark, base_dir)`` and returns a lazy DataFrame.

``base_dir`` holds one parquet table per source (``<base_dir>/<table>.parquet``). The reports build the whole
chain from the raw tables, so their work grows with the data; scheduled jobs that store intermediate ledgers
use :mod:`marginledger.plans.jobs` instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginledger.functions import periods
from marginledger.llm.storage import stored
from marginledger.operators import as_of, charts, company_groups as companies, comparisons, conform, customer_margin, diagnostics, headcount, identity, ledger, lookups, metrics, revenue, similarity, versions
from marginledger.plans import jobs
from marginledger.plans.pipeline import LedgerPipeline
from marginledger.sources.tables import SourceTables

# Parameters of the standard reports.
AS_OF = dt.date(2026, 12, 15)
LEDGER_DATE_FROM = dt.date(2025, 3, 1)
LEDGER_DATE_TO = dt.date(2025, 5, 31)


def pipeline(spark: SparkSession, base_dir: str) -> LedgerPipeline:
    """The chain over the tables as they are now."""
    return LedgerPipeline(SourceTables(spark, base_dir))


# --- cost ledger ------------------------------------------------------------------------------------------------
def payroll_fact_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payroll, billed and paid-hours line tagged with the one measure it feeds."""
    return pipeline(spark, base_dir).fact_lines


def paid_hours_by_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid-hours lines with the ledger hour types valid on their date."""
    return pipeline(spark, base_dir).paid_hours


def current_contract_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return pipeline(spark, base_dir).current_contracts


def current_person_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return pipeline(spark, base_dir).current_persons


def daily_cost_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily cost, revenue, hours and margin per worker, branch, category and employer."""
    return pipeline(spark, base_dir).daily


def daily_ledger_for_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily ledger for an inclusive date range, ordered by worker, category and day."""
    p = LedgerPipeline(SourceTables(spark, base_dir), date_from=LEDGER_DATE_FROM, date_to=LEDGER_DATE_TO)
    return ledger.ordered_ledger(p.daily)


def as_of_daily_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily cost, revenue, hours and margin under the branch and employer that held the contract on the day of work."""
    p = pipeline(spark, base_dir)
    return as_of.as_of_daily_ledger(p.fact_lines, p.sources.contracten)


# --- revenue and the weekly live ledger ---------------------------------------------------------------------
def billed_by_person_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.billed_by_person_day(pipeline(spark, base_dir).revenue)


def to_bill_by_person_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.to_bill_by_person_day(pipeline(spark, base_dir).revenue)


def customer_by_person_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.customer_by_person_day(pipeline(spark, base_dir).revenue)


def unattached_to_bill(spark: SparkSession, base_dir: str) -> DataFrame:
    return pipeline(spark, base_dir).unattached_to_bill


def weekly_live_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weekly live margin ledger (the table a refresh stores)."""
    return pipeline(spark, base_dir).live


def source_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    s = SourceTables(spark, base_dir)
    return diagnostics.source_diagnostics(s.facturen, s.te_factureren, s.klant)


def ledger_fanout_check(spark: SparkSession, base_dir: str) -> DataFrame:
    p = pipeline(spark, base_dir)
    return diagnostics.fanout_check(p)


# --- history, maps and the conformed ledger -----------------------------------------------------------------
def typed_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed history ledger rows parsed from the stored export-file lines."""
    return pipeline(spark, base_dir).history


def history_line_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return pipeline(spark, base_dir).history_quarantine


def category_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return pipeline(spark, base_dir).category_map


def external_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return pipeline(spark, base_dir).external_hours


def auto_customer_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return pipeline(spark, base_dir).auto_matches


def customer_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return pipeline(spark, base_dir).customer_map


def unmapped_history_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return pipeline(spark, base_dir).unmapped_history_customers


def conformed_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the customer map, and conform history and live ledger with the stored map."""
    p = pipeline(spark, base_dir)
    return p.with_stage(live=p.live, history=p.history, customer_map=jobs.merge_customer_map(p, jobs.default_store(spark, base_dir))).conformed


def history_month_precedence(spark: SparkSession, base_dir: str) -> DataFrame:
    p = pipeline(spark, base_dir)
    return conform.month_precedence(p.live, p.history)


def row_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    p = pipeline(spark, base_dir)
    return lookups.row_breakdown(p.live, p.history, p.conformed_once)


def history_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    p = pipeline(spark, base_dir)
    return lookups.history_summary(p.history, p.category_map)


def category_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    p = pipeline(spark, base_dir)
    return lookups.category_coverage(p.history, p.category_map)


def hours_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.hours_summary(pipeline(spark, base_dir).external_hours)


# --- metrics --------------------------------------------------------------------------------------------------
PERIODS = [
    periods.all_time(),
    periods.last_twelve_months(AS_OF),
    periods.year_to_date(AS_OF),
    periods.year(2025),
    periods.months(202504, 202509),
    periods.since(202507),
]
# Dashboard boards start at this month (YYYYMM).
BOARD_SINCE = 202501


def segment_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.segment_membership(pipeline(spark, base_dir).conformed)


def segment_monthly_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.segment_monthly_measures(pipeline(spark, base_dir).conformed)


def segment_weekly_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.segment_weekly_measures(pipeline(spark, base_dir).conformed)


def segment_yearly_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.segment_yearly_measures(pipeline(spark, base_dir).conformed)


def period_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.period_totals(pipeline(spark, base_dir).conformed_once, PERIODS)


def rolling_twelve_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.rolling_twelve_month(pipeline(spark, base_dir).conformed)


def rolling_twelve_month_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.rolling_twelve_month_per_customer(pipeline(spark, base_dir).conformed)


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.top_customers(pipeline(spark, base_dir).conformed)


def hours_per_worker(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.hours_per_worker(pipeline(spark, base_dir).conformed)


def kpi_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.kpi_summary(pipeline(spark, base_dir).conformed_once, PERIODS[:3])


def hours_live_else_external(spark: SparkSession, base_dir: str) -> DataFrame:
    p = pipeline(spark, base_dir)
    return metrics.hours_live_else_external(p.live, p.external_hours)


def multi_series_board(spark: SparkSession, base_dir: str) -> DataFrame:
    p = pipeline(spark, base_dir)
    conformed = p.conformed_once
    return metrics.multi_series_board(
        metrics.segment_monthly_measures(conformed),
        metrics.rolling_twelve_month(conformed),
        metrics.hours_live_else_external(p.live, p.external_hours),
        BOARD_SINCE,
    )


def branch_monthly_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.branch_monthly_margin(pipeline(spark, base_dir).conformed)


def customer_monthly_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.customer_monthly_measures(pipeline(spark, base_dir).conformed)


def approx_monthly_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.approx_monthly_distinct_counts(pipeline(spark, base_dir).conformed)


# --- reads, previews and lookups ------------------------------------------------------------------------------
READ_FILTERS = lookups.LedgerFilters(
    jaar=[2025, 2026], vestigingseenheidreferentieid=["12701", "12703"], klantnaam=["bouw"]
)
EXPORT_FILTERS = lookups.LedgerFilters(jaar=[2025], klantnaam=["bouw"])
CUSTOMER_QUERY = "bo"
WORKER_QUERY = "van"


def filtered_ledger_read(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.filtered_read(pipeline(spark, base_dir).conformed, READ_FILTERS)


def ledger_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.preview(pipeline(spark, base_dir).conformed, READ_FILTERS)


def distinct_field_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.distinct_field_values(pipeline(spark, base_dir).conformed)


def customer_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.customer_lookup(pipeline(spark, base_dir).conformed, CUSTOMER_QUERY)


def worker_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.worker_lookup(pipeline(spark, base_dir).conformed, WORKER_QUERY)


# --- customer-name suggestions --------------------------------------------------------------------------------
def suggest_customer_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored similar-name pairs of unmapped former customers and live customers (exact, no cap)."""
    p = pipeline(spark, base_dir)
    return similarity.suggest_customer_pairs(p.unmapped_history_customers, p.live)


def blocked_customer_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cheaper q-gram-blocked variant of the suggestions (a subset with exact scores)."""
    p = pipeline(spark, base_dir)
    return similarity.blocked_customer_pairs(p.unmapped_history_customers, p.live)


# --- stored tables: jobs that replace a stored table, returning what they stored -----------------------------
def refresh_live_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the weekly live ledger and replace the stored one (run logged), returning the stored table."""
    return jobs.refresh_live_ledger(pipeline(spark, base_dir), jobs.default_store(spark, base_dir))


def import_history_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the history file lines and replace the stored history (import logged), returning it."""
    return jobs.import_history(pipeline(spark, base_dir), jobs.default_store(spark, base_dir))


def import_external_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate and replace the stored external weekly hours, returning them."""
    return jobs.load_external_hours(SourceTables(spark, base_dir), jobs.default_store(spark, base_dir))


def load_category_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the category code list and replace the stored category map, returning it."""
    return jobs.load_category_map(SourceTables(spark, base_dir), jobs.default_store(spark, base_dir))


def merge_customer_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge automatic matches with decisions and store the customer map, returning it."""
    return jobs.merge_customer_map(pipeline(spark, base_dir), jobs.default_store(spark, base_dir))


def last_refresh_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest refresh of the live ledger and every refresh still marked running, from the run log."""
    return lookups.last_runs(jobs.default_store(spark, base_dir).run_log(), "live")


def nightly_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run every load in order, store the results, and report what each has stored."""
    return jobs.refresh_all(SourceTables(spark, base_dir), jobs.default_store(spark, base_dir))[1]


def export_csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the filtered conformed ledger as one text file and return its lines."""
    return jobs.export_ledger(pipeline(spark, base_dir).conformed, EXPORT_FILTERS, jobs.default_store(spark, base_dir))


# --- charts and comparisons ---------------------------------------------------------------------------------------
def chart_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store every point of every chart and return the stored table."""
    p = pipeline(spark, base_dir)
    build = lambda: charts.chart_points(p.conformed_once, p.live, p.external_hours, PERIODS)
    return jobs.default_store(spark, base_dir).replace("chart_points", build)


def metric_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every metric for every segment, grain and period, with unit and kind of chart."""
    p = pipeline(spark, base_dir)
    return charts.with_units(charts.chart_points(p.conformed_once, p.live, p.external_hours, PERIODS))


def branch_segment_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.branch_segment_matrix(pipeline(spark, base_dir).conformed)


def customer_ltm_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.customer_ltm_trend(pipeline(spark, base_dir).conformed_once)


def hours_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    p = pipeline(spark, base_dir)
    return metrics.hours_gap_report(p.live, p.external_hours)


SEARCH_TEXTS = ["12", "VAN"]


def field_value_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.field_value_search(pipeline(spark, base_dir).conformed, SEARCH_TEXTS)


def customer_revenue_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    p = pipeline(spark, base_dir)
    return diagnostics.customer_revenue_reconciliation(p.sources.facturen, p.sources.te_factureren, p.live)


CLOSED_ON = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
LAST_CLOSED_MONTH = 202606


def restated_closed_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed months per branch, as known at the close and as computed now."""
    sources = SourceTables(spark, base_dir)
    known = sources.contracten.where(F.col("lastmodified").isNull() | (F.col("lastmodified") < F.lit(CLOSED_ON)))
    now = LedgerPipeline(sources)
    # Only contract versions differ, so both ledgers share the sums of all lines.
    sums = {"contract_days": stored(now.contract_days), "revenue": stored(now.revenue)}
    before = LedgerPipeline(sources, sums | {"current_contracts": versions.contract_versions(known)})
    return diagnostics.restated_months(before.live, now.with_stage(**sums).live, LAST_CLOSED_MONTH)


def auto_worker_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    p = pipeline(spark, base_dir)
    return identity.auto_worker_matches(p.history, p.sources.personen)


def headcount_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact worker and customer counts per segment, branch and period, with all subtotals; one id per known worker."""
    p = pipeline(spark, base_dir)
    matches = identity.auto_worker_matches(p.history, p.sources.personen)
    return headcount.headcount_subtotals(headcount.with_one_id_per_worker(p.conformed, matches))


def true_customer_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue, cost, hours and margin per customer, each source line counted exactly once."""
    p = pipeline(spark, base_dir)
    return customer_margin.true_customer_margin(p.fact_lines, p.current_contracts, p.sources.facturen, p.sources.te_factureren)


def company_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """All customer ids of both systems that denote one company, with its revenue and margin."""
    p = pipeline(spark, base_dir)
    customer_map = p.customer_map.checkpoint()
    links = companies.customer_links(p.sources.klant, p.live, p.history, customer_map)
    return companies.company_groups(links, p.with_stage(live=p.live, history=p.history, customer_map=customer_map).conformed)


def changeover_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """History against live figures per customer, for the months that both systems cover."""
    p = pipeline(spark, base_dir)
    return comparisons.changeover_reconciliation(conform.conformed_history(p.history, p.customer_map, p.category_map), p.live)


#: The import under review: history files whose names start like this.
REVIEWED_FILES = "margelijst_2025-06"


def history_import_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conformed ledger row that the history files under review add or remove. Nothing is stored."""
    now = pipeline(spark, base_dir)
    others = now.sources.historiek_regels.where(~F.col("bestand").startswith(REVIEWED_FILES))
    # Live rows don't depend on history, so both ledgers share them.
    before = LedgerPipeline(now.sources.with_tables(historiek_regels=others), {"live": now.live})
    return comparisons.changed_rows(before.conformed, now.conformed)
