"""The live ledger stored month by month, so that a refresh rebuilds and replaces only what changed.

* Every source row that can reach a month goes into that month's digest: lines and billing by their day, contract and
  person versions through the contracts with lines in the month, hour types through the hours that they make count, and
  customer names through the customers billed. A month whose digest is as before needs no work.
* The other months are built from their own source rows only; months don't depend on each other's lines.
* A month whose rebuilt rows equal the stored ones keeps its files. A list of months names the files of each one. It is
  stored last and replaced whole, so readers see the old or the new ledger, and a refresh that was stopped leaves no trace
  that the next one could read.

The list and everything else that the driver holds have one row per calendar month.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginledger.functions.keys import rows_digest, spread_null_key
from marginledger.operators.ledger import CONTRACT_ATTRIBUTES
from marginledger.operators.metrics import measure_aggregates
from marginledger.plans.jobs import LedgerStore
from marginledger.plans.pipeline import LedgerPipeline
from marginledger.schemas import DAILY_MEASURES, LIVE_KEY, LIVE_MEASURES, LIVE_SCHEMA
from marginledger.sources.tables import SourceTables

TABLE = "live_months"
MONTH = ["jaar", "maand"]
#: The day columns of the tables that hold lines; other tables are read whole.
LINE_DAYS = {"loonregels": "datum", "arbeidstijd": "datum", "facturen": "prestatiedatum", "te_factureren": "prestatiedatum"}
LIST = "jaar int, maand int, run string, source_digest decimal(38,0), rows_digest decimal(38,0), rows long, status string"

Month = tuple[int | None, int | None]


def _month_of(day: str) -> list[Column]:
    return [F.year(day).alias("jaar"), F.month(day).alias("maand")]


def source_digests(pipeline: LedgerPipeline) -> DataFrame:
    """jaar, maand and a digest of all source rows that the month's ledger rows depend on."""
    sources = pipeline.sources
    persons = pipeline.current_persons.groupBy(F.col("referentieid").alias("_p")).agg(rows_digest("voornaam", "familienaam").alias("_names"))
    contracts = pipeline.current_contracts.withColumn("_p_key", spread_null_key(F.col("persoonreferentieid"), F.col("contractreferentieid")))
    versions = contracts.join(persons, F.col("_p_key") == F.col("_p"), "left").groupBy(F.col("contractreferentieid").alias("_id")).agg(rows_digest(*CONTRACT_ATTRIBUTES, "_names").alias("_more"))
    lines = pipeline.fact_lines.groupBy(F.col("contractreferentieid").alias("_key"), *_month_of("datum")).agg(rows_digest("datum", *DAILY_MEASURES).alias("_rows"))

    names = sources.klant.groupBy(F.col("referentieid").alias("_id")).agg(rows_digest("naam").alias("_more"))
    columns = ["persoonreferentieid", "klantreferentieid", "prestatiedatum", "bedrag"]
    billing = reduce(DataFrame.unionByName, [t.select(*columns, F.lit(i).alias("_source")) for i, t in enumerate((sources.facturen, sources.te_factureren))])
    billing = billing.groupBy(F.col("klantreferentieid").alias("_key"), *_month_of("prestatiedatum")).agg(rows_digest("persoonreferentieid", "prestatiedatum", "bedrag", "_source").alias("_rows"))

    found = [rows.join(more, F.col("_key") == F.col("_id"), "left").select(*MONTH, F.lit(kind).alias("_kind"), "_key", "_rows", "_more") for kind, rows, more in (("lines", lines, versions), ("billing", billing, names))]
    return reduce(DataFrame.unionByName, found).groupBy(*MONTH).agg(rows_digest("_kind", "_key", "_rows", "_more").alias("digest"))


def lines_of_months(sources: SourceTables, months: set[Month]) -> SourceTables:
    """The sources with only those lines that are dated in one of the months; (None, None) takes lines without a date."""
    firsts = sorted(dt.date(y, m, 1) for y, m in months if y)

    def within(frame: DataFrame, day: str) -> DataFrame:
        # The range reaches the files' statistics, the list of months doesn't.
        dated = F.col(day).between(firsts[0], F.last_day(F.lit(firsts[-1]))) & F.trunc(day, "month").isin(firsts) if firsts else F.lit(False)
        return frame.where(dated | F.col(day).isNull() if (None, None) in months else dated)

    return sources.with_tables(**{name: within(sources.table(name), day) for name, day in LINE_DAYS.items()})


def stored_months(store: LedgerStore) -> dict[Month, dict]:
    """The current list of months; empty before the first refresh."""
    if store.current_run(TABLE) is None:
        return {}
    return {(r["jaar"], r["maand"]): r.asDict() for r in store.read(TABLE).collect()}


def _folder(store: LedgerStore) -> str:
    return f"{store.root.rstrip('/')}/live_by_month"


def read_live(store: LedgerStore) -> DataFrame:
    """The stored live ledger. A filter on jaar and maand reads the files of these months only."""
    named = lambda value: "__HIVE_DEFAULT_PARTITION__" if value is None else value
    paths = [f"{_folder(store)}/run={m['run']}/jaar={named(m['jaar'])}/maand={named(m['maand'])}" for m in stored_months(store).values() if m["rows"]]
    if not paths:
        return store.spark.createDataFrame([], LIVE_SCHEMA)
    return store.spark.read.schema(LIVE_SCHEMA).option("basePath", _folder(store)).parquet(*paths).select(*LIVE_SCHEMA.fieldNames())


def refresh_changed_months(sources: SourceTables, store: LedgerStore) -> DataFrame:
    """Bring the stored live ledger up to date and return the list of months.

    ``status`` compares with the refresh before: ``nieuw`` (no rows then), ``gewijzigd`` (a row was added, removed or
    differs, measures being compared to 4 decimals) or ``ongewijzigd``.
    """
    spark, run = store.spark, uuid.uuid4().hex

    def build() -> DataFrame:
        before = stored_months(store)
        now = {(r["jaar"], r["maand"]): r["digest"] for r in source_digests(LedgerPipeline(sources)).collect()}
        changed = {m for m, digest in now.items() if m not in before or before[m]["source_digest"] != digest}
        rebuilt: dict[Month, dict] = {}
        if changed:
            path = f"{_folder(store)}/run={run}"
            ledger = LedgerPipeline(lines_of_months(sources, changed)).live
            ledger.hint("rebalance", *MONTH).write.partitionBy(*MONTH).parquet(path)
            measures = [F.round(m, 4) for m in LIVE_MEASURES]
            rows = spark.read.schema(LIVE_SCHEMA).parquet(path).groupBy(*MONTH).agg(F.count("*").alias("rows"), rows_digest(*LIVE_KEY, *measures).alias("rows_digest"))
            rebuilt = {(r["jaar"], r["maand"]): r.asDict() for r in rows.collect()}
        listed = [_listed(month, digest, before.get(month), rebuilt.get(month), run, month in changed) for month, digest in now.items()]
        return spark.createDataFrame(listed, LIST).coalesce(1)

    return store.replace(TABLE, build)


def _listed(month: Month, digest: int, before: dict | None, rebuilt: dict | None, run: str, changed: bool) -> tuple:
    """A month's row in the new list: its files are the stored ones unless its ledger rows have changed."""
    now = (rebuilt or {"rows": 0, "rows_digest": None}) if changed else before
    if before and (before["rows"], before["rows_digest"]) == (now["rows"], now["rows_digest"]):
        return (*month, before["run"], digest, before["rows_digest"], before["rows"], "ongewijzigd")
    status = "gewijzigd" if before and before["rows"] else "nieuw"
    return (*month, run, digest, now["rows_digest"], now["rows"], status)


def month_report(store: LedgerStore) -> DataFrame:
    """What the last refresh did to each month of the stored live ledger, and the month's rows and totals."""
    months = F.broadcast(store.read(TABLE).select(F.col("jaar").alias("_j"), F.col("maand").alias("_m"), "status"))
    totals = read_live(store).groupBy(*MONTH).agg(F.count("*").alias("rijen"), *measure_aggregates(["omzet", "marge", "uren"]))
    same = F.col("jaar").eqNullSafe(F.col("_j")) & F.col("maand").eqNullSafe(F.col("_m"))
    return totals.join(months, same).select(*MONTH, "status", "rijen", "omzet", "marge", "uren")
