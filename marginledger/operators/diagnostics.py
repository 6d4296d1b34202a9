"""Reconciliation counts: how much input can attach to the ledger, and where joins multiply rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginledger.functions.calendar import year_month
from marginledger.operators import facts, revenue, versions
from marginledger.operators.metrics import measure_aggregates


def source_diagnostics(facturen: DataFrame, te_factureren: DataFrame, klant: DataFrame) -> DataFrame:
    """All and joinable rows per revenue source (worker, day and customer present) and customer rows."""

    def counted(df: DataFrame, name: str, joinable: F.Column) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("total"), F.count(F.when(joinable, 1)).alias("joinable")).select(
            F.lit(name).alias("bron"), "total", "joinable"
        )

    person_day_customer = (
        F.col("persoonreferentieid").isNotNull()
        & F.col("prestatiedatum").isNotNull()
        & F.col("klantreferentieid").isNotNull()
    )
    return (
        counted(facturen, "gefactureerd", person_day_customer)
        .unionByName(counted(te_factureren, "te_factureren", person_day_customer))
        .unionByName(counted(klant, "klant", F.col("referentieid").isNotNull()))
    )


def fanout_check(p) -> DataFrame:
    """One row reconciling revenue before and after the ledger joins, with the counts that multiply rows.

    ``p`` is a :class:`~marginledger.plans.pipeline.LedgerPipeline`. Each figure is a one-row aggregate; the
    single-row results are put side by side with a join on a constant key.
    """
    rev = p.revenue
    billed = revenue.billed_by_person_day(rev).agg(F.sum("bedrag_som").alias("billed_before"))
    to_bill = revenue.to_bill_by_person_day(rev).agg(F.sum("bedrag_som").alias("to_bill_before"))
    after = p.live.agg(
        F.sum("omzet_gefactureerd").alias("billed_after"), F.sum("omzet_te_factureren").alias("to_bill_after")
    )
    contracts = versions.ids_with_several_versions(p.current_contracts, "contractreferentieid").agg(
        F.count(F.lit(1)).alias("contracts_multi")
    )
    persons = versions.ids_with_several_versions(p.current_persons, "referentieid").agg(
        F.count(F.lit(1)).alias("persons_multi")
    )
    hours = facts.hour_lines_with_several_types(p.sources.arbeidstijd, p.sources.arbeidstijdtypes).select(
        F.col("n").alias("hour_lines_multi")
    )
    lost = p.unattached_to_bill.agg(F.count(F.lit(1)).alias("to_bill_days_lost"))
    parts = [billed, after, to_bill, contracts, persons, hours, lost]
    row = parts[0].withColumn("_k", F.lit(1))
    for part in parts[1:]:
        row = row.join(part.withColumn("_k", F.lit(1)), "_k")
    zero = F.lit(0.0)
    return row.select(
        F.coalesce(F.col("billed_before").cast("double"), zero).alias("billed_before"),
        F.coalesce(F.col("billed_after").cast("double"), zero).alias("billed_after"),
        F.coalesce(F.col("to_bill_before").cast("double"), zero).alias("to_bill_before"),
        F.coalesce(F.col("to_bill_after").cast("double"), zero).alias("to_bill_after"),
        F.col("contracts_multi").cast("long"),
        F.col("persons_multi").cast("long"),
        F.col("hour_lines_multi").cast("long"),
        F.col("to_bill_days_lost").cast("long"),
    )


def customer_revenue_reconciliation(facturen: DataFrame, te_factureren: DataFrame, live: DataFrame) -> DataFrame:
    """Billed and to-bill revenue per customer and month, in the sources and in the live ledger, and what the ledger has
    more (``verschil``)."""
    keys = ["klantreferentieid", "jaar", "maand"]
    names = ["gefactureerd_bron", "gefactureerd_ledger", "te_factureren_bron", "te_factureren_ledger"]

    def amounts(frame: DataFrame, jaar: F.Column, maand: F.Column, **given: str) -> DataFrame:
        zero = F.lit(None).cast("decimal(28,4)")
        return frame.select("klantreferentieid", jaar.alias("jaar"), maand.alias("maand"), *[F.col(given[n]).cast("decimal(28,4)").alias(n) if n in given else zero.alias(n) for n in names])

    day = F.col("prestatiedatum")
    rows = amounts(facturen, F.year(day), F.month(day), gefactureerd_bron="bedrag")
    rows = rows.unionByName(amounts(te_factureren, F.year(day), F.month(day), te_factureren_bron="bedrag"))
    rows = rows.unionByName(amounts(live, F.col("jaar"), F.col("maand"), gefactureerd_ledger="omzet_gefactureerd", te_factureren_ledger="omzet_te_factureren"))
    sums = rows.groupBy(*keys).agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])
    more = F.col("gefactureerd_ledger") + F.col("te_factureren_ledger") - F.col("gefactureerd_bron") - F.col("te_factureren_bron")
    return sums.withColumn("verschil", more).select(*keys, *[F.col(n).cast("double").alias(n) for n in [*names, "verschil"]])


def restated_months(before: DataFrame, now: DataFrame, last_month: int) -> DataFrame:
    """Revenue, margin and hours per branch and month up to ``last_month`` in two versions of the live ledger."""
    keys = ["vestigingseenheidreferentieid", "jaar", "maand"]
    measures = ["omzet", "marge", "uren"]
    rows = before.withColumn("versie", F.lit("toen")).unionByName(now.withColumn("versie", F.lit("nu"))).where(year_month(F.col("jaar"), F.col("maand")) <= last_month)
    sums = rows.groupBy(*keys, "versie").agg(*measure_aggregates(measures))
    of = lambda m, v: F.coalesce(F.sum(F.when(F.col("versie") == v, F.col(m))), F.lit(0.0)).alias(f"{m}_{v}")
    return sums.groupBy(*keys).agg(*[of(m, v) for m in measures for v in ("toen", "nu")])
