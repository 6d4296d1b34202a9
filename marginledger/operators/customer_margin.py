"""Margin per customer and month with every source line counted exactly once.

The live ledger repeats revenue where a worker-day has several rows, moves it where it has several customers, and loses it
where it has none. Here revenue stays under the customer of its own line, and a worker-day's cost and hours are split evenly
over the customers that were billed for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginledger.functions.keys import spread_null_key
from marginledger.operators.ledger import sum_per_contract_day, with_whole_amounts

COST_SIGNS = {"loonkost": 1, "werkuitkering": -1, "bvvrijstellingen": -1, "rszwerkgeversbijdragen": 1, "rszverminderingen": -1, "provisies": 1}


def worker_day_costs(facts: DataFrame, contracts: DataFrame) -> DataFrame:
    """Cost and hours per worker and day. A contract's worker is the one with the least id among its current versions."""
    worker = contracts.groupBy(F.col("contractreferentieid").alias("_id")).agg(F.min("persoonreferentieid").alias("persoonreferentieid"))
    zero = F.lit(0).cast("decimal(28,4)")
    kost = sum((sign * F.coalesce(F.col(m), zero) for m, sign in COST_SIGNS.items()), zero)
    days = with_whole_amounts(sum_per_contract_day(facts)).select("contractreferentieid", "datum", kost.alias("kost"), F.coalesce("verloonde_uren", zero).alias("uren"))
    days = days.withColumn("_key", spread_null_key(F.col("contractreferentieid"), F.col("datum")))
    return days.join(worker, F.col("_key") == F.col("_id"), "left").groupBy("persoonreferentieid", "datum").agg(F.sum("kost").alias("kost"), F.sum("uren").alias("uren"))


def true_customer_margin(facts: DataFrame, contracts: DataFrame, facturen: DataFrame, te_factureren: DataFrame) -> DataFrame:
    """Revenue, cost, hours and margin per customer and month. Costs of a worker-day without a customer stay under NULL."""
    columns = ["persoonreferentieid", F.col("prestatiedatum").alias("datum"), "klantreferentieid", "bedrag"]
    billing = facturen.select(*columns).unionByName(te_factureren.select(*columns))
    keys = ["persoonreferentieid", "datum"]
    customers = billing.dropna(subset=[*keys, "klantreferentieid"]).select(F.col("persoonreferentieid").alias("_p"), F.col("datum").alias("_d"), "klantreferentieid").distinct()
    customers = customers.withColumn("_n", F.count("*").over(Window.partitionBy("_p", "_d")))

    days = worker_day_costs(facts, contracts).withColumn("_key", spread_null_key(F.col("persoonreferentieid"), F.col("datum")))
    shared = days.join(customers, (F.col("_key") == F.col("_p")) & (F.col("datum") == F.col("_d")), "left")
    share = lambda c: (F.col(c).cast("double") / F.coalesce("_n", F.lit(1))).alias(c)
    costs = shared.select("klantreferentieid", "datum", share("kost"), share("uren"))
    rows = billing.select("klantreferentieid", "datum", F.col("bedrag").alias("omzet")).unionByName(costs, allowMissingColumns=True)
    total = lambda c: F.coalesce(F.sum(c).cast("double"), F.lit(0.0)).alias(c)
    sums = rows.groupBy("klantreferentieid", F.year("datum").alias("jaar"), F.month("datum").alias("maand")).agg(total("omzet"), total("kost"), total("uren"))
    return sums.withColumn("marge", F.col("omzet") - F.col("kost"))
