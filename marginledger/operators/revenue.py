"""Revenue per worker and day, the customer of each worker-day, and the weekly live ledger.

Both revenue sources are tagged and aggregated in one pass keyed by (worker, day): one shuffle yields billed
and to-bill sums and the greatest customer id of each (compared as text, so '9' beats '10'). The weekly ledger
then takes that revenue onto every daily ledger row of the worker-day (a worker-day with several ledger rows
repeats the revenue on each, by definition of the ledger) and sums per weekly key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginledger.functions.calendar import calendar_columns
from marginledger.functions.keys import spread_null_key
from marginledger.functions.numeric import FRACTION, split_amount, split_names, split_ratio, split_to_double, total
from marginledger.schemas import COST_PARTS, LIVE_COLUMNS, LIVE_KEY

# What adds up over the lines of a worker-day, and the customers of which the greatest id is taken.
REVENUE_SUMS = ("billed_lines", "billed", "to_bill_lines", "to_bill")
REVENUE_CUSTOMERS = ("billed_klant", "to_bill_klant")


def revenue_lines(facturen: DataFrame, te_factureren: DataFrame) -> DataFrame:
    """Billed and to-bill lines of a worker and day, each with its own columns; NULL worker or day never qualifies."""

    def tagged(lines: DataFrame, kind: str, other: str) -> DataFrame:
        dated = lines.where(F.col("persoonreferentieid").isNotNull() & F.col("prestatiedatum").isNotNull())
        return dated.select(
            "persoonreferentieid", F.col("prestatiedatum").alias("datum"), F.lit(1).alias(f"{kind}_lines"), F.lit(0).alias(f"{other}_lines"),
            F.col("bedrag").alias(kind), F.col("klantreferentieid").alias(f"{kind}_klant"),
        )

    return tagged(facturen, "billed", "to_bill").unionByName(tagged(te_factureren, "to_bill", "billed"), allowMissingColumns=True)


def revenue_by_person_day(facturen: DataFrame, te_factureren: DataFrame) -> DataFrame:
    """One row per (worker, day) with billed and/or to-bill lines."""
    lines = revenue_lines(facturen, te_factureren)
    return lines.groupBy("persoonreferentieid", "datum").agg(*[total(lines, c).alias(c) for c in REVENUE_SUMS], *[F.max(c).alias(c) for c in REVENUE_CUSTOMERS])


def billed_by_person_day(revenue: DataFrame) -> DataFrame:
    return revenue.where(F.col("billed_lines") > 0).select(
        "persoonreferentieid", "datum", F.col("billed").alias("bedrag_som"),
        F.col("billed_klant").alias("klantreferentieid"),
    )


def to_bill_by_person_day(revenue: DataFrame) -> DataFrame:
    return revenue.where(F.col("to_bill_lines") > 0).select(
        "persoonreferentieid", "datum", F.col("to_bill").alias("bedrag_som"),
        F.col("to_bill_klant").alias("klantreferentieid"),
    )


def customer_by_person_day(revenue: DataFrame) -> DataFrame:
    """The greatest customer id (as text) over billed and to-bill revenue of each worker-day."""
    klant = F.greatest(F.col("billed_klant"), F.col("to_bill_klant"))
    return revenue.select("persoonreferentieid", "datum", klant.alias("klantreferentieid")).where(
        F.col("klantreferentieid").isNotNull()
    )


def weekly_live_ledger(daily: DataFrame, revenue: DataFrame, klant: DataFrame) -> DataFrame:
    """Roll the exact daily cost ledger up to the weekly live ledger with customer and revenue attached.

    Rows without a worker never join (they keep NULL customer and 0 revenue); their join key is a spread
    stand-in, so they cannot form one hot NULL-key partition. Customer names come from every customer row with the id (two rows fan out).
    """
    rev = revenue.select(
        F.col("persoonreferentieid").alias("_r_persoon"),
        F.col("datum").alias("_r_datum"),
        F.greatest(F.col("billed_klant"), F.col("to_bill_klant")).alias("klantreferentieid"),
        *split_amount(F.col("billed"), "omzet_gefactureerd"),
        *split_amount(F.col("to_bill"), "omzet_te_factureren"),
    )
    names = klant.where(F.col("referentieid").isNotNull()).select(
        F.col("referentieid").alias("_k_id"), F.col("naam").alias("klantnaam")
    )
    costs = split_names([*COST_PARTS, "kost", "verloonde_uren"])
    kost = [(F.col("loonkost" + e) - F.col("werkuitkering" + e) - F.col("bvvrijstellingen" + e) + F.col("rszwerkgeversbijdragen" + e)
             - F.col("rszverminderingen" + e) + F.col("provisies" + e)).alias("kost" + e) for e in ("", FRACTION)]
    keep = ["datum", "vestigingseenheidreferentieid", "persoonreferentieid", "familienaam", "voornaam", *costs]
    base = daily.select("*", *kost).select(*keep)
    base = base.withColumn("_key", spread_null_key(F.col("persoonreferentieid"), F.col("datum")))
    joined = base.join(
        rev, (base["_key"] == rev["_r_persoon"]) & (base["datum"] == rev["_r_datum"]), "left"
    )
    joined = joined.withColumn("_k_key", spread_null_key(F.col("klantreferentieid"), F.col("persoonreferentieid"), F.col("datum")))
    billed = split_names(["omzet_gefactureerd", "omzet_te_factureren"])
    rows = joined.join(names, joined["_k_key"] == names["_k_id"], "left").select(
        *keep, *calendar_columns(F.col("datum")), "klantreferentieid", "klantnaam", *[F.coalesce(c, F.lit(0)).alias(c) for c in billed]
    )
    weekly = rows.groupBy(*LIVE_KEY).agg(*[F.sum(c).alias(c) for c in [*billed, *costs]])
    marge = [(F.col("omzet_gefactureerd" + e) + F.col("omzet_te_factureren" + e) - F.col("kost" + e)).alias("marge" + e) for e in ("", FRACTION)]
    values = {c: split_to_double(c) for c in LIVE_COLUMNS if c not in LIVE_KEY} | {"margeperuur": split_ratio("marge", "verloonde_uren")}
    return weekly.select("*", *marge).select(*LIVE_KEY, *[v.alias(c) for c, v in values.items()])


def unattached_to_bill(revenue: DataFrame, daily: DataFrame) -> DataFrame:
    """To-bill revenue of worker-days without any daily ledger row: the weekly ledger cannot carry it."""
    days = daily.where(F.col("persoonreferentieid").isNotNull()).select(
        F.col("persoonreferentieid").alias("_d_persoon"), F.col("datum").alias("_d_datum")
    )
    tb = to_bill_by_person_day(revenue)
    return tb.join(
        days,
        (tb["persoonreferentieid"] == days["_d_persoon"]) & (tb["datum"] == days["_d_datum"]),
        "left_anti",
    )
