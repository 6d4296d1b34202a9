"""The conformed ledger: typed history plus the live ledger, history months taking precedence.

* A (jaar, maand) present anywhere in history removes every live row of that month (live rows with a NULL
  year or month stay). The history months are one row per month, a size bounded by the calendar, so that side
  is broadcast for a left-anti join that never shuffles the live ledger.
* History customer ids and names go through the customer map unless the decision is a rejection.
* History category codes are looked up in the category map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginledger.schemas import CONFORMED_COLUMNS, LIVE_COLUMNS


def history_months(history: DataFrame) -> DataFrame:
    return history.where(F.col("jaar").isNotNull() & F.col("maand").isNotNull()).select("jaar", "maand").distinct()


def live_rows_kept(live: DataFrame, history: DataFrame) -> DataFrame:
    return live.join(F.broadcast(history_months(history)), ["jaar", "maand"], "left_anti")


def conformed_history(history: DataFrame, customer_map: DataFrame, category_map: DataFrame) -> DataFrame:
    mapped = customer_map.where(F.col("source") != "rejected").select(
        F.col("historiek_klantref").alias("_h_ref"),
        F.col("klantreferentieid").alias("_m_ref"),
        F.col("canonieke_naam").alias("_m_name"),
    )
    cats = category_map.select(F.col("sektie_origineel").alias("_cat_code"), "werknemerskengetal")
    h = history.join(mapped, history["klantreferentieid"] == mapped["_h_ref"], "left")
    h = h.join(cats, h["sektie_origineel"] == cats["_cat_code"], "left")
    cols = {c: F.col(c) for c in LIVE_COLUMNS}
    cols["klantreferentieid"] = F.when(F.col("_h_ref").isNotNull(), F.col("_m_ref")).otherwise(
        F.col("klantreferentieid")
    )
    cols["klantnaam"] = F.coalesce(F.col("_m_name"), F.col("klantnaam"))
    cols["werknemerskengetal"] = F.col("werknemerskengetal")
    cols["sektie_origineel"] = F.col("sektie_origineel")
    cols["gepresteerde_uren"] = F.col("gepresteerde_uren")
    cols["bron"] = F.lit("historisch")
    return h.select(*[cols[c].alias(c) for c in CONFORMED_COLUMNS])


def conformed_live(live: DataFrame, history: DataFrame) -> DataFrame:
    kept = live_rows_kept(live, history)
    return kept.select(
        *LIVE_COLUMNS,
        F.lit(None).cast("string").alias("werknemerskengetal"),
        F.lit(None).cast("string").alias("sektie_origineel"),
        F.col("verloonde_uren").alias("gepresteerde_uren"),
        F.lit("live").alias("bron"),
    )


def conformed_ledger(history: DataFrame, live: DataFrame, customer_map: DataFrame,
                     category_map: DataFrame) -> DataFrame:
    return conformed_history(history, customer_map, category_map).unionByName(conformed_live(live, history))


def month_precedence(live: DataFrame, history: DataFrame) -> DataFrame:
    """Live months that history overrides, with the live rows and revenue the conformed ledger drops."""
    live_months = live.groupBy("jaar", "maand").agg(
        F.count(F.lit(1)).alias("live_rows"),
        F.sum(F.coalesce("omzet_gefactureerd", F.lit(0.0)) + F.coalesce("omzet_te_factureren", F.lit(0.0))).alias(
            "live_omzet"
        ),
    )
    hist_months = history.groupBy("jaar", "maand").agg(F.count(F.lit(1)).alias("history_rows"))
    return live_months.join(hist_months, ["jaar", "maand"], "inner").select(
        "jaar", "maand", "live_rows", "live_omzet", "history_rows"
    )
