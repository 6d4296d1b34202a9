"""Tagged fact lines: every payroll, billed and paid-hours line mapped onto the one ledger measure it feeds.

The fed measure holds the line's amount (a NULL amount stays NULL) and the other seven are 0, so a plain sum per
group gives the ledger. No join to contracts or persons happens here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginledger.schemas import AMOUNT, DAILY_MEASURES

# Payroll line origin -> ledger measure it feeds.
PAYROLL_MEASURE = {
    "bruto": "loonkost",
    "belastbaar": "loonkost",
    "netto": "loonkost",
    "cheques": "loonkost",
    "werkuitkering": "werkuitkering",
    "vrijstelling": "bvvrijstellingen",
    "werkgeversbijdrage": "rszwerkgeversbijdragen",
    "vermindering": "rszverminderingen",
    "provisie": "provisies",
}

# Payslip labels of net-pay lines that are not a wage cost (exact text: case and spaces count).
EXCLUDED_NET_LABELS = (
    "Maaltijdcheque werknemersbijdrage",
    "Inhouding Kledij Of Materiaal",
    "Terugbetaling Inhouding Kledij Of Materiaal",
)

# Hour types count for the ledger when their properties contain this text (case-sensitive).
LEDGER_HOUR_PROPERTY = "Kost Margelijst"

FACT_COLUMNS = ["contractreferentieid", "datum"] + DAILY_MEASURES


def _zero() -> Column:
    return F.lit(0).cast(AMOUNT)


def _tagged(amount_by_measure: dict[str, Column]) -> list[Column]:
    return [amount_by_measure.get(m, _zero()).cast(AMOUNT).alias(m) for m in DAILY_MEASURES]


def payroll_lines(loonregels: DataFrame) -> DataFrame:
    """Payroll amount lines tagged by origin; net-pay lines keep only non-NULL labels outside the excluded list."""
    kept = loonregels.where(
        F.col("bron").isin(*PAYROLL_MEASURE)
        & ((F.col("bron") != "netto") | (F.col("code").isNotNull() & ~F.col("code").isin(*EXCLUDED_NET_LABELS)))
    )
    amounts: dict[str, Column] = {}
    for measure in dict.fromkeys(PAYROLL_MEASURE.values()):
        sources = [b for b, m in PAYROLL_MEASURE.items() if m == measure]
        amounts[measure] = F.when(F.col("bron").isin(*sources), F.col("bedrag")).otherwise(_zero())
    return kept.select("contractreferentieid", "datum", *_tagged(amounts))


def billed_lines(facturen: DataFrame) -> DataFrame:
    """Billed revenue lines feed ``omzet`` on the day of work."""
    return facturen.select(
        "contractreferentieid",
        F.col("prestatiedatum").alias("datum"),
        *_tagged({"omzet": F.col("bedrag")}),
    )


def paid_hours_by_validity(arbeidstijd: DataFrame, arbeidstijdtypes: DataFrame) -> DataFrame:
    """Each paid-hours line with every hour type valid on its date that counts for the ledger.

    Match: equal code and category, ``geldigvan <= datum <= geldigtot`` and the ledger property. Overlapping
    types count a line twice; a line without a match gives one row with 0 hours.
    """
    types = arbeidstijdtypes.where(F.col("eigenschappen").contains(LEDGER_HOUR_PROPERTY)).select(
        F.col("code").alias("_t_code"),
        F.col("werknemerkengetal").alias("_t_kengetal"),
        F.col("geldigvan").alias("_t_van"),
        F.col("geldigtot").alias("_t_tot"),
        F.lit(True).alias("_t_match"),
    )
    cond = (
        (F.col("code") == F.col("_t_code"))
        & (F.col("werknemerskengetal") == F.col("_t_kengetal"))
        & (F.col("datum") >= F.col("_t_van"))
        & (F.col("datum") <= F.col("_t_tot"))
    )
    joined = arbeidstijd.join(types, cond, "left")
    return joined.select(
        "contractreferentieid",
        "datum",
        "code",
        "werknemerskengetal",
        F.when(F.col("_t_match"), F.col("aantal")).otherwise(_zero()).cast(AMOUNT).alias("uren"),
    )


def hour_lines(paid_hours: DataFrame, *kept: str) -> DataFrame:
    return paid_hours.select("contractreferentieid", "datum", *kept, *_tagged({"verloonde_uren": F.col("uren")}))


def payroll_fact_lines(loonregels: DataFrame, facturen: DataFrame, arbeidstijd: DataFrame,
                       arbeidstijdtypes: DataFrame) -> DataFrame:
    """All tagged lines: payroll, billed revenue and valid paid hours (one row per line, repeats kept)."""
    return (
        payroll_lines(loonregels)
        .unionByName(billed_lines(facturen))
        .unionByName(hour_lines(paid_hours_by_validity(arbeidstijd, arbeidstijdtypes)))
    )


def hour_lines_with_several_types(arbeidstijd: DataFrame, arbeidstijdtypes: DataFrame) -> DataFrame:
    """One row ``n``: paid-hours lines (repeats counted) that more than one valid ledger hour type matches.

    The matching types depend only on (code, category, date), so lines are first counted per that key and only
    the distinct keys meet the type list.
    """
    types = arbeidstijdtypes.where(F.col("eigenschappen").contains(LEDGER_HOUR_PROPERTY))
    keys = arbeidstijd.groupBy("code", "werknemerskengetal", "datum").agg(F.count(F.lit(1)).alias("_lines"))
    cond = (
        (keys["code"] == types["code"])
        & (keys["werknemerskengetal"] == types["werknemerkengetal"])
        & (keys["datum"] >= types["geldigvan"])
        & (keys["datum"] <= types["geldigtot"])
    )
    matched = (
        keys.join(types, cond, "inner")
        .groupBy(keys["code"], keys["werknemerskengetal"], keys["datum"], keys["_lines"])
        .agg(F.count(F.lit(1)).alias("_types"))
    )
    return matched.agg(F.coalesce(F.sum(F.when(F.col("_types") > 1, F.col("_lines"))), F.lit(0)).alias("n"))
