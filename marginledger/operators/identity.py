"""Customer identity between the former system (history) and the live system.

* automatic matches on names equal apart from case and edge spaces;
* the merged map: automatic matches plus manual / confirmed / rejected decisions, one winner per former id;
* former customers the map does not cover.

No step pairs all names of a group: the automatic match keeps, per normalised name, only the two smallest live
ids (the smallest one that differs from a former id is among them), computed with combinable ``min``
aggregates, so a very common name costs one row, not a product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginledger.functions.text import PY_WHITESPACE

# Decision priority: a higher rank wins. Manual beats confirmed and rejected, which beat automatic matches.
SOURCE_RANK = {"manual": 3, "confirmed": 2, "rejected": 2, "auto": 1}


def _norm(name: Column) -> Column:
    return F.lower(F.trim(name))


def _named(df: DataFrame) -> DataFrame:
    return df.where(
        F.col("klantreferentieid").isNotNull() & F.col("klantnaam").isNotNull() & (F.trim("klantnaam") != "")
    )


def live_customer_names(live: DataFrame) -> DataFrame:
    """Distinct (id, name) of the live ledger with an id and a non-empty name."""
    return _named(live).select("klantreferentieid", "klantnaam").distinct()


def auto_customer_matches(history: DataFrame, live: DataFrame) -> DataFrame:
    """Per former id: the live customer with an equal lower(trim(name)) and a different id; the smallest live id
    as text, then its smallest name."""
    hist = _named(history).select(
        F.col("klantreferentieid").alias("historiek_klantref"), _norm(F.col("klantnaam")).alias("_n")
    ).distinct()
    per_id = (
        live_customer_names(live)
        .groupBy(_norm(F.col("klantnaam")).alias("_n"), "klantreferentieid")
        .agg(F.min("klantnaam").alias("klantnaam"))
    )
    first = per_id.groupBy("_n").agg(F.min(F.struct("klantreferentieid", "klantnaam")).alias("_first"))
    second = (
        per_id.join(first, "_n")
        .where(F.col("klantreferentieid") != F.col("_first.klantreferentieid"))
        .groupBy("_n")
        .agg(F.min(F.struct("klantreferentieid", "klantnaam")).alias("_second"))
    )
    best = first.join(second, "_n", "left")
    pick = F.when(F.col("_first.klantreferentieid") != F.col("historiek_klantref"), F.col("_first")).otherwise(
        F.col("_second")
    )
    return (
        hist.join(best, "_n")
        .select("historiek_klantref", pick.alias("_m"))
        .where(F.col("_m").isNotNull())
        .select("historiek_klantref", "_m.klantreferentieid", "_m.klantnaam")
    )


def merge_customer_map(auto: DataFrame, decisions: DataFrame, live: DataFrame) -> DataFrame:
    """One row per former id: the highest-priority candidate, latest decision time, then highest decision id.

    Rejected: no canonical name. Manual and confirmed: the given name, else the smallest live name of the id.
    Automatic: the matched live name. The winner is a ``max`` over a struct ordered by (rank, time, id), an
    aggregate that combines map-side, so a former id with many decisions is no hot window partition.
    """
    rank = F.create_map(*[x for k, v in SOURCE_RANK.items() for x in (F.lit(k), F.lit(v))])
    cand = auto.select(
        "historiek_klantref",
        "klantreferentieid",
        F.col("klantnaam").alias("_name"),
        F.lit("auto").alias("source"),
        F.lit(None).cast("timestamp").alias("_at"),
        F.lit(None).cast("long").alias("_id"),
    ).unionByName(
        decisions.select(
            "historiek_klantref",
            "klantreferentieid",
            F.col("canonieke_naam").alias("_name"),
            F.col("soort").alias("source"),
            F.col("beslist_op").alias("_at"),
            F.col("beslissing_id").alias("_id"),
        )
    )
    cand = cand.where(F.col("historiek_klantref").isNotNull())
    order = F.struct(
        F.coalesce(rank[F.col("source")], F.lit(0)).alias("_rank"),
        F.col("_at"),
        F.col("_id"),
        F.col("klantreferentieid"),
        F.col("_name"),
        F.col("source"),
    )
    won = cand.groupBy("historiek_klantref").agg(F.max(order).alias("_w")).select(
        "historiek_klantref",
        F.col("_w.klantreferentieid").alias("klantreferentieid"),
        F.col("_w._name").alias("_name"),
        F.col("_w.source").alias("source"),
    )
    live_names = (
        live.where(F.col("klantreferentieid").isNotNull() & F.col("klantnaam").isNotNull())
        .groupBy(F.col("klantreferentieid").alias("_l_id"))
        .agg(F.min("klantnaam").alias("_live_name"))
    )
    joined = won.join(live_names, won["klantreferentieid"] == live_names["_l_id"], "left")
    canon = (
        F.when(F.col("source") == "rejected", F.lit(None).cast("string"))
        .when(F.col("source") == "auto", F.col("_name"))
        .otherwise(F.coalesce(F.col("_name"), F.col("_live_name")))
    )
    return joined.select("historiek_klantref", "klantreferentieid", canon.alias("canonieke_naam"), "source")


def unmapped_history_customers(history: DataFrame, customer_map: DataFrame) -> DataFrame:
    """Distinct (id, name) of history rows whose former id the map does not hold, whatever its source."""
    pairs = history.where(
        F.col("klantreferentieid").isNotNull() & F.col("klantnaam").isNotNull() & (F.col("klantnaam") != "")
    ).select(
        F.col("klantreferentieid").alias("historiek_klantref"), F.col("klantnaam").alias("historiek_klantnaam")
    ).distinct()
    keys = customer_map.select("historiek_klantref")
    return pairs.join(keys, "historiek_klantref", "left_anti")


def _words(*names: Column) -> Column:
    """The lower-cased words of a name in sorted order, so that names with the same words are equal; NULL without words."""
    text = F.lower(F.concat_ws(" ", *names))
    words = F.sort_array(F.array_remove(F.split(text, f"{PY_WHITESPACE}+"), ""))
    return F.when(F.size(words) > 0, F.array_join(words, " "))


def auto_worker_matches(history: DataFrame, personen: DataFrame) -> DataFrame:
    """Former-system workers whose name has the same words as a live worker's, in any order.

    The live id is given only if it is the single one that matches; workers whose own id matches are left out.
    """
    former = history.where("persoonreferentieid IS NOT NULL").select(F.col("persoonreferentieid").alias("historiek_persoonref"), _words("familienaam").alias("_w"))
    live = personen.select("referentieid", _words("voornaam", "familienaam").alias("_w"))
    pairs = former.where("_w IS NOT NULL").distinct().join(live.where("_w IS NOT NULL").distinct(), "_w")
    found = pairs.groupBy("historiek_persoonref").agg(
        F.count_distinct("referentieid").alias("kandidaten"), F.min("referentieid").alias("_one"), F.bool_or(F.col("referentieid") == F.col("historiek_persoonref")).alias("_same"))
    return found.where("NOT _same").select("historiek_persoonref", F.when(F.col("kandidaten") == 1, F.col("_one")).alias("persoonreferentieid"), "kandidaten")
