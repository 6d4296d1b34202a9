"""Companies: the customer ids of both systems that equal names and the customer map bring together.

Ids and what links them form a graph that is contracted round by round. In each round an id gives way to the first of its
neighbours, in an order drawn anew, so the graph shrinks by a constant share and long chains need few rounds. Links are only ever
reduced to their first id, so any number of ids may share one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginledger.operators.metrics import measure_aggregates
from marginledger.session import ensure_checkpoint_folder


def customer_links(klant: DataFrame, live: DataFrame, history: DataFrame, customer_map: DataFrame) -> DataFrame:
    """(id, link) for every customer id: ids with a link in common denote one company.

    Blank names link nothing, nor do the former names of an id whose match a person has rejected.
    """
    itself = lambda c: F.concat(F.lit("id:"), c)
    by_name = lambda c: F.concat(F.lit("name:"), F.lower(F.nullif(F.trim(c), F.lit(""))))
    rejected = customer_map.where("source = 'rejected'").select(F.col("historiek_klantref").alias("klantreferentieid"))
    named = history.select("klantreferentieid", "klantnaam").distinct().join(rejected, "klantreferentieid", "left_anti")
    mapped_to = F.when(F.col("source") == "rejected", F.col("klantreferentieid")).otherwise(F.col("historiek_klantref"))
    rows = [
        (klant, "referentieid", itself(F.col("referentieid"))),
        (klant, "referentieid", by_name(F.col("naam"))),
        (live, "klantreferentieid", itself(F.col("klantreferentieid"))),
        (history, "klantreferentieid", itself(F.col("klantreferentieid"))),
        (named, "klantreferentieid", by_name(F.col("klantnaam"))),
        (customer_map, "historiek_klantref", itself(F.col("historiek_klantref"))),
        (customer_map, "klantreferentieid", itself(F.col("klantreferentieid"))),
        (customer_map, "klantreferentieid", itself(mapped_to)),
    ]
    links = reduce(DataFrame.unionByName, [frame.select(F.col(c).alias("id"), link.alias("link")) for frame, c, link in rows])
    return links.where("id IS NOT NULL AND link IS NOT NULL").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(id, node) for every id of `links` (id, link): ids that links connect, directly or through others, have the same node."""
    ensure_checkpoint_folder(links.sparkSession)
    graph = links.select(F.col("id").alias("node"), "link").checkpoint()
    found = graph.select(F.col("node").alias("id"), "node").distinct()
    turn = 0
    while True:
        drawn = lambda c, turn=turn: F.struct(F.xxhash64(F.lit(turn), c).alias("draw"), F.col(c).alias("node"))
        first = graph.groupBy("link").agg(F.min(drawn("node")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
        shared = graph.join(first, "link").checkpoint()
        if shared.isEmpty():
            return found
        moves = shared.groupBy("node").agg(F.min("first").getField("node").alias("to")).checkpoint()
        graph = shared.select("node", "link").join(moves, "node").select(F.col("to").alias("node"), "link").distinct().checkpoint()
        found = found.join(moves, "node", "left").select("id", F.coalesce("to", "node").alias("node")).checkpoint()
        turn += 1


def company_groups(links: DataFrame, conformed: DataFrame) -> DataFrame:
    """One row per company: its least id, all its ids in order, and the revenue and margin of its ledger rows."""
    sums = conformed.where("klantreferentieid IS NOT NULL").groupBy(F.col("klantreferentieid").alias("id")).agg(*measure_aggregates(["omzet", "marge"]))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0)).alias(c)
    companies = connected(links).join(sums, "id", "left").groupBy("node")
    return companies.agg(F.min("id").alias("groep"), F.sort_array(F.collect_set("id")).alias("klantreferenties"), total("omzet"), total("marge")).drop("node")
