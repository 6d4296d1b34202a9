"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginledger.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """`node` and the least node of its component, `component`, for every node of `links` (a, b) but that least one.

    Each round first ties the larger neighbours of a node to its least neighbour, then the smaller ones (alternating
    large and small stars). Groups are only ever reduced to their minimum, so a node may have any number of neighbours.
    Ends when a round changes nothing; the number of rounds grows with the logarithm of the component's size.
    """
    edges, before = stored(_downward(links.select("a", "b"))), None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        both = edges.unionByName(edges.select(F.col("a").alias("b"), F.col("b").alias("a")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
        large = _downward(edges.join(least, edges["b"] == least["u"]).select("a", F.col("m").alias("b")))
        centre = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "u")
        small = large.join(centre, large["a"] == centre["u"]).select(F.inline(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))))
        edges, before = stored(_downward(small)), now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger to the smaller node, without loops."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
