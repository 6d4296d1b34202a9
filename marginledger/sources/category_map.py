"""The map from history category codes to worker categories, built from an ordered list of upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _usable() -> F.Column:
    code, value = F.col("sektie_origineel"), F.col("werknemerskengetal")
    return code.isNotNull() & (code != "") & value.isNotNull() & (value != "")


def build_category_map(sektie_map: DataFrame) -> DataFrame:
    """Apply rows in ``volgnr`` order: a row with a missing code or value is skipped, a later row for the same
    code (compared exactly) replaces the earlier one. One row per resulting code.

    "Last applied wins" is a ``max_by`` on the order number, an aggregate that combines map-side.
    """
    latest = F.max_by(F.struct("werknemerskengetal", "omschrijving"), F.col("volgnr"))
    return (
        sektie_map.where(_usable())
        .groupBy("sektie_origineel")
        .agg(latest.alias("_v"))
        .select("sektie_origineel", "_v.werknemerskengetal", "_v.omschrijving")
    )


def upsert_counts(sektie_map: DataFrame) -> DataFrame:
    """One row: how many list rows were applied and how many skipped."""
    return sektie_map.agg(
        F.count(F.when(_usable(), 1)).alias("applied"),
        F.count(F.when(~_usable(), 1)).alias("skipped"),
    )
