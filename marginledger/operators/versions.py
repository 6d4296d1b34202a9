"""Current (non-superseded) versions of a versioned dimension.

A version is superseded when another version of the same id started strictly later and was modified at least as
recently. Several versions can stay current (equal starts, or a back-dated version modified later); NULL ids,
starts or modification times never supersede and are never superseded.

Plan: instead of a self anti-join (quadratic within a hot id), versions are first reduced to one row per
(id, start) holding the latest modification time, a map-side combinable aggregate. A window over those rows gives,
per (id, start), the latest modification among strictly later starts (a running max over a descending range
frame). A window partition therefore holds at most one row per distinct start date of an id, whatever the number
of versions. The verdict joins back to the versions on (id, start).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_versions(versions: DataFrame, id_col: str, start_col: str = "aanvangsdatum",
                     modified_col: str = "lastmodified") -> DataFrame:
    """Keep the rows of ``versions`` that no later-started, at-least-as-recently modified version supersedes."""
    starts = (
        versions.where(F.col(id_col).isNotNull() & F.col(start_col).isNotNull())
        .groupBy(id_col, start_col)
        .agg(F.max(modified_col).alias("_m"))
    )
    later = Window.partitionBy(id_col).orderBy(F.unix_date(F.col(start_col)).desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    verdict = starts.select(
        F.col(id_col).alias("_id"),
        F.col(start_col).alias("_start"),
        F.max("_m").over(later).alias("_later_max"),
    ).where(F.col("_later_max").isNotNull())
    joined = versions.join(
        verdict,
        (versions[id_col] == verdict["_id"]) & (versions[start_col] == verdict["_start"]),
        "left",
    )
    superseded = F.coalesce(F.col("_later_max") >= F.col(modified_col), F.lit(False))
    return joined.where(~superseded).select(*versions.columns)


def contract_versions(contracten: DataFrame) -> DataFrame:
    return current_versions(contracten, "contractreferentieid")


def person_versions(personen: DataFrame) -> DataFrame:
    return current_versions(personen, "referentieid")


def ids_with_several_versions(current: DataFrame, id_col: str) -> DataFrame:
    """Ids with more than one current version (each one multiplies the ledger rows joined to it)."""
    return current.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where(F.col("count") > 1)
