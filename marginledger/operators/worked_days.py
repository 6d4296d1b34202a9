"""Days on which workers were paid for hours: those without any bill, and the spells that they form.

Both are found with windows over one row per worker and day, which hold as many rows as there are days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORKER_DAY = ["persoonreferentieid", "datum"]


def worked_days(paid_hours: DataFrame, contracts: DataFrame) -> DataFrame:
    """Hours per worker and day. A contract's hours count once for each worker that its current versions name."""
    days = paid_hours.groupBy("contractreferentieid", "datum").agg(F.sum("uren").alias("uren"))
    workers = contracts.where(F.col("persoonreferentieid").isNotNull()).select("contractreferentieid", "persoonreferentieid").distinct()
    return days.join(workers, "contractreferentieid").groupBy(*WORKER_DAY).agg(F.coalesce(F.sum("uren"), F.lit(0)).alias("uren")).where("uren > 0")


def unbilled_days(worked: DataFrame, revenue: DataFrame, as_of: dt.date, patience: int = 30) -> DataFrame:
    """Worked days that are neither billed nor to be billed ``patience`` days later, with the worker's next billed day within
    that time. ``revenue`` has a row for each worker and day with billed or to-bill lines, and counts the billed ones."""
    days = worked.unionByName(revenue.select(*WORKER_DAY, "billed_lines"), allowMissingColumns=True)
    days = days.groupBy(*WORKER_DAY).agg(F.sum("uren").alias("uren"), F.sum("billed_lines").alias("billed"))
    soon = Window.partitionBy("persoonreferentieid").orderBy(F.unix_date("datum")).rangeBetween(1, patience)
    following = days.withColumn("volgende_factuur", F.min(F.when(F.col("billed") > 0, F.col("datum"))).over(soon))
    open_days = following.where((F.col("uren") > 0) & F.col("billed").isNull() & (F.date_add("datum", patience) <= F.lit(as_of)))
    return open_days.select(*WORKER_DAY, F.col("uren").cast("double").alias("uren"), "volgende_factuur")


def work_spells(worked: DataFrame, gap: int = 14) -> DataFrame:
    """Runs of worked days of one worker, each at most ``gap`` days after the one before."""
    by_day = Window.partitionBy("persoonreferentieid").orderBy("datum")
    starts = worked.withColumn("_start", F.coalesce((F.date_diff("datum", F.lag("datum").over(by_day)) > gap).cast("int"), F.lit(1)))
    spells = starts.withColumn("_spell", F.sum("_start").over(by_day)).groupBy("persoonreferentieid", "_spell")
    return spells.agg(F.min("datum").alias("begin"), F.max("datum").alias("einde"), F.count("*").alias("dagen"), F.sum("uren").cast("double").alias("uren")).drop("_spell")
