"""Every point of every chart: metric x segment x grain x period, ready to be stored and read by dashboards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginledger.functions.calendar import month_label, week_label, year_label
from marginledger.functions.periods import Period, names_of
from marginledger.functions.segments import DEFAULT_RULES, SEGMENTS, SegmentRules
from marginledger.operators import metrics

#: Units of measures that are not amounts of money.
UNITS = {"uren": "uur", "medewerkers": "personen", "klanten": "klanten", "uren_per_medewerker": "uur/pers"}
#: Columns that a point of a series stands for.
GRAINS = {"month": ["jaar", "maand"], "week": ["jaar", "week"], "year": ["jaar"]}
LABELS = {"month": month_label, "week": week_label, "year": year_label}
POINT = ["metric", "segment", "grain", "period", "rank", "lbl", "val"]


def _points(frame: DataFrame, grain: str, label: Column, values: dict[str, Column], rank: Column | None = None) -> DataFrame:
    """One row per metric from one column per metric."""
    pairs = F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), v.cast("double").alias("val")) for m, v in values.items()]))
    kept = frame.select("segment", "period", F.lit(grain).alias("grain"), (rank if rank is not None else F.lit(None)).cast("int").alias("rank"), label.alias("lbl"), pairs)
    return kept.select(*POINT)


def chart_points(conformed: DataFrame, live: DataFrame, external: DataFrame, periods: list[Period], top_n: int = 10, rules: SegmentRules = DEFAULT_RULES) -> DataFrame:
    """Points of the series, rolling totals, top lists and weekly hours; ``rank`` is set for top lists only."""
    parts = []
    for grain, keys in GRAINS.items():
        series = metrics.measures_by_cell(conformed.where("week IS NOT NULL") if grain == "week" else conformed, keys, periods, rules=rules)
        parts.append(_points(series, grain, LABELS[grain](*map(F.col, keys)), {m: F.col(m) for m in metrics.SERIES_METRICS}))

    rolled = metrics.rolling_twelve_month(conformed, rules).withColumn("period", F.explode(names_of(periods)))
    parts.append(_points(rolled, "month", F.col("lbl"), {f"{m}_ltm": F.col(f"{m}_ltm") for m in metrics.LTM_METRICS}))

    named = conformed.withColumn("name", F.coalesce("klantnaam", F.lit(metrics.NO_CUSTOMER)))
    names = metrics.measures_by_cell(named, ["name"], periods, ["omzet", "marge", "uren", "medewerkers"], {"paid": F.col("verloonde_uren")}, rules)
    per_worker = F.round(F.try_divide("paid", "medewerkers"), 2)
    lists = {f"top_klanten_{m}": F.col(m) for m in ("omzet", "marge", "uren")} | {"uren_per_medewerker": per_worker}
    listed = _points(names.where("medewerkers > 0"), "klant", F.col("name"), lists).unionByName(
        _points(names.where("medewerkers = 0"), "klant", F.col("name"), {m: v for m, v in lists.items() if m != "uren_per_medewerker"}))
    order = Window.partitionBy("metric", "segment", "period").orderBy(F.desc_nulls_last("val"), "lbl")
    parts.append(listed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n).select(*POINT))

    hours = metrics.hours_live_else_external(live, external, rules, SEGMENTS)
    weeks = hours.withColumn("period", F.explode(F.array_compact(F.array(*[F.when(p.has_week(), F.lit(p.name)) for p in periods]))))
    parts.append(_points(weeks, "week", F.col("lbl"), {"uren_extern": F.col("uren")}))
    return reduce(DataFrame.unionByName, parts)


def with_units(points: DataFrame) -> DataFrame:
    """Points with the unit of their values and the kind of chart that suits them: bars for lists, else a line."""
    base = F.regexp_replace("metric", "^top_klanten_|_ltm$|_extern$", "")
    unit = F.coalesce(F.create_map(*[F.lit(x) for pair in UNITS.items() for x in pair])[base], F.lit("EUR"))
    return points.select(*POINT, unit.alias("unit"), F.when(F.col("rank").isNull(), "line").otherwise("bar").alias("chart"))
