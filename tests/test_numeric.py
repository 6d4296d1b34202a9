"""Sums of amounts as whole units and fractions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from marginledger.functions.numeric import ratio, split_ratio, split_sum, split_to_double, total, whole_amount


def test_totals_of_amounts_are_exact(spark):
    amounts = {"big": ["99999999999999.9999"] * 3, "signs": ["-0.0001", "5.5000", "-7.2500"], "some": [None, "-1.9999"], "none": [None, None]}
    rows = spark.createDataFrame([(k, v and Decimal(v)) for k, vs in amounts.items() for v in vs], "k string, v decimal(18,4)")
    found = rows.groupBy("k").agg(total(rows, "v").alias("v"), F.sum("v").alias("plain"))
    assert found.schema["v"].dataType == found.schema["plain"].dataType
    assert {r["k"]: r["v"] for r in found.collect()} == {"big": Decimal("299999999999999.9997"), "signs": Decimal("-1.7501"), "some": Decimal("-1.9999"), "none": None}
    # Both parts are added up as integers.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("UnscaledValue") >= 1


def test_split_amounts_add_up_and_divide_like_long_decimals(spark):
    # Made-up amounts: signs, halves of a cent, no hours, all unknown, and totals that no double holds exactly.
    pairs = [("0.1", "3"), ("-0.0001", "8"), ("1.005", "-1"), ("0", "-2"), ("5", "0"), (None, "1"), ("99999999999999.9999", "0.0001"), ("-12345678901234.5678", "7.7"), ("899999999999.9999", "899999999999.0001")]
    rows = spark.createDataFrame([(k, n and Decimal(n), Decimal(d)) for k, (n, d) in enumerate(pairs) for _ in range(12)], "k int, n decimal(18,4), d decimal(18,4)")
    split = rows.groupBy("k").agg(*split_sum(rows, "n"), *split_sum(rows, "d")).select("k", split_to_double("n").alias("n"), whole_amount("n").alias("exact"), split_ratio("n", "d").alias("ratio"))
    plain = rows.groupBy("k").agg(F.sum("n").alias("n"), F.sum("d").alias("d")).select("k", F.col("n").cast("double"), F.col("n").alias("exact"), ratio(F.col("n"), F.col("d")).cast("double").alias("ratio"))
    assert [str(r) for r in split.orderBy("k").collect()] == [str(r) for r in plain.orderBy("k").collect()]
