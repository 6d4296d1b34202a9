"""The filter before a join lets all keys through and keeps most others out."""

from __future__ import annotations

from pyspark.sql import functions as F

from marginledger.llm.storage import likely_among


def test_keys_pass_and_others_hardly_do(spark):
    rows = spark.range(200_000).select(F.when(F.col("id") > 1, F.xxhash64("id")).otherwise(-F.col("id")).alias("key"), "id")
    keys = rows.where("id < 1000").select("key")
    passed = {r["id"] for r in likely_among(rows, "key", keys).collect()}
    assert set(range(1000)) <= passed and len(passed) < 1010
    assert likely_among(rows, "key", keys.where("false")).count() == 0
