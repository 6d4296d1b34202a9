"""Months that close while lines stream in, and corrections: lines that arrive after the close of their month.

A month is closed once lines from more than `PATIENCE` days after its end have arrived in earlier batches; days in the future
are taken for errors and close nothing. Each batch is split by that rule when it is written. The rule looks at earlier batches
only, which no longer change, so a batch that is repeated after a restart is split in the same way and no correction is lost or
reported twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginledger.streaming.running_totals import SUM, state_folder, table_stream

PATIENCE = 30
#: The day and the measure of each kind of line.
LINES = {"loonregels": ("datum", "bedrag"), "arbeidstijd": ("datum", "aantal"), "facturen": ("prestatiedatum", "bedrag"), "te_factureren": ("prestatiedatum", "bedrag")}
STATE = f"maand date, soort string, correctie boolean, regels long, totaal {SUM}, laatste_dag date"


def closed(month: Column, last_seen: Column) -> Column:
    """Whether a month is closed when `last_seen` is the latest day that has arrived; lines without a day never are."""
    return F.coalesce(F.date_add(F.last_day(month), PATIENCE) < last_seen, F.lit(False))


def take_in(lines: DataFrame, root: str) -> DataFrame:
    """Take in the `lines` (soort, datum, waarde) that arrived since the last call; totals per batch, month and kind of line."""
    spark, folder = lines.sparkSession, f"{root}/batches"
    spark.createDataFrame([], STATE).write.mode("ignore").parquet(f"{folder}/batch=-1")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        seen = spark.read.schema(f"{STATE}, batch long").parquet(folder).where(F.col("batch") < batch_id).agg(F.max("laatste_dag")).first()[0]
        month = F.trunc("datum", "month").cast("date")
        latest = F.max(F.when(F.col("datum") <= F.current_date(), F.col("datum")))
        totals = batch.groupBy(month.alias("maand"), "soort").agg(F.count("*").alias("regels"), F.sum("waarde").cast(SUM).alias("totaal"), latest.alias("laatste_dag"))
        totals.withColumn("correctie", closed(F.col("maand"), F.lit(seen).cast("date"))).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    lines.writeStream.option("checkpointLocation", f"{root}/progress").foreachBatch(write_batch).trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(f"{STATE}, batch long").parquet(folder)


def closes_and_corrections(batches: DataFrame) -> DataFrame:
    """Per month and kind of line its figures at the close (or so far, while `open`), and apart from them the corrections of each
    later batch."""
    seen = batches.agg(F.max("laatste_dag").alias("_seen"))
    state = F.when(F.col("correctie"), "correctie").when(closed(F.col("maand"), F.col("_seen")), "afgesloten").otherwise("open")
    rows = batches.join(F.broadcast(seen)).select("maand", "soort", state.alias("status"), F.when(F.col("correctie"), F.col("batch")).alias("levering"), "regels", "totaal")
    return rows.groupBy("maand", "soort", "status", "levering").agg(F.sum("regels").alias("regels"), F.sum("totaal").cast("double").alias("totaal"))


def month_close_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take in the payroll, hours, billed and to-bill lines that have arrived; closed and open months, corrections apart."""
    streams = [table_stream(spark, base_dir, name).select(F.lit(name).alias("soort"), F.col(day).alias("datum"), F.col(value).alias("waarde")) for name, (day, value) in LINES.items()]
    return closes_and_corrections(take_in(reduce(DataFrame.unionByName, streams), state_folder(spark, "month-close", base_dir)))
