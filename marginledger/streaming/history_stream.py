"""History export files imported as they arrive, each file once, into the typed history ledger.

Whole files arrive together, so each micro-batch holds complete files and record assembly stays inside the
batch. Files already imported (listed in the import table) are skipped, so a file delivered twice is taken
once. Each batch writes its typed rows, its quarantine and its file list into folders named after the batch id
(overwrite), so a batch replayed after a restart rewrites its own output; the stream checkpoint records which
input files were read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marginledger.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA
from marginledger.sources import history_csv
from marginledger.streaming.running_totals import state_folder, table_stream

FILES_SCHEMA = T.StructType([T.StructField("bestand", T.StringType()), T.StructField("_batch", T.LongType())])


def _done_files(spark: SparkSession, path: str, before_batch: int) -> DataFrame:
    try:
        return spark.read.schema(FILES_SCHEMA).parquet(path).where(F.col("_batch") < before_batch).select("bestand")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], FILES_SCHEMA).select("bestand")


def start(spark: SparkSession, lines: DataFrame, out_path: str, checkpoint_path: str,
          available_now: bool = True) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        done = _done_files(spark, f"{out_path}/files", batch_id)
        new = batch.join(done, "bestand", "left_anti")
        recs = history_csv.with_fields(history_csv.records(new))
        recs = recs.checkpoint(eager=True)
        history_csv.typed_history(recs).write.mode("overwrite").parquet(f"{out_path}/history/batch={batch_id}")
        history_csv.quarantine(recs).write.mode("overwrite").parquet(f"{out_path}/quarantine/batch={batch_id}")
        new.select("bestand").distinct().withColumn("_batch", F.lit(batch_id).cast("long")).write.mode(
            "overwrite"
        ).parquet(f"{out_path}/files/batch={batch_id}")

    writer = lines.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_history(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{out_path}/history").select(*HISTORY_COLUMNS)


def read_quarantine(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(f"{out_path}/quarantine").select("bestand", "regelnr", "regel")


def streaming_history_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Import the history files that arrived since the last call; return the whole typed history."""
    root = state_folder(spark, "history", base_dir)
    lines = table_stream(spark, base_dir, "historiek_regels")
    q = start(spark, lines, f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return read_history(spark, f"{root}/out")
