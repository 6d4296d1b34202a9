"""Totals per key over append-only streams, in any order of arrival.

Each micro-batch is reduced to its own totals and written to a folder of its own. Totals are added up when they are read, so no
state grows in the executors, late lines are never too late, and whatever the lines are joined with can change until then.
A batch that is repeated after a restart writes its folder anew, so no line is lost or counts twice. Once `MERGE_AFTER` batches
have gathered, their sum is stored as one table and the readers skip the batches in it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marginledger.functions.numeric import total
from marginledger.plans.jobs import LedgerStore
from marginledger.schemas import RAW_SCHEMAS
from marginledger.session import ensure_checkpoint_folder

MERGE_AFTER = 50
SUM = "decimal(28,4)"


@dataclass(frozen=True)
class RunningTotals:
    """``sums`` add up (NULL where all values are), ``greatest`` keep their greatest value."""

    spark: SparkSession
    root: str
    keys: tuple[str, ...]
    sums: tuple[str, ...]
    greatest: tuple[str, ...] = ()

    @property
    def batches(self) -> str:
        return f"{self.root}/batches"

    @property
    def store(self) -> LedgerStore:
        return LedgerStore(self.spark, self.root)

    def reduced(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[total(rows, c).cast(SUM).alias(c) for c in self.sums], *[F.max(c).alias(c) for c in self.greatest])

    def start(self, lines: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Take in the lines that have arrived since the last start; all of them once, or on and on."""
        self.spark.createDataFrame([], self.reduced(lines).schema).write.mode("ignore").parquet(f"{self.batches}/batch=-1")

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            self.reduced(batch).write.mode("overwrite").parquet(f"{self.batches}/batch={batch_id}")

        writer = lines.writeStream.option("checkpointLocation", f"{self.root}/progress").foreachBatch(write_batch)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

    def take_in(self, lines: DataFrame) -> "RunningTotals":
        """Take in what has arrived, wait for it, and merge old batches if there are many."""
        self.start(lines).awaitTermination()
        _, later = self._parts()
        if later.select("batch").distinct().count() > MERGE_AFTER:
            self.merge()
        return self

    def _parts(self) -> tuple[DataFrame | None, DataFrame]:
        """The merged table, if there is one, and the batches that it doesn't hold."""
        batches = self.spark.read.parquet(self.batches)
        if self.store.current_run("merged") is None:
            return None, batches
        merged = self.store.read("merged")
        return merged, batches.where(F.col("batch") > merged.agg(F.max("batch")).first()[0])

    def merge(self) -> None:
        last = self.spark.read.parquet(self.batches).agg(F.max("batch")).first()[0]
        if last is not None:
            self.store.replace("merged", lambda: self.read().withColumn("batch", F.lit(last)))

    def read(self) -> DataFrame:
        """The totals of every key over all lines taken in."""
        merged, later = self._parts()
        return self.reduced(later if merged is None else merged.unionByName(later))


def state_folder(spark: SparkSession, name: str, base_dir: str) -> str:
    """Where a stream over ``base_dir`` keeps its progress and tables: the same folder at every start."""
    key = uuid.uuid5(uuid.NAMESPACE_URL, base_dir.rstrip("/")).hex[:12]
    return f"{ensure_checkpoint_folder(spark)}/marginledger-streams/{name}-{key}"


def table_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A file stream over a raw table: its folder of parquet parts, or a single ``<name>.parquet`` file in
    ``base_dir`` (picked out of the folder by a file-name filter)."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(where).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)
