"""Intermediate tables in the folder that all executors share, and keys that rows keep from table to table."""

from __future__ import annotations

import ctypes
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginledger.session import ensure_checkpoint_folder


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path below the shared folder that `spark.checkpoint.dir` names."""
    return f"{ensure_checkpoint_folder(spark)}/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame) -> DataFrame:
    """`frame` written as Parquet to the shared folder and read from there.

    Cuts lineage: what follows neither repeats the work nor loses it with an executor. Spark deletes the shuffle files of
    finished work only once the driver's JVM collects its garbage, so that is asked for here.
    """
    path = shared_path(frame.sparkSession, "table")
    frame.write.parquet(path)
    frame.sparkSession.sparkContext._jvm.System.gc()
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def release_memory() -> None:
    """Give memory that is free again back to the system. Spark keeps Python workers for later stages, and they would otherwise
    hold on to the most that any task of theirs has needed."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def row_key() -> Column:
    """A 64-bit digest of doc_id and text, never null: only rows that are equal in both share it."""
    return F.xxhash64("doc_id", "text")


#: Bits of the map that `likely_among` broadcasts: 16 MB at most, whatever the number of keys. A row of it holds 2^15 bits.
MAP_BITS, ROW_BITS = 27, 15


def likely_among(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """`rows` whose 64-bit hash in `column` is in `keys` (one column) and few others, to send less to a join.

    Each key marks a bit by its leading bits. Other rows stay where they share a marked bit: one in 130 for a million keys, and
    nearly all once there are more keys than bits, which costs time but changes no result of the join that follows.
    """
    place = lambda hashed: F.shiftrightunsigned(hashed, 64 - MAP_BITS)
    row, bit = (lambda at: F.shiftright(at, ROW_BITS)), (lambda at: at.bitwiseAND(2**ROW_BITS - 1))
    marked = place(F.col(keys.columns[0]))
    marks = keys.groupBy(row(marked).alias("_row")).agg(F.bitmap_construct_agg(bit(marked)).alias("_bits"))
    at = place(F.col(column))
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(bit(at), 3) + 1).cast("int"), 1)), 16, 10).cast("int")
    found = F.getbit(byte, at.bitwiseAND(7).cast("int")) == 1
    return rows.join(F.broadcast(marks), (row(at) == F.col("_row")) & found, "left_semi")
