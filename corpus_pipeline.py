"""From raw documents to packed training sequences: `run(spark, data_dir)`.

Each stage takes the documents that the one before has kept. Its result is written as Parquet and read again, so that a
lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginledger.llm.near_duplicates import near_duplicate_groups
from marginledger.llm.packing import packed_pieces
from marginledger.llm.quality import ACCEPT, fit_quality, quality_scores
from marginledger.llm.queries import TOXIC_FROM, table, vocabulary_file
from marginledger.llm.repeated_text import deduplicated
from marginledger.llm.storage import row_key, stored
from marginledger.llm.toxicity import fit_toxicity, toxicity_scores


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those whose text is probably toxic."""
    model = fit_toxicity(docs, table(spark, sf_dir, "labels"))
    return toxicity_scores(docs, model).where(F.col("toxicity") < TOXIC_FROM).select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    model = fit_quality(docs, table(spark, sf_dir, "labels"))
    return quality_scores(docs, model).where(F.col("quality_score") >= ACCEPT).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least doc_id of each group that shares 80 % of its five-word shingles.

    One without doc_id stays if no other in its group has one. Of rows with equal doc_id and text, one stays.
    """
    keyed = docs.withColumn("_key", row_key())
    groups = near_duplicate_groups(keyed.select(F.col("_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("_key"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key"))
    kept = keyed.select("_key", "doc_id").join(groups, "_key").groupBy("component_id").agg(first.alias("first")).select("first._key")
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without strings of 200 bytes that others hold too; `n_chars` follows the text."""
    changed = deduplicated(docs)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Which piece of which document stands where in the training sequences."""
    return packed_pieces(docs, vocabulary_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_low_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
