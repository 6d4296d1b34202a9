"""Ready-made corpus jobs over a data folder: `(spark, data_dir) -> DataFrame`."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginledger.llm.bpe import token_digests
from marginledger.llm.collocations import collocations
from marginledger.llm.host_rules import host_verdicts
from marginledger.llm.language import detected_languages, fit_languages
from marginledger.llm.near_duplicates import near_duplicate_groups
from marginledger.llm.order_minhash import edit_fingerprints
from marginledger.llm.packing import packed_pieces
from marginledger.llm.quality import ACCEPT, fit_quality, quality_scores
from marginledger.llm.repeated_text import texts_without_repeats
from marginledger.llm.similar_vectors import similar_vectors
from marginledger.llm.storage import row_key
from marginledger.llm.toxicity import fit_toxicity, toxicity_scores
from marginledger.llm.url_rules import judged_urls
from marginledger.llm.whitening import whitened

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
TOXIC_FROM = 0.7


def vocabulary_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from learning, so that its prediction can be tested."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return judged_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document; two thirds of the documents serve for learning."""
    documents, test = table(spark, data_dir, "documents").select("doc_id", "text"), held_out(3, 1)
    model = fit_toxicity(documents.where(~test), table(spark, data_dir, "labels").where(~test))
    score = F.col("toxicity")
    return toxicity_scores(documents, model).select("doc_id", test.alias("held_out"), score.alias("score"), (score >= TOXIC_FROM).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document; three quarters of the documents serve for learning."""
    documents, test = table(spark, data_dir, "documents"), held_out(4, 2)
    model = fit_languages(documents.where(~test))
    found = detected_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", test.alias("held_out"), F.col("detected_language").alias("lang_pred"), F.col("language_score").alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document; four fifths of the documents serve for learning."""
    documents, test = table(spark, data_dir, "documents").select("doc_id", "text"), held_out(5, 0)
    model = fit_quality(documents.where(~test), table(spark, data_dir, "labels").where(~test))
    score = F.col("quality_score")
    return quality_scores(documents, model).select("doc_id", test.alias("held_out"), score.alias("score"), (score >= ACCEPT).cast("int").alias("predicted"))


def document_host_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts that quality rules use, for each document, and whether it is kept after its source has been judged too."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return host_verdicts(table(spark, data_dir, "documents")).select("doc_id", *counts, "base_failed", "kept", "host_failure")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles; the first of each group is kept."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"), size=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edit-sensitive fingerprints of each document and of a version whose last third comes from the next document."""
    return edit_fingerprints(table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that the corpus holds more than once."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    changed = texts_without_repeats(documents).select("row_key", "n_removed", "n_spans", F.sha2("kept", 256).alias("changed_sha256"))
    raw = F.coalesce("text", F.lit("")).cast("binary")
    all_documents = documents.select(row_key().alias("row_key"), "doc_id", F.octet_length(raw).cast("long").alias("n_bytes"), F.sha2(raw, 256).alias("sha256"))
    none = F.lit(0).cast("long")
    counts = [F.coalesce(c, none).alias(c) for c in ("n_removed", "n_spans")]
    return all_documents.join(changed, "row_key", "left").select("doc_id", "n_bytes", *counts, F.coalesce("changed_sha256", "sha256").alias("kept_sha256"))


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's byte-level token ids, and the digest of the text decoded from them."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return token_digests(documents, vocabulary_file("byte_bpe_50k.json")).drop("text")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens: which piece of which document stands where."""
    return packed_pieces(table(spark, data_dir, "documents"), vocabulary_file("word_bpe_49k.json"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of two or three words for each language that stand together far more often than their parts do."""
    return collocations(table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 leading components of each embedding, uncorrelated and of equal variance.

    `deviation` is null where it does not fit a long."""
    found = whitened(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return found.withColumn("deviation", F.expr("try_cast(deviation AS long)"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine similarity of 0.95 or more; the first of each group is kept."""
    groups = similar_vectors(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
