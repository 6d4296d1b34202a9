"""Fingerprints of texts whose likeness falls with edit distance: Order MinHash.

A text's k-mers are numbered by occurrence, so that repeats count. Each of `SIGNATURES` random orders picks the two least
of all k-mers; their pair, in the order in which they stand in the text, is hashed into one part of the fingerprint. Texts
that share k-mers in another order thus stay unlike.

The likeness of two fingerprints is the share of equal parts. Equal texts have equal fingerprints; null counts as empty;
a text shorter than one k-mer is its own only k-mer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

K, SIGNATURES = 6, 64
#: K-mers are laid out in rows of `COLUMNS`, and `BLOCK` of them are ranked at once, to bound memory.
COLUMNS, BLOCK = 256, 4096
ODD = np.uint64(0x9E3779B97F4A7C15)
SEEDS = np.random.default_rng(11).integers(1, 2**63, (2, SIGNATURES, 1), np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * ODD
    return x ^ (x >> np.uint64(29))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def occurrences(values: np.ndarray) -> np.ndarray:
    """How often each value has stood before in the array. Places are sorted along in the low bits of the values."""
    bits = np.uint64(max(1, len(values).bit_length()))
    keys = np.sort((values >> bits << bits) | np.arange(len(values), dtype=np.uint64))
    places, groups = keys & ((np.uint64(1) << bits) - np.uint64(1)), keys >> bits
    starts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
    number = np.empty(len(values), np.uint64)
    number[places] = np.arange(len(values)) - np.repeat(starts, np.diff([*starts, len(values)]))
    return number


def two_least(ranks: np.ndarray) -> np.ndarray:
    """Where each row has its least and its second least value; the least one is overwritten."""
    row = np.arange(len(ranks))
    first = ranks.argmin(1)
    ranks[row, first] = np.iinfo(np.uint64).max
    return np.stack([first, ranks.argmin(1)], 1)


def picked(elements: np.ndarray) -> np.ndarray:
    """Places of the two least elements in each order, by place.

    They stand in the two columns with the least minima, so only these are searched after one pass over all elements.
    """
    n, top = len(elements), np.iinfo(np.uint64).max
    least = np.full((SIGNATURES, COLUMNS), top)
    for at in range(0, n, BLOCK):
        ranks = elements[at : at + BLOCK] * SEEDS[0] + SEEDS[1]
        whole = ranks.shape[1] // COLUMNS * COLUMNS
        if whole:
            np.minimum(least, ranks[:, :whole].reshape(SIGNATURES, -1, COLUMNS).min(1), out=least)
        rest = least[:, : ranks.shape[1] - whole]
        np.minimum(rest, ranks[:, whole:], out=rest)
    places = (two_least(least)[:, :, None] + np.arange(0, n, COLUMNS)).reshape(SIGNATURES, -1)
    inside = np.minimum(places, n - 1)
    ranks = np.where(places < n, elements[inside] * SEEDS[0] + SEEDS[1], top)
    return np.sort(np.take_along_axis(inside, two_least(ranks), 1), 1)


def fingerprint(codes: np.ndarray) -> np.ndarray:
    """SIGNATURES 16-bit parts of a text given by its code points."""
    width = min(K, len(codes))
    n = len(codes) - width + 1
    kmers = np.full(n, len(codes) < K, np.uint64)
    for i in range(width):
        kmers = kmers * ODD + codes[i : i + n] + np.uint64(1)
    kmers = mixed(kmers)
    elements = mixed(kmers + occurrences(kmers) * SEEDS[0, 0])
    first, second = picked(elements).T
    pair = kmers[first] * ODD + kmers[second]
    return (mixed(pair) >> np.uint64(48)).astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float((a == b).mean())


def edited(text: str, following: str) -> str:
    """`text` with its last third replaced by as many first characters of `following`, or all if it is shorter."""
    cut = len(text) // 3
    return text[: len(text) - cut] + following[:cut]


def beside_successor(documents: DataFrame) -> tuple[DataFrame, int]:
    """`documents` (doc_id, text) dealt into ranges of falling doc_id, each closed by a copy of the first row of the next.

    Adds `part`, the range, and `copy`. The row that follows the last one is the first of all. Only doc_id is read to find
    the ranges; one doc_id per range comes to the driver. Rows without doc_id come last.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)]
    cuts = np.array(documents.agg(F.percentile_approx("doc_id", shares, 10000)).first()[0] if shares else None or [], float)

    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.where(ids.isna(), parts - 1, len(cuts) - np.searchsorted(cuts, ids.to_numpy(float, na_value=-np.inf), "left"))).astype("int32")

    dealt = documents.select("doc_id", "text", F.pandas_udf(part_of, "int")("doc_id").alias("part"))
    firsts = sorted(dealt.groupBy("part").agg(F.max("doc_id").alias("doc_id")).collect())
    copies = [(row["doc_id"], firsts[i - 1]["part"]) for i, row in enumerate(firsts)]
    targets = spark.createDataFrame(copies, f"_first {documents.schema['doc_id'].dataType.simpleString()}, _target int")
    marked = dealt.join(F.broadcast(targets), F.col("doc_id").eqNullSafe(F.col("_first")), "left")
    places = F.array(F.struct("part", F.lit(False).alias("copy")), F.struct(F.col("_target").alias("part"), F.lit(True).alias("copy")))
    return marked.select("doc_id", "text", F.inline(F.filter(places, lambda x: x["part"].isNotNull()))), parts


def edit_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of `documents` (doc_id, text) and of their edited texts, with their likeness to each other and to the
    next document's, by falling doc_id."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            rows = []
            for doc_id, text, part, copy in zip(batch["doc_id"], batch["text"], batch["part"], batch["copy"], strict=True):
                text = text or ""
                own = fingerprint(code_points(text))
                if before and before[3] == part:
                    changed = edited(before[1], text)
                    other = fingerprint(code_points(changed))
                    digest = hashlib.sha256(changed.encode("utf-8", "replace")).hexdigest()
                    rows.append((before[0], len(before[1]), digest, before[2].tobytes().hex(), other.tobytes().hex(), likeness(before[2], other), likeness(before[2], own)))
                before = None if copy else (doc_id, text, own, part)
            yield pd.DataFrame(rows, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    dealt, parts = beside_successor(documents)
    ordered = dealt.repartitionById(parts, "part").sortWithinPartitions("part", "copy", F.desc_nulls_last("doc_id"), "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return ordered.mapInPandas(compare, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
